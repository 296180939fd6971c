"""Structured Streaming ingestion of arriving export files into the current-report table.

Export lines land as Parquet files (export_id, line_no, raw) in a landing
folder, one or more whole export files per landing file. The stream reads the
folder in arrival order; each micro-batch is decoded and parsed on the
executors, unparsable lines go to a quarantine table, and the parsed rows are
upserted into the bucketed current-report table (newest export wins, see
``operators.upsert``).

Restarts: the stream's checkpoint records which landing files were
processed, so a restart neither loses nor repeats a file. A batch that ran
but was not committed before a stop is run again; the upsert is a maximum
and the quarantine partition of the batch is overwritten, so repeating it
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import upsert as up
from roadlens.sources import exports as ex

LINE_SCHEMA = "export_id bigint, line_no int, raw binary"
BATCH_BYTES = 256 << 20


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, files: DataFrame,
                  target: str, quarantine: str) -> None:
    """Parse one micro-batch of lines, quarantine the bad ones, upsert the good ones.

    The batch runs in its own session, so the charset setting is applied to
    that session as well as to the one that writes the tables.
    """
    ex.enable_charsets(batch.sparkSession)
    ex.enable_charsets(spark)
    decoded = ex.decoded_lines(files, batch)
    declared = ex.declared_headers(files)
    parsed = ex.parse_lines(decoded, ex.parse_width(decoded, declared), declared).persist()
    bad = parsed.where(F.col("reason").isNotNull()).select("export_id", "line_no", "reason")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    bad.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite").partitionBy("batch_id").parquet(quarantine)
    up.upsert_into(spark, target, parsed.where(F.col("reason").isNull()), files)
    parsed.unpersist()


def ingest(spark: SparkSession, landing: str, files: DataFrame, current: DataFrame, target: str,
           checkpoint: str, quarantine: str, files_per_batch: int | None = None) -> None:
    """Process every landing file not yet processed, then stop (``availableNow``).

    A batch takes waiting files up to ``BATCH_BYTES``, or ``files_per_batch`` if
    that is given. An upsert rewrites most of the table however small its batch,
    so batches follow the volume that arrived, not the number of files.

    ``files`` is the export file table (export time and format of each file);
    ``current`` seeds the current-report table at ``target`` when it does not
    exist yet.
    """
    up.initialise(spark, target, current)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", int(files_per_batch))
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    query = (
        stream.writeStream
        .foreachBatch(lambda batch, batch_id: process_batch(spark, batch, batch_id, files, target, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"export ingestion stopped: {query.exception()}")


def current_reports(spark: SparkSession, target: str) -> DataFrame:
    return up.read_current(spark, target)
