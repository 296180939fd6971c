"""Stage pending export lines as arriving files, then stream them in with a restart between.

The stored export_lines table is one dataset; a stream needs files that
arrive over time. The lines of each pending export file are written to a
landing folder of their own, in exported_at order. The first half is streamed
in, the stream stops, the rest arrive and the same stream (same checkpoint)
resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.rank import with_global_rank
from roadlens.plans.context import Inputs
from roadlens.session import work_dir
from roadlens.streaming.ingest import current_reports, ingest

LINES_PER_FILE = 1_000_000


def stage_files(lines: DataFrame, order: DataFrame, landing: str, per_file: int = LINES_PER_FILE) -> None:
    """Write the lines of the export files in ``order`` (export_id, arrival), a long file in several parts.

    Each part begins with the header line of its file, so it can be read by itself.
    """
    part = F.floor(F.col("line_no") / per_file)
    last = lines.groupBy("export_id").agg(F.max(part).alias("last"))
    heads = lines.where("line_no = 0").join(last, "export_id").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last")
    arriving = lines.where("line_no != 0").withColumn("part", part).unionByName(heads).join(order, "export_id")
    split = arriving.repartition("arrival", "part").select("export_id", "line_no", "raw", "arrival")
    split.write.mode("append").partitionBy("arrival").parquet(landing)


def stream_export_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The current reports after all pending files have arrived as a stream that was stopped half-way."""
    inputs = Inputs(spark, data_dir)
    base = work_dir(spark, "stream-ingest")
    landing, target = f"{base}/landing", f"{base}/current_reports"
    checkpoint, quarantine = f"{base}/checkpoint", f"{base}/quarantine"
    pending = inputs.files.where(~F.col("combined")).select("export_id", "exported_at")
    order = with_global_rank(pending, [F.asc("exported_at"), F.asc("export_id")], "arrival").select("export_id", "arrival")
    half = max(order.count() // 2, 1)
    for arrived in (F.col("arrival") <= half, F.col("arrival") > half):
        stage_files(inputs.lines, order.where(arrived), landing)
        ingest(spark, landing, inputs.files, inputs.latest, target, checkpoint, quarantine, files_per_batch)
    return current_reports(spark, target)
