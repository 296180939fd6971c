"""Upserts into the current-report table, newest export winning per report.

The table is stored as Parquet partitioned by ``bucket`` = pmod(xxhash64(report_id), n).
A merge rewrites only the buckets that hold a changed report (dynamic
partition overwrite), so the cost of a batch follows the batch, not the
table. The new content of a touched bucket is stored in the shared
folder before it is written, so the write never reads the files it
replaces. The rule is a maximum, so re-applying a batch (after a restart)
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.reports import latest_versions
from roadlens.session import path_exists, settle
from roadlens.sources.tables import REPORT_COLUMNS

BUCKETS = 64
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
ROW_GROUP_BYTES = 8 << 20
VERSION_ORDER = ["exported_at", "export_id", "line_no"]


def bucket_of(report_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(report_id), F.lit(buckets)).cast("int")


def versioned(rows: DataFrame, files: DataFrame, line_no: Column | None = None) -> DataFrame:
    """Report rows with the order keys of the upsert rule: export time, export id, line number."""
    timed = rows.join(files.select("export_id", "exported_at"), "export_id", "left")
    return timed.withColumn("line_no", line_no if line_no is not None else F.lit(-1))


def newest(rows: DataFrame) -> DataFrame:
    """One row per report_id: the largest (exported_at, export_id, line_no)."""
    keep = [*REPORT_COLUMNS, "exported_at", "line_no"]
    return latest_versions(rows, VERSION_ORDER, keep).select(*REPORT_COLUMNS)


def upsert(current: DataFrame, pending: DataFrame, files: DataFrame) -> DataFrame:
    """Apply ``pending`` rows (with ``line_no``) to ``current`` (one row per report_id)."""
    base = versioned(current.select(*REPORT_COLUMNS), files)
    incoming = versioned(pending.select(*REPORT_COLUMNS, "line_no"), files, F.col("line_no"))
    return newest(base.unionByName(incoming.select(*base.columns)))


def write_buckets(table: DataFrame, target: str, buckets: int = BUCKETS, whole: bool = False) -> None:
    """Write buckets of the current-report table, replacing those buckets or the ``whole`` table.

    Each task keeps a file open for every bucket, so rows are neither shuffled nor
    sorted by bucket. Small row groups bound what the open files hold in memory.
    """
    out = table.withColumn("bucket", bucket_of(F.col("report_id"), buckets))
    mode = "static" if whole else "dynamic"
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", mode).option("parquet.block.size", ROW_GROUP_BYTES)
    conf = table.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, buckets + 1)  # rows without an id have a bucket too
    try:
        writer.partitionBy("bucket").parquet(target)
    finally:
        conf.set(OPEN_FILES, before)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*REPORT_COLUMNS)


def upsert_into(spark: SparkSession, target: str, pending: DataFrame, files: DataFrame,
                buckets: int = BUCKETS) -> None:
    """Upsert ``pending`` into the bucketed table at ``target`` (which must exist)."""
    touched = pending.select(bucket_of(F.col("report_id"), buckets).alias("bucket")).distinct()
    existing = spark.read.parquet(target)
    affected = existing.join(F.broadcast(touched), "bucket", "left_semi").select(*REPORT_COLUMNS)
    merged = settle(upsert(affected, pending, files), "upsert")
    write_buckets(merged, target, buckets)


def initialise(spark: SparkSession, target: str, current: DataFrame, buckets: int = BUCKETS) -> None:
    """Create the bucketed table from a current-report DataFrame unless a finished write made it before."""
    if not path_exists(spark, f"{target.rstrip('/')}/_SUCCESS"):
        write_buckets(current, target, buckets, whole=True)
