"""Report versions: one current row per report, and an audit of the versions.

The combined table holds exact repeats (an export loaded twice) and corrected
re-sends (the same report in a later export). The current version of a report
is the row from the most recently exported file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import settle
from roadlens.sources.tables import REPORT_COLUMNS, REPORT_VALUE_COLUMNS

LISTED_IDS = 4_000_000  # report ids that are sent to every task at most


def with_export_time(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's export time. The planner broadcasts the file table only
    when its measured size is under the broadcast threshold, else it shuffles."""
    return reports.join(files.select("export_id", "exported_at"), "export_id", "left")


def by_versions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those alone under their report_id, and those that share it with others.

    A count per id tells them apart, and the ids with several rows go to every
    task, so whole rows are neither shuffled nor sorted. Should there be too many
    ids for that, all rows are in the second part. Rows without an id always are.
    """
    counts = rows.groupBy("report_id").agg(F.count("*").alias("n"))
    shared = settle(counts.where("n > 1 and report_id is not null").select("report_id"), "shared-ids")
    if shared.count() > LISTED_IDS:
        return rows.where(F.lit(False)), rows
    ids = F.broadcast(shared)
    alone = rows.where("report_id is not null").join(ids, "report_id", "left_anti")
    return alone, rows.join(ids, "report_id", "left_semi").unionByName(rows.where("report_id is null"))


def latest_versions(rows: DataFrame, order_cols: list[str], keep_cols: list[str]) -> DataFrame:
    """Keep, per report_id, the row with the largest ``order_cols``; full rows break ties.

    A report's only row stays as it is. ``max`` over a struct is evaluated as a
    partial aggregate on the map side, so a report with very many copies is
    folded before the shuffle instead of being gathered into one task. ``rows``
    are read more than once and should come from stored tables.
    """
    alone, shared = by_versions(rows)
    others = [c for c in keep_cols if c not in order_cols and c != "report_id"]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])
    best = shared.groupBy("report_id").agg(F.max(packed).alias("_v"))
    values = [c for c in keep_cols if c != "report_id"]
    return alone.select("report_id", *values).unionByName(best.select("report_id", *[F.col(f"_v.{c}").alias(c) for c in values]))


def latest_reports(reports: DataFrame, files: DataFrame) -> DataFrame:
    """One row per report_id: the version from the latest export (ties: larger export_id)."""
    timed = with_export_time(reports, files)
    latest = latest_versions(timed, ["exported_at", "export_id"], REPORT_COLUMNS)
    return latest.select(*REPORT_COLUMNS)


def revision_audit(reports: DataFrame) -> DataFrame:
    """Reports that occur in more than one row, with their row, version and export counts.

    Distinct versions compare whole rows; NaN equals NaN because Spark
    normalises NaN in grouping keys. ``has_conflict`` ignores export_id.
    """
    _, reports = by_versions(reports)
    values = F.struct(*[F.col(c) for c in REPORT_VALUE_COLUMNS])
    per_version = reports.groupBy("report_id", "export_id", values.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    per_report = per_version.groupBy("report_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.sort_array(F.collect_set("export_id")).alias("exports"),
    )
    values_per_report = (
        per_version.select("report_id", "_v").distinct().groupBy("report_id").agg(F.count(F.lit(1)).alias("_values"))
    )
    return (
        per_report.where(F.col("n_rows") > 1)
        .join(values_per_report, "report_id")
        .select(
            "report_id", "n_rows", "n_versions", "exports",
            (F.col("_values") > 1).alias("has_conflict"),
        )
    )
