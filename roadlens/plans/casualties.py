"""People hurt in accidents per year, with every participant that an export lists.

The number of participant columns differs from export to export. Columns are
found by name, in the stored table and in the header of each pending file, so a
fifth or tenth participant counts like the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.calendar import parse_date
from roadlens.operators.clean import OUTCOMES, recode_status
from roadlens.operators.reports import latest_versions
from roadlens.operators.upsert import VERSION_ORDER, versioned
from roadlens.plans.context import Inputs
from roadlens.session import settle
from roadlens.sources import exports as ex
from roadlens.sources.tables import PARTICIPANT_NAME, REPORT_COLUMNS


def participants(table: DataFrame) -> Column:
    """The statuses of all participant columns of ``table``, whatever their number; an empty array if there are none."""
    names = [F.col(f"`{name}`") for name in table.columns if PARTICIPANT_NAME in name]
    return F.array(*names) if names else F.array().cast("array<string>")


def current_participants(reports: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Date text and participant statuses of every current report, pending files included.

    ``lines`` are the parsed lines of the pending files. The newest export of a
    report wins as a whole, so participants of a replaced row are gone.
    """
    stored = versioned(reports.select(*REPORT_COLUMNS, participants(reports).alias("participants")), files)
    pending = lines.where("reason is null").select(*REPORT_COLUMNS, "participants", "line_no")
    arriving = versioned(pending, files, F.col("line_no"))
    people = F.sort_array(F.filter("participants", lambda status: status.isNotNull()))
    rows = stored.unionByName(arriving).withColumn("participants", people)
    newest = latest_versions(rows, VERSION_ORDER, [*REPORT_COLUMNS, "exported_at", "line_no", "participants"])
    return newest.select("report_id", "accidentDate", "participants")


def casualties_by_year(current: DataFrame) -> DataFrame:
    """Reports and people per year of the accident; reports without an accepted date are left out."""
    dated = current.withColumn("Year", F.year(parse_date(F.col("accidentDate")))).where("Year is not null")
    recoded = dated.select("Year", F.transform("participants", recode_status).alias("people"))

    def having(outcome: str) -> Column:
        return F.sum(F.size(F.filter("people", lambda status: status == outcome))).cast("bigint")

    killed, serious, light, unhurt = map(having, OUTCOMES)
    everyone = F.sum(F.size("people")).cast("bigint")
    return recoded.groupBy("Year").agg(
        F.count("*").alias("reports"), everyone.alias("people"), killed.alias("killed"), serious.alias("seriously_injured"),
        light.alias("lightly_injured"), unhurt.alias("unhurt"), (everyone - killed - serious - light - unhurt).alias("other"))


def yearly_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """People killed, injured and unhurt per year over all current and pending reports."""
    inputs = Inputs(spark, data_dir)
    lines = settle(ex.parsed_and_quarantined(spark, inputs.files, inputs.lines), "parsed-lines")
    return casualties_by_year(current_participants(inputs.reports, inputs.files, lines))
