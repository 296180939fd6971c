"""Descriptive statistics and audits of the report and clean tables.

Every aggregate is a partial-plus-final aggregation; rankings over whole
results use the distributed rank, and top-k reports plan as a single top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.calendar import WEEKDAYS, weekday_order
from roadlens.functions.text import keep_or_other
from roadlens.operators.clean import recode_status
from roadlens.operators.rank import top_k, with_global_rank
from roadlens.operators.reports import revision_audit
from roadlens.plans.context import CLEAN_ACCIDENTS_CTE, LATEST_REPORTS_CTE, PARSED_REPORTS_CTE, Inputs, rule_case_sql
from roadlens.sources.tables import PARTICIPANT_COLUMNS, REPORT_COLUMNS

VALUE_COUNT_COLUMNS = ("settlement_grouped", "Simple_Type", "Simple_Cause", "district", "mainAccidentCause")


def _with(sql_ctes: str, body: str) -> str:
    return "WITH " + sql_ctes.strip() + "\n" + body


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per report: the version from the most recently exported file."""
    return Inputs(spark, data_dir).latest


LATEST_REPORTS_SQL = _with(LATEST_REPORTS_CTE, "SELECT * FROM latest_reports")


def report_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports stored in more than one row, with their versions and exports."""
    return revision_audit(Inputs(spark, data_dir).reports)


REPORT_REVISION_AUDIT_SQL = """
SELECT report_id, count(*) AS n_rows,
  count(DISTINCT (export_id, accidentDate, accidentTime, accidentDay, accidentType, mainAccidentCause, district,
    settlement, settlementType, streetType, streetName, houseNumber, locationComments, latitude, longitude,
    injuryStatusParticipant1, injuryStatusParticipant2, injuryStatusParticipant3, injuryStatusParticipant4,
    lightingCondition)) AS n_versions,
  list_sort(list_distinct(list(export_id))) AS exports,
  count(DISTINCT (accidentDate, accidentTime, accidentDay, accidentType, mainAccidentCause, district,
    settlement, settlementType, streetType, streetName, houseNumber, locationComments, latitude, longitude,
    injuryStatusParticipant1, injuryStatusParticipant2, injuryStatusParticipant3, injuryStatusParticipant4,
    lightingCondition)) > 1 AS has_conflict
FROM accident_reports GROUP BY report_id HAVING count(*) > 1
"""


def parse_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each current report, with 'ok', 'bad_date' or 'bad_time'."""
    return Inputs(spark, data_dir).parsed.select("report_id", "Year", "Month", "DayOfWeek", "Hour", "status")


PARSE_REPORT_FIELDS_SQL = _with(PARSED_REPORTS_CTE, """
SELECT report_id, Year, Month, DayOfWeek, Hour, status FROM parsed_reports""")


def classify_labels(spark: SparkSession, data_dir: str, rule_set: str = "CAUSE_DASHBOARD", column: str | None = None) -> DataFrame:
    """Label every stored report row with one keyword rule set."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rule(rule_set)
    source = column or ("accidentType" if rule_set == "ACCIDENT_TYPE" else "mainAccidentCause")
    return inputs.reports.select(
        "report_id", "export_id", F.col(source).alias("source_text"), rules.expression(F.col(source)).alias("label")
    )


CLASSIFY_LABELS_SQL = (
    "SELECT report_id, export_id, mainAccidentCause AS source_text, "
    + rule_case_sql("CAUSE_DASHBOARD", "mainAccidentCause") + " AS label FROM accident_reports"
)


def participant_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw participant statuses of current reports, their recoding and frequency."""
    latest = Inputs(spark, data_dir).latest
    cells = latest.select(F.explode(F.array(*[F.col(c) for c in PARTICIPANT_COLUMNS])).alias("raw_status"))
    counts = cells.where(F.col("raw_status").isNotNull()).groupBy("raw_status").agg(F.count(F.lit(1)).alias("n_participants"))
    return counts.select("raw_status", recode_status(F.col("raw_status")).alias("recoded"), "n_participants")


PARTICIPANT_STATUS_PROFILE_SQL = _with(LATEST_REPORTS_CTE, """
, cells AS (
  SELECT unnest([injuryStatusParticipant1, injuryStatusParticipant2, injuryStatusParticipant3, injuryStatusParticipant4]) AS raw_status
  FROM latest_reports)
SELECT raw_status,
  CASE raw_status WHEN 'помер на місці дтп' THEN 'Загинув' WHEN 'помер у лікарні протягом 30 діб' THEN 'Загинув'
    WHEN 'помер по дорозі в лікарню' THEN 'Загинув' WHEN 'легко травмований' THEN 'Легко травмований'
    WHEN 'тяжко травмований' THEN 'Тяжко травмований' WHEN 'без ушкоджень' THEN 'Без ушкоджень'
    ELSE raw_status END AS recoded,
  count(*) AS n_participants
FROM cells WHERE raw_status IS NOT NULL GROUP BY raw_status""")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and null count of every column of the stored reports."""
    reports = Inputs(spark, data_dir).reports
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(c) for c in reports.columns]
    wide = reports.agg(*aggs)
    types = dict(reports.dtypes)
    stacked = F.stack(
        F.lit(len(reports.columns)),
        *[x for c in reports.columns for x in (F.lit(c), F.lit(types[c]), F.col(c))],
    )
    long = wide.select(F.col("_rows"), stacked.alias("column_name", "data_type", "non_null"))
    return long.select("column_name", "data_type", "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"))


def _unpivot_counts_sql(agg: str, columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, {agg.format(c=c)} AS n FROM accident_reports" for c in columns]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "SELECT column_name, data_type, non_null, rows - non_null AS nulls FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'bigint' if c in ('report_id', 'export_id') else 'double' if c in ('latitude', 'longitude') else 'string'}' AS data_type, "
    f"count(\"{c}\") AS non_null, count(*) AS rows FROM accident_reports"
    for c in REPORT_COLUMNS
) + "\n)"


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null values of every column of the stored reports."""
    reports = Inputs(spark, data_dir).reports
    wide = reports.agg(*[F.count_distinct(F.col(c)).alias(c) for c in reports.columns])
    stacked = F.stack(F.lit(len(reports.columns)), *[x for c in reports.columns for x in (F.lit(c), F.col(c))])
    return wide.select(stacked.alias("column_name", "n_distinct"))


DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") AS n_distinct FROM accident_reports" for c in REPORT_COLUMNS
)


def _cause_parts(cause):
    return F.size(F.split(F.coalesce(cause, F.lit("nan")), ", "))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through cleaning; current = no_coordinates + quarantined + clean."""
    inputs = Inputs(spark, data_dir)
    from roadlens.operators.clean import has_coordinates

    parsed = inputs.parsed
    coords = has_coordinates()
    ok = F.col("status") == "ok"
    filled_cause = F.coalesce(F.col("mainAccidentCause"), F.lit("Невідомо"))
    current = parsed.agg(
        F.count(F.lit(1)).alias("current_reports"),
        F.count_if(~coords).alias("no_coordinates"),
        F.count_if(coords & ~ok).alias("quarantined"),
        F.count_if(coords & ok).alias("clean_rows"),
        F.coalesce(F.sum(F.when(coords & ok, _cause_parts(filled_cause)).otherwise(0)), F.lit(0)).cast("bigint").alias("exploded_rows"),
    ).withColumn("_k", F.lit(1))
    stored = inputs.reports.agg(F.count(F.lit(1)).alias("input_rows")).withColumn("_k", F.lit(1))
    return stored.join(current, "_k").select(
        "input_rows", "current_reports", "no_coordinates", "quarantined", "clean_rows", "exploded_rows"
    )


ROW_AUDIT_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT (SELECT count(*) FROM accident_reports) AS input_rows,
  (SELECT count(*) FROM parsed_reports) AS current_reports,
  (SELECT count(*) FROM parsed_reports WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AS no_coordinates,
  (SELECT count(*) FROM parsed_reports WHERE NOT (latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) AND status <> 'ok') AS quarantined,
  (SELECT count(*) FROM clean_accidents) AS clean_rows,
  (SELECT CAST(coalesce(sum(len(string_split(mainAccidentCause, ', '))), 0) AS BIGINT) FROM clean_accidents) AS exploded_rows
""")


def value_counts(spark: SparkSession, data_dir: str, column: str = "Simple_Cause") -> DataFrame:
    """Frequencies of one clean-table column's non-null values, largest first."""
    if column not in VALUE_COUNT_COLUMNS:
        raise ValueError(f"column must be one of {VALUE_COUNT_COLUMNS}")
    clean = Inputs(spark, data_dir).clean
    counts = clean.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return with_global_rank(counts, [F.desc("n"), F.asc("value")]).select("value", "n", "rank")


VALUE_COUNTS_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INT) AS rank FROM (
  SELECT Simple_Cause AS value, count(*) AS n FROM clean_accidents WHERE Simple_Cause IS NOT NULL GROUP BY 1)""")


def intersection_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean accidents at intersections, with the clean row count."""
    clean = Inputs(spark, data_dir).clean
    return clean.agg(
        F.coalesce(F.sum("Is_Intersection"), F.lit(0)).cast("bigint").alias("intersection_accidents"),
        F.count(F.lit(1)).alias("clean_rows"),
    )


INTERSECTION_TOTAL_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT CAST(coalesce(sum(Is_Intersection), 0) AS BIGINT) AS intersection_accidents, count(*) AS clean_rows FROM clean_accidents""")


def unclassified_causes_top(spark: SparkSession, data_dir: str, k: int = 10, rule_set: str = "CAUSE_EXTENDED") -> DataFrame:
    """The commonest raw cause texts that the rule set leaves in its catch-all label."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rule(rule_set)
    counts = inputs.clean.groupBy("mainAccidentCause").agg(F.count(F.lit(1)).alias("n"))
    leftover = counts.where(rules.expression(F.col("mainAccidentCause")) == F.lit(rules.default))
    return top_k(leftover, [F.desc("n"), F.asc("mainAccidentCause")], k).select("rank", "mainAccidentCause", "n")


UNCLASSIFIED_CAUSES_TOP_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, mainAccidentCause) AS INT) AS rank, mainAccidentCause, n FROM (
  SELECT mainAccidentCause, count(*) AS n FROM clean_accidents
  WHERE """ + rule_case_sql("CAUSE_EXTENDED", "mainAccidentCause") + """ = 'Інше' GROUP BY 1)
ORDER BY n DESC, mainAccidentCause LIMIT 10""")


def _levels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, d) for i, d in enumerate(WEEKDAYS)], "day_order int, accidentDay string")


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accidents per weekday name, Monday to Sunday, all seven levels present."""
    clean = Inputs(spark, data_dir).clean
    counts = (
        clean.select(weekday_order(F.col("accidentDay")).alias("day_order"))
        .where(F.col("day_order").isNotNull())
        .groupBy("day_order").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        _levels(spark).join(counts, "day_order", "left")
        .select("day_order", "accidentDay", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


_LEVELS_SQL = "(VALUES " + ", ".join(f"({i}, '{d.replace(chr(39), chr(39) * 2)}')" for i, d in enumerate(WEEKDAYS)) + ") AS lv(day_order, accidentDay)"

WEEKDAY_COUNTS_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT CAST(lv.day_order AS INT) AS day_order, lv.accidentDay, count(c.report_id) AS n
FROM """ + _LEVELS_SQL + """ LEFT JOIN clean_accidents c ON c.accidentDay = lv.accidentDay
GROUP BY lv.day_order, lv.accidentDay""")


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accidents per non-null year."""
    clean = Inputs(spark, data_dir).clean
    return clean.where(F.col("Year").isNotNull()).groupBy("Year").agg(F.count(F.lit(1)).alias("n"))


YEARLY_COUNTS_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT Year, count(*) AS n FROM clean_accidents WHERE Year IS NOT NULL GROUP BY Year""")


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """168-cell heat map of clean accidents by weekday name and hour, zero-filled."""
    clean = Inputs(spark, data_dir).clean
    counts = (
        clean.where(F.col("Hour").isNotNull() & weekday_order(F.col("accidentDay")).isNotNull())
        .groupBy("accidentDay", "Hour").agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.createDataFrame([(d, h) for d in WEEKDAYS for h in range(24)], "accidentDay string, Hour int")
    return grid.join(counts, ["accidentDay", "Hour"], "left").select(
        "accidentDay", "Hour", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


WEEKDAY_HOUR_COUNTS_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT lv.accidentDay, CAST(h.Hour AS INT) AS Hour, count(c.report_id) AS n
FROM """ + _LEVELS_SQL + """ CROSS JOIN range(24) AS h(Hour)
LEFT JOIN clean_accidents c ON c.accidentDay = lv.accidentDay AND c.Hour = h.Hour
GROUP BY lv.accidentDay, h.Hour""")


def top_raw_causes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The commonest unexploded raw cause texts of the clean table."""
    counts = Inputs(spark, data_dir).clean.groupBy("mainAccidentCause").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("mainAccidentCause")], k).select("rank", "mainAccidentCause", "n")


TOP_RAW_CAUSES_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, mainAccidentCause) AS INT) AS rank, mainAccidentCause, n FROM (
  SELECT mainAccidentCause, count(*) AS n FROM clean_accidents GROUP BY 1)
ORDER BY n DESC, mainAccidentCause LIMIT 10""")


def top_simple_causes(spark: SparkSession, data_dir: str, k: int = 8, rule_set: str = "CAUSE_EXTENDED") -> DataFrame:
    """The commonest simplified causes under one rule set (the widest by default)."""
    inputs = Inputs(spark, data_dir)
    rules = inputs.rule(rule_set)
    texts = inputs.clean.groupBy("mainAccidentCause").agg(F.count(F.lit(1)).alias("n"))
    counts = texts.groupBy(rules.expression(F.col("mainAccidentCause")).alias("label")).agg(F.sum("n").alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("label")], k).select("rank", "label", F.col("n").cast("bigint").alias("n"))


TOP_SIMPLE_CAUSES_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INT) AS rank, label, n FROM (
  SELECT """ + rule_case_sql("CAUSE_EXTENDED", "mainAccidentCause") + """ AS label, count(*) AS n FROM clean_accidents GROUP BY 1)
ORDER BY n DESC, label LIMIT 8""")


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the hotspot page: years and dashboard causes of the whole clean table."""
    inputs = Inputs(spark, data_dir)
    dashboard = inputs.rule("CAUSE_DASHBOARD")
    clean = inputs.clean
    years = clean.agg(
        F.sort_array(F.collect_set("Year")).alias("years"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
        F.lit(1).alias("_k"),
    )
    texts = clean.select("mainAccidentCause").distinct()
    causes = texts.agg(F.sort_array(F.collect_set(dashboard.expression(F.col("mainAccidentCause")))).alias("causes"), F.lit(1).alias("_k"))
    return years.join(causes, "_k").select("years", "causes", "min_year", "max_year")


FILTER_DOMAIN_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT (SELECT list_sort(list_distinct(list(Year))) FROM clean_accidents WHERE Year IS NOT NULL) AS years,
  (SELECT list_sort(list_distinct(list(""" + rule_case_sql("CAUSE_DASHBOARD", "mainAccidentCause") + """))) FROM clean_accidents) AS causes,
  (SELECT min(Year) FROM clean_accidents) AS min_year, (SELECT max(Year) FROM clean_accidents) AS max_year""")


def settlement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw settlement frequencies of current reports and the city/suburb group of each."""
    latest = Inputs(spark, data_dir).latest
    counts = latest.groupBy("settlement").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("settlement", keep_or_other(F.col("settlement")).alias("settlement_grouped"), "n")


SETTLEMENT_COUNTS_SQL = _with(LATEST_REPORTS_CTE, """
SELECT settlement, CASE WHEN settlement = 'Львів' THEN 'Львів' ELSE 'Передмістя' END AS settlement_grouped, count(*) AS n
FROM latest_reports GROUP BY settlement""")


def accident_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accident-type texts against their simplified type, with counts."""
    clean = Inputs(spark, data_dir).clean
    counts = clean.groupBy("accidentType", "Simple_Type").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_global_rank(counts, [F.desc("n"), F.asc_nulls_last("accidentType"), F.asc("Simple_Type")])
    return ranked.select("accidentType", "Simple_Type", "n", "rank")


ACCIDENT_TYPE_AUDIT_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT accidentType, Simple_Type, n,
  CAST(row_number() OVER (ORDER BY n DESC, accidentType ASC NULLS LAST, Simple_Type) AS INT) AS rank
FROM (SELECT accidentType, Simple_Type, count(*) AS n FROM clean_accidents GROUP BY 1, 2)""")


def cause_taxonomy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw cause text with its frequency and its label under the four cause rule sets.

    Labels are computed once per distinct text, after the aggregation.
    """
    inputs = Inputs(spark, data_dir)
    counts = inputs.clean.groupBy("mainAccidentCause").agg(F.count(F.lit(1)).alias("n"))
    text = F.col("mainAccidentCause")
    return counts.select(
        "mainAccidentCause", "n",
        inputs.rule("CAUSE_STORED").expression(text).alias("stored"),
        inputs.rule("CAUSE_DASHBOARD").expression(text).alias("dashboard"),
        inputs.rule("CAUSE_EXTENDED").expression(text).alias("extended"),
        inputs.rule("CAUSE_COMPACT").expression(text).alias("compact"),
    )


CAUSE_TAXONOMY_COMPARISON_SQL = _with(CLEAN_ACCIDENTS_CTE, """
SELECT mainAccidentCause, n,
  """ + rule_case_sql("CAUSE_STORED", "mainAccidentCause") + """ AS stored,
  """ + rule_case_sql("CAUSE_DASHBOARD", "mainAccidentCause") + """ AS dashboard,
  """ + rule_case_sql("CAUSE_EXTENDED", "mainAccidentCause") + """ AS extended,
  """ + rule_case_sql("CAUSE_COMPACT", "mainAccidentCause") + """ AS compact
FROM (SELECT mainAccidentCause, count(*) AS n FROM clean_accidents GROUP BY 1)""")
