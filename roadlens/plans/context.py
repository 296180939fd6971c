"""Shared inputs of the jobs: the stored tables, the rule sets and the clean table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadlens.functions.rules import RuleSet, load_rule_sets
from roadlens.operators.clean import clean_accidents, with_parsed_fields
from roadlens.operators.reports import latest_reports
from roadlens.session import settle
from roadlens.sources import tables


class Inputs:
    """Lazily built inputs for one data folder. Nothing runs until a job acts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def reports(self) -> DataFrame:
        return tables.accident_reports(self.spark, self.data_dir)

    @cached_property
    def files(self) -> DataFrame:
        return tables.export_files(self.spark, self.data_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.export_lines(self.spark, self.data_dir)

    @cached_property
    def holidays(self) -> DataFrame:
        return tables.holiday_calendar(self.spark, self.data_dir)

    @cached_property
    def rules(self) -> dict[str, RuleSet]:
        return load_rule_sets(tables.cause_keywords(self.spark, self.data_dir))

    def rule(self, name: str) -> RuleSet:
        try:
            return self.rules[name]
        except KeyError:
            raise ValueError(f"unknown rule set {name!r}; known: {sorted(self.rules)}") from None

    @cached_property
    def latest(self) -> DataFrame:
        return latest_reports(self.reports, self.files)

    @cached_property
    def parsed(self) -> DataFrame:
        return with_parsed_fields(self.latest)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_accidents(self.latest, self.rule("ACCIDENT_TYPE"), self.rule("CAUSE_STORED"))

    @cached_property
    def stored_clean(self) -> DataFrame:
        """The clean table written once, for jobs that read it more than once."""
        return settle(self.clean, "clean")


# Reference SQL (DuckDB) for the current reports and the clean table, used by the
# tests as a second, independent statement of what the jobs compute. Tables are
# registered as views under their stored names.
_WS = r"[\t\n\x{0b}\f\r \p{Z}\x{1c}-\x{1f}\x{feff}]"
_STRIP = "regexp_replace(@COL@, '^" + _WS + "+|" + _WS + "+$', '', 'g')"

LATEST_REPORTS_CTE = """
latest_reports AS (
  SELECT report_id, export_id, accidentDate, accidentTime, accidentDay, accidentType, mainAccidentCause,
         district, settlement, settlementType, streetType, streetName, houseNumber, locationComments,
         latitude, longitude, injuryStatusParticipant1, injuryStatusParticipant2, injuryStatusParticipant3,
         injuryStatusParticipant4, lightingCondition
  FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY r.report_id
      ORDER BY f.exported_at DESC NULLS LAST, r.export_id DESC NULLS LAST,
        accidentDate DESC NULLS LAST, accidentTime DESC NULLS LAST, accidentDay DESC NULLS LAST,
        accidentType DESC NULLS LAST, mainAccidentCause DESC NULLS LAST, district DESC NULLS LAST,
        settlement DESC NULLS LAST, settlementType DESC NULLS LAST, streetType DESC NULLS LAST,
        streetName DESC NULLS LAST, houseNumber DESC NULLS LAST, locationComments DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST, injuryStatusParticipant1 DESC NULLS LAST,
        injuryStatusParticipant2 DESC NULLS LAST, injuryStatusParticipant3 DESC NULLS LAST,
        injuryStatusParticipant4 DESC NULLS LAST, lightingCondition DESC NULLS LAST) AS rn
    FROM accident_reports r LEFT JOIN export_files f ON f.export_id = r.export_id
  ) WHERE rn = 1
)"""

_DATE_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: +\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: ?[AaPp][Mm])?)?$"
_T24 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
_T12 = r"^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$"

PARSED_REPORTS_CTE = LATEST_REPORTS_CTE + """,
parsed_text AS (
  SELECT *, """ + _STRIP.replace("@COL@", "accidentDate") + """ AS _dt, """ + _STRIP.replace("@COL@", "accidentTime") + """ AS _tt
  FROM latest_reports
),
parsed_parts AS (
  SELECT *,
    CASE WHEN regexp_matches(_dt, '""" + _DATE_RE + """') THEN try_cast(
      regexp_extract(_dt, '""" + _DATE_RE + """', 1) || '-' || lpad(regexp_extract(_dt, '""" + _DATE_RE + """', 2), 2, '0')
      || '-' || lpad(regexp_extract(_dt, '""" + _DATE_RE + """', 3), 2, '0') AS DATE) END AS ds,
    CASE
      WHEN regexp_matches(_tt, '""" + _T24 + """')
           AND CAST(regexp_extract(_tt, '""" + _T24 + """', 1) AS INT) <= 23
           AND CAST(regexp_extract(_tt, '""" + _T24 + """', 2) AS INT) <= 59
           AND (regexp_extract(_tt, '""" + _T24 + """', 3) = '' OR CAST(regexp_extract(_tt, '""" + _T24 + """', 3) AS INT) <= 59)
        THEN CAST(regexp_extract(_tt, '""" + _T24 + """', 1) AS INT)
      WHEN regexp_matches(_tt, '""" + _T12 + """')
           AND CAST(regexp_extract(_tt, '""" + _T12 + """', 1) AS INT) BETWEEN 1 AND 12
           AND CAST(regexp_extract(_tt, '""" + _T12 + """', 2) AS INT) <= 59
        THEN CAST(regexp_extract(_tt, '""" + _T12 + """', 1) AS INT) % 12
             + CASE WHEN upper(regexp_extract(_tt, '""" + _T12 + """', 3)) = 'PM' THEN 12 ELSE 0 END
    END AS Hour
  FROM parsed_text
),
parsed_reports AS (
  SELECT * EXCLUDE (_dt, _tt),
    CAST(year(ds) AS INT) AS Year, CAST(month(ds) AS INT) AS Month, CAST(isodow(ds) - 1 AS INT) AS DayOfWeek,
    CASE WHEN accidentDate IS NOT NULL AND ds IS NULL THEN 'bad_date'
         WHEN accidentTime IS NOT NULL AND Hour IS NULL THEN 'bad_time' ELSE 'ok' END AS status
  FROM parsed_parts
)"""


def rule_case_sql(rule_set: str, text_sql: str) -> str:
    """DuckDB expression: label of the first rule (by rule_order) whose keyword occurs in the text."""
    lowered = f"lower(coalesce({text_sql}, 'nan'))"
    return f"""coalesce((
      SELECT arg_min(k.label, k.rule_order) FROM cause_keywords k
      WHERE k.rule_set = '{rule_set}' AND k.keyword IS NOT NULL AND contains({lowered}, k.keyword)),
      (SELECT min_by(k.label, k.rule_order) FROM cause_keywords k WHERE k.rule_set = '{rule_set}' AND k.keyword IS NULL),
      'Інше')"""


def _count_sql(outcome: str) -> str:
    recoded = []
    for i in range(1, 5):
        c = f"injuryStatusParticipant{i}"
        recoded.append(f"""(CASE WHEN (CASE {c}
            WHEN 'помер на місці дтп' THEN 'Загинув' WHEN 'помер у лікарні протягом 30 діб' THEN 'Загинув'
            WHEN 'помер по дорозі в лікарню' THEN 'Загинув' WHEN 'легко травмований' THEN 'Легко травмований'
            WHEN 'тяжко травмований' THEN 'Тяжко травмований' WHEN 'без ушкоджень' THEN 'Без ушкоджень'
            ELSE {c} END) = '{outcome}' THEN 1 ELSE 0 END)""")
    return "CAST(" + " + ".join(recoded) + " AS INT)"


CLEAN_ACCIDENTS_CTE = PARSED_REPORTS_CTE + """,
clean_base AS (
  SELECT report_id, export_id, accidentDay, accidentType, accidentType AS _type_text,
    mainAccidentCause AS _raw_cause, coalesce(mainAccidentCause, 'Невідомо') AS mainAccidentCause,
    coalesce(district, 'Невідомо') AS district, coalesce(streetName, 'Невідомо') AS streetName,
    latitude, longitude,
    """ + _count_sql("Загинув") + """ AS "Count_Загинув",
    """ + _count_sql("Тяжко травмований") + """ AS "Count_Тяжко травмований",
    """ + _count_sql("Легко травмований") + """ AS "Count_Легко травмований",
    """ + _count_sql("Без ушкоджень") + """ AS "Count_Без ушкоджень",
    CAST(coalesce(contains(lower(locationComments), 'перехрестя'), false) AS INT) AS Is_Intersection,
    ds, Year, Month, DayOfWeek, Hour,
    CASE WHEN settlement = 'Львів' THEN 'Львів' ELSE 'Передмістя' END AS settlement_grouped
  FROM parsed_reports
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND status = 'ok'
),
clean_accidents AS (
  SELECT * EXCLUDE (_type_text, _raw_cause),
    """ + rule_case_sql("ACCIDENT_TYPE", "_type_text") + """ AS Simple_Type,
    """ + rule_case_sql("CAUSE_STORED", "mainAccidentCause") + """ AS Simple_Cause,
    CAST(("Count_Загинув" + "Count_Тяжко травмований") > 0 AS INT) AS Is_Severe
  FROM clean_base
)"""
