"""The clean accident table: current reports with coordinates and parsable dates.

Steps, all narrow (no shuffle beyond the one that picks current versions):

* participant statuses are recoded whole-value and case-sensitively to four
  outcomes and counted per report (``Count_*``);
* ``Is_Intersection`` flags location comments that mention a junction;
* date and time texts become ``Year``, ``Month``, ``DayOfWeek`` (Monday 0) and
  ``Hour``; a report whose non-null text does not parse is quarantined;
* district, street and cause are filled with ``Невідомо`` when null;
* settlement is grouped into the city and its suburbs;
* accident type and cause are simplified by the keyword rule sets;
* reports lacking either coordinate (null or NaN) are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import calendar
from roadlens.functions.rules import RuleSet
from roadlens.functions.text import fill_unknown, keep_or_other, keyword_flag
from roadlens.sources.tables import PARTICIPANT_COLUMNS

# Whole-value recoding of participant statuses (case-sensitive); others pass through.
STATUS_MAP = {
    "помер на місці дтп": "Загинув",
    "помер у лікарні протягом 30 діб": "Загинув",
    "помер по дорозі в лікарню": "Загинув",
    "легко травмований": "Легко травмований",
    "тяжко травмований": "Тяжко травмований",
    "без ушкоджень": "Без ушкоджень",
}
# The four outcomes that always get a count column: killed, seriously injured,
# lightly injured, unhurt.
OUTCOMES = ["Загинув", "Тяжко травмований", "Легко травмований", "Без ушкоджень"]
SEVERE_OUTCOMES = ["Загинув", "Тяжко травмований"]


def recode_status(col: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), col)


def count_column(outcome: str) -> str:
    return f"Count_{outcome}"


def status_counts(df: DataFrame, cols: list[str] = PARTICIPANT_COLUMNS) -> DataFrame:
    """Per row, the number of participants with each outcome after recoding."""
    statuses = F.array(*[recode_status(F.col(c)) for c in cols])
    return df.withColumns({
        count_column(o): F.size(F.filter(statuses, lambda x: x == F.lit(o))).cast("int") for o in OUTCOMES
    })


def is_severe() -> Column:
    total = sum((F.col(count_column(o)) for o in SEVERE_OUTCOMES), F.lit(0))
    return (total > 0).cast("int")


def with_parsed_fields(df: DataFrame) -> DataFrame:
    """Add ``ds``, ``Year``, ``Month``, ``DayOfWeek``, ``Hour`` and the parse ``status``."""
    ds = calendar.parse_date(F.col("accidentDate"))
    hour = calendar.parse_hour(F.col("accidentTime"))
    return (
        df.withColumns({"ds": ds, "Hour": hour})
        .withColumns({
            "Year": F.year("ds").cast("int"),
            "Month": F.month("ds").cast("int"),
            "DayOfWeek": F.weekday("ds").cast("int"),
            "status": calendar.parse_status(F.col("accidentDate"), F.col("accidentTime"), F.col("ds"), F.col("Hour")),
        })
    )


def has_coordinates() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


CLEAN_COLUMNS = [
    "report_id", "export_id", "accidentDay", "accidentType", "mainAccidentCause", "district",
    "streetName", "latitude", "longitude",
    *[count_column(o) for o in OUTCOMES],
    "Is_Intersection", "ds", "Year", "Month", "DayOfWeek", "Hour",
    "settlement_grouped", "Simple_Type", "Simple_Cause", "Is_Severe",
]


def clean_accidents(current: DataFrame, accident_type: RuleSet, cause: RuleSet) -> DataFrame:
    """Derive the clean table from current reports (one row per report_id).

    ``accident_type`` simplifies ``accidentType``; ``cause`` gives the stored
    ``Simple_Cause`` (the CAUSE_STORED rule set in the standard table).
    """
    parsed = with_parsed_fields(current).where(has_coordinates() & (F.col("status") == "ok"))
    counted = status_counts(parsed)
    filled = counted.withColumns({c: fill_unknown(F.col(c)) for c in ("mainAccidentCause", "district", "streetName")})
    out = filled.withColumns({
        "Is_Intersection": keyword_flag(F.col("locationComments")),
        "settlement_grouped": keep_or_other(F.col("settlement")),
        "Simple_Type": accident_type.expression(F.col("accidentType")),
        "Simple_Cause": cause.expression(F.col("mainAccidentCause")),
        "Is_Severe": is_severe(),
    })
    return out.select(*CLEAN_COLUMNS)
