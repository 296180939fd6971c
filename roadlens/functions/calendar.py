"""Parsing of the report date and time texts into calendar parts.

Exports mix several spellings. Accepted dates are year-month-day with one- or
two-digit month and day, optionally followed by a space and an ignored time;
accepted times are ``H:mm``, ``H:mm:ss`` and ``h:mm AM/PM``. Anything else is
rejected rather than guessed, so a caller can quarantine the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.text import strip_outer

_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: +\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: ?[AaPp][Mm])?)?$"
_TIME_24 = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
_TIME_12 = r"^(\d{1,2}):(\d{2}) ?([AaPp][Mm])$"

# Monday-first weekday names as the exports spell them (ASCII apostrophe).
WEEKDAYS = ["понеділок", "вівторок", "середа", "четвер", "п'ятниця", "субота", "неділя"]
# The capitalised forms used as display labels, Monday (0) to Sunday (6).
WEEKDAY_LABELS = ["Понеділок", "Вівторок", "Середа", "Четвер", "П'ятниця", "Субота", "Неділя"]


def parse_date(col: Column) -> Column:
    """Date of an accepted date text, else null (also for impossible days)."""
    text = strip_outer(col)
    ok = text.rlike(_DATE)
    y = F.regexp_extract(text, _DATE, 1)
    m = F.lpad(F.regexp_extract(text, _DATE, 2), 2, "0")
    d = F.lpad(F.regexp_extract(text, _DATE, 3), 2, "0")
    return F.when(ok, F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def parse_hour(col: Column) -> Column:
    """Hour 0-23 of an accepted time text, else null."""
    text = strip_outer(col)
    h24 = F.regexp_extract(text, _TIME_24, 1).cast("int")
    m24 = F.regexp_extract(text, _TIME_24, 2).cast("int")
    s24 = F.regexp_extract(text, _TIME_24, 3)
    ok24 = text.rlike(_TIME_24) & (h24 <= 23) & (m24 <= 59) & ((s24 == "") | (s24.cast("int") <= 59))
    h12 = F.regexp_extract(text, _TIME_12, 1).cast("int")
    m12 = F.regexp_extract(text, _TIME_12, 2).cast("int")
    pm = F.upper(F.regexp_extract(text, _TIME_12, 3)) == "PM"
    ok12 = text.rlike(_TIME_12) & (h12 >= 1) & (h12 <= 12) & (m12 <= 59)
    hour12 = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    return F.when(ok24, h24).when(ok12, hour12).cast("int")


def parse_status(date_text: Column, time_text: Column, date: Column, hour: Column) -> Column:
    """'ok', or 'bad_date' / 'bad_time' when non-null text was rejected (date first)."""
    return (
        F.when(date_text.isNotNull() & date.isNull(), F.lit("bad_date"))
        .when(time_text.isNotNull() & hour.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def weekday_label(day_of_week: Column) -> Column:
    """Capitalised weekday name looked up by number (Monday 0), by key not position."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_LABELS])
    return F.when((day_of_week >= 0) & (day_of_week <= 6), F.element_at(names, day_of_week + 1))


def weekday_order(day_name: Column) -> Column:
    """0 for Monday's exact name to 6 for Sunday's; null for any other text."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    pos = F.array_position(names, day_name)
    return F.when(pos > 0, (pos - 1).cast("int"))
