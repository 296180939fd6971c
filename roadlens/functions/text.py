"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: Unicode separators, C0 controls (tabs, line breaks and the
# information separators 0x1c-0x1f), the no-break space and the byte-order mark.
_OUTER_SPACE = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}\x{feff}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}\x{feff}]+$"

UNKNOWN = "Невідомо"


def strip_outer(col: Column) -> Column:
    """Remove white space of any kind from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def fill_unknown(col: Column, value: str = UNKNOWN) -> Column:
    return F.coalesce(col, F.lit(value))


def keep_or_other(col: Column, keep: str = "Львів", other: str = "Передмістя") -> Column:
    """The exact ``keep`` text stays; anything else, null included, becomes ``other``."""
    return F.when(col == F.lit(keep), F.lit(keep)).otherwise(F.lit(other))


def keyword_flag(col: Column, keyword: str = "перехрестя") -> Column:
    """1 if the lower-cased text contains the keyword, else 0 (null is 0)."""
    return F.coalesce(F.lower(col).contains(keyword), F.lit(False)).cast("int")


def one_spelling(col: Column) -> Column:
    """A name without outer white space, its first letter upper-case and the rest lower-case; ``Невідомо`` if nothing is left."""
    low = F.lower(strip_outer(col))
    return F.when(low != "", F.concat(F.upper(F.substring(low, 1, 1)), F.substring(low, 2, 2**31 - 1))).otherwise(UNKNOWN)
