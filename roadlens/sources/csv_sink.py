"""The combined report table as CSV: semicolon-separated UTF-8 with a byte-order mark.

Values round-trip unchanged: fields holding the delimiter, a quote, a line
break or outer spaces are quoted with doubled inner quotes; white space is
never trimmed; a null is an empty field and an empty string is ``""``. Each
part file starts with the byte-order mark and the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import DOUBLE_COLUMNS, REPORT_COLUMNS

BOM = "\ufeff"
_NULL_MARKER = "\u0000"
_OPTIONS = {
    "sep": ";", "quote": '"', "escape": '"', "encoding": "UTF-8", "header": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "nanValue": "NaN",
}


def report_schema() -> str:
    types = {c: ("double" if c in DOUBLE_COLUMNS else "bigint" if c in ("report_id", "export_id") else "string")
             for c in REPORT_COLUMNS}
    return ", ".join(f"`{c}` {t}" for c, t in types.items())


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write report rows (combined-table columns) as CSV; the first header name carries the BOM."""
    first = df.columns[0]
    out = df.select(*REPORT_COLUMNS).withColumnRenamed(first, BOM + first)
    out.write.mode("errorifexists").options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read report rows written by ``write_report_csv`` with their original types."""
    # An unquoted empty field is read as the null marker and so becomes null; a
    # quoted "" is the empty value and stays an empty string.
    opts = dict(_OPTIONS, nullValue=_NULL_MARKER, emptyValue="", multiLine="true", mode="FAILFAST")
    return spark.read.options(**opts).schema(report_schema()).csv(path).select(
        *[F.col(c) for c in REPORT_COLUMNS])
