"""The stored tables, one Parquet dataset each, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from roadlens.session import path_exists

# The value columns of an accident report, in the order of the combined table.
REPORT_VALUE_COLUMNS = [
    "accidentDate", "accidentTime", "accidentDay", "accidentType", "mainAccidentCause",
    "district", "settlement", "settlementType", "streetType", "streetName", "houseNumber",
    "locationComments", "latitude", "longitude", "injuryStatusParticipant1",
    "injuryStatusParticipant2", "injuryStatusParticipant3", "injuryStatusParticipant4",
    "lightingCondition",
]
REPORT_COLUMNS = ["report_id", "export_id"] + REPORT_VALUE_COLUMNS
PARTICIPANT_NAME = "injuryStatusParticipant"  # part of the name of every participant column, however many there are
PARTICIPANT_COLUMNS = [f"{PARTICIPANT_NAME}{i}" for i in range(1, 5)]
DOUBLE_COLUMNS = {"latitude", "longitude"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def accident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_reports")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def cause_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cause_keywords")


def read_first_available(spark: SparkSession, primary: str, fallback: str, fmt: str = "parquet") -> DataFrame:
    """Read the first of two locations that exists.

    Only a missing path moves on to the fallback; any other read error (a
    corrupt file, a permission problem) is raised unchanged. If neither path
    exists the error names both.
    """
    for path in (primary, fallback):
        if not path_exists(spark, path):
            continue
        try:
            return spark.read.format(fmt).load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or err):
                continue
            raise
    raise FileNotFoundError(f"neither {primary} nor {fallback} exists")
