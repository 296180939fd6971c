"""Current versions are picked without moving whole rows of reports that have only one."""

from datetime import datetime

from roadlens.operators.reports import latest_reports
from roadlens.sources.tables import DOUBLE_COLUMNS, REPORT_COLUMNS


def report(report_id, export_id, date):
    values = {"report_id": report_id, "export_id": export_id, "accidentDate": date, "locationComments": "біля школи"}
    return [values.get(c) for c in REPORT_COLUMNS]


def test_only_shared_ids_are_compared_whole(spark, tmp_path):
    kinds = {"report_id": "bigint", "export_id": "bigint"} | dict.fromkeys(DOUBLE_COLUMNS, "double")
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in REPORT_COLUMNS)
    rows = [report(1, 1, "2020-01-01"), report(2, 1, "2020-01-02"), report(2, 2, "2020-01-03"), report(3, 9, "2020-01-04"),
            report(4, 2, "2020-01-05"), report(4, 2, "2020-01-05"), report(None, 1, "2020-01-06"), report(None, 2, "2020-01-07")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/reports")
    files = spark.createDataFrame([(1, datetime(2021, 1, 1)), (2, datetime(2021, 1, 2))], "export_id bigint, exported_at timestamp")
    dates = latest_reports(spark.read.parquet(f"{tmp_path}/reports"), files).select("report_id", "accidentDate")
    assert sorted(map(tuple, dates.collect()), key=str) == [
        (1, "2020-01-01"), (2, "2020-01-03"), (3, "2020-01-04"), (4, "2020-01-05"), (None, "2020-01-07")]
    scans = [line for line in dates._jdf.queryExecution().simpleString().splitlines() if "FileScan" in line and "accidentDate" in line]
    assert any("locationComments" not in scan for scan in scans)
