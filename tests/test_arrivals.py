"""Export files that arrive in parts, bound to their own header."""

from __future__ import annotations

import os
from datetime import datetime

from roadlens.plans.arrivals import stage_files
from roadlens.sources.tables import REPORT_COLUMNS
from roadlens.streaming.ingest import current_reports, ingest


def test_later_parts_keep_the_header_of_their_file(spark, scratch):
    # made-up lines; the file's header differs from what the file table declares
    files = spark.createDataFrame(
        [(1, "a.csv", "u", "utf-8-sig", ";", ["streetName", "district"], datetime(2020, 1, 1), False)],
        "export_id bigint, file_name string, source_unit string, encoding string, delimiter string, header_columns array<string>, exported_at timestamp, combined boolean")
    text = ["report_id;district;streetName"] + [f"{i};D{i};S{i}" for i in range(1, 10)]
    lines = spark.createDataFrame([(1, i, bytearray(line.encode())) for i, line in enumerate(text)], "export_id bigint, line_no int, raw binary")
    stage_files(lines, spark.createDataFrame([(1, 1)], "export_id bigint, arrival int"), f"{scratch}/landing", per_file=3)
    double = {"latitude", "longitude"}
    stored = spark.createDataFrame([(100, 0, *[None] * (len(REPORT_COLUMNS) - 2))], ", ".join(f"{c} {'bigint' if c.endswith('_id') else 'double' if c in double else 'string'}" for c in REPORT_COLUMNS))
    ingest(spark, f"{scratch}/landing", files, stored, f"{scratch}/reports", f"{scratch}/checkpoint", f"{scratch}/bad")
    found = {(row.report_id, row.district, row.streetName) for row in current_reports(spark, f"{scratch}/reports").collect()}
    assert found == {(100, None, None)} | {(i, f"D{i}", f"S{i}") for i in range(1, 10)}
    # the three parts are small, so one batch takes them all
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
