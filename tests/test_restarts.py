"""Merging and refreshing after stops, without news, and with reports that were stored later."""

from __future__ import annotations

import os

from roadlens.operators.upsert import read_current, write_buckets
from roadlens.sources import tables

TABLES = ("export_files", "export_lines", "holiday_calendar", "cause_keywords")


def _files(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_buckets_are_written_without_moving_rows(spark, small_dir, scratch):
    rows = tables.accident_reports(spark, small_dir).repartition(3)
    write_buckets(rows, f"{scratch}/table", buckets=2, whole=True)
    assert sorted(len(_files(f"{scratch}/table/bucket={b}")) for b in range(2)) == [3, 3]  # one from each task
    assert _same(read_current(spark, f"{scratch}/table"), rows.select(*tables.REPORT_COLUMNS))
