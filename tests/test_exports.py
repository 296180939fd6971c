"""Export parsing, header checks, CSV round trip and merging."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest
from roadlens.sources.csv_sink import read_report_csv, write_report_csv
from roadlens.sources.tables import REPORT_COLUMNS, REPORT_VALUE_COLUMNS

KNOWN = ["report_id", *REPORT_VALUE_COLUMNS]


def python_parse(data_dir: str):
    """Parse pending lines with Python's csv module: (export_id, line_no) -> dict or reason."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT l.export_id, l.line_no, l.raw, f.encoding, f.delimiter
        FROM read_parquet('{data_dir}/export_lines.parquet') l
        JOIN read_parquet('{data_dir}/export_files.parquet') f USING (export_id)
        WHERE NOT f.combined ORDER BY 1, 2""").fetchall()
    headers, out = {}, {}
    for export_id, line_no, raw, enc, delim in rows:
        text = bytes(raw).decode("cp1251" if enc == "cp1251" else "utf-8-sig")
        if line_no == 0:
            headers[export_id] = [h.strip().lstrip("﻿") for h in text.split(delim)]
    for export_id, line_no, raw, enc, delim in rows:
        if line_no == 0:
            continue
        text = bytes(raw).decode("cp1251" if enc == "cp1251" else "utf-8-sig")
        fields = next(csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"', doublequote=True))
        head = headers.get(export_id)
        if head is None or len(fields) != len(head):
            out[(export_id, line_no)] = "bad"
            continue
        rec = {name: (v if v != "" else None) for name, v in zip(head, fields)}
        try:
            rid = int(rec.get("report_id"))
            lat = None if rec.get("latitude") is None else float(rec["latitude"])
            lon = None if rec.get("longitude") is None else float(rec["longitude"])
        except (TypeError, ValueError):
            out[(export_id, line_no)] = "bad"
            continue
        rec.update(report_id=rid, latitude=lat, longitude=lon)
        out[(export_id, line_no)] = {c: rec.get(c) for c in KNOWN}
    return out


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def test_csv_round_trip(spark, scratch):
    # made-up report rows with delimiters, quotes, line breaks, outer spaces, empty text and NaN
    values = {c: None for c in REPORT_COLUMNS}
    odd = dict(values, report_id=1, export_id=2, streetName=' a;"b"\nc ', district="", latitude=float("nan"), longitude=24.5)
    plain = dict(values, report_id=3, export_id=4, accidentDate="2020-01-01", latitude=49.1, longitude=None)
    from roadlens.sources.csv_sink import report_schema

    df = spark.createDataFrame([tuple(r[c] for c in REPORT_COLUMNS) for r in (odd, plain)], report_schema())
    path = f"{scratch}/combined"
    write_report_csv(df, path)
    back = {r.report_id: r.asDict() for r in read_report_csv(spark, path).collect()}
    for rec in (odd, plain):
        for c in REPORT_COLUMNS:
            assert _same_value(back[rec["report_id"]][c], rec[c]), (c, back[rec["report_id"]][c], rec[c])
    import glob

    first = sorted(p for p in glob.glob(f"{path}/part-*.csv"))[0]
    with open(first, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
