"""Repaired positions. All rows are made up for the tests."""

from __future__ import annotations

from roadlens.plans.positions import repair_positions

NAN = float("nan")
SCHEMA = "report_id bigint, settlement string, streetType string, streetName string, houseNumber string, latitude double, longitude double"


def test_own_exchanged_and_address_positions(spark):
    home = ("Львів", "вул.", "Зелена", "5")
    rows = [
        (1, *home, 49.84, 24.02), (2, *home, 24.04, 49.86),
        (3, " львів ", "Вул.", "ЗЕЛЕНА", "5", 0.0, 0.0), (4, *home, NAN, 24.0),
        (5, "Львів", "вул.", "Зелена", None, None, None), (6, "Львів", "вул.", "Зелена", " ", 50.45, 30.52),
        (7, "Львів", "вул.", "Інша", "5", 200.0, 24.0), (8, None, None, None, None, 49.8, 24.0),
    ]
    got = {r.report_id: (r.source, r.latitude and round(r.latitude, 6), r.longitude and round(r.longitude, 6))
           for r in repair_positions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: ("given", 49.84, 24.02), 2: ("swapped", 49.86, 24.04),
        3: ("address", 49.85, 24.03), 4: ("address", 49.85, 24.03),
        5: ("none", None, None), 6: ("none", None, None), 7: ("none", None, None), 8: ("given", 49.8, 24.0),
    }


def test_no_reports_give_no_rows(spark):
    assert repair_positions(spark.createDataFrame([], SCHEMA)).isEmpty()
