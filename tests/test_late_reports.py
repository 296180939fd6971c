"""Expected numbers of accidents per month once late reports are in, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from roadlens.plans.late_reports import completed_counts

JANUARY = 2024 * 12


def _estimates(spark, rows, last):
    arrivals = spark.createDataFrame(rows, "accident int, arrival int")
    found = completed_counts(arrivals, spark.createDataFrame([(last,)], "last int")).collect()
    return {row.month: (row.age, row.n, row.estimate) for row in found}


def test_recent_months_grow_like_older_ones(spark):
    rows = [(JANUARY, JANUARY)] * 4 + [(JANUARY, JANUARY + 1)] * 2 + [(JANUARY, JANUARY + 3)] * 3
    rows += [(JANUARY + 1, JANUARY)] * 2 + [(JANUARY + 1, JANUARY + 2)]  # two reports dated after they arrived
    rows += [(JANUARY + 3, JANUARY + 3)] * 10
    rows += [(JANUARY + 3, JANUARY + 4), (JANUARY + 4, JANUARY + 3), (None, JANUARY), (JANUARY, None)]  # left out
    # Growth from delay 0 to 1: (6 + 3) / (4 + 2); from 1 to 2: (6 + 3) / (6 + 3); from 2 to 3: 9 / 6.
    assert _estimates(spark, rows, JANUARY + 3) == {
        date(2024, 1, 1): (3, 9, 9.0),
        date(2024, 2, 1): (2, 3, pytest.approx(3 * 1.5)),
        date(2024, 3, 1): (1, 0, None),
        date(2024, 4, 1): (0, 10, pytest.approx(10 * 1.5 * 1.5)),
    }


def test_without_reports(spark):
    assert _estimates(spark, [], JANUARY) == {}
    assert _estimates(spark, [(JANUARY + 11, JANUARY + 11)], JANUARY + 11) == {date(2024, 12, 1): (0, 1, 1.0)}
