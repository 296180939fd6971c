"""Severe combinations of circumstances: planted ones are found, and their parts don't repeat them."""

from __future__ import annotations

import pytest

from roadlens.plans.combinations import combination_counts, severe_beyond_parts


def _found(spark, rows):
    accidents = spark.createDataFrame(rows, "cause string, hour int, Is_Severe int")
    return severe_beyond_parts(combination_counts(accidents, ["cause", "hour"]), ["cause", "hour"]).collect()


def test_planted_combination(spark):
    rows = [(cause, hour, int(i % 10 == 0)) for cause in "abc" for hour in (1, 2, None) for i in range(200)]
    rows += [("c", 2, 1)] * 60
    found = {(row.cause, row.hour): row for row in _found(spark, rows)}
    assert ("c", 2) in found and ("a", None) not in found and ("c", 1) not in found
    row = found["c", 2]
    assert (row.n, row.n_severe, row.severity_pct) == (260, 80, pytest.approx(8000 / 260))
    assert row.lift == pytest.approx(80 / 260 / (240 / 1860)) and all(row.lift > 1 for row in found.values())


def test_small_and_missing_values(spark):
    assert _found(spark, []) == []
    calm = [("a", 1, 0)] * 500
    assert _found(spark, calm + [("b", 2, 1)] * 19) == []
    # An hour that is missing is no value of its own: the cause is found, and only once.
    assert [(row.cause, row.hour, row.n) for row in _found(spark, calm + [("b", None, 1)] * 20)] == [("b", None, 20)]
