"""Similar street names against all pairs, on made-up names."""

from __future__ import annotations

import random

import pytest

from roadlens.plans.streets import misspelt_streets, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_similar_pair_is_found_once(spark):
    chance, names = random.Random(8), {"", "a", "b", "ab", "ba", "abc", "довга вулиця " * 40, "довга вулиця " * 40 + "x"}
    for _ in range(150):
        name = "".join(chance.choices("абвг𐐀", k=chance.randrange(1, 14)))
        names.add(name)
        at = chance.randrange(len(name))
        names.add(name[:at] + chance.choice(["", "х", "ху", name[at] * 2]) + name[at + chance.randrange(2):])
    want = {(a, b, edits(a, b)) for a in names for b in names if a.encode() < b.encode() and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    found = [tuple(row) for row in similar_names(spark.createDataFrame([(name,) for name in names], "name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100


def test_misspelt_streets(spark):
    rows = [(i, " Зелена", 49.8, 24.0) for i in range(5)] + [(9, "зелена ", 49.81, 24.0), (10, "Зилена", 49.8001, 24.0), (11, "ЗИЛЕНА", 49.9, 24.0)]
    rows += [(12, "Городоцька", 49.8, 24.0), (13, "Невідомо", 49.8, 24.0), (14, "Невідома", 49.8, 24.0), (15, " ", 49.8, 24.0), (16, "Зелёна", 49.7, 24.0)]
    found = misspelt_streets(spark.createDataFrame(rows, "report_id bigint, streetName string, latitude double, longitude double"))
    assert sorted(tuple(row) for row in found.collect()) == [
        ("зелена", "зелёна", 1, 6, 1, 0.0), ("зелена", "зилена", 1, 6, 2, 50.0), ("зилена", "зелёна", 2, 2, 1, 0.0)]
    assert misspelt_streets(found.sparkSession.createDataFrame([], "report_id bigint, streetName string, latitude double, longitude double")).count() == 0


def test_forecasts_add_up(spark):
    from datetime import date, timedelta

    from roadlens.plans.forecast import consistent_forecasts, reconcile

    rows = [("", 10.0, 1.0), ("a", 4.0, 2.0), ("b", 3.0, 3.0)]
    table = spark.createDataFrame([(name, date(2020, 1, 1), *values) for name, *values in rows], "district string, ds date, base double, variance double")
    assert {row.district: row.yhat for row in reconcile(table).collect()} == pytest.approx({"": 9.5, "a": 5.0, "b": 4.5})

    first = date(2019, 1, 1)
    reports = [(first + timedelta(days=i), name) for i in range(200) for name, n in (("Північ", 3 + i % 7), (" північ", 1), ("Південь", 2), (None, i % 2)) for _ in range(n)]
    holidays = spark.createDataFrame([(first, "New Year")], "ds date, holiday string")
    found = consistent_forecasts(spark.createDataFrame(reports, "ds date, district string"), holidays).toPandas()
    assert set(found.district) == {"", "Північ", "Південь", "Невідомо"} and len(found) == 4 * 30
    sums = found[found.district != ""].groupby("ds").yhat.sum()
    assert (sums - found[found.district == ""].set_index("ds").yhat).abs().max() < 1e-9
    assert consistent_forecasts(spark.createDataFrame([], "ds date, district string"), holidays).count() == 0
