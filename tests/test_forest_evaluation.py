"""The severity forest on an unseen year, and its rank statistic, against values from all pairs."""

from __future__ import annotations

import random

import pytest

from roadlens.operators.rank import ranking_quality


def test_ranking_quality_counts_ties_by_half(spark):
    chance = random.Random(5)
    rows = [(chance.randrange(12) / 8, chance.randrange(2)) for _ in range(400)]
    won = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    table = spark.createDataFrame(rows, "score double, label int")
    assert ranking_quality(table, "score", "label").first().auc == pytest.approx(sum(won) / len(won))
    assert ranking_quality(table.where("label = 1"), "score", "label").first().auc is None
    assert ranking_quality(table.where("label = 7"), "score", "label").first().auc is None
