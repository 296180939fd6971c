"""Filters, marker texts and the fallback table, with values written by hand."""

from __future__ import annotations

import math

import pytest
from roadlens.sources.tables import read_first_available


def test_first_available_table(spark, scratch):
    first, second = f"{scratch}/first.parquet", f"{scratch}/second.parquet"
    with pytest.raises(FileNotFoundError, match="first.parquet.*second.parquet"):
        read_first_available(spark, first, second)
    spark.range(2).write.parquet(second)
    assert read_first_available(spark, first, second).count() == 2
    spark.range(3).write.parquet(first)
    assert read_first_available(spark, first, second).count() == 3
