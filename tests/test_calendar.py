"""Date and text rules against values written by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.functions.calendar import parse_date
from roadlens.functions.text import strip_outer


@pytest.mark.parametrize(("text", "day"), [
    ("2023-01-05", 5), ("2023-1-5", 5), (" 2023-01-05 10:30 ", 5), ("2023-01-05 10:30:00", 5), ("2023-01-05 9:30 PM", 5),
    ("2023-01-05 abc", None), ("2023-01-05T10:30", None), ("05.01.2023", None), ("2023-02-30", None), ("", None), (None, None),
])
def test_parse_date(spark, text, day):
    found = spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"))).first()[0]
    assert found == (datetime.date(2023, 1, day) if day else None)


def test_outer_white_space(spark):
    text = "\x85 ﻿ a b \xa0\x1c"
    assert spark.createDataFrame([(text,)], "t string").select(strip_outer(F.col("t"))).first()[0] == "a b"
