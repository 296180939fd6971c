"""The distributed global rank equals a single ordered numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.operators.rank import top_k, with_global_rank


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    ranked = with_global_rank(df, [F.desc("g"), F.asc("k")]).toPandas()
    want = ranked.sort_values(["g", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(want["rank"]) == list(range(1, 5001))
    assert list(top_k(df, [F.asc("k")], 3).toPandas()["k"]) == [0, 1, 2]
