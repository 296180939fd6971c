"""Ranks over a whole DataFrame without gathering it into one task.

``row_number`` over an unpartitioned window moves every row to a single task.
Here the rows are range-partitioned and sorted by the ranking order, each row
takes its position inside its partition, and a table of per-partition counts
(one row per partition, so its size is bounded by the partition count) turns
positions into global ranks. The sorted rows are stored first so both
passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import settle

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    ordered = settle(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "rank")
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
    return ranked.withColumn(name, (F.col("_off") + position + 1).cast("int")).drop("_mid", "_pid", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank; plans as a single top-k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_running(df: DataFrame, by: str, value: str, name: str, total=F.sum, merge=Column.__add__, descending: bool = False) -> DataFrame:
    """Add ``name``, the ``total`` of ``value`` over this row and all before it in the order of ``by``, which has no ties.

    Rows are range-partitioned. Each takes the total within its partition and
    merges it with that of the partitions before, of which there is one row each.
    """
    order = F.desc(by) if descending else F.asc(by)
    dealt = settle(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "running")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("_part").agg(total(value).alias("_all")).select("_part", total("_all").over(earlier).alias("_before"))
    within = dealt.withColumn("_within", total(value).over(Window.partitionBy("_part").orderBy(order)))
    merged = F.when(F.col("_before").isNull(), F.col("_within")).otherwise(merge(F.col("_within"), F.col("_before")))
    return within.join(F.broadcast(parts), "_part").withColumn(name, merged).drop("_part", "_within", "_before")


def ranking_quality(scores: DataFrame, score: str, label: str) -> DataFrame:
    """Chance that a random row of label 1 scores higher than one of label 0, ties counting half, as ``auc``.

    Null where one of the labels doesn't occur.
    """
    counts = scores.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    won = F.sum(F.col("_p") * (F.col("_upto") - F.col("_n") / 2))
    return with_running(counts, score, "_n", "_upto").agg(F.try_divide(won, F.sum("_p").cast("double") * F.sum("_n")).alias("auc"))
