"""Benchmark passages in a corpus, by a positional inverted index.

The index lists where each term stands in the corpus. A passage is looked up
from its neighbouring terms: where a few of them follow each other in the corpus
as in the item, the item could lie. A window with few words changed still has
such runs, and their least number follows from how many words may differ, so no
place is overlooked. The lists of all terms confirm or reject the places. A run
of confirmed neighbours as long as a window is a phrase match; a place where
most of a window's terms stand in order, but not all, is a proximity match.

Everything is a DataFrame operation. Only terms of the benchmark are posted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What separates words once A-Z are lower case: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RUN = 3  # neighbouring terms by which an item is looked up, or fewer where more words may differ


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case. Null has none."""
    found = F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.array_remove(found, "")


def _runs(found: Column, size: int) -> Column:
    """Every run of ``size`` neighbours among the words ``found``, in order."""
    moved = F.arrays_zip(*[F.slice(found, k + 1, F.size(found)) for k in range(size)])
    return F.slice(moved, 1, F.greatest(F.lit(0), F.size(found) - (size - 1)))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: joins then choose their way by its true size."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, near: int = 8, doc_id: str = "doc_id", doc_text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Places in ``docs`` where ``window`` consecutive words of an item stand, or nearly do.

    Returns ``doc_id``, ``item_id``, ``first`` and ``last`` (word positions from
    0) and ``exact``. An item of fewer words is one window; an item without
    words, and null ids, match nothing. A proximity match (``exact`` false) has
    at least ``near`` of a window's words in place, whichever they are, in a
    place where no window is whole. Items and documents may repeat.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "passages")
    listed = items.select(F.col(item_id).alias("item_id"), words(F.col(item_text)).alias("w")).where("item_id is not null and size(w) > 0").distinct()
    listed = _stored(listed.withColumn("n", F.size("w")), f"{base}/items")
    item_terms = listed.select("item_id", "n", F.posexplode("w").alias("at", "term"))
    corpus = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(doc_text)).alias("w")).where("doc_id is not null")

    # With d words of a window differing, the others form d + 1 runs at most. The longest has at least the average
    # length, and each run holds as many runs of k words as it has words, less k - 1.
    differ = max(0, window - near)
    longest = min(RUN, max(1, -(-(window - differ) // (differ + 1))))
    size = F.least(F.col("n"), F.lit(window))
    gaps = F.greatest(F.lit(0), size - near)
    lengths = [r[0] for r in listed.select(F.least("n", F.lit(longest))).distinct().collect()] or [longest]
    hits = []
    for k in lengths:
        least = F.greatest(F.lit(1), size - gaps - (k - 1) * (gaps + 1)).alias("least")
        runs = listed.where(F.least("n", F.lit(longest)) == k).select("item_id", least, F.posexplode(_runs(F.col("w"), k)).alias("at", "run"))
        posted = corpus.select("doc_id", F.posexplode(_runs(F.col("w"), k)).alias("pos", "run"))
        met = posted.join(_stored(runs, f"{base}/runs-{k}"), "run")
        hits.append(met.select("doc_id", "item_id", (F.col("pos") - F.col("at")).alias("shift"), "least"))
    met = reduce(DataFrame.unionAll, hits).groupBy("doc_id", "item_id", "shift").agg(F.count("*").alias("runs"), F.min("least").alias("least"))
    places = _stored(met.where("runs >= least").select("doc_id", "item_id", "shift"), f"{base}/places")

    # Postings of all terms, in documents that have a place to confirm.
    lists = corpus.join(places.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.posexplode("w").alias("pos", "term"))
    wanted = places.join(item_terms, "item_id").withColumn("pos", F.col("shift") + F.col("at")).where("pos >= 0")
    confirmed = wanted.join(lists.distinct(), ["doc_id", "pos", "term"]).select("doc_id", "item_id", "shift", "n", "at")

    place = Window.partitionBy("doc_id", "item_id", "shift")
    ordered = place.orderBy("at")
    marked = (
        confirmed.withColumn("run", F.col("at") - F.row_number().over(ordered))
        .withColumn("ahead", F.count("*").over(ordered.rangeBetween(0, window - 1)))
        .withColumn("reach", F.max("at").over(ordered.rangeBetween(0, window - 1)))
    )
    runs = marked.groupBy("doc_id", "item_id", "shift", "run").agg(
        F.min("at").alias("a"), F.max("at").alias("b"), F.count("*").alias("k"), F.first(size).alias("size"),
        F.max(F.when(F.col("ahead") >= near, F.struct("ahead", (-F.col("at")).alias("before"), "reach"))).alias("near"),
    )
    whole = F.col("k") >= F.col("size")
    found = runs.withColumn("any", F.max(whole).over(place)).where(whole | ~F.col("any") & F.col("near").isNotNull())
    return found.select(
        "doc_id", "item_id", (F.col("shift") + F.when(whole, F.col("a")).otherwise(-F.col("near.before"))).cast("int").alias("first"),
        (F.col("shift") + F.when(whole, F.col("b")).otherwise(F.col("near.reach"))).cast("int").alias("last"), whole.alias("exact"),
    ).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id", doc_text: str = "text", **columns) -> DataFrame:
    """One row per document: how many of its words lie in benchmark windows, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (as text, sorted)
    and ``n_near`` (items with a proximity match only). Documents without a
    match, and those whose id is null, have no hits.
    """
    found = find_passages(docs, items, window, doc_id=doc_id, doc_text=doc_text, **columns)
    found = _stored(found, work_dir(docs.sparkSession, "matches"))
    hit = found.where("exact").select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    which = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("item_ids"),
        F.collect_set(F.when(~F.col("exact"), F.col("item_id").cast("string"))).alias("near_ids"),
    )
    hits = _stored(which.join(hit, "doc_id", "left"), work_dir(docs.sparkSession, "hits"))
    none = F.array().cast("array<string>")
    return docs.select(F.col(doc_id).alias("doc_id"), F.size(words(F.col(doc_text))).cast("bigint").alias("n_words")).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        F.size(F.array_except(F.coalesce("near_ids", none), F.coalesce("item_ids", none))).cast("bigint").alias("n_near"),
    )
