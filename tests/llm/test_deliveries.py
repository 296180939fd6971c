"""A second delivery of documents, checked against the registry of the first."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlens.llm import exact_dedup

SCHEMA = "doc_id bigint, text string"


def test_second_delivery_is_compared_by_bytes(spark, scratch):
    def short(text):  # texts of one length share a digest
        return F.length(text)

    spark.createDataFrame([(1, "one"), (2, "four"), (3, "four"), (4, None)], SCHEMA).write.parquet(f"{scratch}/first")
    first = spark.read.parquet(f"{scratch}/first")
    listed = first.select(short(F.coalesce("text", F.lit(""))).alias("digest"), F.col("doc_id").alias("id"), F.input_file_name().alias("file"))
    listed.write.parquet(f"{scratch}/arrivals")
    exact_dedup.register(spark, f"{scratch}/arrivals", f"{scratch}/registry")

    second = spark.createDataFrame([(10, "one"), (11, "two"), (12, "four"), (12, "four"), (13, ""), (None, "seventeen")], SCHEMA)
    found = exact_dedup.known_texts(second, first, f"{scratch}/registry", short).collect()
    assert sorted(((row.doc_id or 0), row.known_id) for row in found) == [(0, None), (10, 1), (11, None), (12, 3), (12, 3), (13, 4)]
