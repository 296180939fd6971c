"""Street names that are probably misspellings of one another.

Two names within two edits of each other share a third: of three segments of
one name, two edits leave at least one whole, and it stands at most two places
further left or right in the other. So names meet on (length, segment number,
segment text), and only those that meet are compared. The number of keys of a name
does not depend on its length, and no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import UNKNOWN, strip_outer
from roadlens.operators.spatial import near_cubes, site_totals, sites_of
from roadlens.plans.context import Inputs
from roadlens.session import settle

EDITS = 2


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the i-th of three segments of a name."""
    start = F.floor(length * i / (EDITS + 1))
    return start.cast("int"), (F.floor(length * (i + 1) / (EDITS + 1)) - start).cast("int")


def similar_names(names: DataFrame, name: str = "name") -> DataFrame:
    """All pairs of different names at an edit distance of 1 or 2, each once: a, b and edits, a before b.

    ``names`` has one row per name. Edits insert, delete or replace one character (code point).
    """
    sized = names.select(F.col(name).alias("text"), F.char_length(name).alias("size"))
    parts, probes = [], []
    for i in range(EDITS + 1):
        start, length = _segment(F.col("size"), i)
        parts.append(F.struct(F.lit(i).alias("part"), F.substring(F.col("text"), start + 1, length).alias("piece")))
        for shorter in range(EDITS + 1):  # the longer name looks for one that is up to two characters shorter
            start, length = _segment(F.col("size") - shorter, i)
            for shift in range(-EDITS, EDITS + 1):
                fits = (start + shift >= 0) & (start + shift + length <= F.col("size")) & (F.col("size") >= shorter)
                piece = F.substring(F.col("text"), start + shift + 1, length)
                probes.append(F.when(fits, F.struct((F.col("size") - shorter).alias("size"), F.lit(i).alias("part"), piece.alias("piece"))))
    held = sized.select(F.col("text").alias("short"), "size", F.inline(F.array(*parts)))
    asked = sized.select(F.col("text").alias("long"), F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("key")).select("long", "key.*")
    met = asked.join(held, ["size", "part", "piece"]).where("short != long").select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b")).distinct()
    return met.withColumn("edits", F.levenshtein("a", "b", EDITS)).where("edits > 0")


def misspelt_streets(accidents: DataFrame, eps_m: float = 70.0) -> DataFrame:
    """Pairs of similar street names, and how much of the rarer one lies near the other.

    ``accidents``: report_id, streetName, latitude, longitude. Names are compared in
    lower case without outer white space. ``street`` has more accidents than
    ``variant``, or as many and comes first. ``near_pct`` is the share of the
    variant's accidents with one of the street within ``eps_m`` metres.
    """
    low = F.lower(strip_outer(F.col("streetName")))
    placed = settle(accidents.select("report_id", "latitude", "longitude", low.alias("name")).where((F.col("name") != "") & (F.col("name") != UNKNOWN.lower())), "street-accidents")
    counts = settle(placed.groupBy("name").agg(F.count("*").alias("n")), "street-names")
    pairs = similar_names(counts).join(counts.select(F.col("name").alias("a"), F.col("n").alias("n_a")), "a").join(
        counts.select(F.col("name").alias("b"), F.col("n").alias("n_b")), "b")
    first = F.col("n_a") >= F.col("n_b")  # a comes before b in code-point order

    def side(then: str, other: str) -> Column:
        return F.when(first, F.col(then)).otherwise(F.col(other))

    pairs = settle(pairs.select(side("a", "b").alias("street"), side("b", "a").alias("variant"), "edits", side("n_a", "n_b").alias("n_street"), side("n_b", "n_a").alias("n_variant")), "street-pairs")
    keys = ["street", "variant"]
    points = placed.withColumn("eps_m", F.lit(float(eps_m)))
    own = settle(sites_of(points.join(pairs.select(*keys), F.col("name") == F.col("variant")), keys), "variant-sites")
    others = settle(sites_of(points.join(pairs.select(*keys), F.col("name") == F.col("street")), keys), "street-sites")
    near, levels = near_cubes(own, others, keys)
    found = site_totals(near, levels, own, others, keys, ["w"]).select(*keys, "sid").join(own, [*keys, "sid"]).groupBy(*keys).agg(F.sum("w").alias("near"))
    share = F.coalesce("near", F.lit(0)) * 100.0 / F.col("n_variant")
    return pairs.join(found, keys, "left").select(*keys, "edits", "n_street", "n_variant", share.alias("near_pct"))


def street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street names of the clean accidents that are probably misspellings of one another."""
    return misspelt_streets(Inputs(spark, data_dir).clean)
