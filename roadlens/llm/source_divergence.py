"""How differently the sources of a corpus use words, exactly and for all pairs.

Every source of a language has a smoothed distribution over the language's
terms. The distance of two is the sum over all terms of (p - q)^2 / (p + q), in
whole billionths. Most terms are rare and most counts zero or small, so most of
that sum is the same few prices again and again:

* the terms of a language are dealt into blocks, and in a block each source has a
  segment tree over its counts. Nodes are hash-consed: equal subtrees are one
  node, in all trees of the block;
* two trees are walked together from their roots. Equal pairs of nodes are met
  once, with the number of times they stand there, down to pairs of counts. Each
  pair of counts is priced once.

A block is one group of a Spark job, so all sources are compared in parallel
and no task sees the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces
from roadlens.session import settle

CELLS = 2**17  # sources times terms of a block, about
SCALE = 1_000_000_000
HELD = 500_000  # term counts that a task gathers before it passes them on
# Terms are stretches of A-Z, a-z and everything outside ASCII. A-Z become lower case, the rest white space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Occurrences ``n`` and documents ``d`` of every term of every (lang, source); nulls count as ''."""

    def rows(counts: dict, documents: dict) -> pd.DataFrame:
        found = [(*group, term.decode("utf-8"), n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "d"])

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for frame in pieces(frames, "text"):
            for lang, source, text in zip(frame["lang"], frame["source"], frame["text"], strict=True):
                terms = Counter(text.encode("utf-8", "replace").translate(_LETTERS).split())
                own = counts[lang, source]
                held -= len(own)
                own.update(terms)
                held += len(own)
                documents[lang, source].update(terms.keys())
                if held > HELD:
                    yield rows(counts, documents)
                    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        yield rows(counts, documents)

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    partial = named.mapInPandas(count, "lang string, source string, term string, n bigint, d bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))


def _trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hash-consed segment trees over the rows of ``counts``.

    Returns the root of each row, the children of the nodes of each level from the
    top on, and the count of each leaf.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    levels = []
    while nodes.shape[1] > 1:
        base = int(nodes.max()) + 1
        pairs, parents = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(pairs, base)))
        nodes = parents.reshape(len(counts), -1)
    return nodes[:, 0], levels[::-1], leaves


def _merged(other: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal (other, a, b) as one, with their times added up."""
    span_a, span_b = int(a.max()) + 1, int(b.max()) + 1
    keys, places = np.unique((other * span_a + a) * span_b + b, return_inverse=True)
    rest, b = np.divmod(keys, span_b)
    other, a = np.divmod(rest, span_a)
    summed = np.zeros(len(keys), dtype=np.int64)
    np.add.at(summed, places, times)
    return other, a, b, summed


def _share(count: np.ndarray | int, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed share of a term in billionths."""
    return 1 + SCALE * (count + 2) // (total + 2 * terms)


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def tree_distances(counts: np.ndarray, totals: np.ndarray, terms: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row but the last, its distances to all later rows over the given terms.

    ``counts`` has a row per source and a column per term, padded with zeros to a
    power of two; ``totals`` are the sources' counts over all ``terms`` of the language.
    """
    roots, levels, leaves = _trees(counts)

    for row in range(len(counts) - 1):
        other = np.arange(row + 1, len(counts))
        state = _merged(other, np.full(len(other), roots[row]), roots[other], np.ones(len(other), dtype=np.int64))
        for children in levels:
            other, a, b, times = state
            state = _merged(np.tile(other, 2), children[:, a].ravel(), children[:, b].ravel(), np.tile(times, 2))
        other, a, b, times = state
        sums = np.zeros(len(counts), dtype=np.int64)
        np.add.at(sums, other, times * _price(_share(leaves[a], totals[row], terms), _share(leaves[b], totals[other], terms)))
        yield row, sums[row + 1:]


def _block_distances(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Distances of all sources of a language over the terms of one block."""
    groups = groups.sort_values("source", ignore_index=True)
    sources, terms = groups["source"].to_numpy(), int(groups["terms"].iloc[0])
    columns, known = pd.factorize(counts["term"])
    wide = 1 << max(len(known) - 1, 0).bit_length()
    table = np.zeros((len(groups), wide), dtype=np.int64)
    table[pd.Index(sources).get_indexer(counts["source"]), columns] = counts["n"]
    totals = groups["total"].to_numpy()
    # Columns that only fill up the tree hold no term, so their price is taken off again.
    found = []
    if len(known):
        idle = _share(0, totals, terms)
        for row, sums in tree_distances(table, totals, terms):
            sums = sums - (wide - len(known)) * _price(idle[row], idle[row + 1:])
            found += zip([sources[row]] * len(sums), sources[row + 1:], sums.tolist(), strict=True)
    else:  # a block without terms still names every pair
        found = [(sources[i], sources[j], 0) for i in range(len(sources)) for j in range(i + 1, len(sources))]
    lang = groups["lang"].iloc[0]
    return pd.DataFrame([(lang, *row) for row in found], columns=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Distance of every two sources of a language, and the terms that mark each source.

    A language keeps the terms that at least ``least_documents`` of its documents
    hold. A source's share of a term is 1 + floor(10^9 (n + 2) / (N + 2 V)): n its
    occurrences there, N those of all kept terms, V the number of kept terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has each other
    source of the language as item, and the sum of (p - q)^2 / (p + q), each
    rounded down, over all kept terms. Part ``term`` has the ``top`` terms that the
    source holds more often than its language, with that term's value. Ranks go by
    falling value, then by item. Null lang, source and text count as ''; a source
    without any term has rows of part ``pair`` all the same, of value 0 if its language
    keeps no term. Ids are not read; rows that repeat count again.
    """
    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = settle(term_counts(docs), "term-counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("d").alias("d"), F.sum("n").alias("all"))
    kept = settle(by_lang.where(F.col("d") >= least_documents).select("lang", "term", "all"), "kept-terms")
    own = settle(counts.join(kept, ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    named = settle(docs.select(*named).distinct(), "source-names")
    langs = settle(named.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left"), "languages")
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("bigint")
    groups = named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = settle(groups.select("lang", "source", "sources", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")]), "sources")

    blocks = F.floor(F.col("terms") * F.col("sources") / CELLS).cast("int") + 1
    dealt = own.join(langs, "lang").select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    seen = groups.select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    keys = ["lang", "block"]
    sums = dealt.groupBy(*keys).cogroup(seen.groupBy(*keys)).applyInPandas(_block_distances, "lang string, source string, item string, value bigint")
    half = settle(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "distances")
    both = half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    order = [F.desc("value"), F.asc("item")]
    group = Window.partitionBy("lang", "source").orderBy(*order)
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(group).alias("rank"))

    def share(count: str, total: str) -> Column:
        return F.expr(f"1 + ({SCALE} * ({count} + 2)) div ({total} + 2 * terms)")

    shares = own.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("all", "lang_total").alias("q"))
    marked = shares.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    ranked = marked.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    return pairs.unionByName(ranked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
