"""Documents whose word n-gram sets are alike, by a prefix-tree join.

Sets of hashed n-grams, each in one common order, form a tree: sets that begin
alike share a path. A set is looked up by walking the tree once, adding up the
n-grams it shares with each path and dropping a subtree as soon as the n-grams
left on both sides can't reach the wanted similarity.

No tree could hold a whole corpus, so documents first meet by signatures. Two
sets that are similar enough differ in at most d n-grams. Dealt into more than
d classes by their hash, one class must be equal in both, so its digest is a key
on which every wanted pair meets; unrelated sets hardly ever share one. Equal
sets are looked up once, and a tree gives back groups, not all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces
from roadlens.operators.components import connected_components
from roadlens.session import work_dir

CHUNK = 16  # n-grams on the first edge of a path; each later edge is as long as the path before it
TREE = 500  # sets in one tree, about
PART = 8_000  # a group of more sets than this is compared part by part,
GRAMS = 8_000_000  # as is one of more n-grams
_BASE = 0x100000001B3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The distinct hashed n-grams of each text, ascending. A shorter text is one n-gram; one without words has none.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    """
    raw = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "replace"), dtype=np.uint8)
    ends_of = np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts]) if texts else np.array([], dtype=int)
    space = (raw == 32) | (raw >= 9) & (raw <= 13)
    lower = (raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lower * _powers(_BASE, len(raw)), dtype=np.uint64)])
    edge = np.diff(space.astype(np.int8))
    starts, stops = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    hashed = _mix((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(raw))[starts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of)])
    step = np.uint64(0x9E3779B97F4A7C15)

    def joined(part: np.ndarray, n: int) -> np.ndarray:
        out = np.full(max(0, len(part) - n + 1), n, dtype=np.uint64)
        for k in range(n):
            out = out * step + part[k : len(part) - n + 1 + k]
        return _mix(out)

    every = joined(hashed, words)
    return [
        np.unique(every[a : b - words + 1]) if b - a >= words else joined(hashed[a:b], b - a)[:1] if b > a else np.empty(0, np.uint64)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def set_digest(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set of n-grams."""
    return int(_mix(np.array([_mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].astype(np.int64))


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys on which any two sets with a Jaccard similarity of ``percent`` or more meet.

    Sets are classed by size so that similar ones are of the same or the next
    class; a set gives keys for both. An empty class of n-grams is a key only
    for sets that have too few others to prove a meeting.
    """
    base = 100 / percent * 1.0001
    own = int(math.log(max(1, len(grams))) / math.log(base))
    out = []
    for level in (own, own + 1):
        most = int(base ** (level + 1)) + 1
        differ = (100 - percent) * 2 * most // (100 + percent)
        classes = differ + 1 + differ // 16
        place = (grams % np.uint64(classes)).astype(np.int64)
        total = np.zeros(classes, dtype=np.uint64)
        np.add.at(total, place, _mix(grams))
        used = np.bincount(place, minlength=classes) > 0
        keys = _mix(total + np.arange(classes, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level + 1))
        out.append(keys[used])
        if used.sum() <= differ:
            out.append(keys[~used])
    return np.unique(np.concatenate(out)).astype(np.int64)


class PrefixTree:
    """Sets of ranked n-grams in a tree. Edges double in length, so a long set has few levels."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        known, often = np.unique(np.concatenate(sets), return_counts=True)
        order = np.empty(len(often), dtype=np.int32)  # a tree holds far fewer n-grams than 32 bits count
        order[np.argsort(often, kind="stable")] = np.arange(len(often), dtype=np.int32)  # rarest first
        self.percent, self.sizes, self.top = percent, np.array([len(s) for s in sets]), len(often)
        self.sets = [np.sort(order[np.searchsorted(known, s)]) for s in sets]
        self.grow(np.arange(len(sets)))

    def grow(self, members: np.ndarray) -> None:
        """Build the tree anew from the sets of these numbers. Others can still be looked up."""
        self.levels, self.members = [], len(members)
        begin = np.zeros(len(self.sets), dtype=np.int64)
        begin[members] = np.cumsum(self.sizes[members]) - self.sizes[members]
        flat = np.concatenate([self.sets[k] for k in members]) if len(members) else begin.astype(np.int32)
        at, node, done, stop = members, np.zeros(len(members), dtype=np.int64), 0, CHUNK
        while len(at):
            inside = np.arange(done, min(stop, int(self.sizes[at].max())))
            tokens = np.where(inside < self.sizes[at][:, None], flat[np.minimum(begin[at][:, None] + inside, len(flat) - 1)], self.top)
            _, first, below = np.unique(np.column_stack([node.astype(np.int32), tokens]), axis=0, return_index=True, return_inverse=True)
            below = below.reshape(-1)
            longest, shortest = np.zeros(len(first), dtype=np.int64), np.full(len(first), 1 << 40)
            np.maximum.at(longest, below, self.sizes[at])
            np.minimum.at(shortest, below, self.sizes[at])
            last = np.where(tokens[first] < self.top, tokens[first], -1).max(axis=1)
            ending = self.sizes[at] <= stop
            self.levels.append((stop, node[first], tokens[first], last, longest, shortest, at[ending], below[ending]))
            at, node, done, stop = at[~ending], below[~ending], stop, 2 * stop

    def alike(self, number: int) -> np.ndarray:
        """The sets in the tree that are similar enough to set ``number``."""
        own, t = self.sets[number], self.percent
        mark = np.zeros(self.top + 1, dtype=bool)
        mark[own] = True
        found, above = [], np.zeros(1, dtype=np.int64)
        for done, parent, tokens, last, longest, shortest, ends, end_node in self.levels:
            shared = above[parent]
            live = np.flatnonzero((shared >= 0) & (100 * longest >= t * len(own)) & (t * shortest <= 100 * len(own)))
            if not len(live):
                break
            total = shared[live] + mark[tokens[live]].sum(axis=1)
            left = np.minimum(np.maximum(0, longest[live] - done), len(own) - np.searchsorted(own, last[live], side="right"))
            reach = (100 + t) * (total + left) >= t * (len(own) + shortest[live])
            above = np.full(len(parent), -1, dtype=np.int64)
            above[live[reach]] = total[reach]
            both = above[end_node]
            found.append(ends[(both >= 0) & (100 * both >= t * (len(own) + self.sizes[ends] - both))])
        return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def join_groups(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that tie together all sets that similarity connects: (set, first set of its group).

    A set that a group has taken in need not be found again, only looked up. So
    the tree is built anew without such sets whenever half of it is taken, and a large
    group of near copies soon looks for its last members in a small tree.
    """
    tree, links = PrefixTree(sets, percent), []
    del sets  # the tree has them in half the room
    left = len(nodes)
    free = np.ones(left, dtype=bool)
    for first in range(left):
        if not free[first]:
            continue
        free[first], waiting, left = False, [first], left - 1
        while waiting:
            found = tree.alike(waiting.pop())
            found = found[free[found]]
            free[found] = False
            left -= len(found)
            waiting += found.tolist()
            links += [(nodes[k], nodes[first]) for k in found]
            if 2 * left < tree.members:
                tree.grow(np.flatnonzero(free))
    return links


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that chains of similar n-gram sets connect.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` hundredths. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to. A null text or one without words has no shingles and is linked with
    nothing; a shorter text is one shingle. Ids are whole numbers; rows with a
    null id take part, and a group of them alone has no id. Other columns are
    not read.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "ngram-join")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 1_000_000):
            sets = shingle_sets(frame["text"].tolist(), words)
            yield frame[["doc_id"]].assign(n_shingles=[len(s) for s in sets], node=[set_digest(s) for s in sets])

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 1_000_000):
            sets = [s for s in shingle_sets(frame["text"].tolist(), words) if len(s)]
            found = [signatures(s, percent) for s in sets]
            if found:
                yield pd.DataFrame({"node": np.repeat([set_digest(s) for s in sets], [len(k) for k in found]), "key": np.concatenate(found)})

    rows.mapInPandas(digest, "doc_id bigint, n_shingles bigint, node bigint").write.parquet(f"{base}/sets")
    sets = spark.read.parquet(f"{base}/sets")

    # All that share a key look to the smallest of them. A set has one narrow row for each of its many keys, so even
    # a key that every document has is a small part of the rows.
    first = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    met = rows.mapInPandas(keys, "node bigint, key bigint").select("node", first.alias("leader")).where("node != leader").distinct()
    met.write.parquet(f"{base}/met")
    met = spark.read.parquet(f"{base}/met")
    # Variants of one text follow several leaders. Each leader's followers go to the smallest one that it follows
    # itself, which keeps those who met together and has most texts in a single tree.
    above = met.groupBy(F.col("node").alias("leader")).agg(F.min("leader").alias("top"))
    led = met.join(above, "leader", "left").withColumn("top", F.coalesce("top", "leader"))
    members = led.select("node", F.col("top").alias("leader")).unionByName(led.select(F.col("leader").alias("node"), F.col("top").alias("leader"))).distinct()
    members.write.parquet(f"{base}/members")
    members = spark.read.parquet(f"{base}/members")
    trees = max(1, members.count() // TREE)

    # A large group is dealt into parts, and each two parts meet in one tree.
    sizes = sets.groupBy("node").agg(F.first("n_shingles").alias("grams"))
    heavy = F.greatest(F.count("*") / PART, F.sum("grams") / GRAMS)
    parts = members.join(sizes, "node").groupBy("leader").agg(F.ceil(heavy).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = members.join(parts, "leader").withColumn("part", part).withColumn("other", other).select(
        "node", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("leader"), F.lit(trees))).otherwise(F.col("leader")).alias("tree"),
        F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), (F.col("parts") > 1).alias("split"),
    ).distinct()
    dealt.write.parquet(f"{base}/dealt")
    dealt = spark.read.parquet(f"{base}/dealt")
    trees_of = dealt.groupBy("node").agg(F.collect_list(F.struct("split", "tree", "a", "b")).alias("trees"))
    one = sets.join(dealt.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    one.join(trees_of, "node").write.parquet(f"{base}/one")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        held = {set_digest(s): s for part in pieces([frame], "text", 500_000) for s in shingle_sets(part["text"].tolist(), words) if len(s)}
        nodes = sorted(held)
        found = join_groups(nodes, [held.pop(node) for node in nodes], percent)
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    # Candidates grow with the corpus, so both sides are always sorted, never sent to every task.
    # Texts travel, not their n-grams, which take more than twice the room.
    texts = rows.join(spark.read.parquet(f"{base}/one").select("doc_id", "trees").hint("merge"), "doc_id")
    held = texts.select("text", F.explode("trees").alias("t")).select("text", "t.*")
    # Trees are small in bytes but long in work: a set number of partitions keeps them from being merged into one task.
    spread = held.repartition(max(trees, spark.sparkContext.defaultParallelism), "split", "tree", "a", "b")
    spread.groupBy("split", "tree", "a", "b").applyInPandas(link, "src bigint, dst bigint").write.parquet(f"{base}/links")

    linked = connected_components(spark.read.parquet(f"{base}/links")).select("node", "comp")
    grouped = sets.join(linked, "node", "left").select("doc_id", "n_shingles", F.coalesce("comp", "node").alias("comp"))
    smallest = grouped.where("n_shingles > 0").groupBy("comp").agg(F.min("doc_id").alias("component_id"))
    smallest.write.parquet(f"{base}/smallest")
    named = grouped.join(spark.read.parquet(f"{base}/smallest"), "comp", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
