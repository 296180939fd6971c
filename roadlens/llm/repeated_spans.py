"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

A suffix array puts equal strings side by side, but one over a whole corpus fits
no machine. So the corpus is cut into shards in which equal strings are sure to
meet. Every string of ``length`` bytes names one of its inner byte runs, the one
with the least hash, as its anchor; equal strings name equal anchors. Only text
around anchors that occur twice can repeat. It goes to the shard of its anchor,
where a suffix array, built by Larsson and Sadakane's refinement, and Kasai's
common prefixes mark what repeats. An anchor with more text than a shard holds
is spread over several shards, whose sorted strings are then searched for each
other's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces
from roadlens.session import work_dir

SHARD = 1_500_000  # bytes of text in one suffix array, about
SLAB = 1 << 23  # bytes of one text looked at in one go
_BASE = 0x100000001B3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def run_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes."""
    global _UP, _DOWN
    if len(_UP) < len(raw):
        _UP, _DOWN = _powers(_BASE, 2 * len(raw)), _powers(_BASE_INVERSE, 2 * len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _UP[: len(raw)], dtype=np.uint64)])
    x = (sums[width:] - sums[:-width]) * _DOWN[: len(raw) - width + 1]
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def anchors(raw: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each stretch of ``length``-byte strings that share their anchor.

    The anchor of a string is its run of ``width`` bytes with the least hash, the first of equals.
    """
    if len(raw) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    found = []
    for begin in range(0, len(raw) - length + 1, SLAB):
        hashes = run_hashes(raw[begin : begin + SLAB + length - 1], width)
        window = length - width + 1
        keyed = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
        full = np.full(-(-len(keyed) // window) * window, np.iinfo(np.uint64).max)
        full[: len(keyed)] = keyed
        rows = full.reshape(-1, window)
        ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        at = (np.minimum(behind[: len(keyed) - window + 1], ahead[window - 1 : len(keyed)]) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:] - 1, len(at) - 1)
        found.append((hashes[at[first]].astype(np.int64), first + begin, last + begin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def suffix_array(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the eight bytes at each place of the text.

    Starts from the order of eight bytes. Each round sorts only groups that are
    still equal, by the rank of the suffix as far on as the groups agree.
    """
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    words = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + n]
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank[n] = -1
    agreed = 8
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))  # places in the order that belong to a group
    while len(tied):
        members = order[tied]
        group, onward = rank[members], rank[np.minimum(members + agreed, n)]
        moved = np.argsort(group * (n + 2) + onward + 1, kind="stable")
        members, group, onward = members[moved], group[moved], onward[moved]
        order[tied] = members
        fresh = np.concatenate([[True], (group[1:] != group[:-1]) | (onward[1:] != onward[:-1])])
        rank[members] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        agreed *= 2
    return order, words


def common_prefixes(raw: np.ndarray, order: np.ndarray, words: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the order, up to ``most``.

    Kasai's rule: the next suffix of the text shares at least one byte less. The
    text is walked in many stretches at once.
    """
    n = len(raw)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    stretch = max(1, int(n**0.5) // 2)
    at = np.arange(0, n, stretch)
    have = np.zeros(len(at), dtype=np.int64)
    for _ in range(stretch):
        other = before[at]
        have = np.where(other >= 0, np.maximum(have - 1, 0), 0)
        for step, text in ((8, words), (1, raw)):
            live = np.flatnonzero(other >= 0)
            while len(live):
                a, b = at[live] + have[live], other[live] + have[live]
                live = live[(have[live] + step <= most) & (np.maximum(a, b) + step <= n)]
                live = live[text[at[live] + have[live]] == text[other[live] + have[live]]]
                have[live] += step
        shared[at] = have
        at = at + 1
        if at[-1] >= n:
            at, have = at[:-1], have[:-1]
        if not len(at):
            break
    return shared[order]


def repeated_starts(regions: list[bytes], length: int) -> list[np.ndarray]:
    """For each region, which of its ``length``-byte strings also start elsewhere in the regions."""
    raw = np.frombuffer(b"".join(regions), dtype=np.uint8)
    sizes = np.array([len(r) for r in regions])
    ends = np.cumsum(sizes)
    inside = np.repeat(ends, sizes) - np.arange(len(raw)) >= length  # strings that cross a border don't exist
    order, words = suffix_array(raw)
    group = np.cumsum(common_prefixes(raw, order, words, length) < length)
    own = inside[order]
    often = np.bincount(group[own], minlength=group[-1] + 1) > 1
    repeated = np.zeros(len(raw), dtype=bool)
    repeated[order[own]] = often[group[own]]
    return [repeated[e - n : max(e - n, e - length + 1)] for e, n in zip(ends, sizes, strict=True)]


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def remove_repeats(docs: DataFrame, length: int = 400, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, null is empty, and no string crosses two texts.
    Strings are judged on the input, so all copies go. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (array of first and end byte of each maximal run)
    and ``kept`` (the remaining bytes joined). Rows with a null id are neither
    compared nor changed; rows that repeat an id are compared like any others.
    Other columns are not read. ``width`` is the size of an anchor: smaller ones
    make fewer shards' worth of text but more of it meets in vain.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "repeated-spans")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = rows.where("doc_id is not null")

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 2_000_000):
            found = [anchors(np.frombuffer(t.encode("utf-8", "replace"), dtype=np.uint8), length, width) for t in frame["text"]]
            key, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(x[0]) for x in found]), "key": key, "first": first, "last": last})

    known.mapInPandas(name, f"doc_id {kind}, key bigint, first bigint, last bigint").write.parquet(f"{base}/anchors")
    named = spark.read.parquet(f"{base}/anchors")
    named.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").write.parquet(f"{base}/shared")
    wanted = named.join(spark.read.parquet(f"{base}/shared"), "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "last")).alias("cuts"))
    wanted.write.parquet(f"{base}/wanted")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 500_000):
            out = []
            for doc, text, cuts in zip(frame["doc_id"], frame["text"], frame["cuts"], strict=True):
                raw = text.encode("utf-8", "replace")
                for c in cuts:
                    region = raw[c["first"] : c["last"] + length]
                    out.append((doc, c["key"], c["first"], int.from_bytes(hashlib.blake2b(region, digest_size=8).digest(), "big", signed=True), region))
            yield pd.DataFrame(out, columns=["doc_id", "key", "first", "region", "bytes"])

    cuts = known.join(spark.read.parquet(f"{base}/wanted"), "doc_id").mapInPandas(
        cut, f"doc_id {kind}, key bigint, first bigint, region bigint, bytes binary"
    )
    cuts.write.option("compression", "zstd").parquet(f"{base}/cuts")
    cuts = spark.read.parquet(f"{base}/cuts")

    # Equal regions are compared once. An anchor with more text than a shard holds gets several parts.
    cuts.groupBy("key", "region").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n")).write.option("compression", "zstd").parquet(f"{base}/regions")
    regions = spark.read.parquet(f"{base}/regions")
    sized = regions.groupBy("key").agg(F.sum(F.octet_length("bytes")).alias("size"))
    large = sized.where(F.col("size") > SHARD).select("key", F.ceil(F.col("size") / SHARD).cast("int").alias("parts"))
    large.write.parquet(f"{base}/large")
    large = spark.read.schema("key bigint, parts int").parquet(f"{base}/large")
    shards = max(1, (sized.agg(F.sum("size")).first()[0] or 0) // SHARD)
    dealt = regions.join(large, "key", "left").select(
        "key", "region", "bytes", "n", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("key"), F.lit(shards))).otherwise(F.col("key")).alias("shard"),
        F.when(F.col("parts").isNotNull(), F.pmod(F.col("region"), F.col("parts"))).cast("int").alias("part"),
    )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, flags in zip(frame.itertuples(), repeated_starts(frame["bytes"].tolist(), length), strict=True):
            low, high = _ranges(np.ones_like(flags) if row.n > 1 else flags)
            out += [(row.key, row.region, a, b) for a, b in zip(low, high, strict=True)]
        return pd.DataFrame(out, columns=["key", "region", "low", "high"], dtype="int64")

    found = dealt.groupBy("shard", "part").applyInPandas(search, "key bigint, region bigint, low bigint, high bigint")

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                strings = run_hashes(np.frombuffer(row.bytes, dtype=np.uint8), length).astype(np.int64)
                yield pd.DataFrame({"key": row.key, "region": row.region, "low": np.arange(len(strings)), "string": strings})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        strings = frame["string"].to_numpy()
        ordered = np.sort(strings)
        often = np.searchsorted(ordered, strings, "right") - np.searchsorted(ordered, strings, "left") > 1
        return frame.loc[often, ["key", "region", "low"]].assign(high=frame["low"])

    if not large.isEmpty():
        spread = dealt.where("part is not null").mapInPandas(spell, "key bigint, region bigint, low bigint, string bigint").join(large, "key")
        among = spread.withColumn("range", F.pmod(F.shiftright("string", 20), F.col("parts") * 8)).groupBy("key", "range")
        found = found.unionByName(among.applyInPandas(merge, "key bigint, region bigint, low bigint, high bigint"))
    found.groupBy("key", "region").agg(F.collect_list(F.struct("low", "high")).alias("spans")).write.parquet(f"{base}/found")

    places = cuts.select("doc_id", "key", "first", "region").join(spark.read.parquet(f"{base}/found"), ["key", "region"])
    spans = F.transform("spans", lambda s: F.struct((F.col("first") + s["low"]).alias("low"), (F.col("first") + s["high"] + length).alias("high")))
    places.groupBy("doc_id").agg(F.flatten(F.collect_list(spans)).alias("spans")).write.parquet(f"{base}/spans")

    def drop(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 1_000_000):
            out = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                raw, runs = text.encode("utf-8", "replace"), []
                for low, high in sorted((s["low"], s["high"]) for s in (spans if spans is not None else ())):
                    if runs and low <= runs[-1][1]:
                        runs[-1][1] = max(high, runs[-1][1])
                    else:
                        runs.append([low, high])
                edges = [0, *(x for run in runs for x in run), len(raw)]
                out.append((len(raw), [{"low": a, "high": b} for a, b in runs], b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])], axis=1)

    return rows.join(spark.read.parquet(f"{base}/spans"), "doc_id", "left").mapInPandas(
        drop, f"doc_id {kind}, n_bytes bigint, removed array<struct<low: bigint, high: bigint>>, kept binary"
    )
