"""Near copies among embeddings: binary codes find them, the vectors themselves decide.

1. Equal vectors of a label become one, with the number of its copies.
2. Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation from a
   sample: centred vectors, turned so that the signs of their components differ
   from them least, give balanced codes of 64 bits.
3. Multi-index tables hold each code under each of its eight bytes. Within one
   entry, codes are compared whose neighbouring byte differs in two bits at most.
   Two codes that differ in up to seven bits always meet.
4. Codes that differ in up to ``RADIUS`` bits form candidate groups. Every
   vector meets all others of its group, and the cosine in double precision decides.

Tasks return a spanning tree of the links that they found and sums per vector,
never the pairs. Groups larger than ``BLOCK`` are compared block by block in many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components, least_roots
from roadlens.session import settle

BITS = 64
RADIUS = 12
BLOCK = 2048
SAMPLE = 5_000  # vectors that the rotation is learnt from
_NEAR_BYTES = np.array([mask for mask in range(256) if mask.bit_count() <= 2], dtype=np.int64)


def _stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as unit rows of ``width`` components; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # first by the largest, so that squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection of unit rows such that the signs of ``(x - centre) @ projection`` are the code.

    Vectors of fewer than 64 components get several rotations side by side.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    axes = np.linalg.svd(centred.T @ centred)[0][:, :BITS]
    reduced = centred @ axes
    random, rotations, width = np.random.default_rng(seed), [], axes.shape[1]
    while sum(rotation.shape[1] for rotation in rotations) < BITS:
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(rounds):
            signs = np.where(reduced @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(reduced.T @ signs)
            rotation = left @ right
        rotations.append(rotation)
    return centre, axes @ np.concatenate(rotations, axis=1)[:, :BITS]


def _candidate_links(frame: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the codes of some table entries that differ in ``RADIUS`` bits at most."""
    codes, sides = frame["code"].to_numpy().view(np.uint64), frame["side"].to_numpy()
    entries = frame.groupby(["entry", "a", "b"]).ngroup().to_numpy(dtype=np.int64)
    keys = entries * 256 + frame["other"].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys, codes, sides, ids = keys[order], codes[order], sides[order], frame["vec"].to_numpy()[order]
    root = np.arange(len(keys))
    for mask in _NEAR_BYTES:
        low = np.searchsorted(keys, keys ^ mask, side="left")
        count = np.searchsorted(keys, keys ^ mask, side="right") - low
        ends = np.cumsum(count)
        start = 0
        while start < len(keys):  # some millions of comparisons at a time
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - count[start] + 4_000_000, side="right")))
            part = count[start:stop]
            a = np.repeat(np.arange(start, min(stop, len(keys))), part)
            b = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part) + np.repeat(low[start:stop], part)
            near = (a < b) & ((sides[a] != sides[b]) | (sides[a] == 2)) & (np.bitwise_count(codes[a] ^ codes[b]) <= RADIUS)
            root = least_roots(root, a[near], b[near])
            start = stop
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"src": ids[linked], "dst": ids[root[linked]]})


def _exact_links(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For every vector of some groups, how many others lie within the threshold, and a tree of the links."""
    found = []
    for (_, _, width, _, _), group in frame.groupby(["comp", "label", "width", "a", "b"]):
        unit = _stacked(group["embedding"], width)
        ids, sides = group["vec"].to_numpy(), group["side"].to_numpy()
        copies, total = group["copies"].to_numpy(), np.zeros(len(group), dtype=np.int64)
        root = np.arange(len(group))
        for low in range(0, len(group), 512):
            a, b = np.nonzero(unit[low:low + 512] @ unit.T >= threshold)
            a += low
            apart = (a != b) & ((sides[a] != sides[b]) | (sides[a] == 2))
            a, b = a[apart], b[apart]
            np.add.at(total, a, copies[b])
            root = least_roots(root, a, b)
        found.append(pd.DataFrame({"vec": ids, "links": total, "to": ids[root]}))
    return pd.concat(found)


def _dealt(rows: DataFrame, group: list[str], size: int, total: int) -> DataFrame:
    """Deal rows to tasks so that any two of a ``group`` meet in exactly one, whatever the group's size.

    Groups of more than ``size`` rows fall into blocks; ``a`` and ``b`` name the two
    that meet. ``side`` is 2 where a block meets itself; otherwise rows of equal side
    meet elsewhere. ``total`` is the number of rows, so that a task gets about ``size``.
    """
    blocks = F.ceil(F.col("members") / size).cast("int")
    sized = rows.join(rows.groupBy(*group).agg(F.count("*").alias("members")), group)
    placed = sized.withColumn("own", F.pmod(F.xxhash64("vec", F.lit(size)), blocks).cast("int"))
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
    side = F.when(F.col("own") == F.col("met"), 2).otherwise((F.col("own") > F.col("met")).cast("int"))
    named = met.select(*rows.columns, F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"), side.cast("tinyint").alias("side"))
    return named.withColumn("task", F.pmod(F.xxhash64(*group, "a", "b"), F.lit(total // size + 1)))


def _usable(vector: Column) -> Column:
    """Vectors with a direction: no null, infinite or NaN component, and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _coded(rows: DataFrame) -> DataFrame:
    """Rows with a direction and a label, with a number, their length, code and digest of their own, stored."""
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")))
    sample = usable.select("embedding").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["embedding"]
    width = int(usable.agg(F.max(F.size("embedding"))).first()[0] or 1)
    centre, projection = learn_codes(np.unique(_stacked(sample, width), axis=0)) if len(sample) else (0, np.zeros((width, BITS)))

    def code(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                bits = (_stacked(frame["embedding"], width) - centre) @ projection >= 0
                digests = [blake2b((np.asarray(v, dtype=float) + 0.0).tobytes(), digest_size=16).digest() for v in frame["embedding"]]
                yield frame.assign(code=np.packbits(bits, axis=1).view(np.int64).ravel(), digest=digests)

    numbered = usable.select("*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("vec"))
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in numbered.schema)
    return settle(numbered.mapInPandas(code, f"{types}, code bigint, digest binary"), "codes")


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors of equal label linked by a cosine of ``threshold`` or more.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows linked
    to it directly) and ``component_id`` (the least id reachable by links, itself
    included). A vector that is null, empty, zero or holds a null or non-finite
    component links with nothing, as does one with a null label or a null id; so do
    vectors of different lengths among each other. Rows that repeat an id are vectors
    of their own. Other columns are ignored.

    No link below the threshold is returned. Links can be missed if the codes
    differ in too many bits; at a cosine of 0.98 about one in a hundred are.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    coded = _coded(rows)
    alike = ["label", "width", "digest"]
    distinct = settle(coded.groupBy(*alike, "code").agg(F.min("vec").alias("vec"), F.count("*").alias("copies")), "vectors")

    # Vectors of equal code are candidates of each other; one of them stands for all in the tables.
    codes = settle(distinct.groupBy("label", "width", "code").agg(F.min("vec").alias("first")), "distinct-codes")
    octet = [F.shiftright("code", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    slots = F.array(*[F.struct(F.xxhash64("label", "width", F.lit(i), octet[i]).alias("entry"), octet[i ^ 1].cast("smallint").alias("other")) for i in range(8)])
    tables = _dealt(codes.select(F.col("first").alias("vec"), "code", F.inline(slots)), ["entry"], 16 * BLOCK, 8 * codes.count())
    near = tables.groupBy("task").applyInPandas(_candidate_links, "src bigint, dst bigint")
    equal = distinct.join(codes, ["label", "width", "code"]).where("vec != first").select(F.col("vec").alias("src"), F.col("first").alias("dst"))
    groups = settle(connected_components(near.unionByName(equal)).withColumnRenamed("node", "vec"), "candidates")

    members = coded.select("vec", "label", "width", "embedding").join(groups, "vec").join(distinct.select("vec", "copies"), "vec")
    blocks = _dealt(members, ["comp"], BLOCK, groups.count())
    found = blocks.groupBy("task").applyInPandas(lambda frame: _exact_links(frame, threshold), "vec bigint, links bigint, to bigint")
    links = settle(found, "links")
    linked = connected_components(links.select(F.col("vec").alias("src"), F.col("to").alias("dst")))
    counts = links.groupBy("vec").agg(F.sum("links").alias("links")).join(linked.withColumnRenamed("node", "vec"), "vec", "left")

    zero = F.lit(0).cast("bigint")
    classes = distinct.join(counts, "vec", "left").select(
        *alike, F.coalesce("comp", "vec").alias("comp"), (F.coalesce("links", zero) + F.col("copies") - 1).alias("n_links"))
    placed = settle(coded.select("id", *alike).join(classes, alike).select("id", "comp", "n_links"), "placed")
    firsts = placed.groupBy("comp").agg(F.min("id").alias("component_id"))
    alone = rows.where(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")), F.lit(False)))
    out = placed.join(firsts, "comp").select("id", "n_links", "component_id").unionByName(
        alone.select("id", zero.alias("n_links"), F.col("id").alias("component_id")))
    return out.withColumnRenamed("id", id_col)
