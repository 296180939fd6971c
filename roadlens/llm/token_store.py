"""Token ids of a corpus as wavelet matrices: one succinct, searchable file per shard.

A shard holds the ids of consecutive documents as bit planes. At each plane the
ids with a 0 bit move before those with a 1 bit, in order, so counting bits is
all that access, counting and search need. The planes take as many bits as the
ids themselves and no index beside them but one running count per block.

The files are a Parquet table with one row per shard, so that Spark's commit
protocol covers lost and repeated tasks, and any store that Spark reads will do.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.batches import pieces
from roadlens.llm.bpe import _RUN

BLOCK = 512  # bits between two running counts
STORE = """part int, shard int, width int, length bigint, zeros array<bigint>, planes binary, counts binary,
           doc_ids array<{kind}>, sizes array<bigint>"""


class WaveletMatrix:
    """Access, counting and search over a sequence of whole numbers kept as bit planes."""

    def __init__(self, length: int, width: int, zeros: list[int], planes: bytes, counts: bytes):
        self.length, self.width, self.zeros = int(length), int(width), [int(z) for z in zeros]
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(self.width, -1)
        self.counts = np.frombuffer(counts, dtype=np.uint32).reshape(self.width, -1)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        blocks = len(ids) // BLOCK + 1
        planes, counts, zeros = [], [], []
        for bit in reversed(range(width)):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.zeros(blocks * BLOCK // 8, dtype=np.uint8)
            packed[: (len(ids) + 7) // 8] = np.packbits(ones)
            inside = np.bitwise_count(packed.view(np.uint64)).reshape(blocks, -1).sum(axis=1, dtype=np.uint32)
            planes.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(inside)[:-1]]).astype(np.uint32))
            zeros.append(len(ids) - int(inside.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), width, zeros, b"".join(p.tobytes() for p in planes), b"".join(c.tobytes() for c in counts))

    def _ones(self, level: int, at: int) -> int:
        """1 bits of a plane before position ``at``."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (at + 7) // 8], count=at - block * BLOCK)
        return int(self.counts[level, block]) + int(bits.sum())

    def __getitem__(self, at: int) -> int:
        value = 0
        for level in range(self.width):
            one = self.planes[level, at // 8] >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the first ``stop`` items equal to ``value`` lie below the last plane."""
        start = 0
        for level in range(self.width):
            low, high = self._ones(level, start), self._ones(level, stop)
            if value >> (self.width - 1 - level) & 1:
                start, stop = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """How often ``value`` occurs before position ``stop``."""
        if value < 0 or value >> self.width:
            return 0
        start, end = self._range(value, self.length if stop is None else stop)
        return end - start

    def locate(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        if value < 0 or value >> self.width:
            return np.array([], dtype=np.int64)
        at = np.arange(*self._range(value, self.length))
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            if value >> (self.width - 1 - level) & 1:
                at = np.flatnonzero(ones)[at - self.zeros[level]]
            else:
                at = np.flatnonzero(~ones)[at]
        return at

    def items(self) -> np.ndarray:
        """The whole sequence, undoing one plane after the other."""
        out = np.zeros(self.length, dtype=np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[level]]
            above[ones] = out[self.zeros[level] :] | 1 << (self.width - 1 - level)
            out = above
        return out


class LibraryEncoder:
    """The tokenizers library, given every distinct word of a batch once.

    A byte-level vocabulary never joins a word with what stands before its space
    or a line break, so words go to the library many at a time, one a line.
    Texts in which that doesn't hold, and other kinds of vocabulary, go whole.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        rules = json.loads(spec)
        self.special = [token["content"] for token in rules.get("added_tokens") or []]
        self.line = self._ids(["\n"])[0]
        cut = rules.get("pre_tokenizer") or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        self.cuts = plain and not rules.get("normalizer") and len(self.line) == 1

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype=np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one buffer, with the start and length of each."""
        bare = pc.utf8_ltrim(pieces, characters=" ")
        odd = pc.or_(pc.or_(pc.match_substring(pieces, "\n"), pc.equal(bare, "")), pc.not_equal(pc.utf8_trim_whitespace(bare), bare)).to_numpy(zero_copy_only=False)
        plain, single = pieces.filter(pa.array(~odd)).to_pylist(), pieces.filter(pa.array(odd)).to_pylist()
        lines = self._ids(["\n".join([*plain[start : start + 100], ""]) for start in range(0, len(plain), 100)])
        singles = self._ids(single)
        joined = np.concatenate([*lines, np.array([], dtype=np.uint32)])
        ends = np.flatnonzero(joined == self.line)
        starts, sizes = np.empty(len(pieces), dtype=np.int64), np.empty(len(pieces), dtype=np.int64)
        starts[~odd] = np.concatenate([[0], ends + 1])[:-1]
        sizes[~odd] = ends - starts[~odd]
        sizes[odd] = [len(ids) for ids in singles]
        starts[odd] = len(joined) + np.cumsum(sizes[odd]) - sizes[odd]
        return np.concatenate([joined, *singles]), starts, sizes

    def _cut(self, texts: list[str]) -> list[np.ndarray]:
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        offsets = words.offsets.to_numpy()
        flat = words.flatten()
        later, heads = flat.dictionary_encode(), flat.take(pa.array(offsets[:-1])).dictionary_encode()
        codes = later.indices.to_numpy().astype(np.int64)
        codes[offsets[:-1]] = heads.indices.to_numpy() + len(later.dictionary)
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), later.dictionary, pa.scalar(" ", pa.large_string()))
        buffer, starts, sizes = self._pieces(pa.concat_arrays([spaced, heads.dictionary]))
        size = sizes[codes]
        ends = np.cumsum(size)
        ids = buffer[np.repeat(starts[codes] - ends + size, size) + np.arange(size.sum())]
        return np.split(ids, ends[offsets[1:-1] - 1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = np.array([not self.cuts or not text or bool(_RUN.search(text)) or any(token in text for token in self.special) for text in texts], dtype=bool)
        out = np.empty(len(texts), dtype=object)
        for chosen, encode in ((whole, self._ids), (~whole, self._cut)):
            for at, ids in zip(np.flatnonzero(chosen), encode([texts[i] for i in np.flatnonzero(chosen)]) if chosen.any() else [], strict=True):
                out[at] = ids
        return out.tolist()


@lru_cache(maxsize=2)
def _library(spec: str) -> LibraryEncoder:
    return LibraryEncoder(spec)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_tokens: int = 2_000_000,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each closed by ``end_id``, in ascending order of the id column.

    ``tokenizer``: a tokenizers JSON file, read on the driver. ``path`` gets one
    row per shard; a shard ends with the document that takes it to
    ``shard_tokens``. A null or empty text is its end id alone. Null ids come
    first; rows that repeat an id all stay. An empty table gives no shard.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library, part, shard = _library(spec.value), TaskContext.get().partitionId(), 0
        keys, texts, held = [], [], 0

        def close() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(texts), library.width)
            sizes = [len(t) for t in texts]
            row = (part, shard, matrix.width, matrix.length, matrix.zeros, matrix.planes.tobytes(), matrix.counts.tobytes(), keys, sizes)
            return pd.DataFrame([row], columns=["part", "shard", "width", "length", "zeros", "planes", "counts", "doc_ids", "sizes"])

        for frame in pieces(frames, "text", 8_000_000):
            named = frame["doc_id"].astype(object).where(frame["doc_id"].notna(), None)
            for key, ids in zip(named, library.encode(frame["text"].tolist()), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                keys.append(key)
                texts.append(ids)
                held += len(ids)
                if held >= shard_tokens:
                    yield close()
                    keys, texts, held, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(run, STORE.format(kind=kind)).write.option("compression", "zstd").parquet(path)


def read_documents(spark, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers,
    taken from the bit planes alone.
    """
    shards = spark.read.parquet(path)
    # One small row per shard; the running sum over them needs them in order.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("first"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = WaveletMatrix(row.length, row.width, row.zeros, row.planes, row.counts).items().astype("<u4")
                ends = np.cumsum(np.asarray(row.sizes, dtype=np.int64))
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, row.sizes, strict=True)]
                yield pd.DataFrame({"part": row.part, "shard": row.shard, "doc_id": pd.Series(list(row.doc_ids), dtype=object),
                                    "inside": ends - row.sizes, "n_tokens": row.sizes, "ids_crc32": sums})

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    found = shards.mapInPandas(run, f"part int, shard int, doc_id {kind}, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
