"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

Merging pairs in rank order costs more than linear time. Instead, an
Aho-Corasick automaton over the vocabulary finds every token that matches at
every position of a word in one scan. The encoder takes the longest match whose
border with the token before it survives all merges (the pair-compatibility
table), and steps back where no match does. The result equals that of the
merges. Decoding copies each id's bytes out of one buffer by its offset.

Texts are cut at single spaces first: a word with the space before it encodes
alike wherever it stands, so a worker remembers words, each as its ids joined by
commas: one short text takes a third of the room of both results.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces

# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space before white space: the run is one unit, so such a text isn't cut at spaces.
_RUN = re.compile(r" \s")
KEPT_WORDS = 500_000
LONG_WORD = 200  # letters from which on a word is not remembered
RECENT_WORDS = 120_000  # words and pairs that an encoder has met lately, and as many from before


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordCache(dict):
    """Remembers ``make(word)`` for up to ``limit`` words, then starts afresh. Long words are made anew each time."""

    def __init__(self, make, limit: int = KEPT_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(word) > LONG_WORD:
            return self.make(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = out = self.make(word)
        return out


class RecentCache(WordCache):
    """Holds up to twice ``limit`` words. When half of it is full, words not met since the last time go, so common ones stay."""

    def __init__(self, make, limit: int = RECENT_WORDS):
        super().__init__(make, limit)
        self.before: dict = {}

    def __missing__(self, word):
        out = self.before.get(word)
        if out is None:
            out = self.make(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.before = dict(self)
                super().clear()
            self[word] = out
        return out

    def clear(self) -> None:
        super().clear()
        self.before = {}


class PairEncoder:
    """Encodes and decodes with one byte-level vocabulary (the JSON text of a tokenizer file)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        words = {i: bytes(letters[c] for c in w) for w, i in vocab.items() if i not in self.special.values()}
        words |= {i: w.encode() for w, i in self.special.items()}
        self.size = np.array([len(words.get(i, b"")) for i in range(max(words) + 1)], dtype=np.int64)
        self.offset = np.concatenate([[0], np.cumsum(self.size)])[:-1]
        self.buffer = np.frombuffer(b"".join(words.get(i, b"") for i in range(len(self.size))), dtype=np.uint8)

        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ids, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.joined[ids] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = ids, rank
        self.finder = ahocorasick.Automaton()
        self.length = self.size.tolist()
        for i, w in words.items():
            if w and i not in self.special.values():
                self.finder.add_word(w.decode("latin-1"), i)
        self.finder.make_automaton()
        self.longest = max(self.length)
        known = {w: i for i, w in words.items() if self.length[i] and i not in self.special.values()}
        self.shorter = [-1] * len(self.length)  # the longest token that begins a token
        for w, i in known.items():
            self.shorter[i] = next((known[w[:n]] for n in range(len(w) - 1, 0, -1) if w[:n] in known), -1)
        self.pairs = RecentCache(lambda pair: self._border_holds(*pair))
        self.first = RecentCache(self._units)
        self.later = RecentCache(lambda word: self._units(" " + word))

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether no merge ever bridges the border between two neighbouring tokens.

        Takes back the merges that built the two tokens, latest first. A merge
        across the border that ranks before the one just taken back would have
        come first. Of equal merges the left one comes first.
        """
        limit = len(self.joined)
        while True:
            if self.joined.get((left, right), limit) < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, limit = self.parts[left][1], a
            else:
                right, limit = self.parts[right][0], b + 1

    def forget(self) -> None:
        """Let go of all remembered words and pairs."""
        for cache in (self.pairs, self.first, self.later):
            cache.clear()

    def _matches(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """The longest token at ``at``, then the longest one after it, and so on, each as the second of a pair."""
        return self.finder.iter_long(text, at) if len(text) <= 4 * self.longest else self._stretches(text, at)

    def _stretches(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """As ``_matches``, for a long word.

        The automaton sees a stretch of a few tokens' length at a time, so
        starting anew costs the same in a long word as in a short one.
        """
        while at < len(text):
            stretch = text[at:at + 4 * self.longest]
            surely = len(text) if at + len(stretch) == len(text) else at + len(stretch) - self.longest
            for match in self.finder.iter_long(stretch):
                yield match
                at += self.length[match[1]]
                if at > surely:  # a longer match could reach beyond the stretch
                    break

    def merge(self, word: bytes) -> list[int]:
        """Ids of one unit of text, as the merges would leave it."""
        length, shorter, pairs, size = self.length, self.shorter, self.pairs, len(word)
        text = word.decode("latin-1")
        ahead = self._matches(text, 0)
        out: list[int] = []
        closed: set[int] = set()
        at, token = 0, next(ahead)[1]
        while at < size:
            best = token
            while token >= 0 and (at + length[token] in closed or out and not pairs[out[-1], token]):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += length[token]
                if at < size:
                    if token != best:
                        ahead = self._matches(text, at)
                    token = next(ahead)[1]
            else:
                closed.add(at)
                token = out.pop()
                at -= length[token]
        return out

    def _units(self, text: str) -> str:
        found = SPLIT.findall(text)
        if len(found) == 1:
            return ",".join(map(str, self.merge(text.encode())))
        return ",".join([self.later[unit[1:]] if unit[0] == " " else self.first[unit] for unit in found])

    def _plain(self, text: str) -> list[str]:
        if _RUN.search(text):
            return [self._units(text)]
        head, *rest = text.split(" ")
        return [*([self.first[head]] if head else []), *map(self.later.__getitem__, rest)]

    def encode(self, text: str) -> tuple[str, np.ndarray]:
        """The ids of a text, joined by commas and as an array. Special tokens in it count as such."""
        found: list[str] = []
        for part in self._cut.split(text) if self._cut and self._cut.search(text) else [text]:
            if part in self.special:
                found.append(str(self.special[part]))
            elif part:
                found += self._plain(part)
        said = ",".join(found)
        return said, np.fromstring(said, dtype=np.uint32, sep=",")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of a text from its ids."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.buffer[np.repeat(self.offset[ids] - ends + size, size) + np.arange(size.sum())].tobytes()


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PairEncoder:
    return PairEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: its ids and the digests of both.

    ``tokenizer``: path of a byte-level BPE file (JSON), read on the driver and
    sent to the tasks (a few MB, whatever the corpus). Returns ``doc_id`` (the
    id, under this name), ``n_tokens``, ``ids`` (array<int>, unless ``with_ids`` is
    false), ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded UTF-8 text). A null or empty text has no ids; rows that repeat stay, and so
    do null ids. Other columns are not read.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _encoder(spec.value)
        for frame in pieces(frames, "text", 1_000_000):
            rows = []
            for text in frame["text"]:
                said, ids = coder.encode(text)
                rows.append((len(ids), ids.astype(np.int32) if with_ids else None, hashlib.sha256(said.encode()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids", "ids_sha256", "decoded_sha256"])
            yield pd.concat([frame[["doc_id"]], out if with_ids else out.drop(columns="ids")], axis=1)
        coder.forget()  # the worker lives on, and later tasks need its memory

    ids = "ids array<int>, " if with_ids else ""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, n_tokens bigint, {ids}ids_sha256 string, decoded_sha256 string"
    )
