"""How many word pieces a text has, without building the pieces.

Greedy word pieces take the longest vocabulary entry at each point. Tried
naively, that reads parts of a word again and again. Here every node of the
vocabulary trie knows where matching goes on when its next letter has no edge
(the failure link) and how many finished pieces that step takes off, so one
pass over the word's letters adds up the count.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces
from roadlens.llm.bpe import _RUN, SPLIT, WordCache, _byte_letters


class PieceCounter:
    """Counts greedy longest-match pieces of byte strings over a vocabulary."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        whole = [False]
        for word in vocabulary:
            node = 0
            for byte in word:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    whole.append(False)
                node = self.edges[node][byte]
            whole[node] = node > 0
        self.fail = [-1] * len(self.edges)  # -1: no way on, the word can't be split
        self.popped = [0] * len(self.edges)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.edges[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    at, taken = self.fail[parent], self.popped[parent]
                    while at >= 0 and byte not in self.edges[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.edges[at][byte], taken
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of one word; one, if the vocabulary can't cover it."""
        edges, fail, popped, node, total = self.edges, self.fail, self.popped, 0, 0
        for byte in word:
            while byte not in edges[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = edges[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


class TextCounter:
    """Adds up the pieces of a text's words, each distinct word counted once."""

    def __init__(self, spec: str):
        letters = _byte_letters()
        vocabulary = json.loads(spec)["model"]["vocab"]
        self.counter = PieceCounter(bytes(letters[c] for c in word) for word in vocabulary if all(c in letters for c in word))
        self.later = WordCache(lambda word: self._units(" " + word))

    def _units(self, text: str) -> int:
        return sum(self.counter.count(unit.encode()) for unit in SPLIT.findall(text))

    def count(self, text: str) -> int:
        if _RUN.search(text):
            return self._units(text)
        head, *rest = text.split(" ")
        return self._units(head) + sum(map(self.later.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(spec: str) -> TextCounter:
    return TextCounter(spec)


def count_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Greedy word pieces of every whole text: ``doc_id`` and ``n_pieces``.

    ``tokenizer``: path of a byte-level vocabulary file (JSON), read on the
    driver. Words are the units such a vocabulary splits a text into, each with
    the space before it. A null or empty text has none. Rows may repeat and ids
    may be null. Other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(spec.value)
        for frame in pieces(frames, "text"):
            yield frame[["doc_id"]].assign(n_pieces=[counter.count(text) for text in frame["text"]])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(run, f"doc_id {kind}, n_pieces bigint")
