"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One binary classifier per bit tells
the languages on its one side from those on the other by character n-grams; the
words are far apart, so a few wrong bits don't change the nearest codeword. Bits
count by how well their classifier separates its two sides (loss weighting). A
text about as near to two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces

GRAM = 3
BUCKETS = 1 << 16
UNKNOWN = "und"
_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def codewords(n: int) -> np.ndarray:
    """``n`` words of +1 and -1, any two of which differ in half their bits or more (Hadamard rows)."""
    size = 1 << int(n).bit_length()
    rows, cols = np.arange(1, n + 1)[:, None], np.arange(1, size)[None, :]
    return (1 - 2 * (np.bitwise_count(rows & cols) & 1)).astype(np.int8)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of letters, the text each belongs to, and the letters of each text.

    Everything but letters counts as one space; n-grams of no letters are left out.
    """
    codes = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    lengths = np.array([len(t.lower()) for t in texts], dtype=np.int64)
    owner = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths + 1)]).astype(np.int32)
    letter = _LETTER[np.minimum(codes, 0xFFFF)]
    for c in np.unique(codes[codes > 0xFFFF]):
        letter[codes == c] = chr(c).isalpha()
    kept = letter | np.concatenate([[True], letter[:-1]])  # a run of others becomes one space
    codes, owner, letter = np.where(letter, codes, 32)[kept], owner[kept], letter[kept]
    mixed, full = np.zeros(max(0, len(codes) - GRAM + 1), dtype=np.uint32), np.zeros(max(0, len(codes) - GRAM + 1), dtype=bool)
    for k in range(GRAM):
        part = slice(k, len(codes) - GRAM + 1 + k)
        mixed = (mixed ^ codes[part]) * np.uint32(0x9E3779B1)
        full |= letter[part]
    own = owner[1 : len(codes) - GRAM + 2]  # the middle letter's text
    same = full & (own == owner[GRAM - 1 : len(codes)]) | full & ~letter[GRAM - 1 :]
    hashed = (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B) >> np.uint32(16)
    return hashed[same].astype(np.int64), own[same], np.bincount(owner[letter], minlength=len(texts))


@dataclass
class LanguageModel:
    """Codewords, n-gram weights of the binary classifiers, and the weight of each bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str], margin: float) -> pd.DataFrame:
        found, owner, letters = grams(texts)
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "ambiguous": True})
        counts = np.bincount(owner, minlength=len(texts))
        votes = np.zeros((len(texts), self.words.shape[1]))
        for start in range(0, len(found), 1 << 20):
            part = slice(start, start + (1 << 20))
            first = np.flatnonzero(np.diff(owner[part], prepend=-1))
            np.add.at(votes, owner[part][first], np.add.reduceat(self.weights[found[part]], first, axis=0))
        votes *= (np.minimum(counts, 50) / np.maximum(counts, 1))[:, None]  # long texts are sure, not endlessly so
        loss = (np.logaddexp(0, -votes[:, None, :] * self.words[None]) * self.trust).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likely /= likely.sum(axis=1, keepdims=True)
        best = np.sort(likely, axis=1)
        gap = best[:, -1] - (best[:, -2] if len(self.languages) > 1 else 0)
        known = letters > 0
        return pd.DataFrame({
            "lang": np.where(known, np.array(self.languages, dtype=object)[loss.argmin(axis=1)], UNKNOWN),
            "score": np.where(known, best[:, -1], 0.0), "ambiguous": ~known | (gap < margin),
        })


def fit_languages(labelled: DataFrame, per_language: int = 3000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` texts of every language, picked by a hash of their id.

    Rows without a language are left out. N-grams are counted on the executors;
    the driver gets one count per language and n-gram bucket.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, 0)), np.empty(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 2_000_000):
            for lang, part in frame.groupby("lang"):
                seen = np.bincount(grams(part["text"].tolist())[0], minlength=BUCKETS)
                at = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "gram": at, "n": seen[at]})

    counted = sample.mapInPandas(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS))
    np.add.at(counts, (counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), counted["gram"].to_numpy(dtype=int)), counted["n"].to_numpy())
    share_of = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    words = codewords(len(languages))
    weights, trust = np.zeros((BUCKETS, words.shape[1]), dtype=np.float32), np.ones(words.shape[1])
    for bit in range(words.shape[1]):
        sides = [share_of[words[:, bit] == s].mean(axis=0) if (words[:, bit] == s).any() else np.full(BUCKETS, 1 / BUCKETS) for s in (1, -1)]
        weights[:, bit] = np.log(sides[0] / sides[1])
        trust[bit] = ((sides[0] - sides[1]) * weights[:, bit]).sum()
    return LanguageModel(languages, words, weights, trust / trust.mean() / words.shape[1] * 4)


def identify(docs: DataFrame, model: LanguageModel, margin: float = 0.2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` (0 to 1) is the share of the nearest codeword; ``ambiguous`` says
    that its lead over the next is under ``margin``. A null text, or one without
    a letter, is ``und`` with score 0. Rows may repeat and ids may be null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text", 1_000_000):
            yield pd.concat([frame[["doc_id"]], sent.value.predict(frame["text"].tolist(), margin).rename(columns={"lang": "lang_pred"})], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def language_udf(model: LanguageModel, spark: SparkSession):
    """A column function that names a text's language, for filters that keep a table's other columns."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        found = [sent.value.predict(part["text"].tolist(), 0.0)["lang"] for part in pieces([texts.to_frame("text")], "text", 1_000_000)]
        return pd.concat(found, ignore_index=True) if found else pd.Series([], dtype=str)

    return language


def fold(key: Column, folds: int) -> Column:
    """A row's fold by the checksum of its id, for held-out measurements."""
    return F.crc32(key.cast("string").cast("binary")) % folds
