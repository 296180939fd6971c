"""Text quality by compression.

Text compresses best with a dictionary of its own kind. Two zstandard
dictionaries, one trained on good and one on bad labelled texts, compress every
text; the difference of the two sizes over their sum is calibrated to the
chance that the text is good. The calibration also knows how far the text
shrinks at all: one that repeats itself shrinks to little with either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces

DICTIONARY = 112_640  # bytes, the usual size of a trained dictionary
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic weights of what ``measures`` returns."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def measures(self, texts: list[str]) -> np.ndarray:
        good, bad = _compressors(self.good, self.bad)
        raw = [t.encode("utf-8", "replace") for t in texts]
        sizes = np.array([(len(good.compress(x)), len(bad.compress(x)), len(x) + 20) for x in raw], dtype=float).reshape(-1, 3)
        both = sizes[:, 0] + sizes[:, 1]
        shrunk = np.log(both / sizes[:, 2])
        return np.stack([np.ones(len(raw)), 10 * (sizes[:, 1] - sizes[:, 0]) / both, shrunk, shrunk**2], axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ np.array(self.weights), -50, 50)))


@lru_cache(maxsize=4)
def _compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for data in dictionaries:
        held = zstandard.ZstdCompressionDict(data)
        held.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=held, write_dict_id=False, write_content_size=False, write_checksum=False))
    return made


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, texts, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[-DICTIONARY:]


def _logistic(rows: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    beta, pull = np.zeros(rows.shape[1]), 1e-3 * np.eye(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -50, 50)))
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + pull, rows.T @ (weight * (y - p)) - pull @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(beta.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_bytes: int = 16_000_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on about ``per_class`` labelled texts of each class, and ``max_bytes`` of them in all.

    Texts are picked by a hash of their id. Half of them make the dictionaries,
    the other half the calibration, weighted by how common each class is.
    ``labels`` has the id and 1 (good) or 0 (bad); null labels are left out.
    """
    rated = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in rated.groupBy("label").count().collect()}
    if not sizes:
        return QualityModel(b"", b"")
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_class / n))])
    picked = F.broadcast(rated.where(draw < share[F.col("label")]))  # 2 * per_class small rows
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(picked, "id")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    again = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1_000_003)) / 1_000_003
    rows = texts.where(again < min(1.0, max_bytes / max(1, total))).orderBy("id").toPandas()
    half = np.arange(len(rows)) % 2 == 0
    label = rows["label"].to_numpy()
    train = [[t.encode() for t in rows["text"][half & (label == k)] if t] for k in (1, 0)]
    model = QualityModel(*(_dictionary(t) if t else b"" for t in train))
    common = np.array([sizes.get(k, 0) / sum(sizes.values()) / max(1, (label[~half] == k).sum()) for k in (0, 1)])
    weights = _logistic(model.measures(rows["text"][~half].tolist()), label[~half].astype(float), common[label[~half]] * (~half).sum())
    return QualityModel(model.good, model.bad, weights)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance (0 to 1) that each whole text is good: ``doc_id`` and ``score``.

    A null or empty text gets the score of a text that tells nothing. Rows may
    repeat and ids may be null. Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text"):
            yield frame[["doc_id"]].assign(score=sent.value.scores(frame["text"].tolist()))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(run, f"doc_id {kind}, score double")
