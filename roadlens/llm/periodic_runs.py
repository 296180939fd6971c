"""Stretches of text that repeat themselves: all maximal runs of words, and texts without the repeats.

A run is a stretch of consecutive words whose smallest period q fits into it
at least twice, and which no neighbouring word prolongs with the same period.
Boilerplate loops, stuck generators and pasted lists are such runs.

Periods under ``DIRECT`` come from comparing each word with the word q places
on. Longer ones come from string synchronising sets (Kempa and Kociumaka, 2019),
one for each length t = 4, 8, 16, ...:

1. every stretch of t words has a hash; a place is in the set if the least hash
   among it and the next t places stands at either end. Equal surroundings of
   2t words thus choose equal places, a few in every t words;
2. two places in the set with equal surroundings, 3t to 6t words apart, propose
   that distance as a period. In a run with such a period, one pair at least
   lies whole;
3. stretches with a period of t/3 or less would put too many places into the
   set, so they are left out. They are runs of shorter periods, known by then. A
   longer run made only of such stretches joins two of them that touch, and the
   shift between their cycles gives its possible periods;
4. each proposal is prolonged to both sides as far as the words agree, and stays
   if it holds its period twice.

A run proposed with a multiple of its period has the same ends as the true one,
so the smallest period for each pair of ends is right. Words are compared by
number; longer stretches by hashes of 62 or 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import pieces

DIRECT = 12
_PRIMES = ((2147483647, 1000003019), (2147483629, 1234567891))  # modulus and base of each prefix hash
_OUT_OF_SET = np.uint64(2**64 - 1)
_RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


class _Prefixes:
    """Prefix hashes of a row of numbers, to compare any two stretches of it."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.tables = []
        for prime, base in _PRIMES:
            power = np.ones(self.size + 1, dtype=np.int64)
            done, step = 1, base
            while done <= self.size:
                count = min(done, self.size + 1 - done)
                power[done:done + count] = power[:count] * step % prime
                done, step = done * 2, step * step % prime
            sums = np.concatenate(([0], np.cumsum((words + 1) * power[:-1] % prime) % prime))
            self.tables.append((prime, power, sums))

    def _equal(self, low: np.ndarray, gap: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` numbers from ``low`` on equal those ``gap`` places further."""
        same = np.ones(len(low), dtype=bool)
        for prime, power, sums in self.tables:
            first = (sums[low + length] - sums[low]) % prime
            second = (sums[low + gap + length] - sums[low + gap]) % prime
            same &= first * power[gap] % prime == second
        return same

    def prolong(self, at: np.ndarray, gap: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """The ends of the stretch around ``at`` in which numbers ``gap`` apart are equal."""
        start, stop = at.copy(), at + gap
        length = 1 << max(longest, 1).bit_length()
        while length:
            fits = np.flatnonzero(start >= length)
            start[fits[self._equal(start[fits] - length, gap[fits], length)]] -= length
            fits = np.flatnonzero(stop + length <= self.size)
            stop[fits[self._equal(stop[fits] - gap[fits], gap[fits], length)]] += length
            length //= 2
        return start, stop


def _close_runs(words: np.ndarray) -> np.ndarray:
    """Rows of (start, end, period) for all periods under ``DIRECT``."""
    found = []
    for period in range(1, DIRECT):
        same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
        same[1:-1] = words[:-period] == words[period:] if len(words) > period else 0
        edges = np.flatnonzero(np.diff(same))
        start, stop = edges[::2], edges[1::2] + period
        keep = stop - start >= 2 * period
        found.append(np.column_stack((start[keep], stop[keep], np.full(keep.sum(), period))))
    return np.concatenate(found).astype(np.int64)


def _synchronised_pairs(hashes: np.ndarray, contexts: np.ndarray, t: int, tight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal surroundings in the synchronising set for length ``t``."""
    size = len(hashes)
    marks = np.zeros(size + 1, dtype=np.int64)
    np.add.at(marks, tight[:, 0], 1)
    np.add.at(marks, np.minimum(tight[:, 1] - t + 1, size), -1)
    keys = np.where(np.cumsum(marks[:-1]) > 0, _OUT_OF_SET, hashes)
    least, width = keys, 1
    while width < t:  # t is a power of two
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:-1], least[1:])
    chosen = np.flatnonzero((least != _OUT_OF_SET) & ((keys[:-t] == least) | (keys[t:] == least)))
    around = contexts[chosen]
    order = np.argsort(around, kind="stable")
    places, around = chosen[order], around[order]
    at, gaps = [], []
    for lag in range(1, len(places)):
        gap = places[lag:] - places[:-lag]
        near = (around[lag:] == around[:-lag]) & (gap < 6 * t)
        if not near.any():
            break
        near &= gap >= 3 * t
        at.append(places[:-lag][near])
        gaps.append(gap[near])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *at]), np.concatenate([none, *gaps])


def _touching_pairs(hashes: np.ndarray, t: int, tight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances proposed by tightly periodic stretches of equal cycles that touch."""
    wide = tight[(tight[:, 1] - tight[:, 0] >= 3 * t - 1) & (tight[:, 2] > 1)]
    wide = wide[np.lexsort((wide[:, 0], wide[:, 2]))]
    left, right = wide[:-1], wide[1:]
    touch = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1])
    at, gaps = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for (a1, b1, cycle), (a2, b2, _) in zip(left[touch], right[touch], strict=True):
        first = a1 + np.argmin(hashes[a1:a1 + cycle])
        second = a2 + np.argmin(hashes[a2:a2 + cycle])
        if hashes[first] != hashes[second]:
            continue
        gap = np.arange(3 * t + (second - first - 3 * t) % cycle, 6 * t, cycle)
        low = np.maximum(a1, a2 - gap)
        fits = np.minimum(b1, b2 - gap) - low >= gap
        at.append(low[fits])
        gaps.append(gap[fits])
    return np.concatenate(at), np.concatenate(gaps)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All maximal runs in a row of numbers as rows of (start, end, period), in order of start.

    ``longest`` is a length that no run exceeds, such as that of the longest text in the row.
    """
    words = np.asarray(words, dtype=np.int64)
    runs = _close_runs(words)
    if longest >= 2 * DIRECT:
        prefixes = _Prefixes(words)
        with np.errstate(over="ignore"):
            hashes = _scatter(words.astype(np.uint64))
            t = 1
            while 6 * t <= longest and 2 * t <= len(words):
                contexts = _scatter(hashes[:-t] * np.uint64(0x9E3779B97F4A7C15) + hashes[t:])
                if 3 * t >= DIRECT:
                    tight = runs[(runs[:, 2] <= t // 3) & (runs[:, 1] - runs[:, 0] >= t)]
                    proposals = [_synchronised_pairs(hashes, contexts, t, tight), _touching_pairs(hashes, t, tight)]
                    at, gap = (np.concatenate(column) for column in zip(*proposals, strict=True))
                    start, stop = prefixes.prolong(at, gap, longest)
                    found = np.column_stack((start, stop, gap))[stop - start >= 2 * gap]
                    runs = np.concatenate((runs, np.unique(found, axis=0)))
                hashes, t = contexts, 2 * t
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[1:] = (runs[1:, 0] == runs[:-1, 0]) & (runs[1:, 1] == runs[:-1, 1])
    return runs[~repeated]


def _scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range; equal ones stay equal, and different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs_of_texts(texts: pd.Series, least: int) -> tuple[list, list, list]:
    """Runs, remaining text and word count of every text."""
    words = [text.encode("utf-8", "replace").split() for text in texts]  # bytes split at ASCII white space only
    counts = np.array([len(found) for found in words], dtype=np.int64)
    # One row of numbers for all texts: each ends with a number of its own, so that no run leaves it.
    numbers, known = pd.factorize(np.array([word for found in words for word in found] or [b""], dtype=object))
    ends = np.cumsum(counts)
    row = np.insert(numbers[:ends[-1]], ends, len(known) + np.arange(len(counts)))
    runs = find_runs(row, int(counts.max()))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    firsts = ends - counts + np.arange(len(counts))
    marks = np.zeros(len(row) + 1, dtype=np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 1], -1)
    dropped = np.cumsum(marks[:-1]) > 0
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    listed, kept = [], []
    for i, (first, found) in enumerate(zip(firsts, words, strict=True)):
        own = runs[bounds[i]:bounds[i + 1]]
        listed.append([{"start": int(a - first), "length": int(b - a), "period": int(q)} for a, b, q in own])
        if len(own):
            found = [word for word, gone in zip(found, dropped[first:first + len(found)], strict=True) if not gone]
        kept.append(b" ".join(found).decode("utf-8"))
    return listed, kept, counts.tolist()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Words are stretches between ASCII white space. Runs have ``least`` words or
    more. Returns one row per row of ``docs``: the id, ``n_words``, ``runs``
    (start, length and period in words, by start and period) and ``collapsed``, the
    words left, joined by one space. A word goes if any run holds it after that
    run's first period. A null or empty text has no words, no runs and an empty
    ``collapsed``. Null and repeated ids are kept as they are; other columns are ignored.

    Texts stay in their partition. A task holds about four million characters at
    a time, or one longer text.
    """

    def find(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, "text"):
            runs, collapsed, counts = _runs_of_texts(frame["text"], least)
            yield pd.DataFrame({"id": frame["id"], "n_words": counts, "runs": runs, "collapsed": collapsed})

    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = source.mapInPandas(find, f"id {id_type}, n_words bigint, runs {_RUN}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summary of :func:`collapse_runs`: the number of runs, the longest, and digests of runs and texts.

    The longest run has nulls where there is none; on a tie the first, then the one of smaller period, counts.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.array_max(order)).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("top.s")).alias("start"), F.col("top.n").alias("length"), (-F.col("top.p")).alias("period"),
        F.floor(F.lit(1000) * F.col("top.n") / -F.col("top.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
