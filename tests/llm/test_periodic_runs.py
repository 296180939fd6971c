"""Runs of words against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadlens.llm.periodic_runs import collapse_runs, find_runs, run_digests

ROWS = "doc_id bigint, text string, runs string"


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) of every maximal run, by comparing all words at all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, stop, period) for (start, stop), period in found.items())


def made_up(chance: random.Random) -> list[int]:
    """A text of cycles, copies of earlier parts and single words, over few or many different words."""
    letters, words = chance.choice([1, 2, 2, 3, 5, 50]), []
    while len(words) < chance.choice([0, 40, 150, 500]):
        part = [chance.randrange(letters) for _ in range(chance.choice([1, 2, 3, 4, 7, 13, 30, 60]))]
        if words and chance.random() < 0.3:
            at = chance.randrange(len(words))
            part = words[at:at + chance.randrange(1, 150)]
        words += (part * chance.choice([1, 2, 3, 8, 20]))[:chance.choice([10, 100, 400])]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_every_run_is_found(seed):
    chance = random.Random(seed)
    for _ in range(40):
        words = made_up(chance)
        assert [tuple(row) for row in find_runs(np.array(words, dtype=np.int64), len(words)).tolist()] == slow_runs(words)


@pytest.mark.parametrize("cycle", [1, 2, 3, 5, 8])
def test_long_periods_made_of_short_ones(cycle):
    # (1 2 1 2 ... 1)(1 2 1 2 ... 1): the long period shows only where two cycles touch
    inner = list(range(cycle)) * 40 + [0]
    words = inner * 2 + [99] + inner * 3
    assert [tuple(row) for row in find_runs(np.array(words), len(words)).tolist()] == slow_runs(words)


def test_texts_without_repeats(spark):
    cycle = [f"w{i}" for i in range(40)]
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "one two", "x"),
        (5, "no " * 11, "x"), (6, "no " * 12 + "end", "x"), (6, "no " * 12 + "end", "x"),
        (None, " ".join(["so"] + cycle * 3 + ["on"]), "x"), (8, "é é " * 20, "x"),
        (9, "long " + "tail " * 50_000, "x"),
    ]
    docs = spark.createDataFrame(rows, ROWS)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    for doc_id in (1, 2, 3):
        assert (by_id[doc_id].n_words, by_id[doc_id].runs, by_id[doc_id].collapsed) == (0, [], "")
    assert by_id[4].collapsed == "one two"
    assert by_id[5].runs == [] and by_id[5].n_words == 11
    assert by_id[6].collapsed == "no end" and by_id[6].runs[0].asDict() == {"start": 0, "length": 12, "period": 1}
    assert by_id[None].collapsed == " ".join(["so", *cycle, "on"])
    assert by_id[None].runs[0].asDict() == {"start": 1, "length": 120, "period": 40}
    assert by_id[8].collapsed == "é é"  # a no-break space is part of a word
    assert by_id[9].collapsed == "long tail"
    assert collapse_runs(docs.where("doc_id = -1")).count() == 0

    summary = {row.doc_id: row for row in run_digests(collapse_runs(docs)).collect()}
    assert summary[1].n_runs == 0 and summary[1].start is None and summary[1].exponent_milli is None
    assert (summary[None].start, summary[None].length, summary[None].period, summary[None].exponent_milli) == (1, 120, 40, 3000)
