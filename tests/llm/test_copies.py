"""Exact copies, near copies, repeated strings and benchmark passages against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, exact_dedup, ngram_join, repeated_spans

SCHEMA = "doc_id bigint, text string, n bigint, digest string, key int, kept boolean"  # names that operators use themselves


def _docs(spark, texts, start=1):
    return spark.createDataFrame([(k, t, k, "x", 1, None) for k, t in enumerate(texts, start)], SCHEMA)


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_words(rng, n) for n in (1, 2, 5, 9, 40, 60, 120, 300)]
    out = [" ".join(w) for w in base]
    for words in base[3:]:
        for _ in range(6):  # near copies with a few changed words
            changed = list(words)
            for _ in range(rng.randrange(1, 4)):
                changed[rng.randrange(len(changed))] = "other"
            out.append(" ".join(changed))
    return [*out, *out[:4], None, "", " \t ", "Ünïcode Wörter ÄÖ", "a" * 5000]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_digest, lambda text: F.substring(F.unhex(F.sha2(text, 256)), 1, 0)])
def test_exact_duplicates(spark, texts, digest):
    groups = defaultdict(list)
    for k, t in enumerate(texts, 1):
        groups[t or ""].append(k)
    want = sorted((k, max(g), len(g), k == max(g)) for g in groups.values() for k in g)
    found = exact_dedup.exact_duplicates(_docs(spark, texts), digest)  # the second digest is the same for all texts
    assert sorted(tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept").collect()) == want


def test_registry_goes_on(spark, scratch):
    rows = "digest binary, id bigint, file string"
    for ids in ([1, 2], [7], []):
        spark.createDataFrame([(b"d", k, f"f{k}") for k in ids], rows).write.mode("append").parquet(f"{scratch}/new")
        exact_dedup.register(spark, f"{scratch}/new", f"{scratch}/registry")
    assert [tuple(r)[1:] for r in exact_dedup.registered(spark, f"{scratch}/registry").collect()] == [(7, "f7", 3)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_groups(spark, texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else t)
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = [(k + 1, len(sets[k]), group[k] + 1) for k in range(len(sets))]
    found = ngram_join.similar_groups(_docs(spark, texts), words, percent)
    assert sorted(tuple(r) for r in found.collect()) == want


def test_similar_groups_in_parts(spark, texts, monkeypatch):
    whole = sorted(ngram_join.similar_groups(_docs(spark, texts)).collect())
    monkeypatch.setattr(ngram_join, "PART", 2)
    assert sorted(ngram_join.similar_groups(_docs(spark, texts)).collect()) == whole


@pytest.mark.parametrize("shard", [1_500_000, 600])
def test_repeated_strings(spark, texts, shard, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD", shard)
    length, raws = 60, [(t or "").encode() for t in texts]
    often = Counter(r[k : k + length] for r in raws for k in range(len(r) - length + 1))
    want = []
    for number, raw in enumerate(raws, 1):
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - length + 1):
            if often[raw[k : k + length]] > 1:
                gone[k : k + length] = True
        want.append((number, len(raw), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(raw, np.uint8)[~gone])))
    found = repeated_spans.remove_repeats(_docs(spark, texts), length, width=20).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found) == want


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [" ".join(_words(rng, n, 60)) for n in (25, 12, 10, 4, 1)] + [None, "", "..."]
    docs = [" ".join(_words(rng, 80, 60)) for _ in range(30)] + [None, "", "W1, w2"]
    for k in range(8):
        item = items[k % 4].split()
        docs.append(" ".join([*_words(rng, 9), *item[: 8 + 2 * k], *_words(rng, 9)]).upper())
    cut = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in docs]
    want = []
    for number, words in enumerate(cut, 1):
        hit, which = set(), set()
        for item_id, item in enumerate(items, 1):
            parts = re.findall(r"\w+", item or "")
            size = min(10, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if parts else set()
            for k in range(len(words)):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    which.add(str(item_id))
        want.append((number, len(words), len(hit), sorted(which)))
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id bigint, text string")
    found = decontaminate.contamination(_docs(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found) == want


def test_nearly_a_passage(spark):
    item = [f"t{k}" for k in range(12)]
    text = ["start", *item[:11], "end"]
    text[4] = "changed"
    docs, items = _docs(spark, [" ".join(text)]), spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = [tuple(r) for r in decontaminate.find_passages(docs, items, near=7).collect()]
    assert found
    assert all(not r[-1] for r in found)
    assert [tuple(r) for r in decontaminate.find_passages(docs, items).collect()] == [(1, 1, 1, 10, False)]
    row = decontaminate.contamination(docs, items).first()
    assert (row["n_hit"], row["n_near"]) == (0, 1)


@pytest.mark.parametrize("near", [8, 7])
def test_any_words_of_a_passage_may_differ(spark, near):
    item, texts, want = [f"t{k}" for k in range(10)], [], []
    for n in range(1, 5):
        for gone in itertools.combinations(range(10), n):
            texts.append(" ".join(["start", *("changed" if k in gone else t for k, t in enumerate(item)), "end"]))
            want += [len(texts)] if 10 - n >= near else []
    items = spark.createDataFrame([(1, " ".join(item)), (2, "none of these"), (3, "elsewhere")], "item_id bigint, text string")
    found = decontaminate.find_passages(_docs(spark, texts), items, near=near).select("doc_id", "item_id", "exact").distinct().collect()
    assert sorted(tuple(r) for r in found) == [(k, 1, False) for k in want]


def test_empty_tables(spark):
    none, items = _docs(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert ngram_join.similar_groups(none).isEmpty()
    assert repeated_spans.remove_repeats(none).isEmpty()
    assert decontaminate.contamination(none, items).isEmpty()
    assert [r.n_hit for r in decontaminate.contamination(_docs(spark, ["a b", None]), items).collect()] == [0, 0]
