"""Distances of sources against sums over every term in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from roadlens.llm import source_divergence


def slow_audit(rows, least_documents=10, top=10):
    """The definition, term by term: rows are (lang, source, text)."""
    own, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        own[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least_documents]
        groups = {source: counts for (of, source), counts in own.items() if of == lang}
        everything = Counter()
        for counts in groups.values():
            everything.update(counts)

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        shares, whole = {source: share(counts) for source, counts in groups.items()}, share(everything)
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode(), other) for other, q in shares.items() if other != source]
            marks = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode(), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def _check(spark, rows, **settings):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "lang string, source string, text string, n bigint")
    found = [tuple(row) for row in source_divergence.audit_sources(docs, **settings).collect()]
    assert len(found) == len(set(found))
    assert set(found) == slow_audit(rows, **settings)


def test_random_corpus(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 200)  # many small blocks
    chance = random.Random(3)
    words = [f"{a}{b}" for a in "abcdéЖ" for b in "xyzÀ中"] + ["Upper", "UPPER", "don't", "a1b"]
    rows = []
    for i in range(400):
        text = " ".join(chance.choice(words[:chance.choice([5, 34])]) for _ in range(chance.randrange(0, 30)))
        rows.append((chance.choice(["en", "en", "de", None]), f"s{min(i % 17, 6)}" if i % 9 else None, text))
    _check(spark, rows)


def test_odd_tables(spark):
    _check(spark, [])
    _check(spark, [("en", "a", None), ("en", "b", ""), ("en", None, "1 2 3")])  # no term at all
    _check(spark, [("en", "a", "one two"), ("en", "a", "one two"), ("en", "b", None), ("fr", "a", "un")], least_documents=1)
    _check(spark, [("en", "only", "word " * 100_000)], least_documents=1)
