"""Tokens by round trip and against the tokenizers library, classifiers by held-out accuracy.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import bpe, html_blocks, language_id, piece_counts, quality, queries, token_store

ODD = [None, "", " ", "a", "a  b   c\n \n d", "<|endoftext|>", "x<|endoftext|> y", "don't 'S 12½ ٣ \U0001f600 é́ z", "=" * 300, "ab " * 4000, "a" * 30_000]


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, 0, "s") for k, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int, score string")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.vocabulary())


def test_encoder_equals_library(spark, library, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = {r.doc_id: r for r in bpe.encode_documents(_docs(spark, texts), queries.vocabulary()).collect()}
    assert [found[k].ids for k in range(len(texts))] == ids
    coder = bpe.PairEncoder(open(queries.vocabulary(), encoding="utf-8").read())
    assert all(coder.decode(np.array(i, dtype=np.int64)).decode() == (t or "") for i, t in zip(ids, texts, strict=True))


def test_encoder_remembers_few_words(library):
    coder = bpe.PairEncoder(open(queries.vocabulary(), encoding="utf-8").read())
    rng = random.Random(3)
    for _ in range(40):
        text = " ".join(["the", *("".join(rng.choices("abcdefgh", k=9)) + rng.choice(["", ",", "'s"]) for _ in range(10_000)), "the"])
        said, ids = coder.encode(text)
    assert said == ",".join(map(str, ids)) and ids.tolist() == library.encode(text, add_special_tokens=False).ids
    held = [cache for cache in vars(coder).values() if isinstance(cache, bpe.WordCache)]
    assert sum(len(cache) + len(getattr(cache, "before", ())) for cache in held) < 3 * 2 * bpe.RECENT_WORDS
    assert "the" in coder.later
    coder.forget()
    assert not any(len(cache) + len(getattr(cache, "before", ())) for cache in held)


def test_token_store(spark, library, scratch):
    texts, want, start = [*ODD, *ODD], [], 0
    token_store.write_tokens(_docs(spark, texts), queries.vocabulary(), f"{scratch}/tokens", shard_tokens=500)
    for k, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_store.read_documents(spark, f"{scratch}/tokens").collect()) == want


@pytest.mark.parametrize("n", [0, 1, 511, 512, 1500])
def test_wavelet_matrix(n):
    ids = np.random.default_rng(n).integers(0, 40, n) * 1000
    matrix = token_store.WaveletMatrix.build(ids, 16)
    assert matrix.items().tolist() == ids.tolist() == [matrix[k] for k in range(n)]
    for value in (0, 5000, 7, 70_000):
        assert matrix.count(value) == (ids == value).sum()
        assert matrix.count(value, n // 2) == (ids[: n // 2] == value).sum()
        assert matrix.locate(value).tolist() == np.flatnonzero(ids == value).tolist()


def test_piece_counts():
    rng = random.Random(1)
    for _ in range(500):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        counter = piece_counts.PieceCounter(vocabulary)
        word, at, pieces = bytes(rng.choices(b"abcd", weights=(9, 9, 9, 1), k=rng.randint(0, 12))), 0, 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
            at, pieces = (len(word), 1) if end is None else (end, pieces + 1)
            if end is None:
                break
        assert counter.count(word) == pieces


def test_piece_counts_of_documents(spark):
    found = {r.doc_id: r.n_pieces for r in piece_counts.count_pieces(_docs(spark, ODD), queries.vocabulary()).collect()}
    assert found[0] == found[1] == 0
    assert found[3] == 1


def test_page_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a> <a href=/a>All</a></nav>
      <div class="cookie-notice">We use cookies on this made-up page for many good reasons, as every page does today.</div>
      <article><h1>Head &amp; line</h1><p>First  <b>words</b>\n of it.<p>A &lt;tag&gt; and <a href=/x>one link</a> in a longer sentence.</p>
      <section class="comments"><p>I read this with great joy and will come again tomorrow.</p></section></article>
      <footer>&copy; nobody</footer><script>var a = "<p>no</p>";</script></body></html>"""
    assert html_blocks.main_text(page) == "Head & line\n\nFirst words of it.\n\nA <tag> and one link in a longer sentence."
    for broken in ("", "<", "<p", "</p></div>", "<script>", "<!--", "&#xZZ;", "<a" * 1000):
        assert isinstance(html_blocks.main_text(broken), str)


ARTICLE = "<h1>A made-up head line</h1><p>" + "Many plain words of a made-up article. " * 6 + "</p><p>" + "More of the same made-up article. " * 7 + "</p>"


@pytest.mark.parametrize("page", [
    "<body><form id=all><nav><a href=/>Home</a></nav><article>{}</article></form></body>",
    "<body><form id=all><nav><a href=/>Home</a></nav><div>{}</div></form></body>",
    "<body><div class='page has-sidebar'><article>{}</article><div class=sidebar><p>Read our other made-up pages too.</p></div></div></body>",
    "<body><main><div class=no-sidebar><div>{}</div></div></main></body>",
    "<body><div class=has-comments><article>{}</article><div class=comments><article><p>I like this made-up page.</p></article></div></div></body>",
    "<html><head><title>T</title><body><article>{}</article>",
    "<html><head><title>T</title><noscript><div>Scripts are off.</div></noscript><article>{}</article>",
])
def test_article_in_a_wrapper(page):
    assert html_blocks.main_text(page.format(ARTICLE)) == html_blocks.main_text(f"<article>{ARTICLE}</article>") != ""


@pytest.mark.parametrize("size", [12, 20, 30, 60])
def test_short_blocks_of_a_plain_page(size):
    long = " ".join(["word"] * size)
    parts = ["A made-up head line", long, "Part two", long, long, "So it ends."]
    page = "<body><div><a href=/>Home</a></div><div>" + "".join(f"<p>{t}</p>" for t in parts) + "</div><div><a href=/a>All pages</a></div>"
    assert html_blocks.main_text(page) == "\n\n".join(parts)


LONG = "This made-up paragraph of the article has enough words to be taken for text by any reader of it."


@pytest.mark.parametrize(("body", "parts"), [
    ("<div><p>{0}</p><ul><li>Two eggs</li><li>One cup of milk</li><li>Salt</li></ul><p>{0}</p></div>", [LONG, "Two eggs", "One cup of milk", "Salt", LONG]),
    ("<div><p>{0}</p><table><tr><th>Year<td>Count<tr><td>2001<td>17</table><p>{0}</p></div>", [LONG, "Year", "Count", "2001", "17", LONG]),
    ("<div><p>It rained.</p><p>We stayed in.</p><p>Nobody called.</p><p>Then the sun came out.</p></div>",
     ["It rained.", "We stayed in.", "Nobody called.", "Then the sun came out."]),
    ("<article><h2><a href=/t>A linked heading</a></h2><p>{0}</p><p><a href=/s>The whole study is here</a></p><p>{0}</p></article>",
     ["A linked heading", LONG, "The whole study is here", LONG]),
    ("<article><p>{0}</p><p>So <math><mi>x</mi>=<mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>", [LONG, "So x=2 holds."]),
    ("<article><p>{0}</p></article><div><p>Ann</p><p>I like this made-up page, and I would like to read more of this kind.</p></div>", [LONG]),
], ids=["list", "table", "short paragraphs", "links as text", "formula", "comment after the article"])
def test_whole_articles(body, parts):
    page = "<body><div><a href=/>Home</a> <a href=/a>All</a></div><ul><li><a href=/n>News</a><li><a href=/o>Old</a></ul>" + body.format(LONG)
    assert html_blocks.main_text(page + "<div><a href=/x>Next</a></div>") == "\n\n".join(parts)


def test_page_query(spark, odd_dir):
    found = queries.page_texts(spark, odd_dir)
    assert found.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert found.where("text is null or n_chars != length(text)").isEmpty()


def test_codewords_are_apart():
    for n in (1, 2, 4, 9, 40):
        words = language_id.codewords(n).astype(int)
        distance = (words[:, None] != words[None]).sum(axis=2) + np.eye(n) * 1000
        assert distance.min() * 2 >= words.shape[1]


def test_languages_held_out(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(spark, medium_dir):
    model = language_id.fit_languages(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    found = {r.doc_id: r for r in language_id.identify(_docs(spark, [None, "", "12 !!", "\U0001f600", "the"]), model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["und"] * 4
    assert found[4].lang_pred == "en" and 0 <= found[4].score <= 1
    nothing = language_id.fit_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert language_id.identify(_docs(spark, ["the"]), nothing).first()["lang_pred"] == "und"


def test_quality_held_out(spark, medium_dir):
    found = queries.document_quality(spark, medium_dir)
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    rated = found.where("held_out").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").toPandas()
    rank, good = rated["score"].rank(), rated["quality"] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(11)], "doc_id bigint, quality int")
    model = quality.fit_quality(_docs(spark, ODD), labels)
    assert quality.score_quality(_docs(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)
    assert quality.score_quality(_docs(spark, ODD), quality.fit_quality(_docs(spark, ODD), labels.limit(0))).count() == len(ODD)


def test_words_encoded_apart_equal_whole_texts(library):
    # made-up texts of parts that tokenizers treat in special ways
    rng = random.Random(1)
    parts = ["a", "é", "don't", "'s", "'", "\n", " ", " ", "\n\n", "\t", "12", "...", "中文", "I'm.\nHe", "\r\n", "<|endoftext|>", "\x1c", "\x85", "　", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    with open(queries.vocabulary(), encoding="utf-8") as file:
        found = token_store.LibraryEncoder(file.read()).encode(texts)
    assert [ids.tolist() for ids in found] == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_vocabulary_is_not_copied():
    assert os.path.dirname(queries.vocabulary()) == os.environ["TOKENIZER_DIR"].rstrip("/")
