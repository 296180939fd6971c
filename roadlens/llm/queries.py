"""The corpus operators over the stored tables, with production settings.

Each function takes (spark, data_dir) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, decontaminate, exact_dedup, html_blocks, language_id, ngram_join, piece_counts, quality, repeated_spans, source_divergence, token_store, vector_groups
from roadlens.session import work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary(name: str = BYTE_VOCABULARY) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the byte-pair ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), vocabulary(), with_ids=False)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet matrices of token ids, and read every document back."""
    path = work_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, data_dir, "documents"), vocabulary(), path)
    return token_store.read_documents(spark, path)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal text that stays, and the size of its group."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words inside ten-word windows of benchmark items, and the items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    found = language_id.identify(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    found = quality.score_quality(docs, quality.fit_quality(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, with its address and length."""
    pages = _table(spark, data_dir, "pages")
    # The address travels with the id, so that no join has to bring it back.
    keyed = pages.select(F.struct("page_id", "url").alias("key"), "html")
    found = html_blocks.extract_pages(keyed, id_col="key")
    return found.select("page_id.page_id", "page_id.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def piece_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word pieces of every document."""
    return piece_counts.count_pieces(_table(spark, data_dir, "documents"), vocabulary())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more of their four-word shingles."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    found = repeated_spans.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["high"] - run["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label linked by a cosine of 0.98 or more; the least id of each stays."""
    found = vector_groups.similar_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))
