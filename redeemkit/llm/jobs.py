"""The corpus operators applied to whole tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` over the Parquet tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` in a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import (
    decontaminate, infill, language, mixing, nearest, secret_scan, similar, token_files, toxicity, warc,
)
from redeemkit.sources.tables import read_table

# Documents held out from learning, to measure what was learned: one in so many.
TOXICITY_FOLDS, LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 4, 2
END_OF_DOCUMENT = 2
VECTOR_QUERY_STEP = 50
SOURCE_WEIGHTS = (3, 1, 2)
BASE_SECRETS = ("assign", "access", "hex")


def _fold(n: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document for toxicity; learns from the labels of four in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(_fold(TOXICITY_FOLDS) != 0)
    return toxicity.score_toxicity(docs, toxicity.train_tagger(docs, labels)).select(
        "doc_id", (_fold(TOXICITY_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts every document's language; learns from three documents in four."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    profiles = language.language_profiles(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the documents that links of similarity connect."""
    return similar.similarity_groups(read_table(spark, tables_dir, "documents"))


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as compressed token shards and reads them back."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_path)


def token_digests(
    docs: DataFrame, tokenizer_path: str | None = None, remembered_words: int = token_files.REMEMBERED_WORDS
) -> DataFrame:
    """Each document's place and checksum in freshly written token shards.  The
    tokenizer is ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(
        token_files.write_token_files(token_files.encode_texts(docs, path, END_OF_DOCUMENT, remembered_words=remembered_words))
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every 50th vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_vectors(vectors.filter(F.col("vec_id") % VECTOR_QUERY_STEP == 0), vectors)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All secrets in every document; counts and a digest for the basic kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    return secret_scan.scan_secrets(docs).select(
        "doc_id", *[count(kind) for kind in BASE_SECRETS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, as they are or with other values."""
    return decontaminate.find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, finds each one through the capture index and reads it."""
    pages = read_table(spark, tables_dir, "pages")
    index = warc.write_index(warc.write_archives(pages))
    return warc.read_captures(warc.find_captures(pages.select("url", "page_id"), index))


def cycled_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2, 3, 1, 2 ... in the order of the sources."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    return mixing.taken_words(read_table(spark, tables_dir, "documents"), cycled_weights)


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns all documents into fill-in-the-middle samples and restores them from these."""
    return infill.sample_digests(infill.fill_in_middle(read_table(spark, tables_dir, "documents")))
