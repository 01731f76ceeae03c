"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.bpe import encoded_digests
from tickframe.llm.decontamination import benchmark_matches
from tickframe.llm.filter_audit import audit_filters
from tickframe.llm.lexical_search import ranked_documents
from tickframe.llm.line_dedup import drop_frequent_lines
from tickframe.llm.lm_scoring import language_scores
from tickframe.llm.mixing import mixing_rates
from tickframe.llm.near_dedup import near_duplicates
from tickframe.llm.neighbours import nearest
from tickframe.llm.toxicity import toxicity_scores, train
from tickframe.llm.url_filters import judge_urls
from tickframe.llm.warc import page_records
from tickframe.sources.tables import read_table

# Host, start of the path, action.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]

# Shares of all tokens for documents by their quality label.
QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision for each page's url, by rules and by what its aliases are."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, action string"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without lines that ten or more documents have."""
    return drop_frequent_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", "kept_sha256", "most_documents")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = language_scores(documents, documents.where(~held_out | F.col("doc_id").isNull()))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with four fifths of their word pairs in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels outside the held-out fifth."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train(documents, labels.where(~held_out).select("doc_id", "toxic"))
    return toxicity_scores(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a passage of the benchmark, and where it stands."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record after all pages were written to archives and read back."""
    return page_records(read_table(spark, tables_dir, "pages"))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, domain)``: labelled documents as good or poor."""
    return read_table(spark, tables_dir, "labels").select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that good and poor text have their target shares."""
    return mixing_rates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), quality_labels(spark, tables_dir), QUALITY_TARGETS).drop("text")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, with the tokenizer file in ``TOKENIZER_DIR``."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return encoded_digests(read_table(spark, tables_dir, "documents"), definition)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that best match each benchmark item by their terms."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
