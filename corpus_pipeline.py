"""From raw documents to a training mix: each stage works on what the one before it kept.

``STAGES`` lists them as ``(name, function)``; a function takes the session, the
documents so far and the folder with the tables, and returns the documents that
stay.  ``run`` applies them all, writing each stage's documents to the shared work
folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import benchmark_matches
from tickframe.llm.jobs import QUALITY_TARGETS, quality_labels
from tickframe.llm.line_dedup import drop_frequent_lines
from tickframe.llm.mixing import mixing_rates
from tickframe.llm.near_dedup import near_duplicates
from tickframe.llm.shared import saved, without_ids
from tickframe.llm.toxicity import toxicity_scores, train
from tickframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    model = train(docs, read_table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return without_ids(docs, "doc_id", toxicity_scores(docs, model).where("predicted = 1").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them have; ``n_chars`` follows the text."""
    rows = drop_frequent_lines(docs)
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))}
    return rows.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_ids(docs, "doc_id", near_duplicates(docs).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_ids(docs, "doc_id", benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``rate``: how often training is to use each, so that good and poor text have their target shares."""
    return mixing_rates(docs, quality_labels(spark, sf_dir), QUALITY_TARGETS).select(*[c for c in docs.columns if c != "rate"], "rate")


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near-duplicate removal", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("mixing", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage_{name.replace(' ', '_')}")
    return docs
