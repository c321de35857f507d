"""Corpus pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. Every stage
except the last preserves its input columns. Handling of nulls, ties and duplicate rows is
documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.corpus import read_corpus
from scoreloom.llm.exact_dedup import drop_exact_duplicates
from scoreloom.llm.jobs import plan_sequences, toxicity_model
from scoreloom.llm.near_dedup import drop_near_duplicates
from scoreloom.llm.suffix_dedup import remove_duplicate_spans
from scoreloom.llm.toxicity import drop_toxic
from scoreloom.sources import storage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document and recompute ``n_chars``."""
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return plan_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with storage.scratch_tables(spark) as save_scratch:
        for _, stage in cleaning_stages:
            docs = save_scratch(stage(spark, docs, sf_dir))
        return storage.materialize(final_stage(spark, docs, sf_dir), final_stage_name)
