"""Clean the score table for reporting, and quarantine each rejected row with its reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import is_true
from scoreloom.operators.spellings import build_canonical_names, apply_canonical_names
from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.sources.storage import save_table, scratch_tables
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.versions import resolve_output_location, publish

_COLUMNS = TABLE_SCHEMAS["evals"].names
_NAMES = ["model", "category"]


def _first_violation(min_score: int, max_score: int) -> Column:
    """Return the first validation rule that a row fails, or null for a valid row."""
    return (
        F.when(F.col("model").isNull(), "no_model")
        .when(~is_true(F.col("score").between(min_score, max_score)), "bad_score")
        .when(F.col("tokens") < 0, "bad_tokens")
    )


def _deduplicate_answers(answers: DataFrame) -> DataFrame:
    """Keep the lowest ``row_id`` among duplicates, using partial aggregation before the shuffle."""
    dedup_cols = [name for name in _COLUMNS if name != "row_id"]
    return (
        answers.groupBy(*dedup_cols)
        .agg(F.min("row_id").alias("row_id"))
        .select(*_COLUMNS)
    )


def _get_rejected_rows(
    answers: DataFrame, clean_df: DataFrame, violation: Column
) -> DataFrame:
    """Return the rejected rows with their ``outcome``. Joins use only the unique ``row_id``."""
    invalid_df = _deduplicate_answers(answers.filter(violation.isNotNull()))
    reasons = invalid_df.select("row_id", violation.alias("outcome"))
    rejected_df = answers.join(clean_df.select("row_id"), "row_id", "anti")
    return rejected_df.join(reasons, "row_id", "left").fillna({"outcome": "repeat"})


def clean_scores(
    spark: SparkSession,
    data_dir: str,
    score_range: tuple[int, int] = (0, 100),
    output: str | None = None,
) -> DataFrame:
    """Canonicalize model and category names, and quarantine duplicate and invalid rows.

    Returns every row with canonical names and the first ``outcome`` that applies: ``repeat`` if it
    duplicates an earlier row apart from its id, ``no_model``, ``bad_score`` for a null or
    out-of-range score, ``bad_tokens`` for a negative token count, and otherwise ``kept``.

    Clean rows are written to ``evals.parquet``, so the output is a valid data directory for other
    score jobs. It also holds ``quarantine``, ``respelled`` (renames) and ``outcomes`` (row counts).
    """
    evals = read_table(spark, data_dir, "evals")
    violation = _first_violation(*score_range)
    location = resolve_output_location(spark, output, "clean_scores")
    with publish(spark, location) as output_dir, scratch_tables(spark) as save_scratch:
        name_mapping = save_scratch(build_canonical_names(evals, _NAMES))
        name_mapping.filter("name IS DISTINCT FROM spelling").write.parquet(
            f"{output_dir}/respelled"
        )
        answers = apply_canonical_names(evals, name_mapping, _NAMES)
        valid_df = _deduplicate_answers(answers.filter(violation.isNull()))
        clean_df = save_table(valid_df, table_path(output_dir, "evals"))
        quarantine_df = save_table(
            _get_rejected_rows(answers, clean_df, violation), f"{output_dir}/quarantine"
        )
        labeled_df = clean_df.withColumn("outcome", F.lit("kept")).unionByName(
            quarantine_df
        )
        outcome_counts = labeled_df.groupBy("outcome").agg(
            F.count("*").alias("row_count")
        )
        outcome_counts.write.parquet(f"{output_dir}/outcomes")
    return labeled_df
