"""Jobs that filter, flag and index scored answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.text import replace_text
from scoreloom.operators import aggregates, filters, ordering
from scoreloom.operators.filters import HIGH_SCORE_THRESHOLD
from scoreloom.plans.inputs import SCORED_ANSWERS_SQL, read_scored_answers
from scoreloom.schemas import SCORES_SCHEMA
from scoreloom.sources.storage import save_table
from scoreloom.sources.versions import resolve_output_location, publish

FLAG_HIGH_SCORES_SQL = """
SELECT row_id, model, score, coalesce(score >= 80, false) AS is_high,
       coalesce(contains(model, 'deep'), false) AS is_deep
FROM evals
"""


def flag_high_scores(
    spark: SparkSession, data_dir: str, minimum: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Flag high scores and model names containing ``deep``, without dropping any rows."""
    return (
        filters.select_columns(
            read_scored_answers(spark, data_dir), ["row_id", "model", "score"]
        )
        .transform(filters.flag_rows, "is_high", F.col("score") >= minimum)
        .transform(filters.flag_rows, "is_deep", F.col("model").contains("deep"))
    )


FILTER_HIGH_PASSED_SQL = f"{SCORED_ANSWERS_SQL} WHERE score >= 80 AND passed"


def filter_high_passed(
    spark: SparkSession, data_dir: str, minimum: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return the answers that passed and scored at least ``minimum``."""
    return filters.filter_high_passed(read_scored_answers(spark, data_dir), minimum)


FILTER_BY_EXPRESSION_SQL = f"""
SELECT 1 AS condition_no, * FROM ({SCORED_ANSWERS_SQL}) WHERE score >= 80 AND passed
UNION ALL
SELECT 2, * FROM ({SCORED_ANSWERS_SQL}) WHERE model = 'brenvo-chat'
"""


def filter_by_expression(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[str] = (
        "score >= 80 and passed == True",
        "model == 'brenvo-chat'",
    ),
) -> DataFrame:
    """Return the answers matching each filter expression, in a single scan."""
    scores = read_scored_answers(spark, data_dir)
    predicates = [
        filters.parse_condition(scores, expression) for expression in conditions
    ]
    return filters.match_conditions(scores, predicates, "condition_no")


FILTER_BY_PATTERN_SQL = f"""
SELECT 1 AS pattern_no, * FROM ({SCORED_ANSWERS_SQL}) WHERE regexp_matches(model, 'deep')
UNION ALL
SELECT 2, * FROM ({SCORED_ANSWERS_SQL}) WHERE regexp_matches(category, '事')
UNION ALL
SELECT 3, * FROM ({SCORED_ANSWERS_SQL}) WHERE regexp_matches(model, '-[0-9]+b')
"""


def filter_by_pattern(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[tuple[str, str]] = (
        ("model", "deep"),
        ("category", "事"),
        ("model", "-[0-9]+b"),
    ),
) -> DataFrame:
    """Return the answers matching each (column, regex) pair, in a single scan."""
    predicates = [
        filters.contains_pattern(column, pattern) for column, pattern in patterns
    ]
    return filters.match_conditions(
        read_scored_answers(spark, data_dir), predicates, "pattern_no"
    )


UNCATEGORISED_ANSWERS_SQL = f"{SCORED_ANSWERS_SQL} WHERE coalesce(category, '') = ''"


def uncategorised_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that still need labelling because their category is null or empty."""
    return filters.filter_null_or_empty(
        read_scored_answers(spark, data_dir), "category"
    )


RENAME_MODELS_SQL = f"""
SELECT * REPLACE (replace(model, 'brenvo', 'Brenvo') AS model) FROM ({SCORED_ANSWERS_SQL})
"""


def rename_models(
    spark: SparkSession, data_dir: str, old: str = "brenvo", new: str = "Brenvo"
) -> DataFrame:
    """Replace ``old`` with ``new`` in model names for display. The stored table is not modified."""
    scores = read_scored_answers(spark, data_dir)
    return filters.assign_column(scores, "model", replace_text("model", old, new))


HEAD_ROWS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position,
       model, category, score, passed, tokens
FROM evals ORDER BY row_id LIMIT 5
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` answers in input order, regardless of the table's physical layout."""
    first_rows = ordering.head_rows(read_scored_answers(spark, data_dir), ["row_id"], n)
    position = ordering.list_position("row_id") - 1
    return first_rows.select("row_id", position.alias("position"), *SCORES_SCHEMA.names)


NUMBER_HIGH_SCORES_SQL = """
SELECT row_id, source_index, row_number() OVER (ORDER BY row_id) - 1 AS new_index, model, score
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS source_index FROM evals)
WHERE score >= 80
"""


def number_high_scores(
    spark: SparkSession, data_dir: str, minimum: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return the high-scoring rows with their zero-based indexes before and after filtering."""
    is_high = F.col("score") >= minimum
    with_running_counts = ordering.with_ordered_columns(
        read_scored_answers(spark, data_dir),
        ["row_id"],
        seen=ordering.running_count(),
        kept=ordering.running_count(is_high),
    )
    return with_running_counts.filter(is_high).select(
        "row_id",
        (F.col("seen") - 1).alias("source_index"),
        (F.col("kept") - 1).alias("new_index"),
        "model",
        "score",
    )


GROUP_ROWS_SQL = """
SELECT row_id, dense_rank() OVER (ORDER BY category) AS group_no,
       row_number() OVER (PARTITION BY category ORDER BY row_id) AS position,
       model, category, score, passed, tokens
FROM evals WHERE category IS NOT NULL
"""


def group_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the answers partitioned by category, in input order, and return the written rows.

    Within a category, the ``after=N`` subpartition holds the answers that follow position N.
    """
    grouped = aggregates.group_rows(
        read_scored_answers(spark, data_dir), "category", "row_id"
    )
    with publish(
        spark, resolve_output_location(spark, output, "group_rows")
    ) as output_dir:
        saved = save_table(grouped, output_dir, partition_by=["group_no", "after"])
    return saved.select("row_id", "group_no", "position", *SCORES_SCHEMA.names)
