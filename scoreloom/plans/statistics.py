"""Descriptive statistics of the scored answers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numbers import total
from scoreloom.functions.text import is_null_or_empty
from scoreloom.operators import aggregates, quantiles
from scoreloom.operators.filters import HIGH_SCORE_THRESHOLD
from scoreloom.operators.ordering import list_position
from scoreloom.plans.inputs import read_scored_answers
from scoreloom.sources.tables import read_table, table_path

PROFILE_COLUMNS_SQL = """
SELECT column_name, position, kind, non_null,
       (SELECT count(*) FROM evals) AS row_count, 8 AS column_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM evals) ON COLUMNS(*) INTO NAME column_name VALUE non_null
) JOIN (
    VALUES ('row_id', 0, 'integer'), ('model', 1, 'text'), ('category', 2, 'text'),
           ('score', 3, 'integer'), ('passed', 4, 'boolean'), ('tokens', 5, 'integer'),
           ('prompt_id', 6, 'integer'), ('scored_at', 7, 'timestamp')
) declared(column_name, position, kind) USING (column_name)
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the score table's shape, column types and non-null counts.

    Uses the schema stored in the Parquet files rather than the declared schema.
    """
    return aggregates.profile_columns(spark.read.parquet(table_path(data_dir, "evals")))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM evals)
    """ for name in ("score", "tokens"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of scores and token counts."""
    return quantiles.describe_numeric(
        read_scored_answers(spark, data_dir).select("score", "tokens")
    )


COUNT_CONDITIONS_SQL = """
SELECT count(*) AS row_count, count(*) FILTER (score >= 80) AS high,
       count(*) FILTER (score >= 80 AND passed) AS high_passed,
       count(*) FILTER (score >= 80 AND NOT passed) AS high_failed,
       count(*) FILTER (score < 80 AND passed) AS low_passed,
       count(*) - count(score) AS unscored,
       count(*) FILTER (coalesce(category, '') = '') AS blank_category,
       coalesce(sum(tokens), 0)::BIGINT AS total_tokens
FROM evals
"""


def count_conditions(
    spark: SparkSession, data_dir: str, minimum: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return a one-row summary of score/verdict agreement, missing values and total tokens."""
    is_high = F.col("score") >= minimum
    passed = F.col("passed")
    conditions = {
        "row_count": F.lit(True),
        "high": is_high,
        "high_passed": is_high & passed,
        "high_failed": is_high & ~passed,
        "low_passed": ~is_high & passed,
        "unscored": F.col("score").isNull(),
        "blank_category": is_null_or_empty("category"),
    }
    scores = read_scored_answers(spark, data_dir)
    return aggregates.count_where(
        scores, conditions, total("tokens").alias("total_tokens")
    )


CATEGORY_STATS_SQL = """
SELECT category, avg(score) AS score_mean, max(score) AS score_max, min(score) AS score_min,
       count(*) FILTER (passed) AS passed_count
FROM evals WHERE category IS NOT NULL GROUP BY category
"""


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, max and min score and the number of passed answers per category."""
    return aggregates.category_stats(read_scored_answers(spark, data_dir))


MODEL_STATS_SQL = """
SELECT model, avg(score) AS score_mean, coalesce(sum(tokens), 0)::BIGINT AS token_sum
FROM evals WHERE model IS NOT NULL GROUP BY model
"""


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model achieves and costs: its mean score and total tokens."""
    return aggregates.model_stats(read_scored_answers(spark, data_dir))


GROUP_STATS_SQL = """
SELECT category, avg(score) AS score_mean, max(score) AS score_max, min(score) AS score_min,
       count(score) AS score_count
FROM evals WHERE category IS NOT NULL GROUP BY category
"""


def group_stats(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("category",),
    measure: str = "score",
) -> DataFrame:
    """Return the mean, max, min and count of ``measure``, grouped by the ``by`` columns."""
    return aggregates.group_stats(read_table(spark, data_dir, "evals"), by, measure)


SCORE_ROLLUP_SQL = """
SELECT ['model_category', 'model', 'category', 'all'][grouping(model, category) + 1] AS level,
       model, category, count(score) AS score_count, avg(score) AS score_mean,
       max(score) AS score_max, min(score) AS score_min
FROM evals GROUP BY CUBE (model, category)
HAVING (grouping(model) = 1 OR model IS NOT NULL)
   AND (grouping(category) = 1 OR category IS NOT NULL)
"""


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score statistics by model and category, with both subtotals and the grand total.

    Pre-aggregates by model and category so the cube does not expand every input row four times.
    """
    partial_aggs = (
        read_scored_answers(spark, data_dir)
        .groupBy("model", "category")
        .agg(
            F.count("score").alias("count"),
            F.sum(F.col("score").cast("double")).alias("sum"),
            F.max("score").alias("max"),
            F.min("score").alias("min"),
        )
    )
    # A cube over empty input has no grand total, so always include one all-null row.
    null_row = spark.range(0, 1, numPartitions=1).select()
    levels = F.lit(["model_category", "model", "category", "all"])

    def is_valid_group_key(key: str) -> Column:
        return (F.grouping(key) == 1) | F.col(key).isNotNull()

    cube = partial_aggs.unionByName(null_row, allowMissingColumns=True).cube(
        "model", "category"
    )
    measures = {
        "score_count": total("count"),
        "score_mean": F.try_divide(F.sum("sum"), F.sum("count")),
        "score_max": F.max("max"),
        "score_min": F.min("min"),
    }
    aggregated = cube.agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        (is_valid_group_key("model") & is_valid_group_key("category")).alias(
            "is_group"
        ),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return aggregated.filter("is_group").select("level", "model", "category", *measures)


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, category) AS position
FROM evals WHERE category IS NOT NULL GROUP BY category
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of answers per category, ranked by descending count."""
    counts = aggregates.value_counts(read_scored_answers(spark, data_dir), "category")
    return counts.withColumn("position", list_position(F.desc("row_count"), "category"))


DISTINCT_MODELS_SQL = """
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS position, model, min(row_id) AS first_row_id
FROM evals GROUP BY model
"""


def distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct model names, including null, numbered in order of first appearance."""
    models = aggregates.distinct_values(
        read_scored_answers(spark, data_dir), "model", "row_id"
    )
    position = list_position("first_row_id") - 1
    return models.select(position.alias("position"), "model", "first_row_id")
