"""Score variation over time, across prompts and across repeated evaluations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.clock import week_start
from scoreloom.operators.aggregates import groups
from scoreloom.operators.filters import filter_present, filter_threshold
from scoreloom.operators.ordering import lag_value, with_ordered_columns
from scoreloom.sources.storage import materialize
from scoreloom.sources.tables import read_table

WEEKLY_SCORE_TREND_SQL = """
WITH weeks AS (
    SELECT model, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS answers,
           avg(score) AS score_mean, sum(score) AS points
    FROM evals WHERE model IS NOT NULL AND score IS NOT NULL AND scored_at IS NOT NULL GROUP BY ALL
)
SELECT w.model, w.week_start, w.answers, w.score_mean, w.score_mean - p.score_mean AS score_change,
       sum(w.points) OVER so_far / sum(w.answers) OVER so_far AS running_mean
FROM weeks w LEFT JOIN weeks p ON p.model = w.model AND p.week_start = w.week_start - 7
WINDOW so_far AS (PARTITION BY w.model ORDER BY w.week_start)
"""


def weekly_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's weekly mean score, week-over-week change and running mean."""
    scored = filter_present(
        read_table(spark, data_dir, "evals"), "model", "score", "scored_at"
    )
    weekly_totals = scored.groupBy(
        "model", week_start("scored_at").alias("week_start")
    ).agg(
        F.count("*").alias("answers"),
        F.sum(F.col("score").cast("double")).alias("points"),
    )
    window = Window.partitionBy("model").orderBy("week_start")
    mean = F.col("points") / F.col("answers")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    return weekly_totals.select(
        "model",
        "week_start",
        "answers",
        mean.alias("score_mean"),
        F.when(is_consecutive_week, mean - F.lag(mean).over(window)).alias(
            "score_change"
        ),
        (F.sum("points").over(window) / F.sum("answers").over(window)).alias(
            "running_mean"
        ),
    )


HARDEST_PROMPTS_SQL = """
SELECT hardest.*, question FROM (
    SELECT category, prompt_id,
           row_number() OVER (PARTITION BY category ORDER BY avg(score), prompt_id) AS place,
           count(*) AS answers, count(DISTINCT model) AS models, avg(score) AS score_mean
    FROM evals WHERE category IS NOT NULL AND prompt_id IS NOT NULL AND score IS NOT NULL
    GROUP BY category, prompt_id HAVING answers >= 5 QUALIFY place <= 20
) hardest LEFT JOIN prompts USING (prompt_id)
"""


def hardest_prompts(
    spark: SparkSession, data_dir: str, places: int = 20, min_answers: int = 5
) -> DataFrame:
    """Return each category's lowest-scoring prompts with at least ``min_answers`` scored answers.

    Model counts and question text are fetched in a second scan, for the selected prompts only.
    This is cheaper than carrying them through the shuffle of all prompts.
    """
    key_cols = ["category", "prompt_id"]
    scored = filter_present(read_table(spark, data_dir, "evals"), "score")
    prompt_stats = groups(scored, key_cols).agg(
        F.count("*").alias("answers"), F.avg("score").alias("score_mean")
    )
    # Spark pushes the rank limit down into each task, before the shuffle by category.
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy("score_mean", "prompt_id")
    )
    ranked = filter_threshold(prompt_stats, "answers", min_answers).withColumn(
        "place", rank
    )
    hardest = materialize(ranked.filter(F.col("place") <= places), "hardest_prompts")
    matched_answers = scored.join(hardest, key_cols, "left_semi")
    model_counts = matched_answers.groupBy(*key_cols).agg(
        F.count_distinct("model").alias("models")
    )
    questions = read_table(spark, data_dir, "prompts").join(
        hardest, "prompt_id", "left_semi"
    )
    return (
        hardest.join(model_counts, key_cols)
        .join(questions, "prompt_id", "left")
        .select(
            *key_cols,
            F.col("place").cast("long"),
            "answers",
            "models",
            "score_mean",
            "question"
        )
    )


VERDICT_FLIPS_SQL = """
SELECT model, prompt_id, count(*) AS verdicts, count(*) FILTER (passed) AS passes,
       count(*) FILTER (passed <> earlier) AS flips, arg_max(passed, place) AS last_passed
FROM (
    SELECT *, lag(passed) OVER history AS earlier, row_number() OVER history AS place
    FROM evals WHERE model IS NOT NULL AND prompt_id IS NOT NULL AND passed IS NOT NULL
    WINDOW history AS (PARTITION BY model, prompt_id ORDER BY scored_at NULLS FIRST, row_id)
)
GROUP BY model, prompt_id HAVING passes BETWEEN 1 AND verdicts - 1
"""


def verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flaky (model, prompt) pairs that both passed and failed, with their flip counts."""
    key_cols = ["model", "prompt_id"]
    order_cols = ["scored_at", "row_id"]
    verdicts = filter_present(read_table(spark, data_dir, "evals"), *key_cols, "passed")
    with_previous = with_ordered_columns(
        verdicts, order_cols, key_cols, earlier=lag_value("passed")
    )
    flip_count = F.count_if(F.col("passed") != F.col("earlier"))
    first_passed = F.bool_or(F.col("earlier").isNull() & F.col("passed"))
    verdict_stats = with_previous.groupBy(*key_cols).agg(
        F.count("*").alias("verdicts"),
        F.count_if("passed").alias("passes"),
        flip_count.alias("flips"),
        (first_passed == (flip_count % 2 == 0)).alias("last_passed"),
    )
    return filter_threshold(verdict_stats, "flips", 1)
