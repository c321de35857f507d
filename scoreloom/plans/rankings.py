"""Model rankings and comparisons.

Each job first aggregates answers to one row per model, or per model and category. Window
functions run only on those aggregates, so their input does not grow with the number of answers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.operators import matchups
from scoreloom.operators.aggregates import groups
from scoreloom.operators.filters import filter_present, filter_threshold
from scoreloom.sources.tables import read_table
from scoreloom.sources.versions import resolve_output_location, publish_table

# Column names of the comparison table: task, model A and model B.
COMPARISON_HEADINGS = ("任务", "模型A", "模型B")


def _read_non_null_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_present(read_table(spark, data_dir, "evals"), "score")


MODEL_LEADERBOARD_SQL = """
WITH scored AS (SELECT * FROM evals WHERE model IS NOT NULL AND score IS NOT NULL),
balanced AS (
    SELECT model, avg(mean) AS balanced_mean
    FROM (SELECT model, category, avg(score) AS mean FROM scored GROUP BY ALL)
    WHERE category IS NOT NULL GROUP BY model
)
SELECT model, rank() OVER (ORDER BY avg(score) DESC) AS place, count(*) AS answers,
       avg(score) AS score_mean, stddev_samp(score) / sqrt(count(*)) AS std_error,
       balanced_mean, avg(passed::INT) AS pass_rate
FROM scored LEFT JOIN balanced USING (model) GROUP BY model, balanced_mean
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean score, with standard error, pass rate and category-balanced mean.

    The balanced mean is a macro average over categories, so an easy task mix cannot inflate it.
    A single scan computes per-category moments, which are combined into each model's variance.
    """
    category_stats = (
        filter_present(_read_non_null_scores(spark, data_dir), "model")
        .groupBy("model", "category")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("score").cast("double")).alias("sum"),
            F.var_pop("score").alias("variance"),
            F.count("passed").alias("verdicts"),
            F.count_if("passed").alias("passes"),
        )
    )
    model_window = Window.partitionBy("model")
    category_mean = F.col("sum") / F.col("n")
    answer_count = F.sum("n")
    deviation = category_mean - F.sum("sum").over(model_window) / answer_count.over(
        model_window
    )
    model_stats = (
        category_stats.withColumn(
            "squares", F.col("n") * (F.col("variance") + deviation**2)
        )
        .groupBy("model")
        .agg(
            answer_count.alias("answers"),
            (F.sum("sum") / answer_count).alias("score_mean"),
            F.sqrt(
                F.try_divide(F.sum("squares"), answer_count - 1) / answer_count
            ).alias("std_error"),
            F.avg(F.when(F.col("category").isNotNull(), category_mean)).alias(
                "balanced_mean"
            ),
            F.try_divide(F.sum("passes"), F.sum("verdicts")).alias("pass_rate"),
        )
    )
    rank = F.rank().over(Window.orderBy(F.desc("score_mean"))).cast("long")
    return model_stats.select("model", rank.alias("place"), *model_stats.columns[1:])


TOP_MODELS_PER_CATEGORY_SQL = """
SELECT category, model, rank() OVER (PARTITION BY category ORDER BY avg(score) DESC) AS place,
       count(*) AS answers, avg(score) AS score_mean
FROM evals WHERE category IS NOT NULL AND model IS NOT NULL AND score IS NOT NULL
GROUP BY category, model QUALIFY place <= 3
"""


def top_models_per_category(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top models per category by mean score. Ties share a rank and are all kept."""
    means = groups(_read_non_null_scores(spark, data_dir), ["category", "model"]).agg(
        F.count("*").alias("answers"), F.avg("score").alias("score_mean")
    )
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("score_mean")))
    top_models = means.withColumn("place", rank).filter(F.col("place") <= places)
    return top_models.select(
        "category", "model", F.col("place").cast("long"), "answers", "score_mean"
    )


TWO_MODEL_COMPARISON_SQL = """
SELECT category AS task, avg(score) FILTER (model = 'brenvo-chat') AS model_a,
       avg(score) FILTER (model = 'deepolm-chat') AS model_b, model_a - model_b AS lead_a
FROM evals WHERE category IS NOT NULL GROUP BY category HAVING model_a >= 85
"""


def two_model_comparison(
    spark: SparkSession,
    data_dir: str,
    model_a: str = "brenvo-chat",
    model_b: str = "deepolm-chat",
    minimum: float = 85,
    output: str | None = None,
) -> DataFrame:
    """Compare two models' mean scores on tasks where ``model_a`` averages at least ``minimum``."""
    scores = _read_non_null_scores(spark, data_dir).filter(
        F.col("model").isin(model_a, model_b)
    )
    means = [
        F.avg(F.when(F.col("model") == name, F.col("score")))
        for name in (model_a, model_b)
    ]
    comparison = groups(scores, ["category"]).agg(*means).toDF(*COMPARISON_HEADINGS)
    qualifying_tasks = filter_threshold(comparison, COMPARISON_HEADINGS[1], minimum)
    published = publish_table(
        qualifying_tasks, resolve_output_location(spark, output, "two_model_comparison")
    )
    task, mean_a, mean_b = map(column, COMPARISON_HEADINGS)
    return published.select(task, mean_a, mean_b, mean_a - mean_b).toDF(
        "task", "model_a", "model_b", "lead_a"
    )


HEAD_TO_HEAD_SQL = """
WITH results AS (
    SELECT model, prompt_id, avg(score) AS result FROM evals WHERE score IS NOT NULL GROUP BY ALL
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_prompts,
       count(*) FILTER (a.result > b.result) AS wins_a,
       count(*) FILTER (a.result < b.result) AS wins_b,
       count(*) FILTER (a.result = b.result) AS ties,
       avg(a.result) AS mean_a, avg(b.result) AS mean_b
FROM results a JOIN results b ON a.prompt_id = b.prompt_id AND a.model < b.model GROUP BY ALL
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the prompts that both have answered."""
    return matchups.head_to_head(read_table(spark, data_dir, "evals"))


SCORE_TOKEN_FRONTIER_SQL = """
WITH means AS (
    SELECT category, model, count(*) AS answers, avg(score) AS score_mean, avg(tokens) AS token_mean
    FROM evals
    WHERE category IS NOT NULL AND model IS NOT NULL AND score IS NOT NULL AND tokens IS NOT NULL
    GROUP BY ALL
)
SELECT *, beaten_by = 0 AS on_frontier FROM (
    SELECT *, (
        SELECT count(*) FROM means rival
        WHERE rival.category = m.category
          AND rival.score_mean >= m.score_mean AND rival.token_mean <= m.token_mean
          AND (rival.score_mean > m.score_mean OR rival.token_mean < m.token_mean)
    ) AS beaten_by
    FROM means m
)
"""


def score_token_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the models on each category's Pareto frontier of mean score versus mean token usage.

    Each model is compared against an array of its category's means, with one entry per model.
    """
    scores_with_tokens = filter_present(
        _read_non_null_scores(spark, data_dir), "tokens"
    )
    means = groups(scores_with_tokens, ["category", "model"]).agg(
        F.count("*").alias("answers"),
        F.avg("score").alias("score_mean"),
        F.avg("tokens").alias("token_mean"),
    )
    score = F.col("score_mean")
    cost = F.col("token_mean")
    category_means = F.collect_list(F.struct(score, cost)).over(
        Window.partitionBy("category")
    )

    def dominates(other: Column) -> Column:
        no_worse = (other.score_mean >= score) & (other.token_mean <= cost)
        return no_worse & ((other.score_mean > score) | (other.token_mean < cost))

    domination_counts = means.withColumn(
        "beaten_by", F.size(F.filter(category_means, dominates)).cast("long")
    )
    return domination_counts.withColumn("on_frontier", F.col("beaten_by") == 0)
