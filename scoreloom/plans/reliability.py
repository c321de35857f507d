"""Evaluation reliability: significance tests, pass@k, grading agreement and item discrimination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import is_true
from scoreloom.operators.aggregates import groups
from scoreloom.operators.filters import (
    HIGH_SCORE_THRESHOLD,
    filter_equals,
    filter_not_equals,
    filter_present,
    filter_threshold,
)
from scoreloom.operators.matchups import mean_scores_by_prompt
from scoreloom.sources.storage import materialize
from scoreloom.sources.tables import read_table

# Two-sided 95% critical value of the standard normal distribution.
_Z_95 = 1.96

PROMPT_RESULTS_SQL = """
SELECT model, prompt_id, avg(score) AS result FROM evals
WHERE model IS NOT NULL AND prompt_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""

BASELINE_COMPARISON_SQL = f"""
WITH results AS ({PROMPT_RESULTS_SQL})
SELECT r.model, count(*) AS shared_prompts, avg(r.result - b.result) AS lead,
       stddev_samp(r.result - b.result) / sqrt(count(*)) AS std_error,
       coalesce(shared_prompts >= 30 AND abs(lead) > 1.96 * std_error, false) AS significant
FROM results r JOIN results b USING (prompt_id)
WHERE b.model = 'brenvo-chat' AND r.model <> b.model GROUP BY r.model
"""


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "brenvo-chat",
    min_prompts: int = 30,
) -> DataFrame:
    """Compare each model's scores with a baseline using a paired z-test on shared prompts.

    Pairing by prompt controls for prompt difficulty. Significance is tested at the 5% level and
    requires at least ``min_prompts`` shared prompts for the normal approximation to hold.
    """
    prompt_scores = mean_scores_by_prompt(read_table(spark, data_dir, "evals"))
    baseline_scores = (
        filter_equals(prompt_scores, "model", baseline)
        .drop("model")
        .withColumnRenamed("result", "bar")
    )
    difference = F.col("result") - F.col("bar")
    difference_stats = (
        filter_not_equals(prompt_scores, "model", baseline)
        .join(baseline_scores, "prompt_id")
        .groupBy("model")
        .agg(
            F.count("*").alias("shared_prompts"),
            F.avg(difference).alias("lead"),
            (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
    exceeds_margin_of_error = F.abs("lead") > _Z_95 * F.col("std_error")
    has_min_prompts = F.col("shared_prompts") >= min_prompts
    return difference_stats.withColumn(
        "significant", is_true(has_min_prompts & exceeds_margin_of_error)
    )


PASS_AT_K_SQL = """
SELECT model, k, count(*) AS prompts,
       avg(CASE WHEN fails < k THEN 1 ELSE 1 - exp(
           lgamma(fails + 1) - lgamma(fails - k + 1) - lgamma(n + 1) + lgamma(n - k + 1)
       ) END) AS pass_rate
FROM (
    SELECT model, count(*) AS n, count(*) FILTER (NOT passed) AS fails, unnest([1, 2, 5]) AS k
    FROM evals WHERE model IS NOT NULL AND prompt_id IS NOT NULL AND passed IS NOT NULL
    GROUP BY model, prompt_id
)
WHERE n >= k GROUP BY model, k
"""


def pass_at_k(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Estimate pass@k, the probability that at least one of k attempts at a prompt passes.

    Uses the unbiased estimator of Chen et al. (2021), averaged over the prompts for which the model
    has at least k graded attempts. Prompts are weighted equally, regardless of attempt count.
    """
    graded = filter_present(read_table(spark, data_dir, "evals"), "passed")
    attempt_counts = groups(graded, ["model", "prompt_id"]).agg(
        F.count("*").alias("verdicts"), F.count_if(~F.col("passed")).alias("fails")
    )
    prob_all_fail = F.aggregate(
        F.sequence(F.lit(0), F.col("k") - 1),
        F.lit(1.0),
        lambda acc, i: acc * (F.col("fails") - i) / (F.col("verdicts") - i),
    )
    return (
        attempt_counts.withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
        .filter(F.col("k").between(1, F.col("verdicts")))
        .groupBy("model", "k")
        .agg(F.count("*").alias("prompts"), F.avg(1 - prob_all_fail).alias("pass_rate"))
    )


VERDICT_AGREEMENT_SQL = """
SELECT category, answers, agreement, (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM (
    SELECT category, count(*) AS answers, avg((high = passed)::INT) AS agreement,
           avg(high::INT) * avg(passed::INT)
               + avg(1 - high::INT) * avg(1 - passed::INT) AS by_chance
    FROM (SELECT *, score >= 80 AS high FROM evals)
    WHERE category IS NOT NULL AND score IS NOT NULL AND passed IS NOT NULL GROUP BY category
)
"""


def verdict_agreement(
    spark: SparkSession, data_dir: str, minimum: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Measure agreement between high scores and passes per category to find inconsistent grading.

    ``kappa`` is Cohen's kappa: 1 for perfect agreement and 0 for chance-level agreement.
    """
    graded = filter_present(read_table(spark, data_dir, "evals"), "score", "passed")
    is_high_score = (F.col("score") >= minimum).cast("int")
    passed = F.col("passed").cast("int")
    observed_agreement = F.avg((is_high_score == passed).cast("int"))
    expected_agreement = F.avg(is_high_score) * F.avg(passed) + F.avg(
        1 - is_high_score
    ) * F.avg(1 - passed)
    return groups(graded, ["category"]).agg(
        F.count("*").alias("answers"),
        observed_agreement.alias("agreement"),
        F.try_divide(
            observed_agreement - expected_agreement, 1 - expected_agreement
        ).alias("kappa"),
    )


PROMPT_DISCRIMINATION_SQL = f"""
SELECT prompt_id, count(*) AS models,
       CASE WHEN least(var_pop(result), var_pop(elsewhere)) > 1e-12
            THEN corr(result, elsewhere) END AS discrimination
FROM (
    SELECT *, (sum(result) OVER own - result) / nullif(count(*) OVER own - 1, 0) AS elsewhere
    FROM ({PROMPT_RESULTS_SQL}) WINDOW own AS (PARTITION BY model)
)
WHERE elsewhere IS NOT NULL GROUP BY prompt_id HAVING models >= 5
"""


def prompt_discrimination(
    spark: SparkSession, data_dir: str, min_models: int = 5
) -> DataFrame:
    """Measure how well each prompt separates strong and weak models (item-rest correlation).

    Correlates the models' scores on the prompt with their mean scores on all other prompts. The
    result is null if either has near-zero variance. A negative value suggests a flawed prompt.
    """
    prompt_scores = materialize(
        mean_scores_by_prompt(read_table(spark, data_dir, "evals")), "results"
    )
    model_totals = prompt_scores.groupBy("model").agg(
        F.sum("result").alias("sum"), F.count("*").alias("count")
    )
    rest_mean = F.try_divide(F.col("sum") - F.col("result"), F.col("count") - 1)
    with_rest_mean = prompt_scores.join(
        materialize(model_totals, "models"), "model"
    ).withColumn("elsewhere", rest_mean)
    prompt_variance = F.var_pop("result")
    rest_variance = F.var_pop("elsewhere")
    correlation = F.covar_pop("result", "elsewhere") / F.sqrt(
        prompt_variance * rest_variance
    )
    prompt_stats = groups(
        filter_present(with_rest_mean, "elsewhere"), ["prompt_id"]
    ).agg(
        F.count("*").alias("models"),
        F.when(F.least(prompt_variance, rest_variance) > 1e-12, correlation).alias(
            "discrimination"
        ),
    )
    return filter_threshold(prompt_stats, "models", min_models)
