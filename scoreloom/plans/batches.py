"""Per-batch and cross-batch summaries of the call result history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numbers import format_percent, safe_ratio
from scoreloom.functions.results import SUCCESS, is_summary_row, format_summary
from scoreloom.operators.checks import Expectations
from scoreloom.operators.filters import filter_equals, filter_not_equals, filter_present
from scoreloom.operators.ordering import number_rows
from scoreloom.operators.summaries import (
    data_rows,
    result_totals,
    summary_rows,
    union_rows,
)
from scoreloom.schemas import RESULTS_SCHEMA
from scoreloom.sources.tables import read_table

FLAGGED_RESULTS_SQL = """
SELECT *, question IS NOT DISTINCT FROM '【统计】' AND status IS NULL AS is_summary
FROM call_results
"""

SUCCESS_RATE_REPORT_SQL = f"""
SELECT batch_id, count(*) FILTER (NOT is_summary) AS calls,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors,
       successes / greatest(calls, 1) AS success_rate,
       printf('%.1f%%', success_rate * 100) AS rate_text, success_rate >= 0.75 AS passed
FROM ({FLAGGED_RESULTS_SQL}) GROUP BY batch_id
"""


def success_rate_report(
    spark: SparkSession,
    data_dir: str,
    min_rate: float = Expectations.minimum_success_rate,
) -> DataFrame:
    """Return each batch's success rate, numeric and formatted, and whether it meets the minimum."""
    totals = result_totals(read_table(spark, data_dir, "call_results"), ["batch_id"])
    rate = safe_ratio("successes", "calls")
    return totals.drop("total_tokens").withColumns(
        {
            "success_rate": rate,
            "rate_text": format_percent(rate),
            "passed": rate >= min_rate,
        }
    )


UNSUCCESSFUL_CALLS_SQL = f"""
SELECT * EXCLUDE (is_summary) FROM ({FLAGGED_RESULTS_SQL})
WHERE NOT is_summary AND status IS DISTINCT FROM 'success'
"""


def unsuccessful_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls to retry: errors and calls with a null or unrecognized status."""
    calls = data_rows(read_table(spark, data_dir, "call_results"))
    return filter_not_equals(calls, "status", SUCCESS)


APPEND_SUMMARY_SQL = f"""
WITH calls AS (SELECT * FROM ({FLAGGED_RESULTS_SQL}) WHERE NOT is_summary)
SELECT row_number() OVER (ORDER BY row_id) - 1 AS position,
       question, answer, tokens, stream, status, http_status
FROM calls
UNION ALL
SELECT n, '【统计】', concat('共', n, '条, 成功', s, '条, 总Token: ', t), t, NULL, NULL, NULL
FROM (
    SELECT count(*) AS n, count(*) FILTER (status = 'success') AS s,
           coalesce(sum(tokens), 0)::BIGINT AS t
    FROM calls
)
"""


def append_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the calls across all batches and replace their summary rows with one overall row."""
    calls = data_rows(read_table(spark, data_dir, "call_results"))
    summary = summary_rows(result_totals(calls)).withColumn("position", F.col("calls"))
    return union_rows(number_rows(calls, ["row_id"]), summary).select(
        "position", *RESULTS_SCHEMA.names
    )


RECONCILE_SUMMARY_ROWS_SQL = f"""
SELECT batch_id, count(*) FILTER (is_summary) AS summary_rows,
       count(*) - summary_rows AS calls, count(*) FILTER (status = 'success') AS successes,
       coalesce(sum(tokens) FILTER (NOT is_summary), 0)::BIGINT AS total_tokens,
       arg_max_null(tokens, row_id) FILTER (is_summary) - total_tokens AS token_gap,
       CASE WHEN summary_rows = 0 THEN 'missing'
            WHEN token_gap = 0 AND arg_max_null(answer, row_id) FILTER (is_summary)
                = concat('共', calls, '条, 成功', successes, '条, 总Token: ', total_tokens)
                THEN 'ok'
            ELSE 'stale' END AS verdict
FROM ({FLAGGED_RESULTS_SQL}) GROUP BY batch_id
"""


def reconcile_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch's latest summary row against totals recomputed from its data rows."""
    reported_summary = F.when(is_summary_row(), F.struct("row_id", "tokens", "answer"))
    totals = result_totals(
        read_table(spark, data_dir, "call_results"),
        ["batch_id"],
        F.count(reported_summary).alias("summary_rows"),
        F.max(reported_summary).alias("claim"),
    )
    token_gap = F.col("claim.tokens") - F.col("total_tokens")
    verdict = (
        F.when(F.col("claim").isNull(), "missing")
        .when((token_gap == 0) & (F.col("claim.answer") == format_summary()), "ok")
        .otherwise("stale")
    )
    return totals.select(
        "batch_id",
        "summary_rows",
        "calls",
        "successes",
        "total_tokens",
        token_gap.alias("token_gap"),
        verdict.alias("verdict"),
    )


ANSWER_CONSISTENCY_SQL = """
SELECT question, count(*) AS answers, count(DISTINCT answer) AS distinct_answers,
       count(DISTINCT batch_id) AS batches, first(answer ORDER BY votes DESC, row_id) AS top_answer,
       max(votes) / count(*) AS agreement
FROM (
    SELECT *, count(*) OVER (PARTITION BY question, answer) AS votes
    FROM call_results WHERE status = 'success' AND question IS NOT NULL AND answer <> ''
)
GROUP BY question HAVING answers >= 2
"""


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agreement rate and most frequent answer for questions answered more than once."""
    successes = filter_equals(
        read_table(spark, data_dir, "call_results"), "status", SUCCESS
    )
    answered = filter_present(successes, "question").filter(F.col("answer") != "")
    answer_counts = answered.groupBy("question", "answer").agg(
        F.count("*").alias("votes"), F.min("row_id").alias("first_seen")
    )
    question_stats = answer_counts.groupBy("question").agg(
        F.sum("votes").alias("answers"),
        F.count("*").alias("distinct_answers"),
        F.min_by("answer", F.struct(-F.col("votes"), "first_seen")).alias("top_answer"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )
    batch_counts = answered.groupBy("question").agg(
        F.count_distinct("batch_id").alias("batches")
    )
    repeated_questions = question_stats.filter(F.col("answers") >= 2).join(
        batch_counts, "question"
    )
    return repeated_questions.select(
        "question", "answers", "distinct_answers", "batches", "top_answer", "agreement"
    )
