"""Regressions, fixes and answer changes between consecutive runs of a suite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numbers import total
from scoreloom.functions.results import is_success
from scoreloom.operators.decoding import normalize_responses
from scoreloom.operators.inference import CALL_KEY
from scoreloom.operators.ordering import (
    top_row_per_key,
    lag_value,
    with_ordered_columns,
)
from scoreloom.operators.salting import join_lookup
from scoreloom.plans.inputs import read_responses
from scoreloom.plans.replies import DECODED_CALLS_SQL
from scoreloom.sources.storage import save_table, scratch_tables
from scoreloom.sources.tables import read_table
from scoreloom.sources.versions import resolve_output_location, publish


def _select_final_results(responses: DataFrame) -> DataFrame:
    """Return the latest success per run and prompt, falling back to the latest failure."""
    calls = normalize_responses(responses).withColumn("succeeded", is_success())
    sort_keys = ["succeeded", "sent_at", "call_id"]
    value_columns = ["question", "answer", "tokens"]
    final_results = top_row_per_key(
        calls.select(*CALL_KEY, *sort_keys, *value_columns), CALL_KEY, sort_keys
    )
    return final_results.drop("sent_at", "call_id")


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Add the previous run's ID and model to each run, dropping the first run of each suite."""
    lag_columns = {
        "previous_run_id": lag_value("run_id"),
        "previous_model": lag_value("model"),
    }
    with_previous = with_ordered_columns(
        runs, ["started_at", "run_id"], ["suite_id"], **lag_columns
    )
    run_pairs = with_previous.select(
        "run_id", "previous_run_id", "model", "previous_model"
    )
    return run_pairs.filter(F.col("previous_run_id").isNotNull())


def _compare_prompt_results(results: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Compare each prompt's result in the previous run with its result in the current run.

    Question and answer text is kept only for regressed prompts, in the ``breakage`` struct.
    """
    run_id_pairs = run_pairs.select("previous_run_id", "run_id")
    previous_results = results.drop("question").withColumnRenamed(
        "run_id", "previous_run_id"
    )
    baseline = join_lookup(
        previous_results, run_id_pairs, "previous_run_id", "inner"
    ).alias("before")
    succeeded_before = F.col("before.succeeded")
    succeeded_now = F.col("now.succeeded")
    regression_details = F.struct(
        "now.question",
        F.col("before.answer").alias("earlier_answer"),
        F.col("now.answer").alias("error_message"),
    )
    # Cast to decimal so that extreme token counts cannot overflow the difference or its sum.
    token_change = F.col("now.tokens").cast("decimal(20,0)") - F.col("before.tokens")
    return baseline.join(results.alias("now"), CALL_KEY, "left").select(
        *CALL_KEY,
        "previous_run_id",
        succeeded_now.isNotNull().alias("shared"),
        F.when(succeeded_before & ~succeeded_now, regression_details).alias("breakage"),
        (~succeeded_before & succeeded_now).alias("mended"),
        (
            succeeded_before
            & succeeded_now
            & ~F.col("now.answer").eqNullSafe(F.col("before.answer"))
        ).alias("changed"),
        F.when(succeeded_before & succeeded_now, token_change).alias("token_change"),
    )


RUN_REGRESSIONS_SQL = f"""
WITH results AS (
    SELECT DISTINCT ON (run_id, prompt_id)
           run_id, prompt_id, status = 'success' AS succeeded, answer, tokens
    FROM ({DECODED_CALLS_SQL}) ORDER BY succeeded DESC, sent_at DESC, call_id DESC
), pairs AS (
    SELECT run_id, lag(run_id) OVER suite AS previous_run_id,
           model, lag(model) OVER suite AS previous_model
    FROM runs SEMI JOIN results USING (run_id)
    WINDOW suite AS (PARTITION BY suite_id ORDER BY started_at, run_id)
)
SELECT pairs.*, count(n.run_id) AS shared_prompts, count(*) - count(n.run_id) AS dropped,
       count(*) FILTER (b.succeeded AND NOT n.succeeded) AS broken,
       count(*) FILTER (n.succeeded AND NOT b.succeeded) AS mended,
       count(*) FILTER (b.succeeded AND n.succeeded AND b.answer IS DISTINCT FROM n.answer)
           AS changed_answers,
       coalesce(sum(n.tokens::HUGEINT - b.tokens) FILTER (b.succeeded AND n.succeeded), 0)::BIGINT
           AS token_change
FROM pairs JOIN results b ON b.run_id = previous_run_id
LEFT JOIN results n ON n.run_id = pairs.run_id AND n.prompt_id = b.prompt_id
GROUP BY ALL
"""


def run_regressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each run with the previous run of its suite, per prompt, using stored responses.

    Runs without calls are skipped. A prompt counts as successful if any attempt in the run
    succeeded, and the latest such attempt is compared. Writes the returned ``comparisons`` table,
    and ``broken_prompts`` with each regression's question, previous answer and latest error message.
    """
    location = resolve_output_location(spark, output, "run_regressions")
    with publish(spark, location) as output_dir, scratch_tables(spark) as materialize:
        results = materialize(_select_final_results(read_responses(spark, data_dir)))
        run_ids_with_calls = results.select("run_id").distinct()
        runs = materialize(
            read_table(spark, data_dir, "runs").join(run_ids_with_calls, "run_id")
        )
        run_pairs = materialize(_pair_consecutive_runs(runs))
        changes = materialize(_compare_prompt_results(results, run_pairs))
        regressions = changes.filter(F.col("breakage").isNotNull())
        regression_details = regressions.select(
            "run_id", "previous_run_id", "prompt_id", "breakage.*"
        )
        regression_details.write.parquet(f"{output_dir}/broken_prompts")
        counts = changes.groupBy("run_id").agg(
            F.count_if("shared").alias("shared_prompts"),
            F.count_if(~F.col("shared")).alias("dropped"),
            F.count("breakage").alias("broken"),
            F.count_if("mended").alias("mended"),
            F.count_if("changed").alias("changed_answers"),
            total("token_change").try_cast("long").alias("token_change"),
        )
        return save_table(run_pairs.join(counts, "run_id"), f"{output_dir}/comparisons")
