"""Acceptance checks on result batches, saved workbooks and whole runs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import is_true
from scoreloom.functions.numbers import safe_ratio, total
from scoreloom.functions.results import rule_violation_conditions, is_success
from scoreloom.operators import checks
from scoreloom.operators.checks import Check, Expectations
from scoreloom.operators.decoding import normalize_responses
from scoreloom.operators.salting import join_lookup
from scoreloom.plans.inputs import read_responses
from scoreloom.plans.replies import DECODED_CALLS_SQL
from scoreloom.schemas import RESULTS_SCHEMA, build_schema
from scoreloom.session import run_concurrently
from scoreloom.sources import workbook_scan
from scoreloom.sources.storage import save_table, scratch_tables
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.versions import resolve_output_location, publish, publish_table

log = logging.getLogger(__name__)

VALIDATE_RESULTS_SQL = """
WITH measured AS (
    SELECT batch_id,
           count(*) FILTER (is_call) AS row_count,
           count(*) FILTER (status = 'success') AS success_count,
           count(*) FILTER (is_call AND stream) AS streamed_count,
           count(*) FILTER (is_call AND NOT stream) AS plain_count,
           count(*) FILTER (status = 'success' AND http_status IS DISTINCT FROM 200)
               AS success_codes,
           count(*) FILTER (status = 'success' AND coalesce(answer, '') = '') AS answers_present,
           count(*) FILTER (status = 'success' AND tokens = 0) AS success_tokens,
           coalesce(sum(tokens) FILTER (is_call), 0) AS total_tokens,
           success_count / greatest(row_count, 1) AS success_rate
    FROM (
        SELECT *, question IS DISTINCT FROM '【统计】' OR status IS NOT NULL AS is_call
        FROM call_results
    )
    GROUP BY batch_id
)
SELECT batch_id, check_name, observed::DOUBLE AS observed, expected::DOUBLE AS expected,
       CASE check_name WHEN 'total_tokens' THEN observed > expected
                       WHEN 'success_rate' THEN observed >= expected
                       ELSE observed = expected END AS passed
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE batch_id) INTO NAME check_name VALUE observed)
JOIN (
    VALUES ('row_count', 20), ('success_count', 20), ('streamed_count', 5), ('plain_count', 15),
           ('success_codes', 0), ('answers_present', 0), ('success_tokens', 0),
           ('total_tokens', 0), ('success_rate', 0.75)
) targets(check_name, expected) USING (check_name)
"""


def validate_results(
    spark: SparkSession,
    data_dir: str,
    expectations: Expectations = Expectations(),
    output: str | None = None,
) -> DataFrame:
    """Validate each batch of stored results against ``expectations`` and write the verdicts."""
    # Read without the declared schema, which would hide a missing column by filling it with nulls.
    results = spark.read.parquet(table_path(data_dir, "call_results"))
    checks.require_columns(results, RESULTS_SCHEMA.names)
    verdicts = checks.run_checks(
        results, checks.standard_checks(expectations), ["batch_id"]
    )
    return publish_table(
        verdicts, resolve_output_location(spark, output, "validate_results")
    )


RESULT_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'success_codes' END,
        CASE WHEN coalesce(answer, '') = '' THEN 'answers_present' END,
        CASE WHEN tokens = 0 THEN 'success_tokens' END
    ]) AS check_name, batch_id, row_index, question, http_status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY row_id) - 1 AS row_index
        FROM call_results
    )
    WHERE status = 'success'
) WHERE check_name IS NOT NULL
"""


def result_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows marked successful that have a non-200 status, no answer or zero tokens."""
    results = read_table(spark, data_dir, "call_results")
    violations = checks.rank_violations(
        results, "batch_id", "row_id", RESULTS_SCHEMA.names
    )
    saved = publish_table(
        violations, resolve_output_location(spark, output, "result_violations")
    )
    return saved.select(
        "row_id", "check_name", "batch_id", "row_index", "question", "http_status"
    )


OFFENDER_LISTS_SQL = f"""
SELECT batch_id, check_name, count(*) AS offenders,
       array_to_string(list(row_index ORDER BY row_index)[:10], ',') AS row_indexes,
       to_json(
           list(struct_pack(question, http_status) ORDER BY row_index)[:10]
       )::VARCHAR AS records
FROM ({RESULT_VIOLATIONS_SQL}) GROUP BY batch_id, check_name
"""


def offender_lists(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the violation count and first ``limit`` violating rows per batch and failed rule."""
    results = read_table(spark, data_dir, "call_results")
    sample_cols = ["question", "http_status"]
    violations = checks.rank_violations(results, "batch_id", "row_id", sample_cols)
    return checks.summarize_violations(violations, "batch_id", sample_cols, limit)


def check_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workbook's header against the results schema, listing missing or extra columns."""
    files = workbook_scan.read_workbooks(
        spark, table_path(data_dir, "result_workbooks")
    )
    headers = workbook_scan.parse_workbooks(files, build_schema()).filter(
        workbook_scan.is_header()
    )
    missing, extra = checks.find_header_mismatches(
        F.col("header"), RESULTS_SCHEMA.names
    )
    return headers.select(
        "workbook_id",
        F.col("header").isNotNull().alias("readable"),
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
        is_true(F.array_size(missing) + F.array_size(extra) == 0).alias("passed"),
    )


@dataclass(frozen=True)
class ValidationResult:
    """Per-check verdicts, the rows that violate a row-level rule, and the overall pass flag."""

    verdicts: DataFrame
    offenders: DataFrame
    passed: bool


def validate_workbook_folder(
    spark: SparkSession,
    workbooks_path: str,
    output: str,
    expectations: Expectations = Expectations(),
) -> ValidationResult:
    """Run the acceptance suite on a folder of result workbooks, or a Parquet table of them.

    A failed check or unreadable file does not stop the remaining checks. Writes the ``verdicts``,
    ``offenders`` and ``overall`` tables. Validation fails if the path contains no workbooks.
    """
    files = workbook_scan.read_workbooks(spark, workbooks_path)
    acceptance_checks = [
        Check("readable", F.count("header"), 1, essential=True),
        checks.check_columns(F.col("header"), RESULTS_SCHEMA.names),
        *checks.standard_checks(expectations),
    ]
    violation_cols = [
        "workbook_id",
        "check_name",
        "row_index",
        "question",
        "http_status",
    ]
    with scratch_tables(spark) as materializer, publish(spark, output) as output_dir:
        parsed = materializer(workbook_scan.parse_workbooks(files, RESULTS_SCHEMA))
        check_results = checks.run_checks(
            parsed, acceptance_checks, ["workbook_id"], workbook_scan.is_header()
        )
        violations = checks.find_rule_violations(parsed).select(*violation_cols)
        verdicts, saved_violations = run_concurrently(
            spark,
            lambda: save_table(check_results, f"{output_dir}/verdicts"),
            lambda: save_table(violations, f"{output_dir}/offenders"),
        )
        summary = verdicts.agg(
            F.count_if(F.col("check_name") == "readable").alias("workbooks"),
            F.count_if(~F.col("passed")).alias("failed_checks"),
            is_true(F.bool_and("passed")).alias("passed"),
        )
        overall = save_table(summary, f"{output_dir}/overall").first()
    log.info(
        "%d checks failed on %d workbooks", overall.failed_checks, overall.workbooks
    )
    return ValidationResult(verdicts, saved_violations, overall.passed)


def validate_workbooks(
    spark: SparkSession,
    data_dir: str,
    expectations: Expectations = Expectations(),
    output: str | None = None,
) -> DataFrame:
    """Run the acceptance suite on all saved result workbooks and return the verdicts."""
    workbooks_path = table_path(data_dir, "result_workbooks")
    output = resolve_output_location(spark, output, "validate_workbooks")
    return validate_workbook_folder(
        spark, workbooks_path, output, expectations
    ).verdicts


RUN_ACCEPTANCE_SQL = f"""
SELECT run_id, coalesce(suite_size, 0) AS expected_calls, count(call_id) AS calls,
       count(*) FILTER (status = 'success') AS successes,
       calls = expected_calls AND count(*) FILTER (stream) = coalesce(streamed, 0) AS counts_ok,
       count(*) FILTER (status = 'success' AND (coalesce(answer, '') = '' OR tokens = 0))
           AS bad_successes,
       coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
       successes / greatest(calls, 1) AS success_rate,
       counts_ok AND bad_successes = 0 AND total_tokens > 0 AND success_rate >= 0.75 AS accepted
FROM runs
LEFT JOIN (
    SELECT suite_id, count(*) AS suite_size, count(*) FILTER (stream) AS streamed
    FROM prompts GROUP BY suite_id
) USING (suite_id)
LEFT JOIN ({DECODED_CALLS_SQL}) USING (run_id)
GROUP BY run_id, suite_size, streamed
"""


def run_acceptance(
    spark: SparkSession,
    data_dir: str,
    minimum_success_rate: float = Expectations.minimum_success_rate,
    output: str | None = None,
) -> DataFrame:
    """Accept or reject each run's responses, using the expected call counts from its suite.

    Writes ``verdicts``, and ``bad_successes`` with the questions to retry.
    """
    rules = rule_violation_conditions()
    is_invalid = rules["answers_present"] | rules["success_tokens"]
    decoded = normalize_responses(read_responses(spark, data_dir)).select(
        "call_id",
        "run_id",
        "stream",
        "tokens",
        is_success().alias("succeeded"),
        is_invalid.alias("is_bad"),
        F.when(is_invalid, F.col("question")).alias("question"),
    )
    runs = read_table(spark, data_dir, "runs").select("run_id", "suite_id")
    suite_counts = (
        read_table(spark, data_dir, "prompts")
        .groupBy("suite_id")
        .agg(
            F.count("*").alias("expected_calls"),
            F.count_if("stream").alias("expected_streamed"),
        )
    )
    output = resolve_output_location(spark, output, "run_acceptance")
    with scratch_tables(spark) as materializer, publish(spark, output) as output_dir:
        outcomes = materializer(decoded.distinct())
        invalid_calls = outcomes.filter("is_bad").select(
            "run_id", "call_id", "question", "tokens"
        )
        invalid_calls.join(runs, "run_id", "left_semi").write.parquet(
            f"{output_dir}/bad_successes"
        )
        expected_counts = join_lookup(runs, suite_counts, "suite_id")
        verdicts = _evaluate_run_acceptance(
            expected_counts, outcomes, minimum_success_rate
        )
        return save_table(verdicts, f"{output_dir}/verdicts")


def _evaluate_run_acceptance(
    expected_counts: DataFrame, outcomes: DataFrame, minimum_success_rate: float
) -> DataFrame:
    observed_counts = outcomes.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count_if("stream").alias("streamed"),
        F.count_if("succeeded").alias("successes"),
        F.count_if("is_bad").alias("bad_successes"),
        total("tokens").alias("total_tokens"),
    )
    counts = expected_counts.join(observed_counts, "run_id", "left").fillna(0)
    counts_ok = (F.col("calls") == F.col("expected_calls")) & (
        F.col("streamed") == F.col("expected_streamed")
    )
    success_rate = safe_ratio("successes", "calls")
    results_valid = (F.col("bad_successes") == 0) & (F.col("total_tokens") > 0)
    return counts.select(
        "run_id",
        "expected_calls",
        "calls",
        "successes",
        counts_ok.alias("counts_ok"),
        "bad_successes",
        "total_tokens",
        success_rate.alias("success_rate"),
        (counts_ok & results_valid & (success_rate >= minimum_success_rate)).alias(
            "accepted"
        ),
    )
