"""CSV and workbook exports for spreadsheet users. Each job reads back its output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numbers import total
from scoreloom.operators.aggregates import group_mean
from scoreloom.plans.inputs import read_scored_answers
from scoreloom.schemas import DOUBLE, SCORES_SCHEMA, TEXT, build_schema
from scoreloom.sources.csv_files import scan_exported_csv, sink_csv
from scoreloom.sources.storage import scratch_tables
from scoreloom.sources.tables import read_table
from scoreloom.sources.versions import resolve_output_location, publish
from scoreloom.sources.workbook_sink import (
    SHEET_ROWS,
    read_back,
    sink_keyed_workbooks,
    sink_workbooks,
)

EXPORT_RESULTS_CSV_SQL = """
SELECT * REPLACE (
    nullif(question, '') AS question, nullif(answer, '') AS answer, nullif(status, '') AS status
)
FROM call_results
"""


def export_results_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the result history as CSV, preserving multi-line and non-ASCII answers."""
    results = read_table(spark, data_dir, "call_results")
    with publish(
        spark, resolve_output_location(spark, output, "export_results_csv")
    ) as output_dir:
        sink_csv(results, output_dir)
    return scan_exported_csv(spark, output_dir, results.schema)


EXPORT_MODEL_WORKBOOKS_SQL = """
SELECT model, ceil(count(*) / 1048575)::BIGINT AS workbooks, count(*) AS row_count,
       count(*) FILTER (passed) AS passed_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
       coalesce(sum(tokens), 0)::BIGINT AS token_sum
FROM evals GROUP BY model
"""


def export_model_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Write each model's answers to workbooks and return control totals computed from the files."""
    scores = read_scored_answers(spark, data_dir)
    with publish(
        spark, resolve_output_location(spark, output, "export_model_workbooks")
    ) as output_dir:
        manifest = sink_workbooks(
            scores, output_dir, SCORES_SCHEMA.names, ["row_id"], ["model"], max_rows
        )
    control_totals = {
        "row_count": F.count("*"),
        "passed_count": F.count_if("passed"),
        "score_sum": total("score"),
        "token_sum": total("tokens"),
    }
    rows_by_file = read_back(spark, output_dir, SCORES_SCHEMA).groupBy("file_name")
    file_totals = rows_by_file.agg(
        *[expr.alias(name) for name, expr in control_totals.items()]
    )
    return (
        file_totals.join(manifest.select("file_name", "model"), "file_name")
        .groupBy("model")
        .agg(
            F.count("*").alias("workbooks"),
            *[total(name).alias(name) for name in control_totals]
        )
    )


EXPORT_CATEGORY_WORKBOOKS_SQL = """
SELECT category, model, row_number() OVER (PARTITION BY category ORDER BY model) + 1 AS sheet_row,
       avg(score) AS score_mean
FROM evals WHERE category IS NOT NULL AND model IS NOT NULL GROUP BY category, model
"""


def export_category_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one workbook per category with each model's mean score in that category."""
    means = group_mean(
        read_scored_answers(spark, data_dir), ["category", "model"], "score"
    )
    output = resolve_output_location(spark, output, "export_category_workbooks")
    with scratch_tables(spark) as materialize, publish(spark, output) as output_dir:
        sheet_rows = materialize(means.withColumnRenamed("score_mean", "score"))
        manifest = sink_keyed_workbooks(
            sheet_rows, output_dir, keys=["model"], by=["category"]
        )
    exported_rows = read_back(spark, output_dir, build_schema(model=TEXT, score=DOUBLE))
    return exported_rows.join(manifest, "file_name").select(
        "category",
        "model",
        (F.col("row_index") + 2).alias("sheet_row"),
        F.col("score").alias("score_mean"),
    )
