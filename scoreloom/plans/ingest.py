"""Ingestion of score CSV files and result workbooks into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.summaries import data_rows, union_rows
from scoreloom.schemas import RESULTS_SCHEMA, SCORES_SCHEMA
from scoreloom.sources import deliveries, workbook_scan, workbook_types
from scoreloom.sources.storage import save_table
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.versions import resolve_output_location, publish, publish_table

CSV_FIELDS_SQL = r"""
WITH records AS (
    SELECT file_id, generate_subscripts(found, 1) AS record_no, unnest(found) AS record
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
        ).list_filter(lambda line: line <> '') AS found
        FROM eval_files
    )
), split AS (
    SELECT file_id, record_no, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)
    ] AS fields
    FROM records
)
SELECT file_id, r.record_no, h.fields AS header, len(r.fields) = len(h.fields) AS fits, [
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
         THEN field END
    FOR field IN r.fields
] AS fields
FROM split r JOIN (SELECT * FROM split WHERE record_no = 1) h USING (file_id)
"""

VALIDATED_RECORDS_SQL = rf"""
SELECT file_id, record_no, header, fits,
       fields[list_position(header, 'model')] AS model,
       fields[list_position(header, 'category')] AS category,
       fields[list_position(header, 'score')] AS score_text,
       fields[list_position(header, 'passed')] AS passed_text,
       fields[list_position(header, 'tokens')] AS tokens_text,
       try_cast(regexp_extract(score_text, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS score,
       CASE lower(passed_text) WHEN 'true' THEN true WHEN 'false' THEN false END AS passed,
       try_cast(regexp_extract(tokens_text, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS tokens,
       (score IS NULL, passed IS NULL, tokens IS NULL)
           = (score_text IS NULL, passed_text IS NULL, tokens_text IS NULL) AS well_typed
FROM ({CSV_FIELDS_SQL})
"""


def _read_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.read_deliveries(spark, table_path(data_dir, "eval_files"))


SCAN_EVAL_CSV_SQL = f"""
SELECT file_id, model, category, score, passed, tokens
FROM ({VALIDATED_RECORDS_SQL}) WHERE record_no > 1 AND fits AND well_typed
"""


def scan_eval_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the score files into one typed table and quarantine malformed records."""
    with publish(
        spark, resolve_output_location(spark, output, "scan_eval_csv")
    ) as output_dir:
        valid_records = deliveries.ingest_deliveries(
            _read_score_files(spark, data_dir), SCORES_SCHEMA, output_dir
        )
    return valid_records.drop("record_no")


CSV_INGEST_AUDIT_SQL = f"""
SELECT file_id, coalesce(starts_with(content, chr(65279)), false) AS has_bom,
       5 - coalesce(max(len(
           list_intersect(header, ['model', 'category', 'score', 'passed', 'tokens'])
       )), 0)::INT AS missing_columns,
       count(*) FILTER (record_no > 1) AS records,
       count(*) FILTER (NOT fits) AS wrong_width,
       count(*) FILTER (record_no > 1 AND fits AND NOT well_typed) AS bad_values,
       records - wrong_width - bad_values AS accepted
FROM eval_files LEFT JOIN ({VALIDATED_RECORDS_SQL}) USING (file_id) GROUP BY file_id, has_bom
"""


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total, accepted and rejected record counts per file to detect silent data loss."""
    return deliveries.audit_deliveries(
        _read_score_files(spark, data_dir), SCORES_SCHEMA
    )


INFER_CSV_TYPES_SQL = rf"""
SELECT file_id, position::INT AS position, column_name,
       CASE WHEN count(v) = 0 THEN NULL
            WHEN count(v) = count(try_cast(regexp_extract(v, '^-?[0-9]+$') AS BIGINT)) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(v) AS non_null
FROM (
    SELECT *, CASE WHEN record_no > 1 THEN field END AS v
    FROM (
        SELECT file_id, record_no, generate_subscripts(header, 1) AS position,
               unnest(header) AS column_name, unnest(fields) AS field
        FROM ({CSV_FIELDS_SQL}) WHERE fits
    )
)
GROUP BY file_id, position, column_name
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each score file to detect schema drift between deliveries."""
    return deliveries.infer_delivery_types(_read_score_files(spark, data_dir))


def scan_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the result workbooks into one typed table and record the unreadable files."""
    files = workbook_scan.read_workbooks(
        spark, table_path(data_dir, "result_workbooks")
    )
    with publish(
        spark, resolve_output_location(spark, output, "scan_workbooks")
    ) as output_dir:
        parsed = save_table(
            workbook_scan.parse_workbooks(files, RESULTS_SCHEMA), f"{output_dir}/sheets"
        )
        workbook_scan.get_unreadable_workbooks(parsed).write.parquet(
            f"{output_dir}/unreadable"
        )
    return workbook_scan.get_data_rows(parsed)


def infer_workbook_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the schema of each workbook to detect schema drift without a declared schema.

    Writes the inferred types to ``columns`` and the files that failed to parse to ``unreadable``.
    To read a workbook's rows with these types, use ``workbook_types.load_workbook``.
    """
    files = workbook_scan.read_workbooks(
        spark, table_path(data_dir, "result_workbooks")
    )
    with publish(
        spark, resolve_output_location(spark, output, "infer_workbook_types")
    ) as output_dir:
        column_types = save_table(
            workbook_types.infer_column_types(files), f"{output_dir}/columns"
        )
        workbook_scan.get_unreadable_workbooks(column_types).write.parquet(
            f"{output_dir}/unreadable"
        )
    readable = column_types.filter("problem IS NULL")
    return readable.select(
        "workbook_id", "position", "column_name", "inferred_type", "non_null"
    )


def union_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the result history and the workbook rows, and publish them as one table of calls."""
    history = read_table(spark, data_dir, "call_results")
    workbook_rows = workbook_scan.scan_workbooks(
        spark, table_path(data_dir, "result_workbooks"), RESULTS_SCHEMA
    )
    calls = data_rows(union_rows(history, workbook_rows)).select(
        "batch_id", "workbook_id", *RESULTS_SCHEMA.names
    )
    return publish_table(calls, resolve_output_location(spark, output, "union_results"))
