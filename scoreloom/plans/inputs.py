"""Input views of the source tables, shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.decoding import normalize_responses
from scoreloom.operators.filters import select_columns
from scoreloom.schemas import SCORES_SCHEMA
from scoreloom.sources.tables import read_table, repartition_if_small

SCORED_ANSWERS_SQL = "SELECT row_id, model, category, score, passed, tokens FROM evals"


def read_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five score file columns, plus the ``row_id`` that records input order."""
    return select_columns(
        read_table(spark, data_dir, "evals"), ["row_id", *SCORES_SCHEMA.names]
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses table, repartitioning it if small so that decoding uses all task slots."""
    return repartition_if_small(read_table(spark, data_dir, "responses"), "call_id")


def read_decoded_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated calls with ``call_id`` and the requested source or decoded columns."""
    results = normalize_responses(read_responses(spark, data_dir))
    return results.select("call_id", *columns).distinct()
