"""Tables maintained by incremental upserts.

Each batch reads and writes only the key buckets it affects. The row kept for a key is the maximum
under a fixed ordering, so merges are idempotent and batches may overlap or arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions.results import is_success
from scoreloom.operators.decoding import normalize_responses
from scoreloom.operators.filters import filter_present
from scoreloom.operators.inference import CALL_KEY
from scoreloom.operators.ordering import top_row_per_key
from scoreloom.plans.inputs import read_responses
from scoreloom.plans.replies import DECODED_CALLS_SQL
from scoreloom.schemas import INT, LONG, TABLE_SCHEMAS, TEXT, TIME, build_schema
from scoreloom.sources.keyed_table import KeyedTable, id_range_index
from scoreloom.sources.tables import read_table, split_by_range
from scoreloom.sources.versions import resolve_output_location


class LatestScores:
    """The latest score per model and prompt, plus a quarantine table for rows with a null key."""

    _KEY = ["prompt_id", "model"]
    _RECENCY = ["scored_at", "row_id"]
    _VALUES = ["row_id", "category", "score", "passed", "tokens", "scored_at"]

    def __init__(self, spark: SparkSession, location: str):
        evals_schema = TABLE_SCHEMAS["evals"]
        schema = StructType(
            [evals_schema[name] for name in ("model", "prompt_id", *self._VALUES)]
        )
        prompt_id_index = id_range_index("prompt_id", 4096)
        row_id_index = id_range_index("row_id", 1 << 24)
        self.scores = KeyedTable(
            spark, f"{location}/scores", schema, self._KEY, prompt_id_index
        )
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", evals_schema, ["row_id"], row_id_index
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of ``evals`` rows. Late-arriving older rows never overwrite newer ones."""
        self.quarantine.merge(batch.filter("model IS NULL OR prompt_id IS NULL"))
        valid_rows = filter_present(batch, *self._KEY).select(*self.scores.schema.names)
        self.scores.merge(
            valid_rows, lambda df: top_row_per_key(df, self._KEY, self._RECENCY)
        )


UPSERT_LATEST_SCORES_SQL = """
SELECT DISTINCT ON (model, prompt_id)
       model, prompt_id, row_id, category, score, passed, tokens, scored_at
FROM evals WHERE model IS NOT NULL AND prompt_id IS NOT NULL
ORDER BY scored_at DESC NULLS LAST, row_id DESC
"""


def upsert_latest_scores(
    spark: SparkSession, data_dir: str, num_batches: int = 2, output: str | None = None
) -> DataFrame:
    """Upsert the scores in input order, keeping the latest row per model and prompt."""
    table = LatestScores(spark, resolve_output_location(spark, output, "latest_scores"))
    for batch in split_by_range(
        read_table(spark, data_dir, "evals"), "row_id", num_batches
    ):
        table.merge(batch)
    return table.scores.read()


class FinalResults:
    """One result per run and prompt: the latest success, or the latest attempt if none succeeded.

    A ledger of processed calls prevents a redelivered call from counting as a new attempt.
    """

    _LEDGER = build_schema(run_id=LONG, prompt_id=LONG, call_id=LONG)
    _KEPT = build_schema(
        attempts=LONG,
        answer=TEXT,
        tokens=LONG,
        status=TEXT,
        http_status=INT,
        sent_at=TIME,
    )

    def __init__(self, spark: SparkSession, location: str):
        schema = StructType([*self._LEDGER, *self._KEPT])
        run_id_index = id_range_index("run_id", 1024)
        ledger_schema = self._LEDGER
        self.results = KeyedTable(
            spark, f"{location}/results", schema, CALL_KEY, run_id_index
        )
        self.ledger = KeyedTable(
            spark,
            f"{location}/ledger",
            ledger_schema,
            ledger_schema.names,
            run_id_index,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of ``responses`` rows. If interrupted, rerun with the same batch."""
        self.ledger.merge(batch.select(*self._LEDGER.names))
        affected_keys = batch.select(*CALL_KEY)
        calls_by_key = self.ledger.read_matching(affected_keys).groupBy(*CALL_KEY)
        attempt_counts = calls_by_key.agg(F.count("*").alias("attempts"))
        existing = self.results.read_matching(affected_keys).drop("attempts")
        candidates = (
            normalize_responses(batch).select(*existing.columns).union(existing)
        )
        deduplicated = top_row_per_key(
            candidates, CALL_KEY, [is_success(), "sent_at", "call_id"]
        )
        self.results.upsert(deduplicated.join(attempt_counts, CALL_KEY))


MERGE_RETRIED_CALLS_SQL = f"""
SELECT DISTINCT ON (run_id, prompt_id)
       run_id, prompt_id, call_id, count(*) OVER (PARTITION BY run_id, prompt_id) AS attempts,
       answer, tokens, status, http_status
FROM ({DECODED_CALLS_SQL}) ORDER BY status = 'success' DESC, sent_at DESC, call_id DESC
"""


def merge_retried_calls(
    spark: SparkSession, data_dir: str, num_batches: int = 2, output: str | None = None
) -> DataFrame:
    """Merge stored calls, including retries and restarts, into one result per run and prompt."""
    table = FinalResults(spark, resolve_output_location(spark, output, "final_results"))
    for batch in split_by_range(
        read_responses(spark, data_dir), "call_id", num_batches
    ):
        table.merge(batch)
    return table.results.read().drop("sent_at")
