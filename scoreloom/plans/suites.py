"""Build standard prompt suites from the full question pool."""

from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.text import is_null_or_empty
from scoreloom.operators.ordering import number_rows
from scoreloom.sources.storage import Materializer, save_table, scratch_tables
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.versions import resolve_output_location, publish

_TIERS = ("easy", "medium", "hard")
_STREAMED = "streamed"


@dataclass(frozen=True)
class SuiteMix:
    """Number of prompts of each kind per suite. Field order determines the prompt order."""

    easy: int = 6
    medium: int = 5
    hard: int = 4
    streamed: int = 5

    def __post_init__(self):
        if min(asdict(self).values()) < 0 or not self.size:
            raise ValueError(
                "a suite needs at least one prompt, and no count may be negative"
            )

    @property
    def size(self) -> int:
        """The number of prompts in a suite."""
        return sum(asdict(self).values())


def assign_prompts_to_suites(
    prompts: DataFrame, mix: SuiteMix, materializer: Materializer
) -> DataFrame:
    """Add each prompt's ``kind`` and ``outcome``, and its ``suite_no`` and ``position`` if placed.

    Prompts with no kind or question are ``unusable``. The others are deduplicated by question,
    keeping the lowest id and marking duplicates as ``repeat``. The remaining prompts are ``placed``
    in id order into as many complete suites as possible, and any surplus is ``spare``.
    """
    tier = F.when(F.col("tier").isin(*_TIERS), F.col("tier"))
    pool = prompts.withColumn(
        "kind", F.when(F.col("stream"), _STREAMED).otherwise(tier)
    )
    is_usable = F.col("kind").isNotNull() & ~is_null_or_empty("question")
    first_prompt = F.min(F.struct("prompt_id", "kind")).alias("first")
    candidates = materializer(
        pool.filter(is_usable).groupBy("question").agg(first_prompt).select("first.*")
    )
    assignments = pool.join(
        _assign_suite_positions(candidates, mix), "prompt_id", "left"
    )
    exclusion_reason = F.when(is_usable, "repeat").otherwise("unusable")
    return assignments.withColumn("outcome", F.coalesce("outcome", exclusion_reason))


def _assign_suite_positions(candidates: DataFrame, mix: SuiteMix) -> DataFrame:
    """Derive each candidate's outcome, suite number and position from its rank within its kind."""
    quotas = asdict(mix)
    counts_by_kind = dict(candidates.groupBy("kind").count().collect())
    num_suites = min(
        counts_by_kind.get(kind, 0) // quota for kind, quota in quotas.items() if quota
    )
    kind_index = F.array_position(F.lit(list(quotas)), F.col("kind")).cast("int")
    quota = F.element_at(F.lit(list(quotas.values())), kind_index)
    first_position = F.element_at(
        F.lit(list(accumulate(quotas.values(), initial=1))), kind_index
    )
    rank = F.col("rank")
    is_placed = rank < quota.cast("long") * num_suites
    return number_rows(candidates, ["prompt_id"], ["kind"], name="rank").select(
        "prompt_id",
        F.when(is_placed, "placed").otherwise("spare").alias("outcome"),
        F.when(is_placed, F.call_function("div", rank, quota) + 1).alias("suite_no"),
        F.when(is_placed, first_position + rank % quota).cast("int").alias("position"),
    )


def _build_prompt_table(assignments: DataFrame, mix: SuiteMix) -> DataFrame:
    """Convert the suites to a prompt table, reassigning ids because they set the request order."""
    return assignments.filter(F.col("outcome") == "placed").select(
        ((F.col("suite_no") - 1) * mix.size + F.col("position")).alias("prompt_id"),
        F.col("suite_no").alias("suite_id"),
        "question",
        (F.col("kind") == _STREAMED).alias("stream"),
        "tier",
        "position",
        F.col("prompt_id").alias("pool_prompt_id"),
    )


ASSEMBLE_SUITES_SQL = """
WITH mix (kind, quota, first_position) AS (
    VALUES ('easy', 6, 1), ('medium', 5, 7), ('hard', 4, 12), ('streamed', 5, 16)
), pool AS (
    SELECT prompt_id, question,
           CASE WHEN stream THEN 'streamed'
                WHEN tier IN ('easy', 'medium', 'hard') THEN tier END AS kind,
           coalesce(kind IS NOT NULL AND question <> '', false) AS usable
    FROM prompts
), ranked AS (
    SELECT prompt_id, kind, row_number() OVER (PARTITION BY kind ORDER BY prompt_id) - 1 AS rank
    FROM (SELECT DISTINCT ON (question) * FROM pool WHERE usable ORDER BY prompt_id)
), placed AS (
    SELECT prompt_id, rank // quota + 1 AS suite_no, first_position + rank % quota AS position
    FROM ranked JOIN mix USING (kind)
    WHERE suite_no <= ALL (
        SELECT count(rank) // quota FROM mix LEFT JOIN ranked USING (kind) GROUP BY kind, quota
    )
)
SELECT prompt_id, question, pool.kind,
       CASE WHEN NOT usable THEN 'unusable' WHEN rank IS NULL THEN 'repeat'
            WHEN suite_no IS NULL THEN 'spare' ELSE 'placed' END AS outcome,
       suite_no, position::INT AS position
FROM pool LEFT JOIN ranked USING (prompt_id) LEFT JOIN placed USING (prompt_id)
"""


def assemble_suites(
    spark: SparkSession,
    data_dir: str,
    mix: SuiteMix = SuiteMix(),
    output: str | None = None,
) -> DataFrame:
    """Build as many complete suites of the given mix as possible, using each question at most once.

    Returns the assignment of every prompt. Writes those rows to ``assignments``, counts per kind
    and outcome to ``outcomes``, and the suites to ``prompts.parquet``, ready for inference.
    """
    prompts = read_table(spark, data_dir, "prompts").drop("suite_id")
    location = resolve_output_location(spark, output, "assemble_suites")
    with publish(spark, location) as output_dir, scratch_tables(spark) as materializer:
        assignments = save_table(
            assign_prompts_to_suites(prompts, mix, materializer),
            f"{output_dir}/assignments",
        )
        _build_prompt_table(assignments, mix).write.parquet(
            table_path(output_dir, "prompts")
        )
        outcome_counts = assignments.groupBy("kind", "outcome").agg(
            F.count("*").alias("prompts")
        )
        outcome_counts.write.parquet(f"{output_dir}/outcomes")
    return assignments.select(
        "prompt_id", "question", "kind", "outcome", "suite_no", "position"
    )
