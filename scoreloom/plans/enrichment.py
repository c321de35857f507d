"""Score enrichment with manually maintained model metadata, and join coverage checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.numbers import total
from scoreloom.operators.filters import filter_present
from scoreloom.operators.joins import join_inner, join_left, join_inner_non_null
from scoreloom.operators.summaries import union_rows
from scoreloom.plans.inputs import SCORED_ANSWERS_SQL, read_scored_answers
from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.sources.literals import from_columns, from_records
from scoreloom.sources.tables import read_table

ENRICH_LEFT_SQL = f"""
SELECT e.*, provider, max_tokens
FROM ({SCORED_ANSWERS_SQL}) e LEFT JOIN model_meta m ON e.model IS NOT DISTINCT FROM m.model
"""


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join answers to their model's provider and token limit, null for unmatched models."""
    metadata = read_table(spark, data_dir, "model_meta")
    return join_left(read_scored_answers(spark, data_dir), metadata, "model")


ENRICH_INNER_SQL = f"""
SELECT e.*, provider, max_tokens
FROM ({SCORED_ANSWERS_SQL}) e JOIN model_meta m ON e.model IS NOT DISTINCT FROM m.model
"""


def enrich_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join answers to model metadata, dropping answers from unmatched models."""
    metadata = read_table(spark, data_dir, "model_meta")
    return join_inner(read_scored_answers(spark, data_dir), metadata, "model")


ENRICH_WITH_PROVIDER_SQL = f"{ENRICH_LEFT_SQL} WHERE provider IS NOT NULL"


def enrich_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join answers to model metadata, keeping only rows with a non-null provider."""
    metadata = read_table(spark, data_dir, "model_meta")
    return join_inner_non_null(
        read_scored_answers(spark, data_dir), metadata, "model", required="provider"
    )


INLINE_LOOKUP_JOIN_SQL = """
SELECT row_id, model, score, provider, max_tokens::BIGINT AS max_tokens
FROM evals LEFT JOIN (
    VALUES ('brenvo-chat', '甲社', 4000), ('kaskit-chat', '乙社', NULL),
           ('deepolm-chat', '丙社', 6000), ('砾舟-3', NULL, 500)
) lookup(model, provider, max_tokens) USING (model)
"""


def inline_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scores to an inline lookup table built from row- and column-oriented literals."""
    records = [
        {"model": "brenvo-chat", "provider": "甲社", "max_tokens": 4000},
        {"provider": "乙社", "model": "kaskit-chat"},
    ]
    columns = {
        "model": ["deepolm-chat", "砾舟-3"],
        "provider": ["丙社", None],
        "max_tokens": [6000, 500],
    }
    schema = TABLE_SCHEMAS["model_meta"]
    lookup = union_rows(
        from_records(spark, records, schema), from_columns(spark, columns, schema)
    )
    scores = read_scored_answers(spark, data_dir).select("row_id", "model", "score")
    return join_left(scores, lookup, "model")


PROVIDER_SCORECARD_SQL = """
SELECT provider, count(DISTINCT e.model) AS models, count(*) AS answers, avg(score) AS score_mean,
       count(*) FILTER (passed) AS passed_count, coalesce(sum(tokens), 0)::BIGINT AS token_sum,
       count(*) FILTER (tokens > token_limit) AS over_limit
FROM evals e JOIN (
    SELECT model, provider, max(max_tokens) AS token_limit
    FROM model_meta WHERE provider IS NOT NULL GROUP BY ALL
) offers ON e.model IS NOT DISTINCT FROM offers.model
GROUP BY provider
"""


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality metrics, token usage and token limit overruns per provider.

    The metadata is first deduplicated to one row per model and provider, keeping the highest
    token limit, so that duplicate rows cannot fan out the join and double-count answers.
    """
    token_limits = (
        filter_present(read_table(spark, data_dir, "model_meta"), "provider")
        .groupBy("model", "provider")
        .agg(F.max("max_tokens").alias("token_limit"))
    )
    return (
        join_inner(read_scored_answers(spark, data_dir), token_limits, "model")
        .groupBy("provider")
        .agg(
            F.count_distinct("model").alias("models"),
            F.count("*").alias("answers"),
            F.avg("score").alias("score_mean"),
            F.count_if("passed").alias("passed_count"),
            total("tokens").alias("token_sum"),
            F.count_if(F.col("tokens") > F.col("token_limit")).alias("over_limit"),
        )
    )


META_COVERAGE_SQL = """
WITH scored AS (SELECT model, count(*) AS n FROM evals GROUP BY model),
listed AS (
    SELECT model, count(*) AS n, count(DISTINCT row(provider, max_tokens)) AS variants,
           count(provider) AS providers
    FROM model_meta GROUP BY model
)
SELECT coalesce(s.model, l.model) AS model, coalesce(s.n, 0) AS eval_rows,
       coalesce(l.n, 0) AS meta_rows, eval_rows * greatest(1, meta_rows) AS report_rows,
       CASE WHEN eval_rows = 0 THEN 'unused' WHEN meta_rows = 0 THEN 'unlisted'
            WHEN variants > 1 THEN 'conflicting' WHEN meta_rows > 1 THEN 'repeated'
            WHEN providers = 0 THEN 'no_provider' ELSE 'ok' END AS finding
FROM scored s FULL JOIN listed l ON s.model IS NOT DISTINCT FROM l.model
"""


def meta_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metadata coverage and join fan-out per model, without running the join."""
    evals = read_table(spark, data_dir, "evals")
    metadata = read_table(spark, data_dir, "model_meta")
    eval_counts = evals.groupBy("model").agg(F.count("*").alias("eval_rows"))
    metadata_counts = metadata.groupBy(*metadata.columns).agg(
        F.count("*").alias("meta_rows")
    )
    eval_rows = total("eval_rows")
    meta_rows = total("meta_rows")
    finding = (
        F.when(eval_rows == 0, "unused")
        .when(meta_rows == 0, "unlisted")
        .when(F.count("meta_rows") > 1, "conflicting")
        .when(meta_rows > 1, "repeated")
        .when(F.count("provider") == 0, "no_provider")
        .otherwise("ok")
    )
    return (
        union_rows(eval_counts, metadata_counts)
        .groupBy("model")
        .agg(
            eval_rows.alias("eval_rows"),
            meta_rows.alias("meta_rows"),
            (eval_rows * F.greatest(meta_rows, F.lit(1))).alias("report_rows"),
            finding.alias("finding"),
        )
    )
