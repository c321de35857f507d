"""Jobs that run each corpus operator on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import with_pushdown_barrier
from scoreloom.llm import bpe
from scoreloom.llm.corpus import null_to_empty, read_corpus
from scoreloom.llm.exact_dedup import ExactDedupStream
from scoreloom.llm.fingerprints import Fingerprinter
from scoreloom.llm.line_dedup import (
    DEFAULT_MAX_RATIO,
    DEFAULT_MIN_PAGES,
    drop_boilerplate,
)
from scoreloom.llm.near_dedup import NearDedup, near_duplicate_classes
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.pages import trimmed, extract_visible_lines
from scoreloom.llm.suffix_dedup import SuffixDedupConfig, find_duplicate_spans
from scoreloom.llm.token_counts import token_count
from scoreloom.llm.toxicity import ToxicityModel, train_toxicity
from scoreloom.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    RuleMiningConfig,
    classify_urls,
    match_listed_rules,
    mine_rules,
)
from scoreloom.llm.vocabulary import load_vocabulary
from scoreloom.sources import storage
from scoreloom.sources.literals import from_records
from scoreloom.sources.tables import repartition_if_small, table_path

# Manually curated URL rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def document_fingerprints(
    spark: SparkSession, data_dir: str, minhash: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compute a fingerprint per document, so documents can be compared without their text."""
    fingerprint = minhash.fingerprint("text").alias("fingerprint")
    return _load_texts(spark, data_dir).select("doc_id", fingerprint)


def exact_duplicates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Map each document to the exact duplicate to keep, resuming from any state at ``location``."""
    stream = ExactDedupStream(spark, table_path(data_dir, "documents"), location)
    return stream.catch_up().decisions().withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicates(
    spark: SparkSession, data_dir: str, settings: NearDedup = NearDedup()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"), settings)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = _load_texts(spark, data_dir).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.withColumn("ids", with_pushdown_barrier(F.col("ids"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def pages_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = DEFAULT_MAX_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Extract each page's visible text and remove its site's boilerplate lines."""
    text = with_pushdown_barrier(
        F.array_join(extract_visible_lines("html"), "\n")
    ).alias("text")
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", text)
    return drop_boilerplate(pages, max_ratio, min_pages)


def plan_sequences(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents by token count. Duplicates or same-source documents never share a sequence."""
    n_tokens = token_count("text", load_vocabulary(tokenizer)).alias("n_tokens")
    cluster = F.xxhash64(null_to_empty()).alias("cluster")
    return pack_documents(docs.select("doc_id", "source", cluster, n_tokens), capacity)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    docs = repartition_if_small(read_corpus(spark, data_dir, "documents"), "doc_id")
    return plan_sequences(docs, capacity, tokenizer)


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with over ``limit`` tokens."""
    counts = _load_texts(spark, data_dir).select(
        "doc_id",
        F.octet_length(null_to_empty()).cast("long").alias("n_bytes"),
        token_count("text", load_vocabulary(tokenizer)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    mining: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked by the listed rules, falling back to mined rules.

    There is no table of URL labels, so each URL is labelled with the verdict of its matching listed
    rule. If none matches, it inherits the label of the document on its page, where toxic or
    low-quality means blocked.
    """
    pages = read_corpus(spark, data_dir, "pages")
    listed_rules = from_records(
        spark,
        [dict(zip(LISTED_RULES_SCHEMA.names, rule)) for rule in rules],
        LISTED_RULES_SCHEMA,
    )
    with storage.scratch_tables(spark) as materialize:
        page_hashes = materialize(
            pages.select("url", _longest_line_hash(extract_visible_lines("html")))
        )
        content_labels = page_hashes.join(
            materialize(_load_labelled_lines(spark, data_dir)), "line"
        ).drop("line")
        labelled_urls = match_listed_rules(page_hashes, listed_rules).join(
            content_labels.distinct(), "url", "full"
        )
        is_blocked = F.coalesce(F.col("verdict") == "block", "unwanted")
        mined_rules = mine_rules(
            labelled_urls.withColumn("blocked", is_blocked), mining
        )
    return classify_urls(pages, listed_rules, mined_rules)


LISTED_URL_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT DISTINCT ON (page_id) parts.*, site || prefix AS rule, verdict
    FROM parts LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules (site, prefix, verdict)
        ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    ORDER BY length(rule) DESC
"""


def _longest_line_hash(lines: Column) -> Column:
    """Hash the longest line, for use as the join key between pages and documents."""
    lines_with_length = F.transform(
        lines, lambda line: F.struct(F.octet_length(line), line.alias("text"))
    )
    return F.xxhash64(F.array_max(lines_with_length)["text"]).alias("line")


def _load_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    line_hash = _longest_line_hash(F.transform(F.split("text", "\n"), trimmed))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", line_hash)
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic", "quality")
    is_unwanted = F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias(
        "unwanted"
    )
    return docs.join(labels, "doc_id").groupBy("line").agg(is_unwanted)


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    settings: SuffixDedupConfig = SuffixDedupConfig(),
) -> DataFrame:
    """Measure how much of each document duplicates earlier ones, and hash the remaining text."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_duplicate_spans(
        read_corpus(spark, data_dir, "documents"), settings
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of document ids held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored = _load_texts(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
