"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens associated with the "block" label. Rules with low support or
confidence are pruned, as are rules that only extend another rule. The rest are indexed by their
rarest token, so a URL is checked only against the rules indexed under one of its tokens.

Tokens that occur in exactly the same labelled URLs are interchangeable in any rule, so they are
mined as a single item. No rules are lost, and a long token sequence shared by many URLs becomes
one item instead of every combination of its tokens.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scoreloom.functions.columns import bind
from scoreloom.llm.corpus import null_to_empty
from scoreloom.llm.pages import url_host, url_path
from scoreloom.schemas import DOUBLE, TEXT, build_schema
from scoreloom.session import get_shuffle_partitions
from scoreloom.sources import storage
from scoreloom.sources.literals import from_records

LISTED_RULES_SCHEMA = build_schema(host=TEXT, path=TEXT, verdict=TEXT)
MINED_RULES_SCHEMA = build_schema(
    token=TEXT, others=ArrayType(ArrayType(TEXT)), support=DOUBLE, confidence=DOUBLE
)

_BLOCK_ITEM = "label:block"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least a ``min_support`` fraction of the labelled URLs and for at least
    ``min_urls`` of them. Mining enumerates every frequent itemset, which is ``2 ** n`` for ``n``
    shared items. Raise ``min_support`` if large groups of URLs share dozens of items.
    """

    min_support: float = 0.002
    min_urls: int = 5
    min_confidence: float = 0.9


def tokenize_url(url: str | Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed by component, e.g. ``host:casino``."""

    def extract_tokens(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    query = F.regexp_extract(null_to_empty(url), r"://[^?#]*\??([^#]*)", 1)
    token_arrays = (
        extract_tokens("host", url_host(url)),
        extract_tokens("path", url_path(url)),
        extract_tokens("query", query),
    )
    return F.array_distinct(F.concat(*token_arrays))


def mine_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine block rules and return them as an inverted index with ``support`` and ``confidence``.

    A rule matches a URL that contains its ``token`` and at least one token from each list in
    ``others``.

    ``labelled_df`` has ``url`` and a boolean ``blocked``; other columns and rows with a null in
    either are ignored. Duplicate rows count once, and a URL with both labels counts towards both.
    The result is empty if there are too few blocked URLs.
    """
    spark = labelled_df.sparkSession
    with storage.scratch_tables(spark) as materialize:
        examples_df = materialize(
            labelled_df.select("url", "blocked").dropna().distinct()
        )
        total_count, blocked_count = examples_df.agg(
            F.count("*"), F.count_if("blocked")
        ).first()
        min_urls = max(config.min_support * total_count, config.min_urls, 1)
        if blocked_count < min_urls:
            return from_records(spark, [], MINED_RULES_SCHEMA)

        tokens = F.explode(tokenize_url("url")).alias("token")
        postings_df = examples_df.select(
            F.xxhash64("url", "blocked").alias("example"), "blocked", tokens
        )
        token_stats_df = postings_df.groupBy("token").agg(
            F.count("*").alias("urls"),
            F.count_if("blocked").alias("blocked_urls"),
            F.hex(F.bit_xor("example")).alias("item"),
        )
        frequent_tokens_df = materialize(
            token_stats_df.filter(F.col("blocked_urls") >= min_urls)
        )
        transactions_df = materialize(
            _build_transactions(postings_df.join(frequent_tokens_df, "token", "left"))
        )
        fp_growth = FPGrowth(
            # Spark rounds the minimum count up, so keep any floating-point error below it.
            minSupport=min_urls / total_count * (1 - 1e-12),
            minConfidence=config.min_confidence,
            numPartitions=get_shuffle_partitions(spark),
        )
        block_rules_df = fp_growth.fit(transactions_df).associationRules.filter(
            F.col("consequent")[0] == _BLOCK_ITEM
        )
        rules_df = block_rules_df.select(
            F.sort_array("antecedent").alias("items"), "support", "confidence"
        )
        return storage.materialize(
            _build_inverted_index(
                _prune_redundant_rules(materialize(rules_df)), frequent_tokens_df
            ),
            "url_rules",
        )


def _build_transactions(postings_df: DataFrame) -> DataFrame:
    label = F.when(F.col("blocked"), F.array(F.lit(_BLOCK_ITEM))).otherwise(F.array())
    items = F.concat(F.collect_set("item"), label)
    return (
        postings_df.groupBy("example", "blocked")
        .agg(items.alias("items"))
        .select("items")
    )


def _prune_redundant_rules(rules_df: DataFrame) -> DataFrame:
    """Drop each rule whose itemset is another rule's itemset plus one item."""
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    parents_df = rules_df.select("items", F.explode(subsets).alias("parent"))
    redundant_df = parents_df.join(
        rules_df.select(F.col("items").alias("parent")), "parent", "semi"
    )
    return rules_df.join(redundant_df, "items", "anti")


def _build_inverted_index(
    rules_df: DataFrame, frequent_tokens_df: DataFrame
) -> DataFrame:
    """Index each rule under every token of its rarest item.

    A rule's tokens all occur together in at least one URL, which bounds the size of its lists.
    """
    item_tokens = F.sort_array(F.collect_list("token")).alias("tokens")
    items_df = frequent_tokens_df.groupBy("item", "urls").agg(item_tokens)
    rule_items_df = rules_df.withColumn("item", F.explode("items")).join(
        items_df, "item"
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("urls", "tokens")))[
        "tokens"
    ].alias("lists")
    return (
        rule_items_df.groupBy(*rules_df.columns)
        .agg(tokens_by_frequency)
        .select(
            F.explode(F.col("lists")[0]).alias("token"),
            F.slice("lists", 2, F.size("lists")).alias("others"),
            "support",
            "confidence",
        )
    )


def match_listed_rules(urls_df: DataFrame, listed_rules_df: DataFrame) -> DataFrame:
    """Return the longest matching listed ``rule`` and its ``verdict`` per distinct matched ``url``.

    A rule matches its ``host`` and all subdomains if the URL path starts with the rule's ``path``
    (null is treated as empty). Block rules win ties. Rules with a null host or verdict are ignored.
    """
    rules_df = listed_rules_df.dropna(subset=["host", "verdict"]).select(
        url_host(F.concat(F.lit("://"), "host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    domains_df = urls_df.select(
        "url", F.explode(bind(url_host("url"), _domain_suffixes)).alias("domain")
    )
    matches_df = domains_df.join(rules_df, "domain").filter(
        url_path("url").startswith(F.col("prefix"))
    )
    rule_name = F.concat("domain", "prefix")
    longest_match = F.max(
        F.struct(F.length(rule_name), "verdict", rule_name.alias("rule"))
    ).alias("longest")
    return (
        matches_df.groupBy("url")
        .agg(longest_match)
        .select("url", "longest.rule", "longest.verdict")
    )


def _domain_suffixes(host: Column) -> Column:
    depths = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    return F.transform(
        depths, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )


def match_mined_rules(urls_df: DataFrame, mined_rules_df: DataFrame) -> DataFrame:
    """Return the highest-confidence mined rule for each distinct matched ``url``.

    ``mined_rule`` lists the URL's tokens that matched the rule.
    """
    tokenized_df = urls_df.select("url", tokenize_url("url").alias("held"))
    candidates_df = tokenized_df.withColumn("token", F.explode("held")).join(
        mined_rules_df, "token"
    )
    matches_df = candidates_df.filter(
        F.forall("others", lambda tokens: F.arrays_overlap(tokens, "held"))
    )
    matched_tokens = F.transform(
        "others", lambda tokens: F.array_min(F.array_intersect(tokens, "held"))
    )
    rule_name = F.array_join(
        F.sort_array(F.concat(F.array("token"), matched_tokens)), " "
    ).alias("mined_rule")
    best_match = F.max(F.struct("confidence", "support", rule_name)).alias("surest")
    return (
        matches_df.groupBy("url")
        .agg(best_match)
        .select("url", "surest.*")
        .drop("support")
    )


def classify_urls(
    pages_df: DataFrame, listed_rules_df: DataFrame, mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each page as allow or block. Listed rules take precedence over mined rules.

    ``pages_df`` has ``page_id`` and ``url``; other columns are ignored. Each input row, regardless
    of its id, produces one row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``mined_rule`` and its ``confidence``. Null URLs and URLs that match no rule are allowed.
    """
    with storage.scratch_tables(pages_df.sparkSession) as materialize:
        urls_df = materialize(pages_df.select("url").dropna().distinct())
        matches_df = match_listed_rules(urls_df, listed_rules_df).join(
            match_mined_rules(urls_df, mined_rules_df), "url", "full"
        )
        matches_df = storage.materialize(matches_df, "url_verdicts")
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return (
        pages_df.select("page_id", "url")
        .join(matches_df, "url", "left")
        .select(
            "page_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            "rule",
            F.coalesce("verdict", mined_verdict).alias("verdict"),
            "mined_rule",
            "confidence",
        )
    )
