"""Tests for URL filtering and rule mining. All URLs are synthetic."""

from itertools import combinations
from random import Random

from scoreloom.llm import jobs
from scoreloom.llm.url_filter import RuleMiningConfig, classify_urls, mine_rules
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, make_df, rows


def make_labelled_pages(spark, values):
    return with_clashing_columns(make_df(spark, "url string, blocked boolean", values))


def run_url_filter(spark, urls, listed_rules, mined_rules_df):
    pages_df = with_clashing_columns(make_df(spark, "page_id long, url string", urls))
    rules_df = make_df(spark, "host string, path string, verdict string", listed_rules)
    return classify_urls(pages_df, rules_df, mined_rules_df)


def test_longest_matching_listed_rule_takes_precedence(spark):
    expected = {
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "x://W.Example.NET/en/?u=x://b/": (
            "w.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://É.org/fr/a\nb#c": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [(None, url) for url in expected] * 2
    result_df = run_url_filter(
        spark, urls, jobs.URL_RULES, mine_rules(make_labelled_pages(spark, []))
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_handles_edge_case_rules_and_empty_input(spark):
    listed_rules = [
        ("A.b", None, "allow"),
        ("a.b", "", "block"),
        (None, "", "allow"),
        ("a.b", "/", None),
    ]
    empty_rules_df = mine_rules(
        make_labelled_pages(spark, [(None, True), ("x://a.b/", None)] * 9)
    )
    result_df = run_url_filter(spark, [(1, "x://a.b/")], listed_rules, empty_rules_df)
    assert rows(result_df.select("rule", "verdict")) == [("a.b", "block")]
    assert run_url_filter(spark, [], [], empty_rules_df).isEmpty()


def test_mines_minimal_confident_rules_that_classify_unseen_urls(spark):
    rng = Random(0)
    words = ["free", "spins", "news", "pills", "shop", "blog", "help"]

    def is_spam(url_tokens) -> bool:
        return {"free", "spins"} <= url_tokens or "pills" in url_tokens

    token_sets = [set(rng.sample(words, 3)) for _ in range(900)]
    urls = [
        f"http://site{n}/{'-'.join(sorted(url_tokens))}"
        for n, url_tokens in enumerate(token_sets)
    ]
    config = RuleMiningConfig(min_support=0.02, min_confidence=0.95)
    mined_rules_df = mine_rules(
        make_labelled_pages(spark, zip(urls[:600], map(is_spam, token_sets))), config
    )

    expected = {}
    for itemset in (
        set(combo) for size in (1, 2, 3) for combo in combinations(words, size)
    ):
        labels = [
            is_spam(url_tokens)
            for url_tokens in token_sets[:600]
            if itemset <= url_tokens
        ]
        if sum(labels) >= max(12, 0.95 * len(labels)) and not any(
            map(itemset.issuperset, expected)
        ):
            expected[frozenset(itemset)] = sum(labels) / 600, sum(labels) / len(labels)
    expected_rows = [
        (sorted(f"path:{token}" for token in itemset), *expected[itemset])
        for itemset in expected
    ]
    assert len(expected_rows) == 2
    itemset = "sort_array(array_append(flatten(others), token))"
    assert_same_rows(
        mined_rules_df.selectExpr(itemset, "support", "confidence"), expected_rows
    )

    holdout = list(enumerate(urls))[600:]
    verdicts = [(n, "block" if is_spam(token_sets[n]) else "allow") for n, _ in holdout]
    result_df = run_url_filter(
        spark, [*holdout, (0, "x://ok/pills")], [("ok", "/", "allow")], mined_rules_df
    )
    assert_same_rows(result_df.select("page_id", "verdict"), [*verdicts, (0, "allow")])


def test_mining_handles_frequent_url_with_many_tokens(spark):
    long_url = "http://spam/" + "/".join(f"w{n}" for n in range(3000))
    examples = [
        (f"{url}?{n}", url == long_url)
        for url in (long_url, "x://ok/")
        for n in range(9)
    ]
    result_df = run_url_filter(
        spark,
        [(1, long_url), (2, "x://ok/")],
        [],
        mine_rules(make_labelled_pages(spark, examples)),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_mines_rule_despite_many_higher_confidence_tokens(spark):
    tracking_params = "&".join(f"p{n}" for n in range(40))
    patterns = [
        (f"free-gratis-spins?{tracking_params}", 20, True),
        (f"news?{tracking_params}", 10, False),
    ]
    patterns += [("free-gratis", 40, False), ("spins", 30, False)]
    examples = [
        (f"x://a/{suffix}#{n}", blocked)
        for suffix, count, blocked in patterns
        for n in range(count)
    ]
    urls = enumerate(
        ["x://b/spins/free", "x://b/gratis/spins", "x://b/free/gratis", "x://b/spins"]
    )
    result_df = run_url_filter(
        spark, urls, [], mine_rules(make_labelled_pages(spark, examples))
    )
    expected_rules = ["path:free path:spins", "path:gratis path:spins", None, None]
    assert_same_rows(
        result_df.select("page_id", "mined_rule"), list(enumerate(expected_rules))
    )


def test_listed_rule_verdicts_match_sql_on_sample_data(spark, sample_dir):
    result_df = jobs.url_verdicts(spark, sample_dir)
    listed_verdicts_df = result_df.selectExpr(
        *result_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(listed_verdicts_df, sample_dir, jobs.LISTED_URL_VERDICTS_SQL)
    assert result_df.filter("mined_rule IS NOT NULL").count() > 0
