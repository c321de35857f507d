from statistics import mean

import pytest

from scoreloom.llm.fingerprints import Fingerprinter
from tests.llm.corpora import (
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, rows


def jaccard(left: str, right: str) -> float:
    a, b = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        for w in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, minhash: Fingerprinter, pairs) -> list[float]:
    pairs_df = make_df(spark, "a string, b string", pairs).repartition(1)
    fingerprints_df = pairs_df.select(
        *[minhash.fingerprint(name).alias(name) for name in "ab"]
    )
    materialized_df = make_df(spark, "a string, b string", rows(fingerprints_df))
    return [
        value for (value,) in rows(materialized_df.select(minhash.similarity("a", "b")))
    ]


@pytest.mark.parametrize(("words", "changes"), [(12, 1), (60, 3), (600, 40)])
@pytest.mark.parametrize("minhash", [Fingerprinter(), Fingerprinter(bins=256, bits=1)])
def test_estimates_are_unbiased_regardless_of_empty_bins(
    spark, minhash, words, changes
):
    pairs = [
        (text := random_text(seed, words), replace_words(text, changes, seed))
        for seed in range(60)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, minhash, pairs), pairs)
    ]
    assert abs(mean(errors)) < 0.03 and max(map(abs, errors)) < 0.3


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    similarities = estimate_similarities(
        spark, Fingerprinter(), [(f"a{n}", f"b{n}") for n in range(600)]
    )
    assert min(similarities) == 0 and max(similarities) < 0.06


def test_fingerprint_ignores_case_and_whitespace_but_not_word_order(spark):
    texts = [None, "", " \n", "One two", "one\u00a0TWO ", "One two", "two one"]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    fingerprints = [
        value for (value,) in rows(docs_df.select(Fingerprinter().fingerprint("text")))
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]
    assert {len(bytes.fromhex(value)) for value in fingerprints} == {128}


def test_long_text_is_not_truncated(spark):
    prefix = random_text(0, 50_000)
    pairs = [(prefix, prefix), (prefix, f"{prefix} {random_text(1, 50_000)}")]
    assert estimate_similarities(spark, Fingerprinter(), pairs) == [
        1,
        pytest.approx(0.5, abs=0.15),
    ]


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprints_df = make_df(spark, "a string, b string", [("0" * 256, None)])
    assert rows(fingerprints_df.select(Fingerprinter().similarity("a", "b"))) == [
        (None,)
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(0).selectExpr("string(id) AS text")
    fingerprints_df = docs_df.select(Fingerprinter().fingerprint("text"))
    assert fingerprints_df.isEmpty()
    assert "Python" not in physical_plan(
        fingerprints_df
    ) and "Exchange" not in physical_plan(fingerprints_df)
