import hashlib
import os
import re
import tracemalloc
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from scoreloom.llm import jobs, suffix_shards
from scoreloom.llm.blocks import BlockSizing
from scoreloom.llm.induced_sort import SpillAllocator, build_suffix_array
from scoreloom.llm.suffix_dedup import (
    SuffixDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpora import (
    documents,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows, read_records


def brute_force_repeats(texts, width: int) -> list[tuple]:
    """Compute the expected rows of ``find_duplicate_spans`` by indexing every byte window."""
    docs = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in texts
    ]
    min_rank = defaultdict(lambda: np.inf)
    results = []
    for _, rank, data in docs:
        for pos in range(len(data) - width + 1):
            min_rank[data[pos : pos + width]] = min(
                min_rank[data[pos : pos + width]], rank
            )
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if min_rank[data[pos : pos + width]] < rank:
                duplicate_mask[pos : pos + width] = b"x" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


@pytest.mark.parametrize(("memory", "chunk"), [(1 << 20, 1000), (1 << 20, 3), (0, 16)])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory, chunk):
    rng = Random(chunk)
    for length in range(120):
        text = bytes(rng.choices(b"\0ab\xff"[: rng.randint(1, 4)], k=length))
        if length % 3 == 0:
            text = (text[: rng.randint(1, 9)] * length)[:length]
        allocator = SpillAllocator(str(tmp_path), memory, chunk)
        suffix_array, lcp = build_suffix_array(
            np.frombuffer(text, np.uint8), 9, allocator
        )
        expected = sorted(text[pos:] for pos in range(len(text)))
        assert [text[pos:] for pos in suffix_array] == expected
        common_prefixes = map(os.path.commonprefix, zip([b"", *expected], expected))
        assert lcp.tolist() == [min(len(prefix), 9) for prefix in common_prefixes]


def test_shard_larger_than_memory_spills_to_disk(tmp_path):
    text = np.frombuffer((random_text(0, 20_000) * 3).encode(), np.uint8)
    allocator = SpillAllocator(str(tmp_path), memory_bytes=20_000, chunk=512)
    tracemalloc.start()
    spilled_arrays = build_suffix_array(text, 50, allocator)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text) and allocator.spilled_bytes > 20 * len(text)
    assert all(
        map(
            np.array_equal,
            spilled_arrays,
            build_suffix_array(text, 50, SpillAllocator(None, 0)),
        )
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "settings",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(
            min_bytes=13, sort_memory=0, sizing=BlockSizing(2000, max_fan_out=3)
        ),
        SuffixDedupConfig(
            min_bytes=20, hot_pieces=2, sizing=BlockSizing(max_fan_out=2)
        ),
        SuffixDedupConfig(min_bytes=1),
        SuffixDedupConfig(min_bytes=300),
    ],
    ids=lambda settings: f"{settings.min_bytes} bytes",
)
def test_duplicate_spans_match_brute_force(spark, settings):
    rng = Random(0)
    footer = random_text(1, 15)
    base = random_text(2, 200)
    texts = [
        f"{random_text(seed, 10)}{footer}{random_text(-seed, 3)}"
        for seed in range(3, 90)
    ]
    texts += [
        replace_words(base, rng.randint(0, 8), seed)[rng.randrange(90) :]
        for seed in range(20)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(30)]
    texts += [unit * rng.randrange(400) for unit in ("a", "ab", "é", "abc") * 3]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -5))
    expected = brute_force_repeats(docs, settings.min_bytes)
    assert_same_rows(find_duplicate_spans(documents(spark, docs), settings), expected)


def test_handles_shard_split_across_arrow_batches(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(suffix_shards, "_FOLDED_AT_ONCE", 1)
    docs = [(n, replace_words(random_text(0, 100), n % 3, n)) for n in range(40)]
    assert_same_rows(
        find_duplicate_spans(documents(spark, docs)), brute_force_repeats(docs, 50)
    )


@pytest.mark.parametrize(
    "memory", [SuffixDedupConfig.sort_memory, 0], ids=["in memory", "on disk"]
)
def test_hot_windows_are_matched_across_arrow_batches(
    spark, configure, monkeypatch, memory
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(suffix_shards, "_FOLDED_AT_ONCE", 1)
    docs = [
        (n, f"{random_text(n, 10)} {random_text(0, 30)} {random_text(n + 500, 3)}")
        for n in range(1, 301)
    ]
    result_df = find_duplicate_spans(
        documents(spark, docs), SuffixDedupConfig(hot_pieces=2, sort_memory=memory)
    )
    assert_same_rows(result_df, brute_force_repeats(docs, 50))


def test_find_duplicate_spans_handles_edge_case_rows(spark):
    long_text = random_text(0, 40_000)
    text = random_text(1, 30)
    unique_text = random_text(2, 30)
    docs = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, text[5:]),
        (None, text),
        (4, unique_text + unique_text),
    ]
    docs += [
        (None, random_text(3, 30)),
        (None, random_text(3, 30)),
        (6, long_text),
        (5, replace_words(long_text, 99, 0)),
    ]
    docs += [
        (7, "x" * 25),
        (8, "x" * 25),
        (9, "x" * 49),
        (10, "x" * 50),
        (11, "x" * 50),
    ]
    result_df = find_duplicate_spans(with_clashing_columns(documents(spark, docs)))
    assert_same_rows(result_df, brute_force_repeats(docs, 50))


def test_removes_whole_multibyte_character_at_span_boundary(spark):
    shared = "s" * 50
    docs_df = documents(
        spark, [(1, f"é{shared}é"), (2, f"<ĩ{shared}è>"), (3, None), (4, shared)]
    )
    assert sorted(rows(remove_duplicate_spans(docs_df))) == [
        (1, f"é{shared}é"),
        (2, "<>"),
        (3, None),
        (4, ""),
    ]


def test_job_reuses_one_text_shuffle_for_all_three_passes(spark, sample_dir):
    result_df = jobs.repeated_passages(spark, sample_dir)
    texts = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, size, spans, kept_bytes in brute_force_repeats(texts, 50)
        ],
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
