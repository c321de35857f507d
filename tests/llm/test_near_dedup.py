import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from scoreloom.llm import jobs
from scoreloom.llm.components import connected_components
from scoreloom.llm.weighted_minhash import WeightedSampler
from scoreloom.sources.storage import scratch_tables
from tests.llm.corpora import documents
from tests.support import assert_same_rows, make_df, rows, read_records


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    """Compute exact near-duplicate clusters by comparing all pairs of texts that share a shingle."""
    term_freqs, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        term_freqs[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in term_freqs[doc_id]:
            inverted_index[shingle].append(doc_id)
    idf = {
        shingle: 1 + math.log(len(texts) / len(ids))
        for shingle, ids in inverted_index.items()
    }
    weights = {
        doc_id: Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for doc_id, counts in term_freqs.items()
    }
    capped_weights = {}
    for doc_id, doc_weights in weights.items():
        cap = sorted(doc_weights.values())[math.ceil(4 * len(doc_weights) / 5) - 1]
        capped_weights[doc_id] = Counter(
            {shingle: min(weight, cap) for shingle, weight in doc_weights.items()}
        )

    def is_similar(left: Counter, right: Counter) -> bool:
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right
        )
        return overlap >= 0.8 * (left.total() + right.total() - overlap)

    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        if is_similar(weights[a], weights[b]) or is_similar(
            capped_weights[a], capped_weights[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return [
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(sample_dir, "documents")
    }
    assert_same_rows(
        jobs.near_duplicates(spark, sample_dir), brute_force_clusters(texts)
    )


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(16, 4)
    errors = []
    band_errors = []
    for _ in range(200):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        left = rng.uniform(1, 15, size).astype(np.float32)
        right = left * rng.choice(np.float32([0.5, 1, 1, 1.5]), size)
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        sample_matches = sampler.samples(shingles, left) == sampler.samples(
            shingles, right
        )
        band_matches = sampler.band_keys(shingles, left) == sampler.band_keys(
            shingles, right
        )
        errors.append(sample_matches.mean() - similarity)
        band_errors.append(band_matches.mean() - similarity**4)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.065
    assert abs(np.mean(band_errors)) < 0.03


def test_connected_components_of_path_and_star_graphs(spark):
    path = list(range(200))
    Random(0).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (2000, 2001),
    ]
    components = defaultdict(set)
    with scratch_tables(spark) as store:
        for node, component_id in rows(
            connected_components(make_df(spark, "a long, b long", edges), store)
        ):
            components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(path),
        set(range(900, 1100)),
        {2000, 2001},
    ]
