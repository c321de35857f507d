"""Toxicity classification by comparing compressed sizes under two zstandard dictionaries.

Each word is first encoded as eight-byte hashes of its terms: the word itself and its stems.
Dictionary matches therefore cover whole terms, so both short insults and new forms of known ones
are detected. Each dictionary is trained only on the terms that distinguish its class, since shared
vocabulary would just add noise to the size difference.

Each window of a text is compressed with both dictionaries, and is flagged as suspect if the toxic
dictionary saves enough bytes over the non-toxic one. That threshold, and the logistic curve that
maps suspect windows to a probability, are calibrated on held-out examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import with_pushdown_barrier
from scoreloom.llm import ragged
from scoreloom.llm.corpus import batch_udf, to_valid_utf8
from scoreloom.llm.weighted_minhash import Shingles
from scoreloom.llm.words import term_hashes
from scoreloom.schemas import BOOLEAN, LONG, build_schema
from scoreloom.sources import storage

_WINDOW_WORDS = 24
_PASSAGE_WINDOWS = 16
_MAX_BYTES_SAVED = 12
_SKETCH_SHINGLES = 9
_MIN_ENRICHMENT = 8
_MIN_STEM_OCCURRENCES = 3
_CALIBRATION_MODULUS = 3
_L2_PENALTY = 0.02
_SLICE_BYTES = 1 << 20
# Zero padding stops zstandard from storing a window uncompressed or skipping its last bytes.
_PADDING = bytes(32)
# Per text: the window count and, for each threshold, the number of suspect windows in the whole
# text and in its worst passage.
_PROFILE_DTYPE = np.dtype(
    [
        ("windows", int),
        ("suspect", int, _MAX_BYTES_SAVED),
        ("peak", int, _MAX_BYTES_SAVED),
    ]
)
_TERM_COUNTS_SCHEMA = build_schema(
    term=LONG, toxic=BOOLEAN, calibrates=BOOLEAN, texts=LONG
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def profiles(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Count, per text, the windows where the toxic dictionary saves at least 1, 2, ... bytes."""
        compressors = [_build_compressor(self.toxic), _build_compressor(self.ordinary)]
        for texts in ragged.slice_batches(batches, _SLICE_BYTES):
            windows, window_counts = _encode_windows(texts)
            toxic_sizes, non_toxic_sizes = (
                np.fromiter(
                    map(len, map(compressor.compress, windows)), np.int64, len(windows)
                )
                for compressor in compressors
            )
            yield _build_savings_profiles(non_toxic_sizes - toxic_sizes, window_counts)


def _build_savings_profiles(
    savings: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    offsets = ragged.lengths_to_offsets(window_counts)
    ends = np.arange(1, len(savings) + 1)
    prefix_sums = np.cumsum(
        np.append(0, savings)[:, None] > np.arange(_MAX_BYTES_SAVED), axis=0
    )
    starts = np.maximum(ends - _PASSAGE_WINDOWS, np.repeat(offsets[:-1], window_counts))
    peaks = np.maximum.reduceat(
        prefix_sums[ends] - prefix_sums[starts], offsets[:-1][window_counts > 0]
    )
    profiles = np.zeros(len(window_counts), _PROFILE_DTYPE)
    profiles["windows"], profiles["suspect"] = window_counts, np.diff(
        prefix_sums[offsets], axis=0
    )
    profiles["peak"][window_counts > 0] = peaks
    return profiles


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=20,
        hash_log=17,
        search_log=3,
    )
    # zstandard ignores dictionaries shorter than eight bytes.
    padded = b"\xff" * 8 + content
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary)


def _encode_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    hashes, word_offsets, text_offsets = term_hashes(texts)
    window_counts = -(-np.diff(text_offsets) // _WINDOW_WORDS)
    starts = (
        np.repeat(text_offsets[:-1], window_counts)
        + ragged.concat_ranges(0, window_counts) * _WINDOW_WORDS
    )
    window_offsets = np.append(word_offsets[starts], len(hashes))
    windows = ragged.pack(hashes, window_offsets).to_numpy(zero_copy_only=False)
    return [_PADDING + window + _PADDING for window in windows], window_counts


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: dictionaries, suspect-window threshold in bytes, and calibration weights."""

    dictionaries: CompressionDictionaries
    min_saving: int
    weights: tuple[float, ...]

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic, based on that text alone.

        Null is treated as empty, which scores the same as any short text with no suspect windows.
        """

        @batch_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for profiles in self.dictionaries.profiles(batches):
                yield pa.array(
                    _sigmoid(_build_features(profiles, self.min_saving) @ self.weights)
                )

        return toxicity(to_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    dictionary_terms: int = 4096,
) -> ToxicityModel:
    """Train a model on the texts of at most ``max_examples`` labelled ids, sampled by hash.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Other columns, null ids and null labels are ignored. Duplicate ids or texts count once, as toxic
    if any of their labels is toxic, and near-duplicates are reduced to one example. With no toxic
    examples, every text scores below 0.5.
    """
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = F.broadcast(labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    examples_df = labelled_df.groupBy(to_valid_utf8().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    with storage.scratch_tables(docs.sparkSession) as materialize:
        examples_df = _drop_near_duplicates(materialize(examples_df), materialize)
        examples_df = materialize(examples_df.withColumn("calibrates", is_holdout))
        terms_df = materialize(
            examples_df.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        )
        # Scale the threshold with the sample size, as more terms correlate with a class by chance.
        min_llr = math.log(examples_df.count() + 1)
        calibration_dictionaries = _train_dictionaries(
            terms_df.filter("NOT calibrates"), min_llr, dictionary_terms
        )
        min_saving, weights = _calibrate(
            examples_df.filter("calibrates"), calibration_dictionaries
        )
        final_dictionaries = _train_dictionaries(terms_df, min_llr, dictionary_terms)
    return ToxicityModel(final_dictionaries, min_saving, weights)


def _drop_near_duplicates(
    examples_df: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Drop near-duplicates within each class, using bottom-k sketches of shingle hashes.

    An example is kept if it is the first in its class to contain most of the hashes in its sketch.
    Without this step, every word of a heavily duplicated toxic text would look toxic.
    """

    @batch_udf("array<long>")
    def compute_sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.slice_batches(batches, _SLICE_BYTES):
            shingles = Shingles.of(texts, width=5)
            hashes = pa.ListArray.from_arrays(
                shingles.offsets, shingles.keys.view(np.int64)
            )
            yield pc.list_slice(hashes, 0, _SKETCH_SHINGLES)

    keyed_df = examples_df.withColumn("name", F.xxhash64("text"))
    sketches_df = keyed_df.select(
        "name", "toxic", with_pushdown_barrier(compute_sketch("text")).alias("hashes")
    )
    exploded_df = sketches_df.select(
        "*", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")
    )
    first_per_hash_df = exploded_df.groupBy("toxic", "hash").agg(
        F.min(F.struct("name", "size")).alias("first")
    )
    canonical_df = (
        first_per_hash_df.groupBy("first").count().filter("2 * count > first.size")
    )
    return keyed_df.join(
        materialize(canonical_df.select("first.name")), "name", "semi"
    ).drop("name")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by term, class and fold for each slice of texts."""
    for batch in batches:
        group_keys = np.column_stack([batch["toxic"], batch["calibrates"]])
        for group_key in np.unique(group_keys, axis=0):
            group_texts = batch["text"].filter((group_keys == group_key).all(axis=1))
            for texts in ragged.slice_batches([group_texts], _SLICE_BYTES):
                terms, counts = _document_frequencies(texts)
                flags = [np.full(len(terms), flag) for flag in group_key]
                yield pa.record_batch(
                    [terms, *flags, counts], _TERM_COUNTS_SCHEMA.names
                )


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and the number of texts that contain each.

    A stem counts only in texts that use it repeatedly, because many words share a stem by chance.
    """
    hashes, word_offsets, text_offsets = term_hashes(texts)
    weights = np.ones(len(hashes), np.int8)
    weights[word_offsets[:-1]] = _MIN_STEM_OCCURRENCES
    text_ids = ragged.segment_ids(np.diff(word_offsets[text_offsets]))
    occurrences = pa.table(
        {"term": hashes.view(np.int64), "text": text_ids, "weight": weights}
    )
    term_weights = occurrences.group_by(["term", "text"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    meets_threshold = term_weights["weight_sum"].to_numpy() >= _MIN_STEM_OCCURRENCES
    return np.unique(
        term_weights["term"].to_numpy()[meets_threshold], return_counts=True
    )


def _train_dictionaries(
    terms_df: DataFrame, min_llr: float, max_terms: int
) -> CompressionDictionaries:
    """Build each class's dictionary from its overrepresented terms, by log-likelihood ratio (LLR)."""
    class_sums = [
        F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0)).alias(name)
        for name, label in (("in_toxic", True), ("in_ordinary", False))
    ]
    totals = terms_df.agg(*class_sums).first()
    if not all(totals):
        return CompressionDictionaries(b"", b"")
    counts_df = terms_df.groupBy("term").agg(*class_sums)

    def llr_component(class_col: str) -> Column:
        expected = (F.col("in_toxic") + F.col("in_ordinary")) * (
            totals[class_col] / sum(totals)
        )
        return F.when(
            F.col(class_col) > 0, F.col(class_col) * F.log(F.col(class_col) / expected)
        ).otherwise(0)

    llr = llr_component("in_toxic") + llr_component("in_ordinary")

    def select_top_terms(class_col: str, other_col: str) -> DataFrame:
        is_enriched = (
            F.col(class_col) / totals[class_col]
            > _MIN_ENRICHMENT * F.col(other_col) / totals[other_col]
        )
        significant_df = counts_df.filter(is_enriched & (llr >= min_llr))
        return (
            significant_df.orderBy(llr.desc(), "term")
            .limit(max_terms)
            .select(F.lit(class_col), "term")
        )

    top_terms = (
        select_top_terms("in_toxic", "in_ordinary")
        .union(select_top_terms("in_ordinary", "in_toxic"))
        .collect()
    )
    toxic_content, non_toxic_content = (
        np.array(
            sorted(term for term_class, term in top_terms if term_class == name),
            np.int64,
        ).tobytes()
        for name in ("in_toxic", "in_ordinary")
    )
    return CompressionDictionaries(toxic_content, non_toxic_content)


def _calibrate(
    examples_df: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, tuple[float, ...]]:
    """Return the window threshold and logistic regression weights with the lowest log loss."""

    @batch_udf("binary")
    def compute_profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in dictionaries.profiles(batches):
            yield ragged.pack(rows, np.arange(len(rows) + 1))

    profile_table = examples_df.select(
        compute_profile("text").alias("profile"), "toxic"
    ).toArrow()
    # Always add the empty text as a non-toxic example, so that there is at least one.
    profiles = np.append(
        ragged.unpack(profile_table["profile"], _PROFILE_DTYPE)[0],
        np.zeros(1, _PROFILE_DTYPE),
    )
    labels = np.append(profile_table["toxic"].to_numpy(), False).astype(float)
    fits = {
        n: _fit_logistic_regression(_build_features(profiles, n), labels)
        for n in range(1, _MAX_BYTES_SAVED + 1)
    }
    min_saving = min(fits, key=lambda n: fits[n][0])
    return min_saving, tuple(fits[min_saving][1].tolist())


def _build_features(profiles: np.ndarray, min_saving: int) -> np.ndarray:
    suspect, peak = (profiles[name][:, min_saving - 1] for name in ("suspect", "peak"))
    suspect_ratio = suspect / np.maximum(profiles["windows"], 1)
    return np.column_stack(
        [np.ones(len(suspect_ratio)), np.log1p(peak), np.sqrt(suspect_ratio)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression by Newton's method. Return log loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge @ weights
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    logits = features @ weights
    return float(np.sum(np.logaddexp(0, logits) - labels * logits)), weights
