import hashlib
import json
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoreloom.llm import bpe, jobs
from scoreloom.llm.token_counts import VectorizedBpeMerger, token_count
from scoreloom.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan, rows, read_records

FRAGMENTS = [
    *"aeb'stmd  \n\t\r0!.-=\0\x1c\x85\xa0\u2003\u3000é字🙂\u0301½",
    *[
        "'re",
        "'ll",
        "'ve",
        "'S",
        "the",
        "ing",
        "aaa",
        "    ",
        "123",
        "<|endoftext|>",
        "<|endof",
    ],
]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


def encode_with_library(tokenizer: Tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_matches_library(vocabulary, tokenizer, texts) -> None:
    expected = encode_with_library(tokenizer, texts)
    assert (
        bpe.BacktrackingEncoder(vocabulary).encode_texts(pa.array(texts)).to_pylist()
        == expected
    )
    assert VectorizedBpeMerger(vocabulary).count_texts(pa.array(texts)).to_pylist() == [
        *map(len, expected)
    ]


def test_matches_library_on_edge_case_fragments(vocabulary, library):
    rng = Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    char_runs = [char * n for char in "a=. 0\n" for n in range(70)]
    assert_matches_library(
        vocabulary, library, [*texts, *char_runs, "<|endof", "text|>", "it'", "s"]
    )


def test_matches_library_across_unicode_range(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    assert_matches_library(
        vocabulary, library, [f"a{chr(cp)}'s {chr(cp)}" for cp in code_points]
    )


def test_matches_library_when_greedy_longest_match_is_wrong(tmp_path):
    spec = json.loads(tokenizer_file().read_bytes())
    rng = Random(1)
    vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 60:
        pair = rng.choices(tokens, k=2)
        if (merged := "".join(pair)) not in vocab and len(merged) < 8:
            vocab[merged] = len(vocab)
            tokens.append(merged)
            merges.append(pair)
    spec["model"] |= {"vocab": vocab, "merges": merges}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(3000)]
    assert_matches_library(
        load_vocabulary(str(path)), Tokenizer.from_file(str(path)), texts
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, library):
    texts = [
        None,
        "",
        "a<|endoftext|>",
        "same",
        "same",
        random_text(0, 400_000),
        "ab" * 30_000,
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    ids_col = bpe.encode("text", vocabulary)
    columns = ids_col, token_count("text", vocabulary), bpe.decode(ids_col, vocabulary)
    expected = [
        (ids, len(ids), text or "")
        for ids, text in zip(encode_with_library(library, texts), texts)
    ]
    assert rows(docs_df.select(*columns)) == expected
    assert "Exchange" not in physical_plan(docs_df.select(*columns))
    assert rows(docs_df.limit(0).select(*columns)) == []


def test_decode_handles_arbitrary_and_invalid_token_ids(spark, vocabulary, library):
    rng = Random(2)
    id_lists = [
        [rng.randrange(300) for _ in range(8)] + [50256, 99_999] for _ in range(500)
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in (*id_lists, None, [None, -1, 64])]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    actual = [text for (text,) in rows(ids_df.select(bpe.decode("ids", vocabulary)))]
    assert actual == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tokenizer_file("word_bpe_49k.json")))


def test_jobs_match_library_on_sample_data(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(sample_dir, "documents")
    }
    encoded = list(
        zip(texts, texts.values(), encode_with_library(library, texts.values()))
    )
    assert_same_rows(
        jobs.bpe_round_trip(spark, sample_dir),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, text, ids in encoded
        ],
    )
    assert_same_rows(
        jobs.token_counts(spark, sample_dir),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for doc_id, text, ids in encoded
        ],
    )
