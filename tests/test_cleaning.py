import unicodedata
from collections import Counter

from scoreloom.plans.cleaning import clean_scores
from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.sources.versions import get_current_folder
from tests.support import assert_same_rows, rows, read_records, write_tables


def brute_force_clean(records: list[dict]) -> list[tuple]:
    for column in ("model", "category"):
        forms = [
            unicodedata.normalize("NFKC", row[column] or "").strip(" ")
            for row in records
        ]
        counts, canonical = Counter(forms), {}
        for form in sorted(counts, key=lambda form: (-counts[form], form)):
            canonical.setdefault(form.encode().lower(), form or None)
        for record, form in zip(records, forms):
            record[column] = canonical[form.encode().lower()]
    seen, labeled_rows = set(), []
    for record in sorted(records, key=lambda row: row["row_id"]):
        values = tuple(record.values())
        conditions = {
            "repeat": values[1:] in seen,
            "no_model": record["model"] is None,
            "bad_score": record["score"] not in range(101),
            "bad_tokens": (record["tokens"] or 0) < 0,
            "kept": True,
        }
        seen.add(values[1:])
        labeled_rows.append((*values, next(filter(conditions.get, conditions))))
    return labeled_rows


def test_clean_scores_matches_brute_force(spark, data_dir):
    result = clean_scores(spark, data_dir)
    assert result.columns == [*TABLE_SCHEMAS["evals"].names, "outcome"]
    assert_same_rows(result, brute_force_clean(read_records(data_dir, "evals")))


def test_clean_scores_with_auto_broadcast_disabled(spark, odd_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = brute_force_clean(read_records(odd_dir, "evals"))
    assert_same_rows(clean_scores(spark, odd_dir), expected)


def test_normalizes_labels_assigns_outcomes_and_writes_outputs(spark, tmp_path):
    # Synthetic cases: input (model, category, score, tokens), expected (model, category, outcome).
    cases = [
        (("Ab", "É", 0, None), ("ab", "É", "kept")),
        (("ａｂ", "É", 0, None), ("ab", "É", "repeat")),
        (("　ab ", "é", 100, 0), ("ab", "é", "kept")),
        (("ab\t", " ", 101, -1), ("ab\t", None, "bad_score")),
        (("x", "Ab", None, 1), ("X", "Ab", "bad_score")),
        (("X", None, 5, -1), ("X", None, "bad_tokens")),
        (("", None, -1, 1), (None, None, "no_model")),
        ((None, "", -1, 1), (None, None, "repeat")),
    ]
    columns = ["row_id", "model", "category", "score", "tokens"]
    evals = [
        dict(zip(columns, (row_id, *values)))
        for row_id, (values, _) in enumerate(cases)
    ]
    output = str(tmp_path / "out")
    result = clean_scores(
        spark, write_tables(tmp_path / "in", evals=evals[::-1]), output=output
    )
    labeled_df = result.orderBy("row_id").select("model", "category", "outcome")
    assert rows(labeled_df) == [expected for _, expected in cases]

    folder = get_current_folder(spark, output)
    outcomes = dict(rows(spark.read.parquet(f"{folder}/outcomes")))
    assert outcomes == {
        "kept": 2,
        "repeat": 2,
        "bad_score": 2,
        "bad_tokens": 1,
        "no_model": 1,
    }
    rejected_rows = rows(result.filter("outcome <> 'kept'"))
    assert_same_rows(spark.read.parquet(f"{folder}/quarantine"), rejected_rows)
    assert_same_rows(
        spark.read.parquet(f"{folder}/respelled").filter("column_name = 'category'"),
        [
            ("category", "É", "É", 1),
            ("category", " ", None, 1),
            ("category", "", None, 1),
        ],
    )
    assert_same_rows(
        clean_scores(spark, folder), rows(result.filter("outcome = 'kept'"))
    )
