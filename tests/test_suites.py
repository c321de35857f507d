import pytest
from scoreloom.plans.suites import SuiteMix, assemble_suites
from scoreloom.sources.versions import get_current_folder
from tests.support import rows, write_tables

# Synthetic prompt pool: input (question, stream, tier), expected (kind, outcome, suite, position).
PROMPT_CASES = [
    (("a", False, "Easy"), (None, "unusable", None, None)),
    (("a", None, "easy"), ("easy", "placed", 1, 1)),
    (("a", True, "hard"), ("streamed", "repeat", None, None)),
    (("", True, None), ("streamed", "unusable", None, None)),
    ((None, False, "easy"), ("easy", "unusable", None, None)),
    ((" ", True, "easy"), ("streamed", "placed", 1, 3)),
    (("b", False, "easy"), ("easy", "placed", 1, 2)),
    (("c", False, "easy"), ("easy", "placed", 2, 1)),
    (("d", False, "hard"), ("hard", "spare", None, None)),
    (("e", True, None), ("streamed", "placed", 2, 3)),
    (("A", False, "easy"), ("easy", "placed", 2, 2)),
    (("f", False, "easy"), ("easy", "spare", None, None)),
    (("g", True, None), ("streamed", "spare", None, None)),
    (("h", False, "streamed"), (None, "unusable", None, None)),
]


@pytest.fixture
def pool_dir(tmp_path) -> str:
    columns = ["prompt_id", "question", "stream", "tier"]
    prompts = [
        dict(zip(columns, (n, *inputs))) for n, (inputs, _) in enumerate(PROMPT_CASES)
    ]
    return write_tables(tmp_path / "pool", prompts=prompts[::-1])


def test_no_prompts_are_assigned_when_pool_lacks_required_kind(spark, pool_dir):
    assignments_df = assemble_suites(spark, pool_dir, SuiteMix(1, 1, 1, 1))
    assert set(rows(assignments_df.select("outcome"))) == {
        ("unusable",),
        ("repeat",),
        ("spare",),
    }


@pytest.mark.parametrize("counts", [(0, 0, 0, 0), (6, -1, 4, 5)])
def test_suite_mix_rejects_invalid_counts(counts):
    with pytest.raises(ValueError):
        SuiteMix(*counts)
