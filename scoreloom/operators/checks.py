"""Data quality checks on result tables, evaluated together in a single aggregation.

Checks apply to data rows only. Summary rows are not calls, and including them would lower the
success rate and double-count tokens.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import is_true
from scoreloom.functions.numbers import safe_ratio, total
from scoreloom.functions.results import (
    rule_violation_conditions,
    collect_first_n,
    collect_json_records,
    is_success,
    is_summary_row,
)
from scoreloom.operators.filters import filter_present
from scoreloom.operators.ordering import running_count, with_ordered_columns

_IS_CALL_COL = "_is_call"


@dataclass(frozen=True)
class Check:
    """An aggregate expression, its expected value and the operator used to compare them.

    If an ``essential`` check fails, later checks are omitted because they would be meaningless.
    """

    name: str
    observed: Column
    expected: float
    holds: Callable[[Column, Column], Column] = operator.eq
    essential: bool = False


class RowCount(NamedTuple):
    """The exact number of rows that must match a Spark SQL condition."""

    name: str
    expected: int
    condition: str = "true"


@dataclass(frozen=True)
class Expectations:
    """Acceptance criteria for a batch. Defaults assume 15 non-streamed and 5 streamed prompts."""

    row_counts: Sequence[RowCount] = (
        RowCount("row_count", 20),
        RowCount("success_count", 20, "status = 'success'"),
        RowCount("streamed_count", 5, "stream"),
        RowCount("plain_count", 15, "NOT stream"),
    )
    minimum_success_rate: float = 0.75


def check_row_counts(row_counts: Sequence[RowCount]) -> list[Check]:
    """Check that each condition matches exactly the expected number of rows."""
    return [
        Check(name, F.count_if(F.col(_IS_CALL_COL) & F.expr(condition)), expected)
        for name, expected, condition in row_counts
    ]


def check_columns(header: Column, required: Sequence[str]) -> Check:
    """Check that a header has each required column exactly once, in any order, and no others.

    ``header`` is an array of column names. To check a DataFrame's own, pass ``F.lit(df.columns)``.
    """
    missing, extra = find_header_mismatches(header, required)
    return Check("columns", F.max(F.array_size(missing) + F.array_size(extra)), 0)


def _check_rule(name: str) -> Check:
    return Check(name, F.count_if(rule_violation_conditions()[name]), 0)


def check_success_codes() -> Check:
    """Check that every successful call has HTTP status 200. A null status code is a violation."""
    return _check_rule("success_codes")


def check_answers() -> Check:
    """Check that every successful call has a non-null, non-empty answer."""
    return _check_rule("answers_present")


def check_success_tokens() -> Check:
    """Check that no successful call reports exactly 0 tokens, which indicates lost usage data."""
    return _check_rule("success_tokens")


def check_total_tokens() -> Check:
    """Check that total token usage is positive."""
    tokens = F.when(F.col(_IS_CALL_COL), F.col("tokens").cast("decimal(38,0)"))
    return Check("total_tokens", total(tokens), 0, operator.gt)


def check_success_rate(minimum: float = Expectations.minimum_success_rate) -> Check:
    """Check that the success rate is at least ``minimum``. The rate is 0 if there are no calls."""
    rate = safe_ratio(F.count_if(is_success()), F.count_if(_IS_CALL_COL))
    return Check("success_rate", rate, minimum, operator.ge)


def standard_checks(expectations: Expectations = Expectations()) -> list[Check]:
    """Return the full suite of acceptance checks for the rows of a batch."""
    return [
        *check_row_counts(expectations.row_counts),
        check_success_codes(),
        check_answers(),
        check_success_tokens(),
        check_total_tokens(),
        check_success_rate(expectations.minimum_success_rate),
    ]


def run_checks(
    results: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    is_non_call: Column | None = None,
) -> DataFrame:
    """Return ``check_name``, ``observed``, ``expected`` and ``passed`` for each group and check.

    ``is_non_call`` flags additional rows that, like summary rows, should not count as calls.
    """
    is_call = ~is_summary_row() & ~is_true(F.lit(is_non_call))
    flagged_df = results.withColumns(
        {_IS_CALL_COL: is_call, "status": F.when(is_call, F.col("status"))}
    )
    observed = F.array(*[check.observed.cast("double") for check in checks]).alias(
        "_observed"
    )
    metrics_df = flagged_df.groupBy(*by).agg(observed)
    check_results, is_applicable = [], F.lit(True)
    for i, check in enumerate(checks):
        value = F.col("_observed")[i]
        expected = F.lit(float(check.expected))
        passed = is_true(check.holds(value, expected))
        check_result = F.struct(
            F.lit(check.name).alias("check_name"),
            value.alias("observed"),
            expected.alias("expected"),
            passed.alias("passed"),
        )
        check_results.append(F.when(is_applicable, check_result))
        if check.essential:
            is_applicable &= passed
    return filter_present(
        metrics_df.select(*by, F.inline(F.array(*check_results))), "check_name"
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` if the DataFrame is missing any required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}; the table has {df.columns}")


def find_header_mismatches(
    header: Column, required: Sequence[str]
) -> tuple[Column, Column]:
    """Return a header's missing column names, and its unexpected or duplicate column names."""
    required_names = F.lit(list(required))

    def is_extra(name: Column, index: Column) -> Column:
        return ~F.array_contains(required_names, name) | (
            F.array_position(header, name) <= index
        )

    return F.array_except(required_names, header), F.filter(header, is_extra)


def find_rule_violations(results: DataFrame) -> DataFrame:
    """Return one row per result and violated row-level rule, identified by ``check_name``."""
    violated_rules = F.array(
        *[F.when(cond, name) for name, cond in rule_violation_conditions().items()]
    )
    exploded_df = results.filter(_violates_any_rule()).withColumn(
        "check_name", F.explode(violated_rules)
    )
    return filter_present(exploded_df, "check_name")


def rank_violations(
    results: DataFrame, by: str, order_col: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Rank the rule violations in each group, including the ``detail_cols`` of the invalid rows.

    ``row_index`` is the row's 0-based position in its group, and ``offender_no`` is its 1-based
    rank among the group's rows that violate the same rule.
    """
    rules = rule_violation_conditions()
    # All rows are needed for indexing, but only invalid rows carry their text through the shuffle.
    flagged_df = results.select(
        by,
        order_col,
        F.when(_violates_any_rule(), F.struct(*detail_cols)).alias("offence"),
        *[cond.alias(name) for name, cond in rules.items()],
    )
    counts = {f"{name}_no": running_count(F.col(name)) for name in rules}
    ranked_df = with_ordered_columns(
        flagged_df, [order_col], [by], row_no=running_count(), **counts
    )
    entries = [
        F.when(
            F.col(name),
            F.struct(
                F.lit(name).alias("check_name"),
                F.col(f"{name}_no").alias("offender_no"),
            ),
        )
        for name in rules
    ]
    row_index = (F.col("row_no") - 1).alias("row_index")
    invalid_df = ranked_df.filter(F.col("offence").isNotNull())
    exploded_df = invalid_df.select(
        by, order_col, row_index, "offence.*", F.inline(F.array(*entries))
    )
    return filter_present(exploded_df, "check_name")


def summarize_violations(
    violations: DataFrame, by: str, detail_cols: Sequence[str], limit: int = 10
) -> DataFrame:
    """Aggregate ``rank_violations`` output to a count and first ``limit`` rows per group and rule."""
    indexes = collect_first_n(F.col("row_index").cast("string"), "offender_no", limit)
    return violations.groupBy(by, "check_name").agg(
        F.count("*").alias("offenders"),
        F.array_join(indexes, ",").alias("row_indexes"),
        collect_json_records(detail_cols, "offender_no", limit).alias("records"),
    )


def _violates_any_rule() -> Column:
    return reduce(operator.or_, rule_violation_conditions().values())
