"""Statuses, messages, summary rows and validation rules for API calls and result tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.functions.text import is_null_or_empty, render_template

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Text written to result sheets. Users and downstream programs match on these exact strings.
SUCCESS = "success"
ERROR = "error"
BAD_STATUS_MESSAGE = "API返回非200状态码: {code}"
TIMEOUT_ERROR_MESSAGE = "请求超时（30秒）"
CONNECTION_ERROR_MESSAGE = "网络连接错误"
UNKNOWN_ERROR_MESSAGE = "未知错误: {detail}"
OUTER_EXCEPTION_MESSAGE = "外部异常: {detail}"
SUMMARY_LABEL = "【统计】"
SUMMARY_TEMPLATE = "共{calls}条, 成功{successes}条, 总Token: {total_tokens}"


def is_failed_call() -> Column:
    """Check whether a stored call raised or returned a non-200 status, regardless of its body."""
    return F.col("error_kind").isNotNull() | ~F.col("http_status").eqNullSafe(HTTP_OK)


def is_success() -> Column:
    """Check whether a result row's status is exactly ``success``."""
    return F.col("status").eqNullSafe(SUCCESS)


def is_summary_row() -> Column:
    """Check whether a row is a summary row. A real call with the same question has a status."""
    return F.col("question").eqNullSafe(SUMMARY_LABEL) & F.col("status").isNull()


def format_summary() -> Column:
    """Format the summary text from the ``calls``, ``successes`` and ``total_tokens`` columns."""
    return render_template(
        SUMMARY_TEMPLATE,
        calls=F.col("calls"),
        successes=F.col("successes"),
        total_tokens=F.col("total_tokens"),
    )


def rule_violation_conditions() -> dict[str, Column]:
    """Map each validation rule for successful calls to its violation condition (never null)."""
    return {
        "success_codes": is_success() & ~F.col("http_status").eqNullSafe(HTTP_OK),
        "answers_present": is_success() & is_null_or_empty("answer"),
        "success_tokens": is_success() & F.col("tokens").eqNullSafe(0),
    }


def collect_first_n(value: str | Column, rank: str | Column, limit: int) -> Column:
    """Aggregate: collect the values ranked 1 to ``limit`` in order, buffering no other rows."""
    entry = F.struct(column(rank).alias("place"), column(value).alias("value"))
    return F.sort_array(F.collect_list(F.when(column(rank) <= limit, entry)))["value"]


def collect_json_records(
    column_names: Sequence[str], rank: str | Column, limit: int
) -> Column:
    """Aggregate: collect rows ranked 1 to ``limit`` as a JSON array of objects, keeping nulls."""
    records = collect_first_n(F.struct(*map(column, column_names)), rank, limit)
    return F.to_json(records, {"ignoreNullFields": "false"})
