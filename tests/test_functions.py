from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scoreloom.functions import clock
from scoreloom.functions.numbers import format_percent, safe_ratio
from scoreloom.functions.text import render_template, replace_text
from tests.support import make_df, rows


def test_format_percent_matches_python_for_small_ratios(spark):
    pairs = [(num, denom) for denom in range(161) for num in range(denom + 1)] + [
        (50, 1)
    ]
    formatted_df = make_df(spark, "a long, b long", pairs).select(
        format_percent(safe_ratio("a", "b"))
    )
    assert rows(formatted_df) == [
        (format(num / max(denom, 1), ".1%"),) for num, denom in pairs
    ]


def test_render_template_inserts_values_literally(spark):
    df = make_df(spark, "q string", [("{who} %s $1 \\n",), ("",), (None,)])
    rendered_df = df.select(
        render_template("{{{q}}} by {who}", q=F.col("q"), who="{q}")
    )
    assert rows(rendered_df) == [("{{who} %s $1 \\n} by {q}",), ("{} by {q}",), (None,)]


@pytest.mark.parametrize("template", ["{other}", "{q:>9}", "{q!r}", "{"])
def test_render_template_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError):
        render_template(template, q="text")


def test_replace_text_is_literal(spark):
    df = make_df(spark, "t string", [("a.b a.b axb",), (None,)])
    assert rows(df.select(replace_text("t", "a.b", "$0"))) == [("$0 $0 axb",), (None,)]


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst_gap = datetime(2025, 3, 9, 1, 59, 59, 999_999)
    in_dst_gap = datetime(2025, 3, 9, 2)
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz, old timestamp_ntz",
        [(before_dst_gap, in_dst_gap, datetime(1969, 12, 31, 23, 59, 30))],
    )
    result_df = df.select(
        clock.micros_between("a", "b"),
        clock.time_bucket_index("b", 60) - clock.time_bucket_index("a", 60),
        clock.time_bucket_index("old", 60),
        clock.week_start("b"),
    )
    assert rows(result_df) == [(1, 1, -1, date(2025, 3, 3))]
