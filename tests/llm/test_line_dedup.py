from collections import Counter

from scoreloom.llm import jobs
from scoreloom.llm.line_dedup import drop_boilerplate
from scoreloom.llm.pages import extract_visible_lines
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan, rows


def pages(spark, values):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, text string", values)
    )


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    texts = {
        "often": [
            "menu\none\n\nmenu",
            " menu\r\ntwo",
            "three\n\nmenu",
            "four\nfour\nfour",
        ],
        "half": ["menu\nfive", "menu", "six", "seven"],
        "tiny": ["menu\neight"],
    }
    page_rows = [
        (n, f"http://{host}/{n}", text)
        for host in texts
        for n, text in enumerate(texts[host])
    ]
    assert_same_rows(
        drop_boilerplate(pages(spark, page_rows), max_ratio=0.5, min_pages=2).drop(
            "page_id"
        ),
        [
            *[
                ("often", "one\n", 4, 2),
                ("often", "two", 2, 1),
                ("often", "three\n", 3, 1),
            ],
            *[("often", "four\nfour\nfour", 3, 0), ("tiny", "menu\neight", 2, 0)],
            *[("half", text, text.count("\n") + 1, 0) for text in texts["half"]],
        ],
    )


def test_drop_boilerplate_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    page_rows = [
        (1, "x://A/", "ad\nown"),
        (1, "x://a?", "mine\nad"),
        (None, "x://a", "ad"),
    ]
    page_rows += [
        (2, "x://a", None),
        (3, "x://a", ""),
        *[(4, None, "ad"), (5, "no host", "ad")] * 3,
    ]
    page_rows += [
        (6, "x://b", long_text),
        (6, "x://b", long_text),
        (7, "x://b", f"{long_text}\nend"),
    ]
    assert_same_rows(
        drop_boilerplate(pages(spark, page_rows)),
        [
            *[(1, "a", "own", 2, 1), (1, "a", "mine", 2, 1), (None, "a", "", 1, 1)],
            *[
                (2, "a", "", 0, 0),
                (3, "a", "", 0, 0),
                (7, "b", "end", 100_001, 100_000),
            ],
            *[(4, "", "ad", 1, 0), (5, "", "ad", 1, 0)] * 3,
            *[(6, "b", "", 100_000, 100_000)] * 2,
        ],
    )
    assert drop_boilerplate(pages(spark, [])).isEmpty()


def test_extracts_visible_lines_from_html(spark):
    expected = {
        '<title>t</title><script>a="</p>"</script><p>A <b>b</b>c<br> d </p>': [
            "A bc",
            "d",
        ],
        "<!-- <p>x --><li>1 &lt; 2 &amp;lt; 3 < 4<STYLE>never closed": [
            "1 < 2 &lt; 3 < 4"
        ],
        None: [],
    }
    html_df = make_df(spark, "html string", [(html,) for html in expected])
    assert [
        lines for (lines,) in rows(html_df.select(extract_visible_lines("html")))
    ] == [*expected.values()]


def test_job_matches_python_reference_on_sample_data(spark, sample_dir):
    unfiltered_rows = rows(
        jobs.pages_without_boilerplate(spark, sample_dir, max_ratio=1)
    )
    pages_per_host = Counter(host for _, host, *_ in unfiltered_rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text, *_ in unfiltered_rows
        for line in set(text.split("\n"))
    )
    expected = []
    for page_id, host, text, n_lines, _ in unfiltered_rows:
        threshold = max(2, pages_per_host[host] / 10)
        kept_lines = [
            line for line in text.split("\n") if pages_per_line[host, line] <= threshold
        ]
        expected.append(
            (page_id, host, "\n".join(kept_lines), n_lines, n_lines - len(kept_lines))
        )
    result_df = jobs.pages_without_boilerplate(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert any(
        n_dropped for *_, n_dropped in expected
    ) and "Python" not in physical_plan(result_df)
