"""Built-in expressions for web pages: the parts of a URL, and the text of HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.llm.corpus import null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIDDEN_ELEMENT_PATTERN = r"(script|style|title)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
# The tags that stay within a line. Every other tag breaks it.
_INLINE_TAG_PATTERN = (
    r"/?(?:a|abbr|b|cite|code|em|font|i|mark|s|small|span|strong|sub|sup|u)\b[^<>]*>"
)
_INVISIBLE_MARKUP_PATTERN = rf"<(?is:{_HIDDEN_ELEMENT_PATTERN}|{_INLINE_TAG_PATTERN})"
_LINE_BREAK_PATTERN = r"<[A-Za-z/!?][^<>]*>|\r"
# The references that stand for markup characters and for a space. The ampersand must come last.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z in lower case.

    It is empty for null and for text without ``://``.
    """
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to a ``?`` or ``#``. It is empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_visible_lines(html: str | Column) -> Column:
    """The trimmed, non-empty lines of text that a page shows. Null has none."""
    text = F.regexp_replace(
        F.regexp_replace(null_to_empty(html), _INVISIBLE_MARKUP_PATTERN, ""),
        _LINE_BREAK_PATTERN,
        "\n",
    )
    lines = F.transform(F.split(text, "\n"), lambda line: trimmed(_unescape_html(line)))
    return F.array_remove(lines, "")


def _unescape_html(line: Column) -> Column:
    plain = line
    for written, meant in _HTML_ENTITIES.items():
        plain = F.replace(plain, F.lit(written), F.lit(meant))
    return F.when(line.contains("&"), plain).otherwise(line)


def trimmed(line: Column) -> Column:
    """A line without spaces, tabs and carriage returns at its ends."""
    return F.btrim(line, F.lit(" \t\r"))
