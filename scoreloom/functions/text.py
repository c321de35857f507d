"""String expressions for empty checks, literal replacement and templating."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import column


def is_null_or_empty(text: str | Column) -> Column:
    """Check whether a string is null or empty. Whitespace does not count as empty."""
    return column(text).isNull() | (column(text) == "")


def replace_text(text: str | Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(column(text), F.lit(old), F.lit(new))


def render_template(template: str, /, **values: Column | str) -> Column:
    """Fill the ``{name}`` fields of a template with columns or constants.

    Values are inserted verbatim and never interpreted. The result is null if any value is null.
    """
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if format_spec or conversion:
            raise ValueError(f"template field {name!r} takes no format")
        if name not in values:
            raise ValueError(f"no value for template field {name!r}")
        parts.append(F.lit(values[name]).cast("string"))
    return F.concat(*parts)
