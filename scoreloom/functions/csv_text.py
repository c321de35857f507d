"""Expressions for splitting CSV text into records and fields, and inferring and casting types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings treated as null in score files.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"


def split_records(content: Column) -> Column:
    """Split file content into records, dropping the byte-order mark and empty lines.

    Records end in LF or CRLF outside quotes. A quote starts a quoted field only if it is the
    field's first character.
    """
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.regexp_extract_all(
        F.coalesce(without_bom, content, F.lit("")), F.lit(_RECORD_PATTERN), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it is one of ``MISSING_VALUES``."""
    return F.when(~field.isin(*MISSING_VALUES), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is invalid.

    This is stricter than a cast: padding, ``+1``, ``87.5`` as an integer and ``yes`` all fail.
    Integers may end in ``.0``, as they do when a column with nulls was exported as floats.
    """
    if isinstance(data_type, IntegralType):
        digits = F.substring_index(field, ".", 1)
        return F.when(field.rlike(r"\A-?[0-9]+(\.0)?\z"), digits.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(field.rlike(r"(?i)\A(true|false)\z"), field.try_cast(data_type))
    return field.try_cast(data_type)


def inferred_type(value: Column) -> Column:
    """Aggregate: name the narrowest type fitting all non-null values, or null if there are none."""
    type_checks = {
        "bigint": value.rlike(r"\A-?[0-9]+\z") & value.try_cast("long").isNotNull(),
        "double": value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        "boolean": parse_field(value, BooleanType()).isNotNull(),
    }
    inferred = F.when(F.count(value) == 0, None)
    for type_name, matches_type in type_checks.items():
        inferred = inferred.when(F.bool_and(value.isNull() | matches_type), type_name)
    return inferred.otherwise("string")
