"""Expressions that decode plain and streamed chat-completion response bodies in the JVM.

A missing key, a JSON null and a value of the wrong type are each handled differently, so bodies
are parsed as VARIANT, which distinguishes the three cases.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind
from scoreloom.schemas import BOOLEAN, LONG, TEXT, build_schema

DATA_PREFIX = "data: "

# Schema of a parsed chunk; see parse_chunk.
CHUNK_SCHEMA = build_schema(
    is_object=BOOLEAN,
    content=TEXT,
    sound=BOOLEAN,
    usage=build_schema(stated=LONG, tokens=LONG),
)

_PAYLOAD_PATTERN = rf"(?<![^\r\n]){DATA_PREFIX}([^\r\n]*)"
_END_MARKER_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\[DONE\][\s\x1c-\x1f]*\z"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure VARIANT parsing to keep the last value of a duplicate key, as JSON parsers do.

    Spark only exposes this as a session config, so it must stay set until the lazy plans that
    depend on it have run.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


class _JsonDocument:
    """Typed accessors for a parsed JSON document, using paths such as ``.choices[0]``."""

    def __init__(self, guarded_array: Column):
        self._guarded = guarded_array

    def _get(self, path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(self._guarded, f"$[0]{path}", data_type)

    def _scalar(self, path: str, data_type: str) -> Column:
        return F.when(
            F.schema_of_variant(self._get(path)) == data_type,
            self._get(path, data_type),
        )

    def text(self, path: str) -> Column:
        return self._scalar(path, "STRING")

    def integer(self, path: str) -> Column:
        return self._scalar(path, "BIGINT")

    def is_absent(self, path: str) -> Column:
        return self._get(path).isNull()

    def is_null(self, path: str) -> Column:
        return F.is_variant_null(self._get(path))

    def is_unset(self, path: str) -> Column:
        return self.is_absent(path) | self.is_null(path)

    def is_object(self, path: str) -> Column:
        return self._get(path, "struct<>").isNotNull()

    def is_list(self, path: str) -> Column:
        return self._get(path, "array<variant>").isNotNull()


def _parse_json_strict(
    text: Column, extract: Callable[[_JsonDocument], Column]
) -> Column:
    """Parse JSON and apply ``extract``, returning null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array and followed by a sentinel, which must parse as the second element. The
    sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = F.xxhash64(text).cast("string")
    guarded_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return bind(
        guarded_array,
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "string") == sentinel,
            extract(_JsonDocument(items)),
        ),
    )


def _extract_usage(document: _JsonDocument) -> Column:
    """Return the reported (``stated``) and recorded (``tokens``) counts, or null if malformed."""

    def build_usage(stated: Column, tokens: Column) -> Column:
        return F.struct(
            stated.cast("long").alias("stated"), tokens.cast("long").alias("tokens")
        )

    count = document.integer(".usage.total_tokens")
    default_usage = build_usage(F.lit(None), F.lit(0))
    return (
        F.when(document.is_absent(".usage"), default_usage)
        .when(~document.is_object(".usage"), None)
        .when(document.is_absent(".usage.total_tokens"), default_usage)
        .when(
            count.isNotNull() | document.is_null(".usage.total_tokens"),
            build_usage(count, count),
        )
    )


def _reply(answer: Column, tokens: Column) -> Column:
    return F.struct(answer.alias("answer"), tokens.cast("long").alias("tokens"))


def decode_plain_response(body: Column) -> Column:
    """Decode a non-streamed body into ``answer`` and ``tokens``, or null if it is malformed."""

    def extract_reply(document: _JsonDocument) -> Column:
        path = ".choices[0].message.content"
        fields = F.struct(
            document.text(path).alias("content"),
            _extract_usage(document).alias("usage"),
        )
        return bind(
            fields,
            lambda parsed: F.when(
                (parsed.content.isNotNull() | document.is_null(path))
                & parsed.usage.isNotNull(),
                _reply(parsed.content, parsed.usage.tokens),
            ),
        )

    return _parse_json_strict(body, extract_reply)


def extract_line_payload(line: Column) -> Column:
    """Return the payload of a server-sent events (SSE) data line, or null for any other line."""
    return F.when(
        line.startswith(DATA_PREFIX), F.substr(line, F.lit(len(DATA_PREFIX) + 1))
    )


def extract_sse_payloads(body: Column) -> Column:
    """Return the payloads of all data lines in an SSE body. Lines may end in LF, CRLF or CR."""
    return F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(_PAYLOAD_PATTERN), 1)


def is_end_marker(payload: Column) -> Column:
    """Check whether a payload is ``[DONE]``, ignoring surrounding whitespace."""
    return payload.contains("[DONE]") & payload.rlike(_END_MARKER_PATTERN)


def take_until(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the items before the first match of ``predicate``, or all items if none match."""

    def truncate(array: Column) -> Column:
        stop_flags = F.array_append(F.transform(array, predicate), True)
        return F.slice(array, 1, (F.array_position(stop_flags, True) - 1).cast("int"))

    return bind(items, truncate)


def take_until_done(payloads: Column) -> Column:
    """Return the payloads before the end marker, or all payloads if there is no marker."""
    return take_until(payloads, is_end_marker)


def parse_chunk(payload: Column) -> Column:
    """Parse a payload into a chunk struct, or null if it is not valid JSON.

    The fields are ``is_object``; ``content``, the text delta, if any; ``sound``, which is false
    if the chunk's structure invalidates the whole response; and ``usage``, null if malformed.
    """

    def extract_chunk(document: _JsonDocument) -> Column:
        choice = ".choices[0]"
        delta = ".choices[0].delta"
        content = ".choices[0].delta.content"
        is_valid_empty_chunk = (
            F.when(document.is_object(delta), document.is_unset(content))
            .when(document.is_object(choice), document.is_absent(delta))
            .when(document.is_list(".choices"), document.is_absent(choice))
            .otherwise(document.is_object("") & document.is_unset(".choices"))
        )
        # Most chunks contain text, which implies a valid parent structure without further lookups.
        return bind(
            document.text(content),
            lambda text: F.struct(
                (text.isNotNull() | document.is_object("")).alias("is_object"),
                text.alias("content"),
                (text.isNotNull() | is_valid_empty_chunk).alias("sound"),
                _extract_usage(document).alias("usage"),
            ),
        )

    return _parse_json_strict(payload, extract_chunk)


def parse_sse_chunks(body: Column) -> Column:
    """Parse an SSE body into chunks up to the end marker, skipping malformed payloads."""
    chunks = F.transform(take_until_done(extract_sse_payloads(body)), parse_chunk)
    return F.filter(chunks, lambda chunk: chunk.isNotNull())


def merge_chunks(chunks: Column) -> Column:
    """Merge an array of chunks into one chunk, or null if the array is empty.

    The result concatenates all content and keeps only the last chunk's usage. Merging is
    associative, so a long response can be merged in parts.
    """
    return bind(
        chunks,
        lambda array: F.when(
            F.size(array) > 0,
            F.struct(
                F.forall(array, lambda chunk: chunk.is_object).alias("is_object"),
                F.array_join(array.content, "").alias("content"),
                F.forall(array, lambda chunk: chunk.sound).alias("sound"),
                F.element_at(array, -1).usage.alias("usage"),
            ),
        ),
    )


def decode_streamed_response(chunks: Column) -> Column:
    """Decode a response's chunks into ``answer`` and ``tokens``, or null if they are malformed."""
    return bind(
        merge_chunks(chunks),
        lambda merged: F.when(merged.isNull(), _reply(F.lit(""), F.lit(0))).when(
            merged.sound & merged.usage.isNotNull(),
            _reply(merged.content, merged.usage.tokens),
        ),
    )
