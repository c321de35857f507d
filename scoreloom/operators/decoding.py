"""Decode stored chat responses into payloads, chunks, answers and results.

All functions are row-wise and shuffle-free, so they also work on streaming DataFrames. All input
columns except ``body`` pass through. Duplicate calls are preserved: to deduplicate, select the
required columns before calling ``distinct()`` so that the large bodies are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import replies, results
from scoreloom.functions.columns import is_true, with_pushdown_barrier
from scoreloom.functions.text import render_template

INVALID_BODY = "invalid body"


def filter_ok_calls(responses: DataFrame, streamed: bool) -> DataFrame:
    """Keep the calls in the given streaming mode that returned HTTP 200 without an exception.

    A null ``stream`` is treated as non-streamed.
    """
    replies.allow_duplicate_json_keys(responses.sparkSession)
    is_ok = F.col("error_kind").isNull() & (F.col("http_status") == results.HTTP_OK)
    return responses.filter(is_ok & (is_true("stream") == streamed))


def _with_decoded_response(calls: DataFrame, decoded_response: Column) -> DataFrame:
    decoded_df = calls.withColumn("_reply", with_pushdown_barrier(decoded_response))
    decodable = F.col("_reply").isNotNull().alias("decodable")
    return decoded_df.select("*", decodable, "_reply.answer", "_reply.tokens").drop(
        "body", "_reply"
    )


def _explode_with_position(calls: DataFrame, items: Column, name: str) -> DataFrame:
    exploded_df = calls.select("*", F.posexplode(items).alias(f"{name}_no", name)).drop(
        "body"
    )
    return exploded_df.withColumn(f"{name}_no", F.col(f"{name}_no") + 1)


def parse_completions(responses: DataFrame) -> DataFrame:
    """Decode non-streamed HTTP 200 responses into ``decodable``, ``answer`` and ``tokens``."""
    return _with_decoded_response(
        filter_ok_calls(responses, False), replies.decode_plain_response(F.col("body"))
    )


def explode_sse_payloads(responses: DataFrame, until_done: bool = True) -> DataFrame:
    """Explode streamed HTTP 200 responses by ``payload``, by default up to the end marker."""
    payloads = replies.extract_sse_payloads(F.col("body"))
    if until_done:
        payloads = replies.take_until_done(payloads)
    return _explode_with_position(filter_ok_calls(responses, True), payloads, "payload")


def explode_sse_chunks(responses: DataFrame) -> DataFrame:
    """Return one row per JSON payload, with ``is_object``, ``content`` and ``total_tokens``."""
    chunks = replies.parse_sse_chunks(F.col("body"))
    exploded_df = _explode_with_position(
        filter_ok_calls(responses, True), chunks, "chunk"
    )
    total_tokens = F.col("chunk.usage.stated").alias("total_tokens")
    return exploded_df.select(
        "*", "chunk.is_object", "chunk.content", total_tokens
    ).drop("chunk")


def sse_answers(responses: DataFrame) -> DataFrame:
    """Decode streamed HTTP 200 responses into ``decodable``, ``answer`` and final ``tokens``."""
    decoded_response = replies.decode_streamed_response(
        replies.parse_sse_chunks(F.col("body"))
    )
    return _with_decoded_response(filter_ok_calls(responses, True), decoded_response)


def extract_sse_usage(responses: DataFrame) -> DataFrame:
    """Extract token usage from the chunks of streamed HTTP 200 responses.

    ``chunks`` is the number of chunks, ``final_tokens`` is the token count reported by the last
    chunk, and ``latest_tokens`` is the last non-null count reported by any chunk.
    """
    chunks = replies.parse_sse_chunks(F.col("body"))
    calls = filter_ok_calls(responses, True).withColumn(
        "_all", with_pushdown_barrier(chunks)
    )
    token_counts = F.transform("_all", lambda chunk: chunk.usage.stated)
    return calls.select(
        "*",
        F.size("_all").cast("long").alias("chunks"),
        F.try_element_at(token_counts, F.lit(-1)).alias("final_tokens"),
        F.try_element_at(F.array_compact(token_counts), F.lit(-1)).alias(
            "latest_tokens"
        ),
    ).drop("body", "_all")


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Derive ``answer``, ``tokens``, ``status`` and ``http_status`` for all calls, even failures.

    A success requires HTTP 200, no exception and a decodable body. Any other call is an error with
    0 tokens and an error message as its answer. An error keeps its ``http_status`` only if the
    status code caused the failure.
    """
    replies.allow_duplicate_json_keys(responses.sparkSession)
    body = F.col("body")
    status_code = F.col("http_status")
    error_kind = F.col("error_kind")
    decoded_response = (
        F.when(results.is_failed_call(), None)
        .when(
            F.col("stream"),
            replies.decode_streamed_response(replies.parse_sse_chunks(body)),
        )
        .otherwise(replies.decode_plain_response(body))
    )
    is_http_error = error_kind.isNull() & (status_code != results.HTTP_OK)
    detail = F.coalesce("error_detail", F.lit(""))
    error_message = (
        F.when(error_kind == "timeout", results.TIMEOUT_ERROR_MESSAGE)
        .when(error_kind == "connection", results.CONNECTION_ERROR_MESSAGE)
        .when(
            error_kind == "outer",
            render_template(results.OUTER_EXCEPTION_MESSAGE, detail=detail),
        )
        .when(
            error_kind.isNotNull(),
            render_template(results.UNKNOWN_ERROR_MESSAGE, detail=detail),
        )
        .when(
            is_http_error, render_template(results.BAD_STATUS_MESSAGE, code=status_code)
        )
        .otherwise(results.UNKNOWN_ERROR_MESSAGE.format(detail=INVALID_BODY))
    )
    succeeded = F.col("decodable")
    result_cols = {
        "answer": F.when(succeeded, F.col("answer")).otherwise(error_message),
        "tokens": F.when(succeeded, F.col("tokens")).otherwise(0),
        "status": F.when(succeeded, results.SUCCESS).otherwise(results.ERROR),
        "http_status": F.when(succeeded | is_http_error, status_code),
    }
    return (
        _with_decoded_response(responses, decoded_response)
        .withColumns(result_cols)
        .drop("decodable")
    )
