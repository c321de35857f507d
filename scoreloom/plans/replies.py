"""Jobs that decode stored chat responses without calling the model again.

The input may contain duplicate calls. The jobs decode first and deduplicate afterwards, so that
only the few columns they need are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators import decoding
from scoreloom.plans.inputs import read_decoded_calls, read_responses
from scoreloom.schemas import RESULTS_SCHEMA
from scoreloom.sources.versions import resolve_output_location, publish_table

ANSWERED_CALLS_SQL = """
SELECT DISTINCT * FROM responses WHERE error_kind IS NULL AND http_status = 200
"""

# Token usage fields extracted from the JSON document in the doc column.
USAGE_FIELDS_SQL = """
json_type(doc, '$.usage.total_tokens') AS count_type,
CASE WHEN count_type IN ('BIGINT', 'UBIGINT')
     THEN try_cast(doc->>'$.usage.total_tokens' AS BIGINT) END AS total_tokens,
CASE WHEN count_type IS NULL THEN 0 ELSE total_tokens END AS booked_tokens,
coalesce(json_type(doc, '$.usage'), 'OBJECT') = 'OBJECT'
    AND (coalesce(count_type, 'NULL') = 'NULL' OR total_tokens IS NOT NULL) AS usage_ok
"""

CHUNK_FIELDS_SQL = f"""
json_type(doc) = 'OBJECT' AS is_object,
CASE WHEN json_type(doc, '$.choices[0].delta.content') = 'VARCHAR'
     THEN doc->>'$.choices[0].delta.content' END AS content,
is_object
    AND coalesce(json_type(doc, '$.choices'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(json_type(doc, '$.choices[0]'), 'OBJECT') = 'OBJECT'
    AND coalesce(json_type(doc, '$.choices[0].delta'), 'OBJECT') = 'OBJECT'
    AND coalesce(json_type(doc, '$.choices[0].delta.content'), 'NULL') IN ('NULL', 'VARCHAR')
    AS shape_ok,
{USAGE_FIELDS_SQL}
"""

# Aggregate expressions that reassemble a response from its chunks, when grouped by call.
ASSEMBLED_REPLY_SQL = """
coalesce(bool_and(shape_ok) AND arg_max(usage_ok, chunk_no), true) AS decodable,
CASE WHEN decodable THEN coalesce(string_agg(content, '' ORDER BY chunk_no), '') END AS answer,
CASE WHEN count(chunk_no) = 0 THEN 0
     WHEN decodable THEN arg_max_null(booked_tokens, chunk_no) END AS tokens
"""

PARSE_COMPLETIONS_SQL = f"""
SELECT call_id,
       coalesce(usage_ok AND content_type IN ('VARCHAR', 'NULL'), false) AS decodable,
       CASE WHEN decodable THEN doc->>'$.choices[0].message.content' END AS answer,
       CASE WHEN decodable THEN booked_tokens END AS tokens
FROM (
    SELECT call_id, CASE WHEN json_valid(body) THEN body END AS doc,
           json_type(doc, '$.choices[0].message.content') AS content_type, {USAGE_FIELDS_SQL}
    FROM ({ANSWERED_CALLS_SQL}) WHERE stream IS NOT TRUE
)
"""


def parse_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer and token count of each non-streaming call that returned HTTP 200."""
    parsed = decoding.parse_completions(read_responses(spark, data_dir))
    return parsed.select("call_id", "decodable", "answer", "tokens").distinct()


SSE_PAYLOADS_SQL = rf"""
SELECT call_id, (row_number() OVER so_far)::INT AS payload_no, line[7:] AS payload
FROM (
    SELECT call_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT call_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines
        FROM ({ANSWERED_CALLS_SQL}) WHERE stream
    )
)
WHERE starts_with(line, 'data: ')
WINDOW so_far AS (PARTITION BY call_id ORDER BY line_no)
QUALIFY NOT bool_or(regexp_full_match(payload, '\s*\[DONE\]\s*')) OVER so_far
"""


def sse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw SSE data payloads of each streaming response, for debugging."""
    streamed = decoding.filter_ok_calls(read_responses(spark, data_dir), streamed=True)
    # Deduplicate before exploding: the payloads are as large as the body, which compresses better.
    calls = streamed.select(
        "call_id", "error_kind", "http_status", "stream", "body"
    ).distinct()
    return decoding.explode_sse_payloads(calls).select(
        "call_id", "payload_no", "payload"
    )


PARSED_CHUNKS_SQL = f"""
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY payload_no))::INT AS chunk_no,
       payload AS doc, {CHUNK_FIELDS_SQL}
FROM ({SSE_PAYLOADS_SQL}) WHERE json_valid(payload)
"""

SSE_CHUNKS_SQL = f"""
SELECT call_id, chunk_no, is_object, content, total_tokens FROM ({PARSED_CHUNKS_SQL})
"""


def sse_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chunk of each streaming response, with its content and token count."""
    chunks = decoding.explode_sse_chunks(read_responses(spark, data_dir))
    return chunks.select(
        "call_id", "chunk_no", "is_object", "content", "total_tokens"
    ).distinct()


SSE_ANSWERS_SQL = f"""
SELECT call_id, {ASSEMBLED_REPLY_SQL}
FROM ({ANSWERED_CALLS_SQL}) LEFT JOIN ({PARSED_CHUNKS_SQL}) USING (call_id)
WHERE stream GROUP BY call_id
"""


def sse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reassembled answer and token count of each HTTP 200 streaming call."""
    answers = decoding.sse_answers(read_responses(spark, data_dir))
    return answers.select("call_id", "decodable", "answer", "tokens").distinct()


DECODED_CALLS_SQL = f"""
SELECT call_id, run_id, prompt_id, model, sent_at, question, stream,
       CASE WHEN error_kind = 'timeout' THEN '请求超时（30秒）'
            WHEN error_kind = 'connection' THEN '网络连接错误'
            WHEN error_kind = 'outer' THEN concat('外部异常: ', error_detail)
            WHEN error_kind IS NOT NULL THEN concat('未知错误: ', error_detail)
            WHEN c.http_status <> 200 THEN concat('API返回非200状态码: ', c.http_status)
            WHEN decodable THEN d.answer ELSE '未知错误: invalid body' END AS answer,
       CASE WHEN decodable THEN d.tokens ELSE 0 END AS tokens,
       CASE WHEN decodable THEN 'success' ELSE 'error' END AS status,
       CASE WHEN decodable OR (error_kind IS NULL AND c.http_status <> 200)
            THEN c.http_status END AS http_status
FROM (SELECT DISTINCT * FROM responses) c
LEFT JOIN (({PARSE_COMPLETIONS_SQL}) UNION ALL ({SSE_ANSWERS_SQL})) d USING (call_id)
"""

NORMALIZE_RESPONSES_SQL = f"""
SELECT call_id, question, answer, tokens, stream, status, http_status FROM ({DECODED_CALLS_SQL})
"""


def normalize_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write non-streaming, streaming and failed calls to one table with one row per call."""
    results = read_decoded_calls(spark, data_dir, *RESULTS_SCHEMA.names)
    return publish_table(
        results, resolve_output_location(spark, output, "normalize_responses")
    )


LOST_USAGE_AUDIT_SQL = f"""
SELECT call_id, model, count(chunk_no) AS chunks,
       CASE WHEN chunks = 0 THEN 'no_chunks' WHEN count(total_tokens) > 0 THEN 'not_last'
            ELSE 'never_sent' END AS cause,
       arg_max(total_tokens, chunk_no) AS recovered_tokens
FROM ({ANSWERED_CALLS_SQL}) LEFT JOIN ({PARSED_CHUNKS_SQL}) USING (call_id)
WHERE stream GROUP BY call_id, model HAVING arg_max_null(total_tokens, chunk_no) IS NULL
"""


def lost_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming calls whose last chunk has no token count.

    Each row includes the cause and the latest token count from an earlier chunk, if any.
    """
    usage = decoding.extract_sse_usage(read_responses(spark, data_dir))
    recovered_tokens = F.col("latest_tokens")
    cause = (
        F.when(F.col("chunks") == 0, "no_chunks")
        .when(recovered_tokens.isNotNull(), "not_last")
        .otherwise("never_sent")
    )
    missing_usage = usage.filter(F.col("final_tokens").isNull())
    return missing_usage.select(
        "call_id",
        "model",
        "chunks",
        cause.alias("cause"),
        recovered_tokens.alias("recovered_tokens"),
    ).distinct()
