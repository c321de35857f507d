"""Jobs that prepare prompts and request payloads before inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import text
from scoreloom.operators import prompts
from scoreloom.operators.filters import filter_equals
from scoreloom.sources.tables import read_table

# Prompt templates applied to each question.
GREETING_TEMPLATE = "Hello, {question}! Welcome to {service}."
CONTEXT_TEMPLATE = "相关知识：{question} 是 AI 测试中的重要概念。"

PROMPT_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY conv_id, turn NULLS LAST, text) AS prompt_no, conv_id, turn,
       text AS question, length(text) > 200 AS stream
FROM conversations WHERE role = 'user' AND text <> ''
"""


def prompt_table(
    spark: SparkSession, data_dir: str, stream_above: int = 200
) -> DataFrame:
    """Build numbered prompts from logged user turns, flagging long ones for streaming."""
    user_turns = filter_equals(
        read_table(spark, data_dir, "conversations"), "role", "user"
    )
    # Break ties by file path and row index so large groups of duplicates can span partitions.
    with_sort_keys = user_turns.withColumns(
        {
            "no_turn": F.col("turn").isNull(),
            "copy": F.xxhash64("_metadata.file_path", "_metadata.row_index"),
        }
    )
    sort_keys = ["conv_id", "no_turn", "turn", "text", "copy"]
    numbered_prompts = prompts.prompt_table(
        with_sort_keys, "text", lambda t: F.length(t) > stream_above, sort_keys
    )
    return numbered_prompts.select("prompt_no", "conv_id", "turn", "question", "stream")


PROMPT_PREVIEW_SQL = """
SELECT prompt_id, suite_id, concat(
    '[', row_number() OVER (PARTITION BY suite_id ORDER BY prompt_id),
    '/', count(*) OVER (PARTITION BY suite_id), '] ',
    CASE WHEN stream THEN '流式' ELSE '普通' END, '：', question[:30], '...'
) AS preview
FROM prompts
"""


def prompt_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a progress line for each prompt, for monitoring a running suite."""
    previews = prompts.prompt_preview(read_table(spark, data_dir, "prompts"))
    return previews.select("prompt_id", "suite_id", "preview")


RENDER_TEMPLATE_SQL = """
SELECT prompt_id, 'Hello, ' || question || '! Welcome to Tarnwick.' || chr(10)
    || '相关知识：' || question || ' 是 AI 测试中的重要概念。' AS rendered
FROM prompts
"""


def render_template(
    spark: SparkSession, data_dir: str, service: str = "Tarnwick"
) -> DataFrame:
    """Render the greeting and context templates for each question."""
    template = f"{GREETING_TEMPLATE}\n{CONTEXT_TEMPLATE}"
    rendered = text.render_template(
        template, question=F.col("question"), service=service
    )
    return read_table(spark, data_dir, "prompts").select(
        "prompt_id", rendered.alias("rendered")
    )


BUILD_REQUESTS_SQL = """
SELECT run_id, prompt_id, model, stream IS TRUE AS streamed,
       CASE WHEN stream THEN 60 ELSE 30 END AS timeout_seconds,
       json_merge_patch(
           to_json({'model': model, 'messages': [{'role': 'user', 'content': question}]}),
           CASE WHEN stream THEN '{"stream": true, "stream_options": {"include_usage": true}}'
                ELSE '{}' END
       )::VARCHAR AS payload
FROM runs JOIN prompts USING (suite_id)
"""


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request payload and timeout for every planned call of each run."""
    runs = read_table(spark, data_dir, "runs")
    suite_prompts = read_table(spark, data_dir, "prompts")
    requests = prompts.build_requests(
        prompts.planned_calls(runs, suite_prompts.drop("tier"))
    )
    return requests.select(
        "run_id", "prompt_id", "model", "streamed", "timeout_seconds", "payload"
    )
