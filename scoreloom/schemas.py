"""Schemas for the stored tables and the input and output files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Schemas for score files and result sheets.
SCORES_SCHEMA = build_schema(
    model=TEXT, category=TEXT, score=LONG, passed=BOOLEAN, tokens=LONG
)
RESULTS_SCHEMA = build_schema(
    question=TEXT,
    answer=TEXT,
    tokens=LONG,
    stream=BOOLEAN,
    status=TEXT,
    http_status=INT,
)

TABLE_SCHEMAS = {
    "evals": build_schema(
        row_id=LONG,
        model=TEXT,
        category=TEXT,
        score=LONG,
        passed=BOOLEAN,
        tokens=LONG,
        prompt_id=LONG,
        scored_at=TIME,
    ),
    "eval_files": build_schema(file_id=LONG, file_name=TEXT, content=TEXT),
    "model_meta": build_schema(model=TEXT, provider=TEXT, max_tokens=LONG),
    "conversations": build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
    "prompts": build_schema(
        prompt_id=LONG, suite_id=LONG, question=TEXT, stream=BOOLEAN, tier=TEXT
    ),
    "runs": build_schema(run_id=LONG, suite_id=LONG, model=TEXT, started_at=TIME),
    "responses": build_schema(
        call_id=LONG,
        run_id=LONG,
        prompt_id=LONG,
        model=TEXT,
        question=TEXT,
        stream=BOOLEAN,
        http_status=INT,
        body=TEXT,
        error_kind=TEXT,
        error_detail=TEXT,
        sent_at=TIME,
        ended_at=TIME,
    ),
    "stream_lines": build_schema(
        stream_id=LONG, line_no=INT, line=TEXT, received_at=TIME
    ),
    "call_results": StructType(
        build_schema(row_id=LONG, batch_id=LONG).fields + RESULTS_SCHEMA.fields
    ),
    "result_workbooks": build_schema(
        workbook_id=LONG, file_name=TEXT, content=BinaryType()
    ),
}
