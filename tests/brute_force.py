"""Pure Python reference implementations of the parsing jobs."""

import csv
import io
import json
import re
import zipfile
from itertools import takewhile

from tests.workbook_files import read_sheet

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None"}
RESULT_TYPES = {
    "question": str,
    "answer": str,
    "tokens": int,
    "stream": bool,
    "status": str,
    "http_status": int,
}


class UndecodableReplyError(Exception):
    """Raised when a reply does not have the structure needed to extract an answer."""


def _extract_total_tokens(document: dict) -> int | None:
    match document:
        case {"usage": {"total_tokens": count}}:
            if count is None or (type(count) is int and -(2**63) <= count < 2**63):
                return count
        case {"usage": dict()}:
            return 0
        case _ if "usage" not in document:
            return 0
    raise UndecodableReplyError


def _extract_delta_content(chunk) -> str:
    match chunk:
        case {"choices": [{"delta": {"content": str(text)}}, *_]}:
            return text
        case {"choices": [{"delta": dict(delta)}, *_]} if delta.get("content") is None:
            return ""
        case {"choices": [dict(choice), *_]} if "delta" not in choice:
            return ""
        case dict() if chunk.get("choices") in (None, []):
            return ""
    raise UndecodableReplyError


def _parse_json_documents(texts) -> list:
    documents = []
    for text in texts:
        try:
            documents.append(json.loads(text))
        except ValueError:
            pass
    return documents


def decode_body(body: str | None, is_streamed: bool) -> tuple:
    """Decode a response body into ``(decodable, answer, tokens)``."""
    try:
        if is_streamed:
            lines = re.split("\r\n|\r|\n", body or "")
            payloads = (
                line.removeprefix("data: ")
                for line in lines
                if line.startswith("data: ")
            )
            chunks = _parse_json_documents(
                takewhile(lambda text: text.strip() != "[DONE]", payloads)
            )
            return (
                True,
                "".join(map(_extract_delta_content, chunks)),
                _extract_total_tokens(chunks[-1]) if chunks else 0,
            )
        match _parse_json_documents([body or ""]):
            case [
                {
                    "choices": [{"message": {"content": (str() | None) as answer}}, *_]
                } as document
            ]:
                return True, answer, _extract_total_tokens(document)
    except UndecodableReplyError:
        pass
    return False, None, None


def parse_csv_records(content: str | None) -> list[list[str]]:
    """Parse CSV content into its header row followed by its records."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def parse_valid_scores(content: str | None) -> list[tuple]:
    """Return the valid records of a score file as typed tuples, in file order."""

    def parse_integer(text: str) -> int:
        if (
            not re.fullmatch(r"-?[0-9]+(\.0)?", text)
            or int(text.split(".")[0]).bit_length() > 63
        ):
            raise ValueError(text)
        return int(text.split(".")[0])

    def parse_boolean(text: str) -> bool:
        return bool(["false", "true"].index(text.lower()))

    parsers = {
        "model": str,
        "category": str,
        "score": parse_integer,
        "passed": parse_boolean,
        "tokens": parse_integer,
    }
    header, *records = parse_csv_records(content) or [[]]
    valid_records = []
    for record in records:
        try:
            fields = dict(reversed(list(zip(header, record, strict=True))))
            text_parser_pairs = [
                (fields.get(name, ""), parse) for name, parse in parsers.items()
            ]
            values = [
                None if text in NULL_MARKERS else parse(text)
                for text, parse in text_parser_pairs
            ]
            valid_records.append(tuple(values))
        except ValueError:
            pass
    return valid_records


def parse_result_sheet(
    content: bytes | None,
) -> tuple[list[str], dict[int, dict]] | None:
    """Return a result workbook's column names and typed rows by index, or ``None`` if unreadable."""

    def coerce_cell(name: str, value):
        if isinstance(value, float) and value.is_integer():
            value = int(value)
        if type(value) is not RESULT_TYPES[name] or value == "":
            return None
        return None if name == "http_status" and value >= 2**31 else value

    try:
        header, *data_rows = read_sheet(content or b"") or [[]]
    except zipfile.BadZipFile:
        return None
    rows_by_index = {
        index: {
            n: coerce_cell(n, row[header.index(n)]) if n in header else None
            for n in RESULT_TYPES
        }
        for index, row in enumerate(data_rows)
        if any(cell not in (None, "") for cell in row)
    }
    return [name for name in header if name], rows_by_index
