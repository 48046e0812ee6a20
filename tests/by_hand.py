"""Pure-Python, character-by-character reference implementation of the file parsing rules."""

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.made_up import BYTE_ORDER_MARK, HEADERS

SEPARATORS = {"csv": ",", "tsv": "\t"}
_NUMBERS = {"bigint": int, "double": float}


def read_table_rows(dataset: str, name: str) -> list[dict]:
    return pq.read_table(Path(dataset, f"{name}.parquet")).to_pylist()


def normal(header: str) -> str:
    return header.lower().replace(" ", "").replace("_", "")


FEED_NAMES = list(map(normal, HEADERS))


def split_lines(text: str) -> list[str]:
    return [
        line.removesuffix("\r")
        for line in text.removeprefix(BYTE_ORDER_MARK).split("\n")
    ]


def parse_fields(line: str, separator: str = ",") -> list[str]:
    """Split a line into fields, returning an empty list if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == separator:
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return []
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return [] if state == "quoted" else fields


def read_standard_csv(text: str) -> tuple[bool, list[list[str | None]], int]:
    """Parse a feed CSV file and return (is_accepted, valid_records, rejected_count)."""
    header, *lines = split_lines(text)
    if [name.strip(" ").lower() for name in parse_fields(header)] != [
        h.lower() for h in HEADERS
    ]:
        return False, [], 0
    candidates = [parse_fields(line) for line in lines if line]
    records = [
        [v or None for v in fields]
        for fields in candidates
        if len(fields) == len(HEADERS)
    ]
    return True, records, len(candidates) - len(records)


def find_line_errors(text: str) -> dict[int, str]:
    """Return the rejection reason for each rejected CSV line, keyed by line number."""
    lines = {
        line_no: line
        for line_no, line in enumerate(split_lines(text), 1)
        if line or line_no == 1
    }
    if not read_standard_csv(text)[0]:
        return dict.fromkeys(lines, "wrong_header")
    field_counts = {line_no: len(parse_fields(line)) for line_no, line in lines.items()}
    invalid = {
        line_no: count
        for line_no, count in field_counts.items()
        if count != len(HEADERS)
    }
    return {
        line_no: "wrong_field_count" if count else "broken_quoting"
        for line_no, count in invalid.items()
    }


def raw_rows(files: list[dict]) -> list[tuple]:
    return [
        (*record, file["received_at"])
        for file in files
        for record in read_standard_csv(file["file_text"])[1]
    ]


def read_named_columns(
    text: str, separator: str
) -> tuple[list[str], dict[int, dict[str, str]]]:
    """Return an accepted file's headers and its records by line number and normalized header."""
    header_line, *lines = split_lines(text)
    headers = parse_fields(header_line, separator)
    names = list(map(normal, headers))
    if "quoteref" not in names or len(set(names)) < len(names):
        return [], {}
    records = {
        line_no: parse_fields(line, separator)
        for line_no, line in enumerate(lines, 2)
        if line
    }
    return headers, {
        line_no: dict(zip(names, r))
        for line_no, r in records.items()
        if len(r) == len(names)
    }


def read_json_lines(text: str) -> dict[int, dict[str, str | None]]:
    records = {}
    for line_no, line in enumerate(split_lines(text), 1):
        try:
            pairs = json.loads(
                line,
                object_pairs_hook=tuple,
                parse_int=str,
                parse_float=str,
                parse_constant=int,
            )
        except ValueError:
            continue
        if isinstance(pairs, tuple) and not any(
            isinstance(v, list | tuple) for _, v in pairs
        ):
            record = {
                normal(k): json.dumps(v) if isinstance(v, bool) else v for k, v in pairs
            }
            if len(record) == len(pairs):
                records[line_no] = record
    return records


def header_findings(text: str, separator: str) -> dict[str, str]:
    header_counts = Counter(
        filter(None, map(normal, split_lines(text)[0].split(separator)))
    )
    file_order = [n for n in header_counts if n in FEED_NAMES]
    feed_order = [n for n in FEED_NAMES if n in header_counts]
    return (
        {
            name: "moved"
            for name, expected in zip(file_order, feed_order)
            if name != expected
        }
        | {name: "missing" for name in FEED_NAMES if name not in header_counts}
        | {name: "added" for name in header_counts if name not in FEED_NAMES}
        | {name: "repeated" for name, count in header_counts.items() if count > 1}
    )


def narrowest_type(values: list[str]) -> str:
    compatible_types = [_infer_types(value.strip(" ")) for value in values]
    candidates = ("bigint", "double", "boolean", "timestamp")
    return next(
        (
            t
            for t in candidates
            if values and all(t in types for types in compatible_types)
        ),
        "string",
    )


def read_any_csv(text: str) -> tuple[list[str], dict[int, dict[str, str]]]:
    """Return an accepted non-feed CSV file's column names and its records by line number."""
    header_line, *lines = split_lines(text)
    names = [name.strip(" ").lower() for name in parse_fields(header_line)]
    if not names or "" in names or len(set(names)) < len(names):
        return [], {}
    records = {
        line_no: parse_fields(line) for line_no, line in enumerate(lines, 2) if line
    }
    return names, {
        line_no: dict(zip(names, r))
        for line_no, r in records.items()
        if len(r) == len(names)
    }


def readings(text: str) -> dict[str, object]:
    """Parse a non-empty value from a schemaless file as each compatible type."""
    value = text.strip(" ")
    parsed_by_type = {"string": text}
    for dtype in _infer_types(value) - {"timestamp"}:
        parsed_by_type[dtype] = (
            value.lower() == "true" if dtype == "boolean" else _NUMBERS[dtype](value)
        )
    for pattern in ("%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        with suppress(ValueError):
            if f"{(timestamp := datetime.strptime(value, pattern)):{pattern}}" == value:
                parsed_by_type |= (
                    {"timestamp": timestamp}
                    if "%H" in pattern
                    else {"date": timestamp.date()}
                )
    return parsed_by_type


def _infer_types(value: str) -> set[str]:
    if re.fullmatch(r"[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?", value):
        is_bigint = "." not in value and -(2**63) <= int(value) < 2**63
        return {"bigint", "double"} if is_bigint else {"double"}
    if value.lower() in ("true", "false"):
        return {"boolean"}
    try:
        round_tripped = f"{datetime.strptime(value, '%d/%m/%Y %H:%M'):%d/%m/%Y %H:%M}"
    except ValueError:
        return set()
    return {"timestamp"} if round_tripped == value else set()
