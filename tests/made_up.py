"""Synthetic test data. All references, postcodes and phone numbers are fictitious.

The random tables use low-cardinality values so that ties, duplicates, cycles and nulls are common.
The generated files are deliberately corrupted.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.feed import CHECK_IDS, CHECK_RESULTS, FIELDS, RAW_FIELDS, STAGED_COLUMNS
from quotemill.models.catalog import MODELS
from quotemill.sources.dataset import SCHEMAS

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
HEADERS = [field.header for field in FIELDS]
LAST_STORED_LOAD = datetime(2025, 1, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Timestamps cover month/year boundaries and London DST transitions; gaps cover report thresholds.
_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 10, 29, 0, 45),
    datetime(2024, 1, 31, 12),
    datetime(2024, 3, 31, 1, 15),
    datetime(2024, 11, 20),
]
_TIME_GAPS = [
    timedelta(minutes=m) for m in (0, 0, 1, 30, 31, 60, 1440, 1441, 10080, 20160, 43200)
]

_AMOUNTS = [None, 0, -5, 1000, 1000, 2500, 30000, 30000, 45000, 2**31 - 1, -(2**31)]
_STATUSES = [
    None,
    "Null",
    "Pass",
    "Pass",
    "Refer",
    "Fail",
    *["Disbursed"] * 4,
    "Cancelled",
    "PASS",
]
_VALUES_BY_COLUMN = {
    "loan_type": [None, "New", "New", "TopUp", "TopUp", "Repeat", "top up", "Néw"],
    "income": _AMOUNTS,
    "mortgage": [None, 0, 0, 150000],
    "bills": [None, 500, 500, 500, 2**31 - 1],
    "postcode": [
        None,
        "",
        " ",
        "ZZ1 1ZZ",
        "zz11zz",
        "Z9 9ZZ",
        "ZZZ1",
        'a, "b" \\',
        "￮",
        "😀",
    ],
    "phone_number": [
        None,
        "0000000",
        "123",
        "07700 900001",
        "(07700)900001",
        "07700900002",
    ],
    "brand": [
        None,
        "Amber",
        "Amber",
        "Amber",
        "Cobalt",
        "Cobalt",
        "Cobalt",
        " amber",
        "",
    ],
    "loan_value": _AMOUNTS,
    "loan_term": [None, 0, -1, 1, 2, 12, 12, 2**31 - 1],
    "status": _STATUSES,
    **dict.fromkeys(CHECK_RESULTS, [None, True, True, False]),
}
_EDGE_CASE_STRINGS = {
    "int": [
        " 7 ",
        "+8",
        "-0",
        "007",
        "12.7",
        "1e3",
        "2147483648",
        "Null",
        "\t1",
        "٣",
        " ",
        "1_0",
    ],
    "bigint": [
        " 7",
        "9223372036854775807",
        "9223372036854775808",
        "NULL",
        "null",
        " Null",
    ],
    "boolean": ["T", " yes ", "N", "0", "1", "on", "2", "NULL", "tru", "yeſ"],
    "timestamp_ntz": [
        "29/02/2024 23:59",
        "29/02/2025 10:00",
        "1/02/2025 10:00",
        "01/02/2025 24:00",
        "01/02/2025 10:60",
        " 01/02/2025 10:00",
        "2025-02-01 10:00",
        "Null",
    ],
    "string": ["Null", "NULL", " Null", "#1", "Q1 "],
}

# In SCENARIO_RECORDS, C1 borrows, tops up, fails a second top-up and changes brand; C2 only gets a quote.
_GENERIC_CSV_VALUES = {
    "file_id": ["1", " -7 ", "+0", "9223372036854775807"],
    "apr%": ["1.5", "2", "9223372036854775808", " -0.25"],
    "opened on": ["2024-02-29", " 2025-03-30 ", "1500-01-01"],
    "e-mail.`sent`": ["2025-03-30 01:30:00", " 30/03/2025 01:30"],
    "_line_no": ["TRUE", " false"],
    "région": ["007", " ", 'a,"b"', "2023-02-29", "2025-01-01 24:00:00", "yes", "1e3"],
    "unfilled": [],
    "later number": ["1", "20"],
    "later flag": ["true"],
    "later date": ["2025-01-01"],
}
_SCENARIO_FIELDS = (*RAW_FIELDS[:7], "brand", "status", "event_time")
_SCENARIO_DEFAULTS = dict(
    mortgage="0", bills="400", postcode="ZZ1 1ZZ", phone_number="07700900001"
)
SCENARIO_RECORDS = [
    dict(zip(_SCENARIO_FIELDS, line.split(","))) | _SCENARIO_DEFAULTS if line else {}
    for line in (
        "Q01,C1,Null,Null,New,Null,30000,Cobalt,Null,01/06/2024 12:00",
        "Q02,C1,A1,Null,New,Null,30000,Amber,Fail,01/06/2024 12:00",
        "Q03,C1,A1,Null,New,Null,30000,Amber,Pass,01/06/2024 12:00",
        "Q04,C1,A1,L1,New,Null,30000,Amber,Disbursed,02/06/2024 09:00",
        "",
        "Q05,C2,Null,Null,New,Null,30000,Amber,Null,03/06/2024 09:00",
        "Q06,C1,A2,L2,TopUp,L1,30000,Amber,Disbursed,01/09/2024 10:00",
        "Q07,C1,A2,Null,TopUp,L2,30000,Amber,Fail,01/10/2024 10:00",
        "Q08,C1,A3,L3,Repeat,Null,32000,Cobalt,Cancelled,01/12/2024 16:00",
        "Q09,C1,A4,L4,Repeat,Null,31000,Cobalt,Disbursed,01/12/2024 16:00",
    )
]


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored = [_generate_staged_row(rng) for _ in range(700)]
    stored += rng.choices(stored, k=60) + [stored[0]] * 10
    return make_config_tables() | {
        "stored_quotes": stored,
        "raw_quotes": _generate_raw_rows(rng, stored),
        "inbound_files": [_generate_inbound_file(rng, i) for i in range(24)],
        "variant_files": [_generate_variant_file(rng, i) for i in range(60)],
        "other_files": [_generate_generic_csv_file(rng, i) for i in range(40)],
    }


def make_config_tables() -> dict[str, list[dict]]:
    sources = [
        ("first", "in/a", "raw", "quotes"),
        ("same_again", "in/a", "raw", "quotes"),
        ("other_schema", "../b *", "partner", "quotes"),
        ("nothing_there", "in/none", "raw", "quotes"),
        ("only_rejects", "in/broken", "raw", "rejects"),
        ("no_folder", None, "raw", "quotes"),
        ("bad_name", "in/a", "raw", "Quotes;"),
    ]
    rules = [
        (model, column, check_kind)
        for model in (*MODELS, "STG_LOANS")
        for column in (
            "quote_ref",
            "Customer_Ref",
            "income",
            "status",
            "status",
            None,
            "no`such",
        )
        for check_kind in ("unique", "not_null", "positive")
    ]
    source_columns = ("source_name", "folder", "target_schema", "target_table")
    rule_columns = ("rule_id", "model_name", "field_name", "check_kind")
    return {
        "load_sources": [dict(zip(source_columns, source)) for source in sources],
        "check_rules": [
            dict(zip(rule_columns, (rule_id, *rule)))
            for rule_id, rule in enumerate(rules)
        ],
    }


def delimited(values, separator: str = ",") -> str:
    """Format values as one line of a delimited file, quoting fields where needed."""
    texts = ("" if value is None else str(value) for value in values)
    return separator.join(
        (
            '"' + text.replace('"', '""') + '"'
            if separator in text or '"' in text
            else text
        )
        for text in texts
    )


def format_csv(records: list[dict]) -> str:
    """Format records as the main feed's CSV: BOM, padded headers, CRLF and no trailing newline."""
    header = (
        f" {name}" if name in ("income", "mortgage", "bills") else name
        for name in HEADERS
    )
    lines = (delimited(map(record.get, RAW_FIELDS)) for record in records)
    return BYTE_ORDER_MARK + "\r\n".join([delimited(header), *lines])


def _generate_staged_row(rng: Random, day_offset: int = 0) -> dict:
    def generate_ref(prefix: str, cardinality: int, non_null_rate: float) -> str | None:
        return (
            f"{prefix}{rng.randrange(cardinality)}"
            if rng.random() < non_null_rate
            else None
        )

    event_timestamp = (
        rng.choice(_TIMESTAMPS) + rng.choice(_TIME_GAPS) + timedelta(day_offset)
    )
    row = {name: rng.choice(choices) for name, choices in _VALUES_BY_COLUMN.items()} | {
        "quote_ref": generate_ref("Q", 400 + day_offset, 1),
        "customer_ref": rng.choice(
            ["BROKER", "BROKER", None, "", *[generate_ref("C", 90, 1)] * 4]
        ),
        "application_ref": rng.choice(["A1", *[generate_ref("A", 60, 0.6)] * 4]),
        "loan_ref": generate_ref("L", 250, 0.5),
        "previous_loan_ref": generate_ref("L", 260, 0.4),
        "event_timestamp": event_timestamp if rng.random() < 0.93 else None,
        "load_timestamp": rng.choice(
            [*_TIMESTAMPS, datetime(2024, 1, 1), LAST_STORED_LOAD]
        ),
    }
    if rng.random() < 0.3:
        row["phone_number"] = f"07700 900{rng.randrange(100, 300)}"
    for name in CHECK_IDS:
        row[name] = rng.choice([None, 2**63 - 1, -(2**63), *[rng.randrange(500)] * 9])
    return {name: row[name] for name in STAGED_COLUMNS}


def _to_raw_record(rng: Random, row: dict, dirt: float = 0.01) -> dict:
    record = {}
    for field in FIELDS:
        value = row[field.staged_name]
        if rng.random() < dirt:
            record[field.name] = rng.choice(_EDGE_CASE_STRINGS[field.type])
        elif value is None:
            record[field.name] = "Null" if field.uses_null_marker else None
        else:
            is_timestamp = isinstance(value, datetime)
            record[field.name] = (
                f"{value:%d/%m/%Y %H:%M}" if is_timestamp else str(value)
            )
    return record


def _generate_records(rng: Random, count: int, day_offset: int) -> list[dict]:
    records = [
        _to_raw_record(rng, _generate_staged_row(rng, day_offset)) for _ in range(count)
    ]
    blank_records = [
        dict.fromkeys(RAW_FIELDS),
        dict.fromkeys(RAW_FIELDS) | {"bills_check_id": "x"},
    ]
    return records + rng.choices(records + blank_records * 3, k=count // 4)


def _generate_raw_rows(rng: Random, stored: list[dict]) -> list[dict]:
    rows = []
    for load_index in range(12):
        count = rng.choice([1, 3, 60])
        day_offset = rng.choice([0, 300, 600]) + 40 * load_index
        records = _generate_records(rng, count, day_offset)
        records += [
            _to_raw_record(rng, row, dirt=0) for row in rng.choices(stored, k=8)
        ]
        records += rng.choices(rows, k=8) if rows else []
        load_metadata = {"load_timestamp": LAST_STORED_LOAD + timedelta(load_index)}
        rows += [record | load_metadata for record in records]
    return [*rows, {"load_timestamp": LAST_STORED_LOAD + timedelta(50)}]


def _generate_file_text(rng: Random, lines: list[str], separator: str) -> str:
    corruptions = [
        lambda line: "",
        lambda line: " ",
        lambda line: line[: len(line) // 2],
        lambda line: line + separator,
        lambda line: '"' + line,
        lambda line: line + '"',
        lambda line: lines[0],
    ]
    body = [rng.choice(corruptions)(x) if rng.random() < 0.12 else x for x in lines[1:]]
    line_ending = rng.choice(["\n", "\r\n"])
    bom = rng.choice(["", BYTE_ORDER_MARK])
    return bom + line_ending.join(lines[:1] + body) + rng.choice(["", line_ending])


def _generate_inbound_file(rng: Random, file_index: int) -> dict:
    day = file_index % 3
    microseconds = 120 * (file_index % 2)
    header = rng.choice([delimited(HEADERS), " , ".join(HEADERS).upper()])
    lines = [
        delimited(record.values()) for record in _generate_records(rng, 20, 200 * day)
    ]
    blank_texts = ["", BYTE_ORDER_MARK, "\n"]
    invalid_texts = [
        *blank_texts,
        "\n".join(lines),
        "ERROR: export failed",
        header + ",Extra\n",
    ]
    is_invalid = file_index < len(invalid_texts)
    lines = [] if file_index == len(invalid_texts) else lines
    return {
        "file_id": file_index - 2,
        "folder": (
            "in/broken" if is_invalid else rng.choice(["in/a", "../b *", "unlisted"])
        ),
        "file_name": rng.choice(["_same name.csv", "../up.csv"]),
        "received_at": datetime(
            2025, 3, 29 + day, 1, rng.choice([0, 30]), 0, microseconds
        ),
        "file_text": (
            invalid_texts[file_index]
            if is_invalid
            else _generate_file_text(rng, [header, *lines], ",")
        ),
    }


def _generate_variant_file(rng: Random, file_index: int) -> dict:
    columns = [
        (header, name)
        for header, name in zip(HEADERS, RAW_FIELDS)
        if rng.random() < 0.9
    ]
    unknown_columns = [
        ("Channel", "brand"),
        ("a.b é", "postcode"),
        ("APR", "apr"),
        ("", "status"),
    ]
    columns += rng.sample(
        [*unknown_columns, ("Agreed", "agreed"), ("BRAND", "brand")], file_index % 4
    )
    if rng.random() < 0.4:
        rng.shuffle(columns)
    format_header = rng.choice(
        [str, str.upper, lambda header: header.replace(" ", "_") + " "]
    )
    headers = [format_header(header) for header, _ in columns]
    extra_values = {"apr": ["1.50", " -3", "0.0", None], "agreed": ["true", "FALSE "]}
    records = [
        [
            record[name] if name in record else rng.choice(extra_values[name])
            for _, name in columns
        ]
        for record in _generate_records(rng, rng.choice([0, 2, 8]), 0)
    ]
    file_format, separator = [("csv", ","), ("tsv", "\t"), ("jsonl", ",")][
        file_index % 3
    ]
    if file_format == "jsonl":
        lines = [_format_json_line(rng, headers, values) for values in records] + [
            "{}",
            "[1]",
            "7",
        ]
    else:
        lines = [delimited(values, separator) for values in (headers, *records)]
    return {
        "file_id": file_index,
        "file_name": f"partner.{file_format}",
        "file_format": file_format,
        "received_at": datetime(2025, 3, 30, 1, 30) + timedelta(hours=file_index),
        "file_text": (
            "" if file_index < 3 else _generate_file_text(rng, lines, separator)
        ),
    }


def _generate_generic_csv_file(rng: Random, file_index: int) -> dict:
    day = file_index % 3
    columns = rng.sample(list(_GENERIC_CSV_VALUES)[: 6 + 2 * day], rng.randint(1, 6))
    mixed_type_values = [
        value for values in _GENERIC_CSV_VALUES.values() for value in values
    ]

    def generate_value(name: str) -> str:
        use_any_type = day and rng.random() < 0.05
        return rng.choice(
            mixed_type_values if use_any_type else ["", *_GENERIC_CSV_VALUES[name]]
        )

    headers = [rng.choice([name, f" {name.upper()} "]) for name in columns]
    headers += rng.choice([[""], columns[:1], *[[]] * 12])
    lines = [
        delimited(map(generate_value, columns)) for _ in range(rng.choice([0, 8, 8]))
    ]
    lines = [delimited(headers), *lines]
    text = _generate_file_text(rng, lines, ",") if day else "\n".join(lines)
    return {
        "file_id": file_index,
        "folder": (
            rng.choice(["branches", "Branches"]) if file_index else "only an empty file"
        ),
        "file_name": "same.csv",
        "received_at": datetime(2025, 3, 29 + day, 1, 30),
        "file_text": text if file_index else "",
    }


def _format_json_line(rng: Random, keys: list[str], values: list[str | None]) -> str:
    raw_literals = ["1.50", "-0", "1E+3", "true", "null", '""', '"a\\":1,\\u00e9\\/"']
    raw_literals += ["[]", '{"a":1}', "01"]
    members = (
        f"{json.dumps(key)}{rng.choice([':', ' : '])}"
        + (
            rng.choice(raw_literals)
            if rng.random() < 0.04
            else json.dumps(value, ensure_ascii=False)
        )
        for key, value in zip(keys, values)
    )
    return "{" + ", ".join(members) + "}"
