"""Compare queries that read delivered files with non-Spark reference implementations."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import groupby, product
from random import Random

import duckdb
import pyarrow as pa
import pytest

from quotemill.feed import CUSTOMER_DETAILS, RAW_COLUMNS, RAW_SCHEMA
from quotemill.models import sql
from quotemill.operators.incremental import DEFAULT_WATERMARK
from quotemill.plans import queries as plans
from quotemill.plans.lineage import trace_lines
from quotemill.quality.checks import KINDS
from quotemill.sources import queries as sources
from quotemill.sources.archive import read_archived
from quotemill.sources.dataset import SCHEMAS
from quotemill.sources.layouts import STANDARD_CSV
from quotemill.sources.loader import RAW_TABLE
from quotemill.streaming import queries as streaming
from tests import by_hand
from tests.by_hand import FEED_NAMES, SEPARATORS, read_table_rows
from tests.made_up import create_arrow_table, format_csv
from tests.support import DATASETS, assert_same_rows, arrow_to_rows

_INPUTS = {
    "raw": "raw",
    "staging": "stg_loans",
    "quotes": "fact_quote",
    "applications": "dim_applications",
    "customers": "dim_customer",
}
_FIRST_AND_LATER_RUNS = {
    "stg_loans": (sql.STAGED, sql.NEXT_STAGING),
    "fact_quote": (sql.QUOTES, sql.NEXT_QUOTES),
    "dim_applications": (sql.APPLICATIONS, sql.NEXT_APPLICATIONS),
    "dim_customer": (sql.CUSTOMERS, sql.NEXT_CUSTOMERS),
    "application_agg": (sql.APPLICATION_REPORT, sql.APPLICATION_REPORT),
    "customer_detail": (sql.CUSTOMER_REPORT, sql.CUSTOMER_REPORT),
}


def simulate_runs(deliveries: list[list[dict]]) -> list[dict[str, pa.Table]]:
    conn = duckdb.connect()
    raw_rows = []
    snapshots = []
    for files in deliveries:
        raw_rows += [dict(zip(RAW_COLUMNS, row)) for row in by_hand.raw_rows(files)]
        conn.register("raw", create_arrow_table(raw_rows, RAW_SCHEMA))
        for name, (initial_sql, incremental_sql) in _FIRST_AND_LATER_RUNS.items():
            query = (incremental_sql if snapshots else initial_sql).format(
                stored=name, **_INPUTS
            )
            conn.register(name, conn.sql(query).to_arrow_table())
        table_names = ("raw", *_FIRST_AND_LATER_RUNS)
        snapshots.append(
            {name: conn.sql(f"FROM {name}").to_arrow_table() for name in table_names}
        )
    return snapshots


def by_day(files: list[dict]) -> dict[date, list[dict]]:
    sorted_files = sorted(files, key=lambda file: file["received_at"])
    return {
        day: list(group)
        for day, group in groupby(sorted_files, lambda f: f["received_at"].date())
    }


def get_rows_after_daily_runs(dataset: str, table_name: str) -> list[tuple]:
    files_by_day = by_day(read_table_rows(dataset, "inbound_files"))
    return arrow_to_rows(
        simulate_runs(list(files_by_day.values()) or [[]])[-1][table_name]
    )


def replay_changes(dataset):
    files = read_table_rows(dataset, "inbound_files")
    runs = [
        [file | {"received_at": time} for file in files] for time in plans.REPLAY_TIMES
    ]
    first_run, second_run = simulate_runs(runs)
    for name in first_run:
        before, after = Counter(arrow_to_rows(first_run[name])), Counter(
            arrow_to_rows(second_run[name])
        )
        yield name, *(
            rows.total() for rows in (before, after, after - before, before - after)
        )


def load_log(dataset):
    for file in read_table_rows(dataset, "inbound_files"):
        is_accepted, records, rejected_count = by_hand.read_standard_csv(
            file["file_text"]
        )
        non_null_key_count = sum(record[0] is not None for record in records)
        yield file["file_id"], is_accepted, len(
            records
        ), non_null_key_count, rejected_count


def rejections(dataset):
    rejected_lines = defaultdict(list)
    for file in read_table_rows(dataset, "inbound_files"):
        for line_no, error in by_hand.find_line_errors(file["file_text"]).items():
            rejected_lines[file["received_at"].date(), error].append(
                (file["file_id"], line_no)
            )
    for day_and_error, lines in rejected_lines.items():
        yield *day_and_error, len({file_id for file_id, _ in lines}), len(lines), *min(
            lines
        )


def source_outcomes(dataset):
    file_counts, row_counts = Counter(), Counter()
    for file in read_table_rows(dataset, "inbound_files"):
        is_accepted, records, _ = by_hand.read_standard_csv(file["file_text"])
        file_counts[file["folder"]] += is_accepted
        row_counts[file["folder"]] += len(records)
    source_configs = [
        (s["source_name"], s["folder"], (s["target_schema"], s["target_table"]))
        for s in read_table_rows(dataset, "load_sources")
    ]
    allowed_chars = set("abcdefghijklmnopqrstuvwxyz0123456789_")
    for name, folder, target in source_configs:
        if folder is None or not all(
            part and set(part) <= allowed_chars for part in target
        ):
            yield name, *target, "invalid", 0, 0, None
        elif not file_counts[folder]:
            yield name, *target, "no_files", 0, 0, None
        else:
            target_rows = sum(
                row_counts[src] for _, src, dest in source_configs if dest == target
            )
            yield name, *target, "loaded", file_counts[folder], row_counts[
                folder
            ], target_rows


def failures(rules: list[dict], model: str, table: pa.Table) -> int:
    total = 0
    for rule in rules:
        column = (rule["field_name"] or "").lower()
        kind = rule["check_kind"]
        if (
            rule["model_name"] == model
            and column in table.schema.names
            and kind in KINDS
        ):
            value_counts = Counter(table[column].to_pylist())
            null_count = value_counts.pop(None, 0)
            total += (
                sum(count > 1 for count in value_counts.values())
                if kind == "unique"
                else null_count
            )
    return total


def sizes_after_each_run(dataset):
    folders = {
        row["source_name"]: row["folder"]
        for row in read_table_rows(dataset, "load_sources")
    }
    loaded_sources = [
        (folders[name], f"{schema}.{table}")
        for name, schema, table, outcome, *_ in source_outcomes(dataset)
        if outcome == "loaded"
    ]
    rules = read_table_rows(dataset, "check_rules")
    rows_by_target = defaultdict(list)
    deliveries = []
    for day, files in by_day(read_table_rows(dataset, "inbound_files")).items():
        accepted = [
            file for file in files if by_hand.read_standard_csv(file["file_text"])[0]
        ]
        routed_files = [
            (dest, f)
            for folder, dest in loaded_sources
            for f in accepted
            if f["folder"] == folder
        ]
        for target, file in routed_files:
            rows_by_target[target] += by_hand.raw_rows([file])
        for target, rows in rows_by_target.items():
            yield day, target, len(rows), len({row[0] for row in rows} - {None}), None
        if RAW_TABLE in rows_by_target:
            deliveries.append(
                [file for target, file in routed_files if target == RAW_TABLE]
            )
            tables = simulate_runs(deliveries)[-1]
            for name in _FIRST_AND_LATER_RUNS:
                keys = set(tables[name].column(0).to_pylist()) - {None}
                yield day, name, len(tables[name]), len(keys), failures(
                    rules, name, tables[name]
                )


def parse_lines(files: list[dict]) -> tuple[dict[tuple, tuple], list[dict]]:
    """Return each line's quote reference and provisional outcome, plus the successfully cast rows."""
    outcomes, raw_rows, origins = {}, [], []
    for file in files:
        is_accepted = by_hand.read_standard_csv(file["file_text"])[0]
        for line_no, line in list(enumerate(by_hand.split_lines(file["file_text"]), 1))[
            is_accepted:
        ]:
            line_id = (file["file_id"], line_no)
            fields = [v or None for v in by_hand.parse_fields(line)]
            if is_accepted and len(fields) == len(FEED_NAMES):
                outcomes[line_id] = fields[0], "unreadable" if fields[0] else "keyless"
                # Staging leaves the load timestamp unchanged, so use it to carry the row index.
                raw_rows.append(dict(zip(RAW_COLUMNS, [*fields, len(raw_rows)])))
                origins.append(
                    {"place": line_id, "load_timestamp": file["received_at"]}
                )
            elif line:
                outcomes[line_id] = None, (
                    "record_rejected" if is_accepted else "file_rejected"
                )
    conn = duckdb.connect().register("raw", create_arrow_table(raw_rows, RAW_SCHEMA))
    staged = conn.sql(sql.STAGED.format(raw="raw")).to_arrow_table()
    row_indices = staged["load_timestamp"].cast(pa.int64()).to_pylist()
    return outcomes, [
        row | origins[index] for row, index in zip(staged.to_pylist(), row_indices)
    ]


def filter_after_watermark(
    rows: list[dict], stored: list[dict], column: str
) -> list[dict]:
    watermark = max(filter(None, (row[column] for row in stored)), default=None)
    return [
        row for row in rows if watermark and row[column] and row[column] > watermark
    ]


def upsert(stored: list[dict], batch: list[dict], key: str) -> list[dict]:
    batch_keys = {row[key] for row in batch} - {None}
    return [row for row in stored if row[key] not in batch_keys] + batch


def get_latest_per_customer(staging: list[dict]) -> list[dict]:
    order_by = ("event_timestamp", "quote_ref", "load_timestamp", *CUSTOMER_DETAILS)
    sort_keys = [[(row[c] is not None, row[c]) for c in order_by] for row in staging]
    max_keys = {}
    for row, sort_key in zip(staging, sort_keys):
        max_keys[row["customer_ref"]] = max(
            sort_key, max_keys.get(row["customer_ref"], sort_key)
        )
    return [
        row
        for row, sort_key in zip(staging, sort_keys)
        if sort_key == max_keys[row["customer_ref"]]
    ]


def replay_lineage(files: list[dict]):
    """Replay the daily runs in order and yield the lineage of each source line."""
    outcomes, replaced_on, staging, applications, customers = {}, {}, [], [], []
    for run_index, (day, daily_files) in enumerate(by_day(files).items()):
        parse_outcomes, typed_rows = parse_lines(daily_files)
        outcomes |= parse_outcomes | {
            row["place"]: (row["quote_ref"], "filtered") for row in typed_rows
        }
        previous_ids = {row["place"] for row in staging}
        batch = (
            filter_after_watermark(typed_rows, staging, "event_timestamp")
            if run_index
            else typed_rows
        )
        staging = upsert(staging, batch, "quote_ref")
        replaced_on |= dict.fromkeys(
            previous_ids - {row["place"] for row in staging}, day
        )

        application_rows = [
            row for row in staging if row["application_ref"] is not None
        ]
        batch = (
            filter_after_watermark(application_rows, applications, "load_timestamp")
            if run_index
            else application_rows
        )
        applications = upsert(applications, batch, "quote_ref")
        watermark = max(
            (row["load_timestamp"] for row in customers), default=DEFAULT_WATERMARK
        )
        batch = [
            row
            for row in get_latest_per_customer(staging)
            if row["load_timestamp"] >= watermark
        ]
        customers = upsert(customers, batch, "customer_ref")

    staged_ids, *dimension_ids = (
        {row["place"] for row in rows} for rows in (staging, applications, customers)
    )
    for line_id, (quote_ref, outcome) in outcomes.items():
        outcome = (
            "staged"
            if line_id in staged_ids
            else "replaced" if line_id in replaced_on else outcome
        )
        yield *line_id, quote_ref, outcome, replaced_on.get(line_id), *(
            line_id in ids for ids in dimension_ids
        )


def typed_cells(dataset):
    dtypes = ("bigint", "double", "boolean", "date", "timestamp", "string")
    files = read_table_rows(dataset, "other_files")
    for folder in {file["folder"] for file in files}:
        schema, stored = {}, []
        for batch in by_day(
            [file for file in files if file["folder"] == folder]
        ).values():
            columns, rows = set(), []
            for file in batch:
                file_columns, records = by_hand.read_any_csv(file["file_text"])
                columns.update(file_columns)
                for line_no, record in records.items():
                    values = {
                        name: by_hand.readings(text)
                        for name, text in record.items()
                        if text
                    }
                    rows.append((file, line_no, values))
            for name in columns - set(schema):
                column_casts = [values[name] for _, _, values in rows if name in values]
                valid_types = (
                    dtype
                    for dtype in dtypes
                    if column_casts and all(dtype in casts for casts in column_casts)
                )
                schema[name] = next(valid_types, "string")
            stored += [
                row
                for row in rows
                if all(schema[n] in casts for n, casts in row[2].items())
            ]
        for (file, line_no, values), (name, column_type) in product(
            stored, schema.items()
        ):
            cells = (
                values.get(name, {}).get(dtype) if dtype == column_type else None
                for dtype in dtypes
            )
            yield folder, file["file_id"], line_no, name, column_type, *cells, file[
                "received_at"
            ]


def variant_files(dataset, *formats):
    return [
        file
        for file in read_table_rows(dataset, "variant_files")
        if file["file_format"] in formats
    ]


def changed_layout_rows(dataset):
    for file in variant_files(dataset, "csv"):
        for line_no, record in by_hand.read_named_columns(file["file_text"], ",")[
            1
        ].items():
            extra_fields = [
                f"{k}={v}"
                for k, v in sorted(record.items())
                if v and k not in FEED_NAMES
            ]
            values = (record.get(name) or None for name in FEED_NAMES)
            yield file["file_id"], line_no, *values, ";".join(
                extra_fields
            ) or None, file["received_at"]


def other_format_rows(dataset):
    for file in variant_files(dataset, "tsv", "jsonl"):
        text = file["file_text"]
        is_json = file["file_format"] == "jsonl"
        records = (
            by_hand.read_json_lines(text)
            if is_json
            else by_hand.read_named_columns(text, "\t")[1]
        )
        for line_no, record in records.items():
            values = (record.get(name) or None for name in FEED_NAMES)
            yield file["file_id"], line_no, *values, file["received_at"]


def drift_findings(dataset):
    for file in variant_files(dataset, *SEPARATORS):
        findings = by_hand.header_findings(
            file["file_text"], SEPARATORS[file["file_format"]]
        )
        yield from ((file["file_id"], *finding) for finding in findings.items())


def column_types(dataset):
    for file in variant_files(dataset, "csv"):
        headers, records = by_hand.read_named_columns(file["file_text"], ",")
        for position, header in enumerate(headers, 1):
            values = list(
                filter(None, (r[by_hand.normal(header)] for r in records.values()))
            )
            yield file["file_id"], position, header, len(
                values
            ), by_hand.narrowest_type(values)


EXPECTED = {
    plans.daily_run: lambda dataset: get_rows_after_daily_runs(
        dataset, "customer_detail"
    ),
    plans.daily_run_restart: lambda dataset: get_rows_after_daily_runs(
        dataset, "application_agg"
    ),
    plans.daily_run_replay: replay_changes,
    plans.daily_run_all_sources: sizes_after_each_run,
    plans.delivery_lineage: lambda dataset: replay_lineage(
        read_table_rows(dataset, "inbound_files")
    ),
    sources.load_any_csv: typed_cells,
    sources.load_inbound_files: lambda d: by_hand.raw_rows(
        read_table_rows(d, "inbound_files")
    ),
    sources.load_configured_sources: source_outcomes,
    sources.load_changed_layouts: changed_layout_rows,
    sources.load_other_formats: other_format_rows,
    sources.layout_drift_report: drift_findings,
    sources.infer_column_types: column_types,
    sources.rejected_deliveries: rejections,
    streaming.stream_load_files: load_log,
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_implementation(result_of, datasets, query, dataset):
    expected = list(EXPECTED[query](datasets[dataset]))
    assert expected or dataset == "empty"
    assert_same_rows(result_of(query, dataset), expected)


@pytest.mark.parametrize(
    "seed, lacking_at_first",
    [(1, None), (2, None), (3, "event_time"), (4, "application_ref"), (5, "quote_ref")],
)
def test_lineage_matches_replay_of_daily_corrections(spark, seed, lacking_at_first):
    """Check lineage for synthetic quotes whose customer and application change repeatedly."""
    rng = Random(seed)

    def generate_record(day: int) -> dict:
        values = {
            "quote_ref": f"Q{rng.randrange(14)}",
            "customer_ref": rng.choice([None, None, *"ABCDEFGHIJKL"]),
            "application_ref": rng.choice(["Null", "A1"]),
            "income": rng.choice([1, 2]),
            "event_time": f"{rng.randint(day, day + 3):02}/01/2025 10:00",
        }
        return values | ({lacking_at_first: None} if day == 1 else {})

    files = [
        {
            "file_id": 10 * day + hour,
            "file_name": "extract.csv",
            "received_at": datetime(2025, 1, day, hour),
            "file_text": format_csv(
                [generate_record(day) for _ in range(day % 5)] * rng.choice([1, 2])
            ),
        }
        for day, hour in product(range(1, 24), (5, 6, 7))
    ]
    schema = SCHEMAS["inbound_files"]
    archive_df = spark.createDataFrame(create_arrow_table(files, schema), schema)
    assert_same_rows(
        trace_lines(read_archived(archive_df, STANDARD_CSV)),
        list(replay_lineage(files)),
    )
