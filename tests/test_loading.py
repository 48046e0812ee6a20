"""Tests for loading synthetic, deliberately corrupted files from a landing directory."""

import gzip
from datetime import date, datetime
from random import Random

import pytest

from quotemill.feed import RAW_FIELDS
from quotemill.sources.configured import Source, load_sources, sources_from_settings
from quotemill.sources.delivery import read_delivery
from quotemill.sources.landing import Landing
from quotemill.sources.layouts import STANDARD_CSV, BY_FORMAT
from quotemill.sources.loader import Loader, with_load_timestamp
from quotemill.storage.warehouse import Warehouse
from tests import by_hand
from tests.made_up import HEADERS, SCENARIO_RECORDS, format_csv, delimited
from tests.support import assert_same_rows

LOAD_TIME = datetime(2025, 1, 2, 6)


def land_file(warehouse, path, layout=STANDARD_CSV, **landing_options) -> Loader:
    landing = Landing(warehouse.spark, str(path), **landing_options)
    loader = Loader(warehouse)
    delivery = read_delivery(
        landing, with_load_timestamp(landing.files(), LOAD_TIME), layout
    )
    loader.load(delivery, add_columns=layout is not STANDARD_CSV)
    return loader


def generate_csv_text(rng: Random) -> str:
    """Generate CSV text from control characters, quotes and commas, with some records unquoted."""
    characters = '",\x00\uffff\ufeff\r\t\x1a\x85\\ aé#'
    lines = [delimited(HEADERS)]
    for _ in range(12):
        fields = ["".join(rng.choices(characters, k=rng.randrange(3))) for _ in HEADERS]
        lines.append(rng.choice([delimited, delimited, ",".join])(fields))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\r", "\n", "\r\n"])


@pytest.mark.parametrize("largest_whole", [0, 2**20], ids=["in_splits", "whole"])
def test_whole_file_and_split_reads_match_reference(
    spark, warehouse, inbound, datasets, largest_whole
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    texts = [
        file["file_text"]
        for file in by_hand.read_table_rows(datasets["awkward"], "inbound_files")
    ]
    texts += [generate_csv_text(Random(seed)) for seed in range(20)]
    for file_id, text in enumerate(texts):
        (inbound / f"2025-01-02T05-00-00_{file_id}.csv").write_text(text)

    loader = land_file(
        Warehouse(session, warehouse.root), inbound, largest_whole=largest_whole
    )

    expected_records = []
    expected_errors = []
    expected_log = []
    for file_id, text in enumerate(texts):
        is_accepted, rows, rejected_count = by_hand.read_standard_csv(text)
        expected_records += [(file_id, *row) for row in rows]
        expected_errors += [
            (file_id, *error) for error in by_hand.find_line_errors(text).items()
        ]
        expected_log.append((file_id, is_accepted, len(rows), rejected_count))
    assert_same_rows(loader.raw.read().select("file_id", *RAW_FIELDS), expected_records)
    assert_same_rows(
        loader.quarantine.read().select("file_id", "line_no", "problem"),
        expected_errors,
    )
    log_df = loader.log.read().select(
        "file_id", "accepted", "rows_loaded", "rows_rejected"
    )
    assert_same_rows(log_df, expected_log)


def test_loads_gzip_and_special_filenames_and_skips_hidden_files(warehouse, inbound):
    content = format_csv(SCENARIO_RECORDS).encode()
    (inbound / "day=1").mkdir()
    (inbound / "day=1" / "packed.csv.gz").write_bytes(gzip.compress(content))
    for name in ("two words 100% [x]+.csv", "_uploading.csv", ".hidden.csv"):
        (inbound / name).write_bytes(content)
    log_df = land_file(warehouse, inbound).log.read()
    assert_same_rows(
        log_df.select("rows_loaded", "load_timestamp"),
        [(len(SCENARIO_RECORDS), LOAD_TIME)] * 2,
    )


def test_schema_evolution_leaves_new_columns_null_in_existing_rows(warehouse, inbound):
    (inbound / "old.csv").write_text("Brand,QuoteRef\nAmber,Q1")
    (inbound / "new.jsonl").write_text('{"QUOTE_REF": "Q2", "Channel": "web"}')
    land_file(warehouse, inbound / "old.csv", BY_FORMAT["csv"])
    raw_df = land_file(warehouse, inbound / "new.jsonl", BY_FORMAT["jsonl"]).raw.read()
    expected = [("Q1", "Amber", None), ("Q2", None, "web")]
    assert_same_rows(raw_df.select("quote_ref", "brand", "added_channel"), expected)


def test_schema_evolution_handles_wide_files_special_names_and_empty_columns(
    warehouse, inbound
):
    headers = ["E-Mail", "APR%", "Région", "a.`b`", *(f"c{i}" for i in range(205))]
    (inbound / "wide.csv").write_text(
        f"QuoteRef,{','.join(headers)},Unused\nQ1,{','.join(headers)},"
    )
    (inbound / "no records.csv").write_text("QuoteRef,Announced")
    [row] = (
        land_file(warehouse, inbound, BY_FORMAT["csv"]).raw.read().toArrow().to_pylist()
    )
    added_columns = {
        name[6:]: value for name, value in row.items() if name.startswith("added_")
    }
    assert added_columns == {name.lower(): name for name in headers} | {
        "unused": None,
        "announced": None,
    }


def test_retry_after_failure_between_sources_is_idempotent(warehouse, inbound):
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS))
    sources = [
        Source(name, str(inbound), "raw", "quotes") for name in ("first", "second")
    ]

    def fail_on_second_source(event) -> None:
        if event.step.job.endswith("second"):
            raise RuntimeError("crash made up for the test")

    with pytest.raises(RuntimeError, match="crash made up"):
        load_sources(
            Warehouse(warehouse.spark, warehouse.root, fail_on_second_source), sources
        )
    report_df = load_sources(warehouse, sources).select("rows_loaded", "target_rows")
    assert_same_rows(
        report_df, [(len(SCENARIO_RECORDS), 2 * len(SCENARIO_RECORDS))] * 2
    )


def test_invalid_or_empty_sources_create_no_tables(warehouse, inbound):
    (inbound / "error.csv").write_text("ERROR: export failed")
    (inbound / "vacant").mkdir()
    sources = [
        Source("rejected", str(inbound), "raw", "a"),
        Source("absent", str(inbound / "absent"), "raw", "b"),
        Source("vacant", str(inbound / "vacant"), "raw", "c", "any_csv"),
        Source("misnamed", str(inbound), "raw", "../d"),
        Source("unknown_format", str(inbound), "raw", "e", "xml"),
    ]
    outcomes_df = load_sources(warehouse, sources).select("outcome")
    assert_same_rows(outcomes_df, [("no_files",)] * 3 + [("invalid",)] * 2)
    assert warehouse.table_names() == []


def test_source_with_missing_setting_raises():
    with pytest.raises(ValueError, match="source daily"):
        sources_from_settings({"daily": {"folder": "in", "target_schema": "raw"}})


def test_any_csv_infers_schema_and_appends_by_column_name(warehouse, inbound):
    def load_csv(name: str, text: str) -> tuple[int, int]:
        (inbound / name).write_text(text)
        source = Source("branches", str(inbound / name), "raw", "branches", "any_csv")
        return load_sources(warehouse, [source], LOAD_TIME).first()[4:6]

    first_csv = " Branch No,Phone,Rate,Open,Since\n1,0770,1.5,TRUE,31/03/2024 01:30\n2,771,2,false,"
    assert load_csv("first.csv", first_csv) == (1, 2)
    assert load_csv(
        "second.csv", "phone,branch no,due\n9, 3 ,2024-02-29\n8,four,\ncut"
    ) == (1, 1)

    expected = [
        (LOAD_TIME, 1, "0770", 1.5, True, datetime(2024, 3, 31, 1, 30), None),
        (LOAD_TIME, 2, "771", 2.0, False, None, None),
        (LOAD_TIME, 3, "9", None, None, None, date(2024, 2, 29)),
    ]
    assert_same_rows(
        warehouse.read("raw.branches").drop("_file_id", "_line_no"), expected
    )
    rejected_df = warehouse.read("quarantine.raw.branches").select("line", "problem")
    assert_same_rows(
        rejected_df,
        [("8,four,", "value_of_another_type"), ("cut", "wrong_field_count")],
    )
