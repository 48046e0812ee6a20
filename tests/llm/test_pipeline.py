"""Test that each pipeline stage filters out the expected content from a synthetic corpus."""

import zlib

import pytest

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.corpus import SCHEMAS
from quotemill.llm.sentence_pieces import decode, load_model
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import (
    SYLLABLES_BY_LANG,
    collect_by_id,
    create_document_df,
    lines,
    sentence,
)
from tests.llm.test_simhash import fingerprint

QUESTION = sentence("question", 30)
CLEAN_DOCS = {
    n: ("\n".join(lines(n, 8, lang)), lang)
    for n, lang in enumerate([*SYLLABLES_BY_LANG] * 10)
}
CLEAN_DOCS[30] = (f"{sentence(30)}\n{sentence('paragraph', 60)}", "aa")
DIRTY_DOCS = {
    100: ("12 34 56", "aa"),
    101: (" ".join(sentence("babel", 20, lang) for lang in SYLLABLES_BY_LANG), None),
    102: CLEAN_DOCS[0],
    103: (CLEAN_DOCS[3][0].upper().replace("\n", "  "), "aa"),
    104: (f"{sentence(104)} {QUESTION}", "aa"),
    105: (f"{sentence('paragraph', 60)}\n{sentence(105)}", "aa"),
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, "web")
        for doc_id, (text, lang) in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    create_document_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(spark, [(7, QUESTION)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_encodes_clean_documents_and_removes_dirty_content(spark, dataset):
    actual = collect_by_id(decode(corpus_pipeline.run(spark, dataset), load_model()))
    expected = {doc_id: text for doc_id, (text, _) in CLEAN_DOCS.items()} | {
        105: sentence(105)
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert all(
        row["round_trip"] and row["n_chars"] == len(row["text"])
        for row in actual.values()
    )


def test_decontamination_report_includes_every_document(spark, dataset):
    actual = collect_by_id(queries.decontamination(spark, dataset))
    assert actual.keys() == (CLEAN_DOCS | DIRTY_DOCS).keys()
    flagged = [row for row in actual.values() if row["contaminated"]]
    assert flagged == [
        {"doc_id": 104, "contaminated": True, "similarity": 1.0, "items": "7"}
    ]


def test_near_duplicate_report_formats_fingerprints_as_hex(spark, dataset):
    actual = collect_by_id(queries.simhash_dedup(spark, dataset))
    for doc_id, (text, _) in CLEAN_DOCS.items():
        assert actual[doc_id]["fingerprint"] == f"{fingerprint(text):016x}"
    duplicates = {
        key: row["component_id"]
        for key, row in actual.items()
        if row["component_id"] != key
    }
    assert duplicates == {102: 0, 103: 3}


def test_held_out_split_uses_crc32_of_doc_id(spark, dataset):
    for doc_id, row in collect_by_id(queries.lm_scoring(spark, dataset)).items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
