"""Test every operator and pipeline stage on nulls, duplicates, conflicting columns and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.language_id import fit_language_model, identify_languages
from quotemill.llm.licences import scan_licences
from quotemill.llm.line_dedup import remove_repeated_chunks
from quotemill.llm.lm_scoring import score_texts
from quotemill.llm.quality_rules import assess_quality
from quotemill.llm.sentence_pieces import decode, encode, load_model
from quotemill.llm.simhash import near_duplicate_groups
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.storage.scratch import materialize, workspace
from tests.llm.prose import EDGE_CASE_TEXTS, create_document_df, lines, sentence
from tests.support import get_sample_dataset_path

CONFLICTING_COLUMNS = (
    "key id count row root part block label host path place words seeds chunks spans fingerprint "
    "component_id Score n_words n_tokens n_removed_lines token_ids held_out kept a.b"
).split()
QUESTION = sentence("question", 20)
ROWS = [
    *((n, text, "aa", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(50, "\n".join(lines(50, 8, "bb")), "bb", None)] * 2,
    (50, QUESTION, None, "web"),
    (None, "\n".join(lines("long", 5_000)), "aa", "web"),
    (None, None, None, None),
]


def create_label_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))


def create_benchmark_df(docs):
    return docs.where(F.col("text") == QUESTION).withColumn("item_id", F.col("doc_id"))


def create_page_df(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )


ROW_PRESERVING_OPERATORS = {
    "line dedup": remove_repeated_chunks,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, create_label_df(docs))
    ),
    "licences": scan_licences,
    "language model": lambda docs: score_texts(docs, F.col("doc_id") > 3),
    "simhash": near_duplicate_groups,
    "pieces": lambda docs: decode(encode(docs, load_model()), load_model()),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "quality": assess_quality,
    "html": lambda docs: extract_main_text(create_page_df(docs)),
}
OPERATORS = ROW_PRESERVING_OPERATORS | {
    "leaks": lambda docs: find_contamination(docs, create_benchmark_df(docs))
}


@pytest.fixture(scope="module")
def outcome(spark):
    """Run all operators and stages concurrently and yield a result lookup by name and table."""
    # The last text is deliberately not valid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 60L, CAST(X'61FF20C3' AS STRING), 'aa', 'odd', 4L"
    )
    docs = create_document_df(spark, ROWS).union(invalid_utf8_df)
    edge_case_df = materialize(
        docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )
    tables = {"odd": edge_case_df, "empty": materialize(edge_case_df.limit(0))}

    def run_case(name: str, table: str):
        with workspace(spark):
            if name in OPERATORS:
                return materialize(OPERATORS[name](tables[table])).toArrow()
            stage = dict(STAGES)[name]
            return materialize(
                stage(spark, tables[table], get_sample_dataset_path("sf0.001"))
            ).toArrow()

    cases = [(name, table) for name in [*OPERATORS, *dict(STAGES)] for table in tables]
    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(run_case, *case) for case in cases}
        yield lambda name, table: futures[name, table].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_operator_returns_one_row_per_input_row(outcome, name):
    ids = outcome(name, "odd").column(0).to_pylist()
    assert sorted(ids, key=str) == sorted([60, *(row[0] for row in ROWS)], key=str)


def test_only_contaminated_document_is_flagged(outcome):
    assert outcome("leaks", "odd").select(["doc_id", "similarity"]).to_pylist() == [
        {"doc_id": 50, "similarity": 1.0}
    ]


@pytest.mark.parametrize("name, dropped", list(zip(dict(STAGES), [6, 0, 5, 0])))
def test_filter_stage_preserves_input_columns(outcome, name, dropped):
    result = outcome(name, "odd")
    assert result.schema.names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {
        value for column in CONFLICTING_COLUMNS for value in result[column].to_pylist()
    } == {"mine"}
    assert len(result) == len(ROWS) + 1 - dropped


def test_sentencepiece_stage_round_trips_all_edge_case_rows(outcome):
    assert outcome("sentencepiece", "odd")["round_trip"].to_pylist() == [True] * (
        len(ROWS) + 1
    )


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_no_rows_with_same_schema(outcome, name):
    assert outcome(name, "empty").equals(outcome(name, "odd").slice(0, 0))
