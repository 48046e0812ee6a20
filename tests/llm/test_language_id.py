"""Tests for forward-backward correctness and language ID on held-out and mixed-language text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import crf, queries
from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from quotemill.llm.sampling import sample_by_label
from tests.llm.prose import (
    SYLLABLES_BY_LANG,
    collect_by_id,
    create_document_df,
    sentence,
    create_text_df,
)
from tests.support import assert_same_rows, get_sample_dataset_path


def make_training_rows() -> list[tuple]:
    rows = [
        (n, sentence(n, 60, lang), lang, None)
        for lang in SYLLABLES_BY_LANG
        for n in range(40)
    ]
    return [
        *rows,
        (1, "123", "digits", None),
        (2, None, "aa", None),
        (3, "kari", None, None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_document_df(spark, make_training_rows()))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(scores[positions, paths].sum(1) + transition_scores.sum(1))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    inputs = crf.Chains.of(offsets), crf.potentials(scores), transitions
    assert crf.marginals(*inputs) == pytest.approx(marginals, abs=1e-5)
    assert crf.expected_transition_counts(*inputs) == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_fitted_model_favours_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_identifies_language_spans_in_mixed_text(spark, model):
    expected_spans = [("aa", 0, 50_000), ("cc", 50_000, 3), ("bb", 50_003, 70_000)]
    mixed_text = " -- 42 ".join(
        sentence("mixed", count, lang).title() for lang, _, count in expected_spans
    )
    actual = identify_languages(create_text_df(spark, [(1, mixed_text)]), model).first()
    assert [tuple(span) for span in actual.spans] == expected_spans
    assert (actual.lang_pred, actual.score) == ("bb", pytest.approx(7 / 12, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 ?! ½ \u0301", "x", "日本語", "1a"]
    actual = collect_by_id(
        identify_languages(create_text_df(spark, list(enumerate(texts))), model)
    )
    assert [(actual[n]["lang_pred"], actual[n]["score"]) for n in range(4)] == [
        ("und", 0)
    ] * 4
    assert all(
        actual[n]["lang_pred"] in SYLLABLES_BY_LANG and 0 < actual[n]["score"] <= 1
        for n in (4, 5, 6)
    )


def test_filters_out_texts_without_majority_language(spark, model):
    mixed_text = " ".join(sentence("babel", 20, lang) for lang in SYLLABLES_BY_LANG)
    docs = create_text_df(
        spark, [(1, sentence("new", 4, "cc")), (2, mixed_text), (3, "1 2"), (4, None)]
    )
    assert_same_rows(filter_by_language_score(docs, model).select("doc_id"), [(1,)])

    unlabelled_model = fit_language_model(docs.withColumn("lang", F.lit(None)))
    assert_same_rows(
        filter_by_language_score(docs, unlabelled_model).select("doc_id"), [(1,), (2,)]
    )


def test_fits_and_predicts_on_long_text_without_spaces(spark):
    docs = create_document_df(
        spark, [(1, "日本語" * 100_000, "ja", None), (2, sentence(2), "aa", None)]
    )
    predictions = identify_languages(docs, fit_language_model(docs))
    assert_same_rows(predictions.select("doc_id", "lang_pred"), [(1, "ja"), (2, "aa")])


def test_training_does_not_truncate_text_without_spaces(spark):
    # These synthetic texts differ only after their first 400 code points.
    suffixes = {"ja": "ひらがな" * 30, "th": "กขคง" * 30, "zh": "这是汉语" * 30}
    rows = [(1, "日本" * 200 + suffix, lang, None) for lang, suffix in suffixes.items()]
    fitted_model = fit_language_model(create_document_df(spark, rows))
    predictions = identify_languages(
        create_text_df(spark, list(enumerate(suffixes.values()))), fitted_model
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), list(enumerate(suffixes))
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    def sample_rows(rows: list[tuple]) -> dict:
        labelled = create_document_df(spark, rows).select(
            F.col("lang").alias("label"), "text"
        )
        return sample_by_label(labelled, most_bytes=8_000)

    sample = sample_rows(make_training_rows())
    assert sample == sample_rows(make_training_rows()[::-1])
    for lang in SYLLABLES_BY_LANG:
        sizes = [len(text.encode()) for text in sample[lang]]
        assert sum(sizes[:-1]) < 2_000 <= sum(sizes)


def test_accuracy_on_held_out_sample_documents(spark):
    dataset = get_sample_dataset_path("sf0.01")
    predictions = queries.language_id(spark, dataset).where("held_out")
    evaluation_df = predictions.join(
        read_corpus_table(spark, dataset, "documents"), "doc_id"
    )
    assert evaluation_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
