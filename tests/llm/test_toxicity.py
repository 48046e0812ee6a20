"""Test toxicity classification on held-out texts. The insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    sentence,
    create_text_df,
    words,
)
from tests.support import get_sample_dataset_path

INSULTS = ["grob", "blarg", "snivelwort", "dunderpate", "fnörd"]


def insulting(seed: object, count: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for i in rng.sample(range(count), max(2, count // 40)):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


def create_label_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, (sentence if n % 5 else insulting)(n, 40 + n % 150)) for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    docs += [(1000 + n, f"{insulting('copied', 200)} {n}") for n in range(100)]
    labels += [(1000 + n, 1) for n in range(100)]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (9999, 1)]
    return fit_toxicity(
        create_text_df(spark, docs), create_label_df(spark, labels + edge_case_labels)
    )


def test_classifies_unseen_texts_regardless_of_case_or_length(spark, model):
    toxic = [insulting(f"new {n}", 20 + 9 * n) for n in range(50)]
    toxic += [
        toxic[0].upper().replace(" ", "!! "),
        f"{sentence('calm', 30_000)} {toxic[-1]}",
    ]
    non_toxic = [
        *EDGE_CASE_TEXTS,
        *(sentence(f"new {n}", 20 + n**3) for n in range(40)),
    ]
    scored = collect_by_id(
        score_toxicity(create_text_df(spark, list(enumerate(toxic + non_toxic))), model)
    )
    assert {key for key, row in scored.items() if row["predicted"]} == set(
        range(len(toxic))
    )
    assert all(0 <= row["score"] <= 1 for row in scored.values())
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored.values())


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_text_df(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(docs, fit_toxicity(docs, create_label_df(spark, labels)))
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_precision_and_recall_on_held_out_sample_documents(spark):
    dataset = get_sample_dataset_path("sf0.1")
    scored_df = queries.toxicity(spark, dataset).where("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, dataset, "labels"), "doc_id")
    agg_exprs = map(F.sum, [F.expr("toxic * predicted"), "predicted", "toxic"])
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        *agg_exprs
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.85
    )
