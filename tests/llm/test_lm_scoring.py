"""The distributed language model equals one that is counted and fitted in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.lm_scoring import fit_mixture, score_texts
from tests.llm.prose import EDGE_CASE_TEXTS, VOCABULARIES, collect_by_id, create_text_df
from tests.support import assert_same_rows

END, START = object(), object()


def is_training():
    return F.col("doc_id") % 7 != 2


def tokenize(text: str | None) -> list:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    padded = [START, START, *tokenize(text)]
    return [
        [tuple(padded[i - n : i + 1]) for n in range(3)] for i in range(2, len(padded))
    ]


class NgramCounts:
    def __init__(self, texts: list):
        self.ngrams = Counter(
            ngram
            for text in texts
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())

    def estimate(
        self, ngrams: list[tuple], vocab_size: int
    ) -> tuple[tuple, list[float]]:
        seen = [ngram for ngram in ngrams if self.contexts[ngram[:-1]]]
        bucket = len(seen), self.contexts[seen[-1][:-1]].bit_length()
        mle_probs = (self.ngrams[ngram] / self.contexts[ngram[:-1]] for ngram in seen)
        return bucket, [1 / (vocab_size + 1), *mle_probs]


def make_markov_corpus() -> list[tuple]:
    """Generate texts in which each word has a few likely successors."""
    rng = random.Random(1)
    vocabulary = VOCABULARIES["aa"][:60]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(400):
        word_ids = [rng.randrange(60)]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                (word_ids[-1] * 7 + rng.choice([1, 2, 3, rng.randrange(60)])) % 60
            )
        texts.append(" ".join(vocabulary[i] for i in word_ids).capitalize())
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def scores(spark):
    return collect_by_id(
        score_texts(create_text_df(spark, make_markov_corpus()), is_training())
    )


def test_counts_and_base_scores_are_exact(scores):
    counts = Counter(
        t for key, text in make_markov_corpus() if key % 7 != 2 for t in tokenize(text)
    )
    for doc_id, text in make_markov_corpus():
        token_counts, row = [counts[token] for token in tokenize(text)], scores[doc_id]
        expected = (
            doc_id % 7 == 2,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)


def test_scores_match_reference_deleted_interpolation(spark, scores):
    docs = create_text_df(spark, make_markov_corpus()).where(is_training())
    is_validation = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) == 0
    validation_texts = [row.text for row in docs.where(is_validation).collect()]
    retained_texts = [row.text for row in docs.where(~is_validation).collect()]
    retained_counts = NgramCounts(retained_texts)
    train_counts = NgramCounts(retained_texts + validation_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in train_counts.ngrams)
    by_bucket = defaultdict(list)
    for ngrams in (
        ngrams for text in validation_texts for ngrams in extract_ngrams(text)
    ):
        bucket, estimates = retained_counts.estimate(ngrams, vocab_size)
        by_bucket[bucket].append(estimates)
    weights = {
        key: fit_mixture(np.array(probs), np.ones(len(probs)))
        for key, probs in by_bucket.items()
    }

    for doc_id, text in make_markov_corpus():
        token_estimates = [
            train_counts.estimate(ngrams, vocab_size) for ngrams in extract_ngrams(text)
        ]
        score = sum(
            math.log10(np.average(probs, weights=weights.get(key)))
            for key, probs in token_estimates
        )
        assert scores[doc_id]["score"] == pytest.approx(score, rel=0.02)


def test_model_outperforms_unigram_baseline_on_held_out_texts(scores):
    held_out = [row for row in scores.values() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.7 * sum(
        row["base_score"] for row in held_out
    )


def test_scores_are_independent_of_task_size_and_other_held_out_texts(
    split_spark, scores
):
    docs = create_text_df(
        split_spark, [*make_markov_corpus(), (7002, "kaka kari " * 20_000)], 5
    )
    actual = collect_by_id(
        score_texts(docs, is_training(), block_bytes=3_000, shard_tokens=5_000)
    )
    assert {key: actual[key] for key in scores} == {
        k: pytest.approx(v) for k, v in scores.items()
    }


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(7 * i, " ".join(["a"] * (i % 3 // 2))) for i in range(300)]
    texts = ["", *(" ".join(f"{n:b}"[1:].replace("1", "a")) for n in range(2, 2**11))]
    docs = create_text_df(spark, [*train_rows, *((2, text) for text in texts)])
    total_df = (
        score_texts(docs, is_training())
        .where("held_out")
        .agg(F.sum(F.pow(10, "score")))
    )
    assert 0.99 < total_df.first()[0] <= 1


def test_fit_mixture_recovers_known_weights():
    estimates = np.array([[0.5, 0.1], [0.3, 0.1], [0.2, 0.8]])
    assert fit_mixture(estimates, estimates @ [7e6, 3e6]) == pytest.approx(
        [0.7, 0.3], abs=1e-4
    )


def test_scores_are_zero_without_training_rows(spark):
    docs = create_text_df(spark, [(None, "a b"), (2, None), (2, None)])
    expected = [
        (None, True, 3, 0, 0, 0.0, 0.0, 1.0),
        *[(2, True, 1, 0, 0, 0.0, 0.0, 1.0)] * 2,
    ]
    assert_same_rows(score_texts(docs, is_training()), expected)
