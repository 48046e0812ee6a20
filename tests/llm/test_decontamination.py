"""Test that decontamination detects exact and edited benchmark copies and keeps clean documents."""

import random

import numpy as np

from quotemill.llm.corpus import SCHEMAS
from quotemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import EDGE_CASE_TEXTS, sentence, create_text_df, words
from tests.support import assert_same_rows

BENCHMARK_ITEMS = {
    item_id: words(f"item {item_id}", 16 + 4 * item_id) for item_id in range(8)
}


def compute_reference_alignment(passage: list, item: list) -> tuple[int, int]:
    scores = np.zeros((len(passage) + 1, len(item) + 1), int).tolist()
    for i, passage_word in enumerate(passage, 1):
        for j, item_word in enumerate(item, 1):
            diagonal = scores[i - 1][j - 1] + (2 if passage_word == item_word else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    row_maxima = list(map(max, scores))
    return max(row_maxima), row_maxima.index(max(row_maxima)) - 1


def create_benchmark_df(spark, extra_rows=()):
    rows = [
        *((item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS.items()),
        *extra_rows,
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["benchmark"])


def apply_random_edits(item: list[str], rng: random.Random, edits: int) -> list[str]:
    """Return a copy with random substitutions, deletions and insertions after the third word."""
    item = list(item)
    for _ in range(edits):
        pos = rng.randrange(3, len(item) + 1)
        item[pos : pos + rng.randrange(2)] = ["changed"] * rng.randrange(3)
    return item


def test_smith_waterman_matches_reference_implementation():
    rng = random.Random(1)
    for _ in range(300):
        passage, item = (rng.choices(range(4), k=rng.randrange(25)) for _ in range(2))
        actual = smith_waterman(np.array(passage), np.array(item))
        assert actual == compute_reference_alignment(passage, item)


def test_find_contamination_matches_all_pairs_alignment(split_spark):
    rng, docs, expected = random.Random(1), {}, []
    for doc_id in range(48):
        edited_item = apply_random_edits(BENCHMARK_ITEMS[doc_id % 8], rng, edits=doc_id)
        docs[doc_id] = (
            words(doc_id, doc_id % 5 * 40)
            + edited_item
            + words(-doc_id, doc_id % 3 * 20)
        )
        for item_id, item in BENCHMARK_ITEMS.items():
            score, last_word = compute_reference_alignment(docs[doc_id], item)
            if score >= min(len(item), 26):
                expected.append(
                    (doc_id, item_id, score, score / 2 / len(item), last_word)
                )
    assert 15 < len(expected) < 45

    docs_df = create_text_df(
        split_spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in docs.items()]
    )
    assert_same_rows(
        find_contamination(docs_df, create_benchmark_df(split_spark)), expected
    )


def test_drops_widely_leaked_items_but_keeps_common_phrases(spark):
    phrase = sentence("instructions", 14)
    question = sentence("question", 30)
    edge_case_items = [
        (20, f"{phrase} {question}"),
        (None, "kaka"),
        (21, None),
        (0, " ".join(BENCHMARK_ITEMS[0])),
    ]
    # A 13-word match is contamination and a 12-word match is not, regardless of document frequency.
    short_phrase = " ".join(phrase.split()[:12])
    clean = [
        *EDGE_CASE_TEXTS,
        *(f"{sentence(n, 20)} {short_phrase}" for n in range(100)),
    ]
    clean_rows = [*enumerate(clean), (None, "kaka"), (1, clean[-1]), (1, clean[-1])]
    contaminated = [
        f"{sentence(n, 5)} {' '.join(BENCHMARK_ITEMS[0])}" for n in range(100)
    ]
    contaminated += [f"{sentence(n, 20)} {phrase}" for n in range(100)]
    contaminated += [
        " ".join(apply_random_edits(BENCHMARK_ITEMS[0], random.Random(2), edits=2)),
        "«" + ",\n".join(BENCHMARK_ITEMS[1]).upper() + "»",
        f"{sentence('long', 100_000)} {question}",
    ]
    docs = create_text_df(
        spark, [*clean_rows, *enumerate(contaminated), (None, contaminated[0])]
    )
    assert_same_rows(
        drop_contaminated(docs, create_benchmark_df(spark, edge_case_items)), clean_rows
    )


def test_finds_edited_and_partial_copies_in_large_corpus_without_exact_copies(spark):
    copies = {
        5: [
            "changed" if pos % 5 == 4 else word
            for pos, word in enumerate(BENCHMARK_ITEMS[5])
        ],
        6: BENCHMARK_ITEMS[6][10:25],
        # Only the first three words of this copy can seed an alignment.
        7: [
            "changed" if pos and pos % 3 == 0 else word
            for pos, word in enumerate(BENCHMARK_ITEMS[7])
        ],
    }
    rows, expected = [], []
    for item_id, copy in copies.items():
        score, last_word = compute_reference_alignment(copy, BENCHMARK_ITEMS[item_id])
        similarity = score / 2 / len(BENCHMARK_ITEMS[item_id])
        for n in [*range(1_000), *[7] * 1_000]:
            prefix = words(n, n % 200, "bb")
            suffix = words(-n, n % 7, "cc")
            expected.append(
                (len(rows), item_id, score, similarity, len(prefix) + last_word)
            )
            rows.append((len(rows), " ".join(prefix + copy + suffix)))
    assert_same_rows(
        find_contamination(create_text_df(spark, rows), create_benchmark_df(spark)),
        expected,
    )
