"""Test that line deduplication removes only repeated chunks and keeps their first occurrence."""

import random

from quotemill.llm import line_dedup
from quotemill.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.prose import EDGE_CASE_TEXTS, lines, sentence, create_text_df
from tests.support import assert_same_rows, get_query_plan

PASSAGE = lines("passage", 30)


def compute_expected_dedup(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        content, removed = (text or "").encode(), set()
        for start, end in sorted(
            {*ChunkingConfig().spans(content), *ChunkingConfig().passage_spans(content)}
        ):
            if content[start:end] in seen:
                first_line, last_line = (
                    content.count(b"\n", 0, offset) for offset in (start, end)
                )
                removed.update(range(first_line, last_line + 1))
            seen.add(content[start:end])
        remaining_lines = [
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        ]
        result.append((doc_id, text and "\n".join(remaining_lines), len(removed)))
    return result


def make_mixed_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(60):
        start = rng.randrange(25)
        shared_lines = PASSAGE[start : start + rng.randrange(12)]
        unique_lines = lines(seed, rng.randrange(6), "cc")
        texts.append(
            rng.choice(["\n", "\n\n"]).join(
                unique_lines[:2] + shared_lines + unique_lines[2:]
            )
        )
    return list(enumerate([*texts, *texts[-5:], "\n".join(PASSAGE * 200)]))


def split_into_chunks(doc_lines: list[str]) -> set[bytes]:
    text = "\n".join(doc_lines).encode()
    return {text[start:end] for start, end in ChunkingConfig(cuttings=1).spans(text)}


def test_chunking_partitions_text_into_multiline_chunks():
    chunks = [chunk.decode().split("\n") for chunk in split_into_chunks(PASSAGE)]
    assert sorted(line for chunk in chunks for line in chunk) == sorted(PASSAGE)
    assert min(map(len, chunks)) >= 2


def test_prepending_lines_shifts_only_leading_chunk_boundaries():
    for count in range(1, 8):
        assert (
            len(
                split_into_chunks(PASSAGE)
                - split_into_chunks(lines("before", count) + PASSAGE)
            )
            <= 2
        )


def test_matches_sequential_dedup_in_doc_id_order(split_spark):
    deduped_df = remove_repeated_chunks(
        create_text_df(split_spark, make_mixed_corpus())
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        compute_expected_dedup(make_mixed_corpus()),
    )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "xxh3_64_intdigest", len)
    rows = [(1, "aa\nbb"), (2, "cc\ndd"), (3, "cc\ndd")]
    deduped_df = remove_repeated_chunks(create_text_df(spark, rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), [*rows[:2], (3, "")])


def test_removes_repeated_passages_and_long_paragraphs_but_keeps_short_lines(spark):
    paragraph = sentence("paragraph", 51)
    texts = {
        1: [*lines(1, 3), *PASSAGE, *lines(2, 3), paragraph, *lines(3, 2), "Read more"],
        2: [*lines(4, 4), *PASSAGE, *lines(5, 2)],
        3: [*lines(6, 2), paragraph, *lines(7, 2)],
        4: [*lines(8, 2), "Read more"],
    }
    docs = create_text_df(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in texts.items()]
    )
    actual = {
        row.doc_id: row.text.split("\n")
        for row in remove_repeated_chunks(docs).collect()
    }
    assert (actual[1], actual[4]) == (texts[1], texts[4])
    assert [line for line in actual[2] if line not in PASSAGE] == lines(4, 4) + lines(
        5, 2
    )
    assert len(set(actual[2]) & set(PASSAGE)) <= 4
    assert actual[3] == lines(6, 2) + lines(7, 2)


def test_fully_removes_repeated_short_passages_over_50_words_in_any_context(spark):
    word_count_cases = [
        (26, 25),
        (50, 1),
        (17, 17, 17),
        (30, 30, 5),
        (2, 45, 45, 2),
        (11, 10, 10, 10, 10),
    ]
    rows, expected = [], []
    for word_counts in word_count_cases:
        passage = [
            sentence((word_counts, i), count) for i, count in enumerate(word_counts)
        ]
        for n in range(60):
            prefix = lines((word_counts, n), n % 5, "bb")
            suffix = lines((word_counts, n), n % 4, "cc")
            expected.append(
                (len(rows), "\n".join(prefix + ([] if n else passage) + suffix))
            )
            rows.append((len(rows), "\n".join(prefix + passage + suffix)))
    deduped_df = remove_repeated_chunks(create_text_df(spark, rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert (
        ChunkingConfig().passage_spans("\n".join(lines("fifty words", 5)).encode())
        == []
    )


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    rows = [
        (None, "a\nb"),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\nd"),
        (None, "e\nf"),
        (None, None),
    ]
    deduped_df = remove_repeated_chunks(create_text_df(spark, rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), [(None, ""), *rows[1:]])


def test_corpus_is_shuffled_once(split_spark):
    deduped_df = remove_repeated_chunks(
        create_text_df(split_spark, make_mixed_corpus())
    )
    deduped_df.toArrow()
    assert "ReusedExchange" in get_query_plan(deduped_df)
