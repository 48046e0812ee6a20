"""Test that token IDs match the SentencePiece library and decode to the original text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from quotemill.llm.piece_lattice import PieceModel, encode_sorted
from quotemill.llm.sentence_pieces import DEFAULT_MODEL, decode, encode, load_model
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import EDGE_CASE_TEXTS, collect_by_id, sentence, create_text_df
from tests.support import assert_same_rows

# Protobuf fields to append to a model file: one sets the model type to unigram, the other
# collapses consecutive spaces.
AS_UNIGRAM = b"\x12\x02\x18\x01"
COLLAPSING_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def make_varied_texts(pieces: list[str]) -> list[str | None]:
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(" " * n + "x" + " " * n for n in range(40))]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(300)]
    texts += ["".join(rng.choices("aaeeinst-=. \n\r", k=80)) for _ in range(300)]
    return [
        *texts,
        sentence("long", 50_000, "bb"),
        sentence("unspaced", 5_000).replace(" ", ""),
    ]


def compute_best_score(word: str, scores: dict[str, float]) -> float:
    """Return the maximum total score over all segmentations of the word."""
    prefixes = (piece for piece in scores if word.startswith(piece))
    return (
        max(scores[p] + compute_best_score(word[len(p) :], scores) for p in prefixes)
        if word
        else 0
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_file):
    model = load_model()
    reference = SentencePieceProcessor(model_file=str(model_file))
    texts = make_varied_texts(list(model.ids))
    encoded_df = encode(create_text_df(spark, list(enumerate(texts))), model)
    actual = collect_by_id(decode(encoded_df.drop("text"), model))
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "")
        expected = {
            "token_ids": ids,
            "n_tokens": len(ids),
            "round_trip": True,
            "text": text or "",
        }
        assert actual[doc_id] == {"doc_id": doc_id, **expected}


def test_literal_word_boundary_marker_round_trips(spark, model_file):
    row = encode(create_text_df(spark, [(1, "▁a ▁ b▁")]), load_model()).first()
    assert row.round_trip
    assert (
        SentencePieceProcessor(model_file=str(model_file)).decode(row.token_ids)
        == row.text
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = sorted(
        {*"abc", *("".join(rng.choices("abc", k=n % 3 + 2)) for n in range(30))}
    )
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    model = PieceModel(
        {p: i for i, p in enumerate(pieces)}, scores, [], [], False, False
    )
    words = sorted("".join(rng.choices("abc", k=rng.randrange(11))) for _ in range(400))
    for word, ids in zip(words, encode_sorted(model, words), strict=True):
        assert "".join(pieces[i] for i in ids) == word
        assert sum(scores[pieces[i]] for i in ids) == pytest.approx(
            compute_best_score(word, scores)
        )


def test_unigram_encoding_matches_sentencepiece(model_file, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(model_file.read_bytes() + AS_UNIGRAM)
    words = sorted(sentence(1, 500).split())
    actual = encode_sorted(load_model(str(path)), [f" {word}" for word in words])
    assert list(actual) == SentencePieceProcessor(model_file=str(path)).encode(words)


def test_load_model_rejects_lossy_normalization(model_file, tmp_path):
    path = tmp_path / "lossy.model"
    path.write_bytes(model_file.read_bytes() + COLLAPSING_SPACES)
    with pytest.raises(ValueError, match="cannot be decoded"):
        load_model(str(path))


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    model = load_model()
    the_id = model.ids[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    rows = [
        (1, None),
        (2, []),
        (3, [1, the_id, None, -5, 99_999, the_id, 0, 2]),
        (4, [lead_byte_id, the_id]),
    ]
    decoded_df = decode(
        create_local_dataframe(spark, rows, "doc_id int, token_ids array<int>"), model
    )
    expected = [(1, None), (2, ""), (3, "the the"), (4, "\ufffd the")]
    assert_same_rows(decoded_df.select("doc_id", "text"), expected)
