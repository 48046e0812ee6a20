"""Encode texts to SentencePiece token ids and decode them back.

Each task pretokenizes a batch of texts into words with boundary markers, encodes each distinct
word once, and reassembles the ids in text order. No shuffle is required.
"""

import os
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import with_batch_columns, to_list_array, lengths_to_offsets
from quotemill.llm.columns import unused_name, utf8_or_empty
from quotemill.llm.piece_lattice import PieceModel, encode_sorted

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    The ids match the SentencePiece library's, without BOS and EOS tokens, except that a literal
    U+2581 is encoded as bytes instead of being treated as a space. Null or empty text yields no
    ids and decodes to an empty string. Score ties go to the path with the longer last piece. Rows
    are encoded independently, and duplicates are preserved.
    """

    def encode_batch(texts: pa.BinaryArray) -> tuple[pa.Array, ...]:
        ids = _encode(model, texts)
        return ids, ids.value_lengths(), pc.equal(_decode(model, ids)[0], texts)

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_batch_columns(
        docs, utf8_or_empty(text_col).cast("binary"), encode_batch, schema
    )


def decode(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into ``text_col``; a null array decodes to null.

    Control, unknown, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    bytes_col = unused_name("spelled")
    ids = F.coalesce(F.col(ids_col).cast("array<bigint>"), F.array())
    decoded = with_batch_columns(
        df, ids, partial(_decode, model), f"{bytes_col} binary"
    )
    text = F.when(
        F.isnotnull(ids_col), F.make_valid_utf8(F.col(bytes_col).cast("string"))
    )
    return decoded.withColumn(text_col, text).drop(bytes_col)


def _encode(model: PieceModel, texts: pa.BinaryArray) -> pa.ListArray:
    words, word_offsets = _pretokenize(model, texts)
    dict_encoded = words.dictionary_encode()
    sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
    sorted_words = dict_encoded.dictionary.take(sort_order).to_numpy(
        zero_copy_only=False
    )
    ids, id_offsets = array("i"), array("i", [0])
    for piece_ids in encode_sorted(model, sorted_words):
        ids.fromlist(piece_ids)
        id_offsets.append(len(ids))
    word_indexes = pa.array(np.argsort(sort_order), pa.int32()).take(
        dict_encoded.indices
    )
    ids_by_word = to_list_array(np.asarray(id_offsets), np.asarray(ids)).take(
        word_indexes
    )
    return to_list_array(
        ids_by_word.offsets.to_numpy()[word_offsets], ids_by_word.values
    )


def _pretokenize(
    model: PieceModel, texts: pa.BinaryArray
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words, including their leading spaces, and each text's offset into them."""
    prefix = b" " if model.marks_first_word else b""
    prefixed = [text and prefix + text for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    data = np.frombuffer(b"".join(prefixed), np.uint8)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    if not any("\n" in piece for piece in model.ids):
        line_ends = np.flatnonzero(data == ord("\n"))
        is_boundary[line_ends] = is_boundary[line_ends + 1] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_offsets)


def _decode(model: PieceModel, ids: pa.ListArray) -> tuple[pa.BinaryArray]:
    # Pad both ends of the vocabulary so that out-of-range ids are clipped to an empty entry.
    piece_bytes = pa.array([b"", *model.spellings, b""])
    indexes = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(model.spellings)) + 1
    pieces = to_list_array(
        lengths_to_offsets(ids.value_lengths().to_numpy()), piece_bytes.take(indexes)
    )
    prefix = b" " if model.marks_first_word else b""
    texts = pc.binary_join(pieces, b"").to_pylist()
    return (pa.array([text.removeprefix(prefix) for text in texts], pa.binary()),)
