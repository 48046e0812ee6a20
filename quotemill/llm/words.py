"""Tokenized texts as flat, dictionary-encoded arrays, so each word is processed once per batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.batches import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_START_PADDING_HASH = np.uint64(1)


@dataclass(frozen=True)
class Words:
    """Words stored as ``indexes`` into a ``vocabulary``; ``offsets`` mark the text boundaries."""

    vocabulary: pa.StringArray
    indexes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokenized_texts: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty words."""
        encoded = tokenized_texts.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokenized_texts.value_lengths().to_numpy())
        words = cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        return words.only(pc.not_equal(words.vocabulary, ""))

    def only(self, vocab_mask: pa.BooleanArray) -> "Words":
        """Filter the texts to the vocabulary entries selected by ``vocab_mask``."""
        if not vocab_mask.false_count:
            return self
        is_selected = vocab_mask.to_numpy(zero_copy_only=False)
        selected_positions = np.flatnonzero(is_selected[self.indexes])
        index_map = np.cumsum(is_selected, dtype=np.int32) - 1
        return Words(
            self.vocabulary.filter(vocab_mask),
            index_map[self.indexes[selected_positions]],
            np.searchsorted(selected_positions, self.offsets),
        )

    def respelled(self, replacements: pa.StringArray) -> "Words":
        """Replace each vocabulary entry, dropping words whose replacement is empty."""
        encoded = replacements.dictionary_encode()
        words = Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.indexes], self.offsets
        )
        return words.only(pc.not_equal(words.vocabulary, ""))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )


def tokenize_whitespace(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def tokenize_normalized(texts: pa.StringArray) -> Words:
    """Split on Unicode whitespace, lowercase, and strip punctuation and symbols."""
    words = Words.of(pc.utf8_split_whitespace(texts))
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", ""))


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram of length ``order`` ending at each word, padding the start of each text."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = word_hashes
    for _ in range(order - 1):
        hashes = np.roll(hashes, 1)
        hashes[starts] = _START_PADDING_HASH
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += word_hashes
    return hashes
