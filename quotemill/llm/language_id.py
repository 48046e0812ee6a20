"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition
weights resolve ambiguous words from their context. Only document-level labels are required:
training sequences are built by concatenating word spans from labelled documents, which simulates
the code-switching in mixed-language text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import crf
from quotemill.llm.batches import (
    SLICE_BYTES,
    with_batch_columns,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from quotemill.llm.columns import unused_name, utf8_or_empty
from quotemill.llm.sampling import sample_by_label
from quotemill.llm.words import Words, ngram_hashes, tokenize_normalized

UNDETERMINED = "und"
SAMPLE_BYTES = 4 << 20

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
# A word seen at least _LEXICON_COUNT times is assigned to the language where its relative frequency
# is highest. Its entry also encodes its specificity to that language, in _LEXICON_LEVELS levels.
_LEXICON_COUNT, _LEXICON_LEVELS = 3, 4
# Training samples each word many times, so longer words are split into pieces of this length.
_MAX_TRAINING_WORD_LENGTH = 200
_TRAINING_STEPS = 200
_SEQUENCES_PER_STEP = 64
_LONGEST_RUN = 24
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class _Features:
    """Feature ids for a vocabulary. Word ``i`` has ``numbers[offsets[i]:offsets[i + 1]]``."""

    numbers: np.ndarray
    offsets: np.ndarray

    def of_words(self, word_ids: np.ndarray) -> "_Features":
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return _Features(
            self.numbers[concat_ranges(self.offsets[word_ids], counts)],
            lengths_to_offsets(counts),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return a score matrix of shape (n_words, n_languages)."""
        starts = self.offsets[:-1]
        return np.column_stack(
            [np.add.reduceat(row.take(self.numbers), starts) for row in weights]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one row of feature ``weights`` per language and a language transition matrix."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """Slice size in bytes, scaled down since memory per word grows with the language count."""
        return SLICE_BYTES // (1 + len(self.languages) // 8)

    def describe(self, texts: pa.StringArray) -> tuple:
        """Predict each text's language, the expected fraction of words in it, and its spans."""
        words = _extract_words_with_letters(texts)
        if not self.languages or not len(words.indexes):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        vocab_potentials = crf.potentials(
            _extract_features(words.vocabulary, self.lexicon).scores(self.weights)
        )
        emissions = vocab_potentials.take(words.indexes, axis=0)
        marginals = crf.marginals(
            crf.Chains.of(words.offsets), emissions, self.transitions
        )

        lengths = np.diff(words.offsets)
        lang_fractions = (
            segment_sums(marginals, words.offsets) / np.maximum(lengths, 1)[:, None]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            lengths > 0, lang_fractions.argmax(axis=1), len(self.languages)
        )
        spans = _labels_to_spans(lang_names, marginals.argmax(axis=1), words.offsets)
        return (
            lang_names.take(predictions),
            lang_fractions.max(axis=1).clip(0, 1),
            spans,
        )


def fit_language_model(
    docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on about ``sample_bytes`` of whole texts, sampled equally across languages.

    Rows with no language label or no letters are skipped, and duplicate texts count once.
    Long strings without whitespace are split into words of 200 code points. The model does not
    depend on row order.
    """
    labelled_df = docs.select(F.col(lang_col).cast("string"), utf8_or_empty(text_col))
    sample = sample_by_label(labelled_df.toDF("label", "text"), sample_bytes)
    words = _extract_words_with_letters(
        pa.array(["\n".join(texts) for texts in sample.values()], pa.string())
    )
    words = _split_long_words(words, _MAX_TRAINING_WORD_LENGTH)
    languages = [name for name, length in zip(sample, np.diff(words.offsets)) if length]
    words = Words(words.vocabulary, words.indexes, np.unique(words.offsets))
    if not languages:
        return LanguageModel([], {}, np.empty(0), np.empty(0))
    lexicon = _build_lexicon(words)
    return LanguageModel(
        languages, lexicon, *_train(words, _extract_features(words.vocabulary, lexicon))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` by running forward-backward on each full text.

    Only words containing a letter count. ``lang_pred`` is the language with the highest expected
    fraction of words, with ties broken alphabetically, and ``score`` is that fraction. ``spans``
    groups consecutive words with the same most likely language as (lang, first_word, n_words).
    The result is ``und``, 0 and no spans if the text is null or has no letters, or if the model
    has no languages. Rows are labelled independently, including duplicates.
    """
    output_schema = (
        "lang_pred string, score double, "
        "spans array<struct<lang string, first_word bigint, n_words bigint>>"
    )
    return with_batch_columns(
        docs, utf8_or_empty(text_col), model.describe, output_schema, model.slice_bytes
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with at least ``min_score`` of their words in one language, unchanged.

    Texts with no letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.where(utf8_or_empty(text_col).rlike(r"\p{L}"))

    def score_batch(texts: pa.StringArray) -> tuple:
        return model.describe(texts)[1:2]

    score_col = unused_name("score")
    scored_df = with_batch_columns(
        docs,
        utf8_or_empty(text_col),
        score_batch,
        f"{score_col} double",
        model.slice_bytes,
    )
    return scored_df.where(
        (F.col(score_col) >= min_score) & (F.col(score_col) > 0)
    ).drop(score_col)


def _extract_words_with_letters(texts: pa.StringArray) -> Words:
    words = tokenize_normalized(texts)
    return words.only(pc.match_substring_regex(words.vocabulary, r"\pL"))


def _split_long_words(words: Words, max_length: int) -> Words:
    """Split each word into consecutive pieces of at most ``max_length`` code points."""
    split_vocab = [
        [word[start : start + max_length] for start in range(0, len(word), max_length)]
        for word in words.vocabulary.to_pylist()
    ]
    pieces = Words.of(pa.array(split_vocab, pa.list_(pa.string())))
    counts = np.diff(pieces.offsets)[words.indexes]
    indexes = pieces.indexes[concat_ranges(pieces.offsets[words.indexes], counts)]
    return Words(pieces.vocabulary, indexes, lengths_to_offsets(counts)[words.offsets])


def _build_lexicon(words: Words) -> dict[str, int]:
    """Map frequent words to lexicon entries, given one text per language. Others default to 0."""
    texts = np.split(words.indexes, words.offsets[1:-1])
    counts = np.zeros(len(words.vocabulary), np.int64)
    top_langs = counts.copy()
    max_freqs = np.zeros(len(counts))
    freq_sums = np.zeros(len(counts))
    for language, text in enumerate(texts):
        lang_counts = np.bincount(text, minlength=len(counts))
        freqs = lang_counts / len(text)
        top_langs[freqs > max_freqs] = language
        counts = counts + lang_counts
        max_freqs = np.maximum(max_freqs, freqs)
        freq_sums = freq_sums + freqs
    entries = top_langs * _LEXICON_LEVELS + np.ceil(
        max_freqs / freq_sums * _LEXICON_LEVELS
    ).astype(int)
    frequent_ids = np.flatnonzero(counts >= _LEXICON_COUNT)
    return dict(
        zip(
            words.vocabulary.take(frequent_ids).to_pylist(),
            entries[frequent_ids].tolist(),
        )
    )


def _extract_features(vocabulary: pa.StringArray, lexicon: dict[str, int]) -> _Features:
    """Extract each word's hashed character n-grams and lexicon entry.

    Words are wrapped in "<" and ">", so n-grams with a boundary marker are prefixes or suffixes.
    """
    vocab_words = vocabulary.to_numpy(zero_copy_only=False)
    encoded = f"<{'><'.join(vocab_words)}>".encode("utf-32-le")
    code_points = np.frombuffer(encoded, "<u4").astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    feature_ids = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.int32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = ngram_hashes(code_points, offsets, length)
        feature_ids[:, length - 1] = hashes & np.uint64((1 << _FEATURE_BITS) - 1)
    # The "<" unigram is uninformative, so reuse its slot for the lexicon entry.
    feature_ids[offsets[:-1], 0] = [
        (1 << _FEATURE_BITS) + lexicon.get(word, 0) for word in vocab_words
    ]
    return _Features(feature_ids.ravel(), offsets * _MAX_NGRAM_LENGTH)


def _train(words: Words, features: _Features) -> tuple[np.ndarray, np.ndarray]:
    """Fit the CRF with AdaGrad, maximising label likelihood on mixed-language sequences."""
    n_languages = len(words.offsets) - 1
    n_features = (1 << _FEATURE_BITS) + 1 + n_languages * _LEXICON_LEVELS
    weights = np.zeros((n_languages, n_features), np.float32)
    transitions = np.zeros((n_languages, n_languages))
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        indexes, labels, offsets = _sample_mixed_sequences(words, rng)
        batch_features = features.of_words(indexes)
        chains = crf.Chains.of(offsets)
        emissions = crf.potentials(batch_features.scores(weights))

        residuals = np.eye(n_languages)[labels] - crf.marginals(
            chains, emissions, transitions
        )
        active_ids, inverse = np.unique(batch_features.numbers, return_inverse=True)
        counts = np.diff(batch_features.offsets)
        grads = np.array(
            [np.bincount(inverse, np.repeat(row, counts)) for row in residuals.T]
        )
        weight_sq_grads[:, active_ids] += grads**2
        weights[:, active_ids] += (
            _LEARNING_RATE * grads / np.sqrt(weight_sq_grads[:, active_ids])
        )

        grads = -crf.expected_transition_counts(chains, emissions, transitions)
        next_positions = np.setdiff1d(np.arange(len(labels)), offsets)
        np.add.at(grads, (labels[next_positions - 1], labels[next_positions]), 1)
        transition_sq_grads += grads**2
        transitions += grads / np.sqrt(transition_sq_grads)
    return weights, transitions


def _sample_mixed_sequences(
    words: Words, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample sequences of two random-language spans. Return word indexes, labels and offsets."""
    languages = rng.integers(len(words.offsets) - 1, size=2 * _SEQUENCES_PER_STEP)
    starts = rng.integers(words.offsets[languages], words.offsets[languages + 1])
    target_lengths = rng.integers(1, _LONGEST_RUN + 1, len(starts))
    lengths = np.minimum(target_lengths, words.offsets[languages + 1] - starts)
    indexes = words.indexes[concat_ranges(starts, lengths)]
    return indexes, np.repeat(languages, lengths), lengths_to_offsets(lengths)[::2]


def _labels_to_spans(
    lang_names: pa.StringArray, labels: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Run-length encode each text's word labels into language spans."""
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
    starts = boundaries[:-1]
    first_words = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
    fields = [lang_names.take(labels[starts]), first_words, np.diff(boundaries)]
    spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
    return to_list_array(np.searchsorted(boundaries, offsets), spans)
