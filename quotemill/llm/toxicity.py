"""Toxicity scoring by compression distance, comparing two zstandard dictionaries per window.

One dictionary is trained on non-toxic text and one on toxic text. Most words in a toxic text are
benign, and the noise between two unrelated dictionaries far exceeds the bytes saved on an insult.
The toxic dictionary is therefore trained on discriminative words only and appended to the non-toxic
one, so the compressed lengths of a non-toxic window cancel out. A window is flagged if the bytes
saved reach a calibrated threshold, and a logistic regression maps a text's flagged windows to a
probability.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from quotemill.llm.batches import with_batch_columns, lengths_to_offsets, segment_sums
from quotemill.llm.columns import utf8_or_empty
from quotemill.llm.sampling import sample_by_label
from quotemill.llm.words import tokenize_normalized
from quotemill.operators.reshape import union_all

WINDOW_WORDS = 24
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 8 << 20

_ORDINARY_DICTIONARY_BYTES = 128 << 10
_TOXIC_DICTIONARY_BYTES = 16 << 10
# A word is discriminative if its toxic to non-toxic frequency ratio and its log-likelihood ratio
# exceed these thresholds.
_LEAST_RATIO, _LEAST_EVIDENCE = 8, 6
_FOLDS = 4
_SPAN_WINDOWS = 20
_THRESHOLDS = range(1, 17)
# This strategy stores literals uncompressed, so entropy coding adds no noise to the savings.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 7,
    "window_log": 20,
    "hash_log": 20,
    "chain_log": 16,
    "search_log": 1,
}

TokenizedText = list[bytes]


@dataclass(frozen=True)
class CompressionDictionaries:
    """The trained contents of the non-toxic (``ordinary``) and toxic dictionaries."""

    ordinary: bytes = b""
    toxic: bytes = b""

    def savings(self, texts: Iterable[TokenizedText]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the toxic dictionary per window, and each text's offsets."""
        # Pad so that match offsets into the non-toxic content cost the same in both dictionaries.
        compress_ordinary = _build_compressor(
            self.ordinary + bytes(len(self.toxic))
        ).compress
        compress_toxic = _build_compressor(self.ordinary + self.toxic).compress
        savings, window_counts = [], []
        for words in texts:
            starts = range(0, len(words), WINDOW_WORDS)
            windows = (
                b"".join(words[start : start + WINDOW_WORDS]) for start in starts
            )
            savings += [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
            window_counts.append(len(starts))
        return np.array(savings, np.int64), lengths_to_offsets(window_counts)


@dataclass(frozen=True)
class WindowThreshold:
    """Flags windows saving at least ``threshold`` bytes; ``chance`` is the false positive rate."""

    threshold: int = 1
    chance: float = 0.0

    def evidence(self, savings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build per-text features: intercept, peak flags per span, flagged fraction, mean saving.

        Longer texts have more false positives in their densest span, so these are subtracted.
        """
        window_counts = np.diff(offsets) + 1
        flagged = np.flatnonzero(savings >= self.threshold)
        text_indexes = np.searchsorted(offsets, flagged, "right") - 1
        span_ends = np.minimum(flagged + _SPAN_WINDOWS, offsets[text_indexes + 1])
        peak_flags = np.zeros(len(window_counts))
        np.maximum.at(
            peak_flags,
            text_indexes,
            np.searchsorted(flagged, span_ends) - np.arange(len(flagged)),
        )
        excess_flags = np.maximum(
            peak_flags - np.log2(1 + self.chance * window_counts), 0
        )
        flag_rate = (
            np.bincount(text_indexes, minlength=len(window_counts)) / window_counts
        )
        mean_saving = (
            segment_sums(savings.clip(0, self.threshold), offsets)
            / self.threshold
            / window_counts
        )
        return np.column_stack(
            [
                np.ones(len(window_counts)),
                np.log1p(excess_flags),
                np.sqrt(flag_rate),
                mean_saving,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over compression features, with ``weights`` as its coefficients."""

    dictionaries: CompressionDictionaries
    flagging: WindowThreshold
    weights: np.ndarray

    def describe(self, texts: pa.StringArray) -> tuple[np.ndarray, ...]:
        savings, offsets = self.dictionaries.savings(_tokenize_with_checksums(texts))
        scores = _sigmoid(self.flagging.evidence(savings, offsets) @ self.weights)
        flagged_counts = segment_sums(savings >= self.flagging.threshold, offsets)
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            np.diff(offsets),
            flagged_counts,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label is 0 or 1; null labels are ignored.

    The sample has at most ``sample_rows`` ids and about ``sample_bytes`` of whole texts, split
    evenly by label. Exact and near duplicates count once. The threshold and the regression are
    calibrated on texts held out from the toxic dictionary, weighted by the true class priors. If
    either class has no text, the score is constant: 1 if all texts are toxic, otherwise 0.
    """
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .select(id_col, "toxic")
        .toDF("id", "label")
    )
    sampled_labels = union_all(
        [
            valid_labels.where(F.col("label") == label)
            .orderBy(F.xxhash64("id"))
            .limit(sample_rows // 2)
            for label in (0, 1)
        ]
    )
    texts = docs.select(id_col, utf8_or_empty(text_col)).toDF("id", "text")
    sample = sample_by_label(
        texts.join(F.broadcast(sampled_labels), "id"), sample_bytes
    )
    ordinary, toxic = (_drop_near_duplicates(sample.get(label, [])) for label in (0, 1))
    if not (ordinary and toxic):
        intercept = np.inf if toxic else -np.inf
        return ToxicityModel(
            CompressionDictionaries(), WindowThreshold(), np.array([intercept, 0, 0, 0])
        )
    return _fit_calibrated_model(
        ordinary, toxic, toxic_share=valid_labels.agg(F.avg("label")).first()[0]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_windows`` and ``n_flagged``.

    Every window of every row is evaluated, ignoring case and punctuation. A null or empty text
    has no windows and gets the baseline score of a text with no sign of toxicity.
    """
    output_schema = "score double, predicted int, n_windows bigint, n_flagged bigint"
    return with_batch_columns(
        docs, utf8_or_empty(text_col), model.describe, output_schema
    )


def _tokenize_with_checksums(texts: pa.StringArray) -> Iterator[TokenizedText]:
    """Tokenize each text and wrap every word in bytes from its checksum.

    This makes a whole-word match save clearly more bytes than a substring match.
    """
    words = tokenize_normalized(texts)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_checksums = zip(vocab_bytes, map(xxh3_64_digest, vocab_bytes))
    tokens = np.array(
        [checksum[:3] + word + checksum[3:6] for word, checksum in word_checksums],
        object,
    )
    return (
        tokens[words.indexes[start:end]].tolist()
        for start, end in pairwise(words.offsets)
    )


def _drop_near_duplicates(texts: list[str]) -> list[TokenizedText]:
    """Tokenize texts and drop near duplicates, whose words would otherwise look discriminative."""
    seen_shingles, unique_texts = set(), []
    for words in filter(None, _tokenize_with_checksums(pa.array(texts, pa.string()))):
        shingles = {hash(tuple(words[i : i + 4])) for i in range(len(words))}
        if 2 * len(shingles & seen_shingles) < len(shingles):
            unique_texts.append(words)
        seen_shingles |= shingles
    return unique_texts


def _fit_calibrated_model(
    ordinary: list[TokenizedText], toxic: list[TokenizedText], toxic_share: float
) -> ToxicityModel:
    ordinary_dictionary = _train_dictionary(
        ordinary, _ORDINARY_DICTIONARY_BYTES, segment_bytes=128
    )

    def train_excluding_fold(fold: int | None) -> CompressionDictionaries:
        train_sets = (
            [t for i, t in enumerate(texts) if i % _FOLDS != fold]
            for texts in (ordinary, toxic)
        )
        toxic_dictionary = _train_dictionary(
            _select_discriminative_words(*train_sets),
            _TOXIC_DICTIONARY_BYTES,
            segment_bytes=32,
        )
        return CompressionDictionaries(ordinary_dictionary, toxic_dictionary)

    fold_results, labels = [], []
    for fold in range(_FOLDS):
        holdout_ordinary = ordinary[fold::_FOLDS]
        holdout_toxic = toxic[fold::_FOLDS]
        fold_results.append(
            train_excluding_fold(fold).savings(holdout_ordinary + holdout_toxic)
        )
        labels += [0] * len(holdout_ordinary) + [1] * len(holdout_toxic)
    sample_weights = np.where(
        labels, toxic_share / len(toxic), (1 - toxic_share) / len(ordinary)
    )
    is_ordinary = (
        np.repeat(
            labels, np.concatenate([np.diff(offsets) for _, offsets in fold_results])
        )
        == 0
    )
    ordinary_savings = np.concatenate([savings for savings, _ in fold_results])[
        is_ordinary
    ]

    fits = {}
    for threshold in _THRESHOLDS:
        # Rule of three: no false positives in the sample does not imply a true rate of zero.
        false_positives = np.count_nonzero(ordinary_savings >= threshold) + 3
        candidate = WindowThreshold(threshold, false_positives / len(ordinary_savings))
        features = np.vstack([candidate.evidence(*result) for result in fold_results])
        fits[candidate] = _fit_logistic(
            features, np.array(labels), sample_weights * len(labels)
        )
    best = min(fits, key=lambda candidate: fits[candidate][0])
    return ToxicityModel(train_excluding_fold(None), best, fits[best][1])


def _select_discriminative_words(
    ordinary: list[TokenizedText], toxic: list[TokenizedText]
) -> list[TokenizedText]:
    """Filter toxic texts to words with a much higher document frequency than in non-toxic texts."""
    ordinary_counts, toxic_counts = (
        Counter(w for t in texts for w in set(t)) for texts in (ordinary, toxic)
    )
    ordinary_total = ordinary_counts.total() + 1
    toxic_total = toxic_counts.total() + 1

    def is_discriminative(toxic_count: int, ordinary_count: int) -> bool:
        pooled_rate = (toxic_count + ordinary_count) / (ordinary_total + toxic_total)
        cells = ((toxic_count, toxic_total), (ordinary_count, ordinary_total))
        return (
            toxic_count / toxic_total > _LEAST_RATIO * ordinary_count / ordinary_total
            and (
                sum(n * log(n / total / pooled_rate) for n, total in cells if n)
                > _LEAST_EVIDENCE
            )
        )

    selected_words = {
        word
        for word, count in toxic_counts.items()
        if is_discriminative(count, ordinary_counts[word])
    }
    return [
        [word for word in dict.fromkeys(words) if word in selected_words]
        for words in toxic
    ]


def _train_dictionary(
    texts: list[TokenizedText], max_bytes: int, segment_bytes: int
) -> bytes:
    """Train a dictionary of at most ``max_bytes``, or return the concatenated texts if they fit."""
    content = b"".join(map(b"".join, texts))
    if len(content) <= max_bytes:
        return content
    samples = [content[start : start + 1024] for start in range(0, len(content), 1024)]
    training_params = {
        "k": segment_bytes,
        "d": 6,
        "f": 18,
        "steps": 1,
        "split_point": 1.0,
    }
    return zstandard.train_dictionary(max_bytes, samples, **training_params).as_bytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.03,
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + l2_penalty * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= (
            np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient) / 2
        )
    return (
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
