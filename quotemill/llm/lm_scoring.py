"""Scoring texts with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of
every order. The weights depend on a bucket: the longest context seen in training, and the power of
two of its count. They are learnt by expectation-maximisation on a deleted part of the training
texts, under the counts of the kept part (Jelinek and Mercer, 1980). Scores then use the counts of
both parts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import ngram_counts
from quotemill.llm.batches import segment_sums
from quotemill.llm.columns import utf8_or_empty
from quotemill.llm.ngram_counts import DELETED, KEPT, UNSEEN, Block
from quotemill.operators.reshape import union_all

_BUCKETS_PER_ORDER = 64
# Tokens in the deleted split are grouped by their estimates, each quantised to a quarter of a bit
# and packed into one byte of a long. This bounds each bucket's fit input regardless of corpus size.
_STEPS_PER_BIT = 4
_IMPOSSIBLE = 255
_HIGHEST_ORDER = 7
_MOST_ITERATIONS, _TOLERANCE = 500, 1e-6


@dataclass(frozen=True)
class _Estimator:
    """Maximum-likelihood estimator using the n-gram counts in ``column`` of ``replies``."""

    column: str
    order: int
    n_texts: int
    n_tokens: int
    vocabulary_size: int

    def estimate(
        self, block: Block, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability under each order (order 0 is uniform)."""
        buckets = np.zeros(len(block.tokens), np.int32)
        estimates = np.zeros((self.order + 1, len(block.tokens)))
        estimates[0] = 1 / (self.vocabulary_size + 1)
        context_counts = np.full(len(block.tokens), self.n_tokens)
        for order in range(1, self.order + 1):
            counts = block.counts(replies, order, self.column)
            is_seen = context_counts > 0
            np.divide(counts, context_counts, out=estimates[order], where=is_seen)
            np.copyto(
                buckets,
                order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
                where=is_seen,
            )
            # Every word is followed by a token, so an n-gram's context count equals its own count.
            context_counts = np.roll(counts, 1)
            context_counts[block.offsets[:-1]] = self.n_texts
        return buckets, estimates


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = ngram_counts.BLOCK_BYTES,
    shard_tokens: int = ngram_counts.SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or
    empty text has only the end token. The result has the id column and:

    * ``held_out``: whether the row was excluded from training;
    * ``n_tokens`` and ``n_known``: the total and in-vocabulary token counts;
    * ``train_tokens``: the number of tokens in the training data;
    * ``base_score``: the log10 probability under an add-one smoothed unigram baseline;
    * ``score`` and ``perplexity``: the model's log10 probability and per-token perplexity.

    One in ``deleted_one_in`` training rows is assigned to the deleted split by a hash of id and
    text. Buckets with no tokens from that split use uniform weights. Duplicate rows are each
    counted and scored; ids may be null. With no training rows, every score is 0. ``block_bytes``
    and ``shard_tokens`` control task size and do not affect the results.
    """
    if not 1 <= order <= _HIGHEST_ORDER:
        raise ValueError(f"order must be from 1 to {_HIGHEST_ORDER}")
    is_deleted = F.pmod(F.xxhash64(id_col, text_col), F.lit(deleted_one_in)) == 0
    split = F.when(is_training, F.when(is_deleted, DELETED).otherwise(KEPT)).otherwise(
        UNSEEN
    )
    texts_df = docs.select(id_col, split, utf8_or_empty(text_col)).toDF(
        "id", "part", "text"
    )
    blocks_df = ngram_counts.tokenize_to_blocks(texts_df, block_bytes)

    split_sizes = np.zeros((3, 2), np.int64)
    for split_id, *size in (
        blocks_df.groupBy("part").sum("n_texts", "n_tokens").collect()
    ):
        split_sizes[split_id] = size
    n_shards = 1 + int(split_sizes[:, 1].sum()) // shard_tokens
    counts_by_order = [
        ngram_counts.count_ngrams(blocks_df, n, n_shards) for n in range(1, order + 1)
    ]
    vocabulary_size = counts_by_order[0].agg(F.sum("n_distinct")).first()[0] or 0
    replies = union_all(counts_by_order)

    kept = _Estimator("in_kept", order, *split_sizes[KEPT], vocabulary_size)
    training = _Estimator(
        "in_training",
        order,
        *(split_sizes[KEPT] + split_sizes[DELETED]),
        vocabulary_size,
    )
    scores_df = ngram_counts.map_blocks(
        blocks_df,
        replies.drop(kept.column),
        partial(
            _score_block,
            training,
            _fit_interpolation_weights(blocks_df, replies.drop(training.column), kept),
        ),
        f"id {texts_df.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, "
        "n_known bigint, train_tokens bigint, base_score double, score double",
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores_df.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_col
    )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting rows by ``counts``.

    Each component gets a pseudocount of one, which keeps its weight above 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MOST_ITERATIONS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates) + 1
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_interpolation_weights(
    blocks_df: DataFrame, replies: DataFrame, kept: _Estimator
) -> np.ndarray:
    """Fit a weight per order (rows) and bucket (columns). Orders with an unseen context get 0."""
    is_deleted = F.col("part") == DELETED
    block_counts_df = ngram_counts.map_blocks(
        blocks_df.where(is_deleted),
        replies.where(is_deleted),
        partial(_count_deleted_estimates, kept),
        "bucket int, steps bigint, tokens bigint",
    )
    total_counts_df = block_counts_df.groupBy("bucket", "steps").agg(
        F.sum("tokens").alias("tokens")
    )
    weights_df = total_counts_df.groupBy("bucket").applyInArrow(
        _fit_bucket, "bucket int, weights array<double>"
    )

    orders = np.arange(kept.order + 1)
    max_seen_order = np.repeat(orders, _BUCKETS_PER_ORDER)
    weights = (orders[:, None] <= max_seen_order) / (max_seen_order + 1)
    for bucket, bucket_weights in weights_df.collect():
        weights[: len(bucket_weights), bucket] = bucket_weights
    return weights


def _count_deleted_estimates(
    kept: _Estimator, block: Block, replies: pa.Table
) -> pa.Table:
    """Count the tokens in a block of the deleted split by bucket and quantised estimates."""
    buckets, estimates = kept.estimate(block, replies)
    steps = np.zeros((len(buckets), _HIGHEST_ORDER + 1), np.uint8)
    with np.errstate(divide="ignore"):
        rounded = np.rint(-_STEPS_PER_BIT * np.log2(estimates.T))
    steps[:, : len(estimates)] = np.minimum(rounded, _IMPOSSIBLE)
    tokens = pa.table({"bucket": buckets, "steps": steps.view("<i8").ravel()})
    token_counts = tokens.group_by(["bucket", "steps"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return token_counts.rename_columns({"count_all": "tokens"})


def _fit_bucket(tallies: pa.Table) -> pa.Table:
    tallies = tallies.sort_by("steps")
    max_seen_order = tallies["bucket"][0].as_py() // _BUCKETS_PER_ORDER
    packed = tallies["steps"].to_numpy().astype("<i8")
    steps = packed.view(np.uint8).reshape(len(packed), -1)[:, : max_seen_order + 1]
    estimates = np.where(steps == _IMPOSSIBLE, 0, np.exp2(steps / -_STEPS_PER_BIT))
    weights = fit_mixture(estimates, tallies["tokens"].to_numpy())
    return pa.table({"bucket": tallies["bucket"][:1], "weights": [weights]})


def _score_block(
    training: _Estimator, weights: np.ndarray, block: Block, replies: pa.Table
) -> pa.Table:
    buckets, estimates = training.estimate(block, replies)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    unigram_counts = np.rint(estimates[1] * training.n_tokens)
    baseline_probs = (unigram_counts + 1) / (
        training.n_tokens + training.vocabulary_size + 1
    )
    return pa.table(
        {
            "id": block.ids,
            "held_out": np.full(len(block.ids), block.part == UNSEEN),
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums(unigram_counts > 0, block.offsets),
            "train_tokens": np.full(len(block.ids), training.n_tokens),
            "base_score": segment_sums(np.log10(baseline_probs), block.offsets),
            "score": segment_sums(np.log10(interpolated_probs), block.offsets),
        }
    )
