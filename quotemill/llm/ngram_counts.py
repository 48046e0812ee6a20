"""Compute corpus-wide n-gram counts and join them back to the texts that contain them.

Counts are never pruned, broadcast or collected. Texts are stored in blocks of up to about a
million tokens. Each block sends its distinct n-grams, as 64-bit hashes with local counts, to the
shards that own those hashes; each shard sums the counts and responds in request order. This
avoids skew: an n-gram is shuffled once per block regardless of its frequency, and the shard count
scales with the corpus, so tasks stay small. Each (block, shard) pair is a single row of arrays.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from quotemill.llm.words import ngram_hashes, tokenize_whitespace
from quotemill.storage.scratch import materialize

# Corpus splits, stored in the ``part`` column. KEPT and DELETED together form the training set.
KEPT, DELETED, UNSEEN = 0, 1, 2
BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20

# monotonically_increasing_id() stores the partition id above this many low bits.
_ROUND_ROBIN_BITS = 33
_END_OF_TEXT_HASH = np.uint64(0x5BD1E9955BD1E995)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()


@dataclass(frozen=True)
class Block:
    """Texts from one split as token hashes: each text's words, then an end-of-text token."""

    ids: pa.Array
    part: int
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, i: int) -> "Block":
        vocabulary = np.frombuffer(rows["vocabulary"][i].as_buffer(), "<u8")
        indexes = _decompress_arrays([rows["indexes"][i].as_buffer()])
        offsets = lengths_to_offsets(rows["lengths"][i].values.to_numpy())
        return cls(
            rows["ids"][i].values, rows["part"][i].as_py(), vocabulary[indexes], offsets
        )

    def ngrams(self, order: int) -> np.ndarray:
        return ngram_hashes(self.tokens, self.offsets, order)

    def counts(self, responses: pa.Table, order: int, count_col: str) -> np.ndarray:
        """Return the ``count_col`` count of the n-gram ending at each token."""
        matching = responses.filter(pc.equal(responses["order"], order)).sort_by(
            "shard"
        )
        _, inverse = np.unique(self.ngrams(order), return_inverse=True)
        return _decompress_arrays(matching[count_col].to_pylist())[inverse]


def tokenize_to_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize (id, part, text) rows into materialized blocks with ``n_texts`` and ``n_tokens``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (KEPT, DELETED, UNSEEN):
                part_rows = batch.filter(pc.equal(batch["part"], part))
                yield from map(_pack_block, iter_slices(part_rows, block_bytes))

    schema = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, part int, n_texts bigint, "
        "n_tokens bigint, lengths array<bigint>, vocabulary binary, indexes binary"
    )
    limit_arrow_batch_size(texts.sparkSession)
    blocks = texts.mapInArrow(pack_batches, schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def count_ngrams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Count n-grams of the given ``order`` and materialize each shard's response to each block.

    ``in_training`` holds counts over the whole training set. ``in_kept`` holds counts over the
    KEPT split, for DELETED blocks only. ``n_distinct`` sums to the distinct training n-gram count.
    """
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards),
        "shard int, block bigint, part bigint, ngrams array<bigint>, counts array<int>",
    )
    by_shard = requests.repartitionById(shards, "shard").groupBy("shard")
    responses = by_shard.applyInArrow(
        _build_count_responses,
        "shard int, block bigint, part bigint, n_distinct bigint, "
        "in_training binary, in_kept binary",
    )
    with _eager_shuffle_cleanup(blocks.sparkSession):
        return materialize(responses.withColumn("order", F.lit(order)))


def map_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its count responses.

    Each partition's blocks are assigned to tasks round-robin, starting at a different task per
    partition. Hash partitioning such large groups would skew the load several-fold.
    """
    partition = F.shiftright("block", _ROUND_ROBIN_BITS)
    row_index = F.col("block") % (1 << _ROUND_ROBIN_BITS)
    n_tasks = 1 + (blocks.agg(F.max(F.greatest(partition, row_index))).first()[0] or 0)
    task = ((partition + row_index) % n_tasks).cast("int")
    by_block, responses_by_block = (
        df.withColumn("task", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "block")
        for df in (blocks, responses)
    )
    cogrouped = by_block.cogroup(responses_by_block)
    return cogrouped.applyInArrow(
        lambda rows, counts: func(Block.read(rows, 0), counts), schema
    )


def _pack_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_whitespace(rows["text"])
    vocabulary = np.append(words.vocabulary_hashes(), _END_OF_TEXT_HASH)
    indexes = np.insert(words.indexes, words.offsets[1:], len(vocabulary) - 1)
    block_offsets = np.array([0, len(rows)])
    return pa.record_batch(
        {
            "ids": to_list_array(block_offsets, rows["id"]),
            "part": rows["part"][:1],
            "n_texts": [len(rows)],
            "n_tokens": [len(indexes)],
            "lengths": to_list_array(block_offsets, np.diff(words.offsets) + 1),
            "vocabulary": [vocabulary.astype("<u8").tobytes()],
            "indexes": _compress_arrays([indexes]),
        }
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator:
    for batch in batches:
        for i in range(len(batch)):
            block = Block.read(batch, i)
            ngrams, counts = np.unique(block.ngrams(order), return_counts=True)
            # Hashes are range-partitioned, so the sorted n-grams are already ordered by shard.
            shard_ids = ((ngrams >> 32) * shards >> 32).astype(np.int32)
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": pa.repeat(batch["block"][i], len(offsets) - 1),
                    "part": pa.repeat(block.part, len(offsets) - 1),
                    "ngrams": to_list_array(offsets, ngrams.view(np.int64)),
                    "counts": to_list_array(offsets, counts.astype(np.int32)),
                }
            )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    sizes = pc.list_value_length(requests["ngrams"]).to_numpy()
    parts = requests["part"].to_numpy()
    counts = pc.list_flatten(requests["counts"]).to_numpy()
    _, inverse = np.unique(
        pc.list_flatten(requests["ngrams"]).to_numpy(), return_inverse=True
    )
    training_counts, kept_counts = (
        np.bincount(inverse, counts * np.repeat(mask, sizes)).astype(np.int64)
        for mask in (parts != UNSEEN, parts == KEPT)
    )
    indexes = np.split(inverse, np.cumsum(sizes[:-1]))
    deleted_indexes = (
        idx if part == DELETED else idx[:0] for idx, part in zip(indexes, parts)
    )
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "part")},
            "n_distinct": np.pad(
                [np.count_nonzero(training_counts)], (0, len(parts) - 1)
            ),
            "in_training": _compress_arrays(training_counts[idx] for idx in indexes),
            "in_kept": _compress_arrays(kept_counts[idx] for idx in deleted_indexes),
        }
    )


def _compress_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Compress each integer array with zstd, byte-shuffling first because most bytes are zero."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(arr.astype("<i8").view("u1").reshape(-1, 8).T.tobytes())
        for arr in arrays
    ]


def _decompress_arrays(buffers: Iterable[bytes]) -> np.ndarray:
    """Decompress the integer arrays and concatenate them in order."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = np.hstack(
        [np.frombuffer(decompress(buf), "u1").reshape(8, -1) for buf in buffers]
    )
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    with _shuffle_cleanup_lock:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
