"""Detect benchmark contamination in training text, including edited or paraphrased copies.

Every word n-gram of a benchmark item is a seed. The passage around a seed hit in a training text
is joined to the items containing that seed, then verified with word-level Smith-Waterman alignment.
Identical passages are aligned once, and a text's result does not depend on how many other texts
share its words.

The corpus is scanned once, and only passages are shuffled. The benchmark stays distributed. Tasks
receive only a bounded-size Bloom filter of its seeds, and the joins remove false positives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.llm.batches import (
    with_batch_columns,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from quotemill.llm.columns import document_key, unused_name, utf8_or_empty
from quotemill.llm.words import ngram_hashes, tokenize_normalized
from quotemill.operators.joins import lookup, anti_join
from quotemill.storage.scratch import materialize

# Per-word alignment scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# The Bloom filter has one 64-bit cell per seed, up to 32 MB. Each seed sets three bits in one cell.
_FEWEST_CELLS, _MOST_CELLS = 1 << 14, 1 << 22
_BIT_SHIFTS = (40, 48, 56)
# Passages in an alignment batch are padded to equal length with a sentinel outside the 32-bit range.
_NO_WORD, _PAIRS_AT_ONCE = 1 << 32, 128
# A passage's word hashes are serialized as binary, which Spark copies faster than an array.
_WORD_BYTES = 4


@dataclass(frozen=True)
class DecontaminationConfig:
    """Seed length and match thresholds for contamination detection.

    Every n-gram of ``seed_words`` words in an item is a seed, regardless of document frequency.

    An alignment matches if it reaches ``similarity`` times the item's maximum score. A score
    equivalent to ``enough_words`` matching words always qualifies. A score equivalent to fewer
    than ``least_words`` qualifies only if the entire item matches.
    """

    seed_words: int = 3
    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: Column) -> Column:
        min_words = F.least(item_length, F.lit(self.least_words))
        similarity_words = F.least(
            self.similarity * item_length, F.lit(self.enough_words)
        )
        return MATCH * F.greatest(min_words, similarity_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and matching benchmark item (item_id, text).

    Each row has the document id, ``item_id``, and the best alignment's ``score``, ``similarity``
    (1 for an exact copy) and ``last_word`` (its zero-based end position in the document). Ties go
    to the earliest alignment. Matching ignores case and punctuation. Null or empty texts and items
    shorter than a seed never match. Rows are deduplicated by id and text, and ids may be null.
    """
    matches = _find_matches(docs, benchmark, config, id_col, text_col)
    sort_key = F.struct("score", -F.col("last_word"), "similarity")
    best_match = F.max_by(F.struct("score", "similarity", "last_word"), sort_key)
    best_per_pair = matches.groupBy("key", "item_id").agg(best_match.alias("best"))
    return best_per_pair.select(F.col("key.id").alias(id_col), "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, unchanged and including duplicates."""
    key_col = unused_name("key")
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, config, id_col, text_col)
        .select("key")
        .toDF(key_col)
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    return anti_join(keyed_docs, contaminated_keys, [key_col]).drop(key_col)


def smith_waterman(
    passage: np.ndarray, item: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its earliest end position in the passage.

    For 2D inputs, each row of ``passage`` is aligned with the corresponding row of ``item``.
    """
    row = np.zeros((*passage.shape[:-1], passage.shape[-1] + 1), np.int32)
    best_scores = row.copy()
    gap_penalties = GAP * np.arange(row.shape[-1], dtype=np.int32)
    for word in item.T:
        match_scores = (passage == word[..., None]) * np.int32(
            MATCH - MISMATCH
        ) + MISMATCH
        row[..., 1:] = np.maximum(
            row[..., :-1] + match_scores, row[..., 1:] + GAP
        ).clip(0)
        # The gap penalty is linear, so skipping passage words reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=-1) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=-1), best_scores.argmax(axis=-1) - 1


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return (key, item_id, score, similarity, last_word) for each passage matching an item."""
    texts = docs.select(document_key(id_col, text_col), utf8_or_empty(text_col)).toDF(
        "key", "text"
    )
    items = _prepare_benchmark_items(benchmark, config.seed_words)
    # Gap penalties offset match scores, so no alignment extends farther than this from its seed.
    reach = F.size("item_words") * (1 + MATCH // -GAP)
    seeds = items.select("item", reach.alias("reach"), F.explode("seeds").alias("seed"))
    passages = _extract_passages(texts, seeds, config.seed_words)
    candidates = lookup(
        _find_candidates(passages, seeds), items.drop("seeds"), ["item"]
    )

    pair_col = F.struct("words", "item_words")
    aligned = with_batch_columns(
        candidates, pair_col, _align_pairs, "score bigint, last_word bigint"
    )
    passage_matches = aligned.where(
        F.col("score") >= config.needed_score(F.size("item_words"))
    ).select(
        "passage",
        "item_id",
        "score",
        (F.col("score") / (MATCH * F.size("item_words"))).alias("similarity"),
        (F.col("start") + F.col("last_word")).alias("last_word"),
    )
    doc_passages = passages.select("key", "passage", "first_word")
    doc_matches = lookup(
        doc_passages, materialize(passage_matches), ["passage"], "inner"
    )
    last_word = F.col("first_word") + F.col("last_word")
    return doc_matches.select(
        "key", "item_id", "score", "similarity", last_word.alias("last_word")
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate benchmark items and add a surrogate key, word hashes and distinct seeds."""

    def hash_batch(texts: pa.StringArray) -> tuple[pa.Array, ...]:
        words, offsets, ngrams = _hash_words_and_ngrams(texts, seed_words)
        ends, _ = _filter_complete_ngrams(np.arange(len(words)), offsets, seed_words)
        return to_list_array(offsets, words), to_list_array(
            np.searchsorted(ends, offsets), ngrams[ends]
        )

    distinct_items = benchmark.select(
        "item_id", utf8_or_empty("text").alias("text")
    ).distinct()
    schema = "item_words array<int>, seeds array<bigint>"
    hashed_items = with_batch_columns(
        distinct_items, F.col("text"), hash_batch, schema
    ).drop("text")
    derived_cols = {
        "item": F.monotonically_increasing_id(),
        "seeds": F.array_distinct("seeds"),
    }
    return materialize(hashed_items.withColumns(derived_cols))


def _extract_passages(texts: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Extract a window of words around each seed hit in each text, merging overlapping windows.

    ``passage`` is a 128-bit hash of the words, and ``hits`` holds the seeds and their end positions.
    """
    reach = seeds.agg(F.max("reach")).first()[0] or 0
    extract_batch = partial(
        _extract_passages_batch, _build_bloom_filter(seeds), seed_words, reach
    )
    schema = (
        "passages array<struct<passage binary, first_word bigint, words binary, "
        "hits array<struct<seed bigint, place bigint>>>>"
    )
    with_passages = with_batch_columns(texts, F.col("text"), extract_batch, schema)
    return materialize(with_passages.select("key", F.inline("passages")))


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (passage, item, start, words) windows around each item's seeds per distinct passage."""
    hits = passages.select("passage", F.inline("hits")).distinct().join(seeds, "seed")
    position, reach = F.col("place"), F.col("reach")
    # Group nearby seed hits so they share one alignment.
    windows = hits.groupBy("passage", "item", F.floor(position / reach)).agg(
        F.greatest(F.min(position - reach), F.lit(0)).alias("start"),
        F.max(position + reach + 1).alias("end"),
    )
    distinct_passages = passages.select("passage", "words").dropDuplicates(["passage"])
    start_byte = _WORD_BYTES * F.col("start")
    end_byte = _WORD_BYTES * F.col("end")
    words = F.substring(
        "words", (start_byte + 1).cast("int"), (end_byte - start_byte).cast("int")
    )
    joined = windows.join(distinct_passages.hint("merge"), "passage")
    return joined.select("passage", "item", "start", words.alias("words"))


def _extract_passages_batch(
    seed_filter: np.ndarray, seed_words: int, reach: int, texts: pa.StringArray
) -> tuple[pa.Array]:
    words, offsets, ngrams = _hash_words_and_ngrams(texts, seed_words)
    hits, text_indices = _filter_complete_ngrams(
        _probe_bloom_filter(seed_filter, ngrams), offsets, seed_words
    )
    starts = np.maximum(hits - reach, offsets[text_indices])
    ends = np.minimum(hits + reach + 1, offsets[text_indices + 1])
    first_hit_indices = np.flatnonzero(starts >= np.append(0, ends[:-1]))
    hit_offsets = np.append(first_hit_indices, len(hits))
    starts, text_indices = starts[first_hit_indices], text_indices[first_hit_indices]
    lengths = ends[hit_offsets[1:] - 1] - starts
    passage_bytes = [
        words[start : start + length].tobytes()
        for start, length in zip(starts, lengths)
    ]
    positions = hits - np.repeat(starts, np.diff(hit_offsets))
    seed_hits = pa.StructArray.from_arrays([ngrams[hits], positions], ["seed", "place"])
    fields = {
        "passage": pa.array(map(xxh3_128_digest, passage_bytes), pa.binary()),
        "first_word": pa.array(starts - offsets[text_indices]),
        "words": pa.array(passage_bytes, pa.binary()),
        "hits": to_list_array(hit_offsets, seed_hits),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return (
        to_list_array(np.searchsorted(text_indices, np.arange(len(offsets))), passages),
    )


def _align_pairs(pairs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and end position of each (passage, item) pair, batching by item length."""
    passage_bytes, items = pairs.flatten()
    passages = [np.frombuffer(buffer, np.int32) for buffer in passage_bytes.to_pylist()]
    item_lengths = items.value_lengths().to_numpy()
    order = np.lexsort((list(map(len, passages)), item_lengths))
    scores, end_positions = np.zeros((2, len(pairs)), np.int64)
    for item_length, group in groupby(order, item_lengths.item):
        for batch_indices in map(list, batched(group, _PAIRS_AT_ONCE)):
            padded = np.full(
                (len(batch_indices), len(passages[batch_indices[-1]])), _NO_WORD
            )
            for row, i in zip(padded, batch_indices):
                row[: len(passages[i])] = passages[i]
            batch_items = (
                items.take(batch_indices).flatten().to_numpy().reshape(-1, item_length)
            )
            scores[batch_indices], end_positions[batch_indices] = smith_waterman(
                padded, batch_items
            )
    return scores, end_positions


def _hash_words_and_ngrams(
    texts: pa.StringArray, seed_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 32-bit word hashes, per-text offsets, and 64-bit n-gram hashes by end position."""
    words = tokenize_normalized(texts)
    hashes = words.vocabulary_hashes()[words.indexes]
    ngrams = ngram_hashes(hashes, words.offsets, seed_words)
    return hashes.astype(np.int32), words.offsets, ngrams.view(np.int64)


def _filter_complete_ngrams(
    ends: np.ndarray, offsets: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``ends`` that end a full-length n-gram, and their text indices."""
    text_indices = np.searchsorted(offsets, ends, "right") - 1
    is_complete = ends - offsets[text_indices] >= seed_words - 1
    return ends[is_complete], text_indices[is_complete]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    num_cells = min(max(1 << seeds.count().bit_length(), _FEWEST_CELLS), _MOST_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cells = (
        seeds.groupBy(F.col("seed").bitwiseAND(num_cells - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    seed_filter = np.zeros(num_cells, np.int64)
    seed_filter[cells[0].to_numpy()] = cells[1].to_numpy()
    return seed_filter


def _probe_bloom_filter(seed_filter: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the positions of n-grams that may be seeds, including false positives."""
    cells = seed_filter[ngrams & (len(seed_filter) - 1)]
    positions = np.flatnonzero(cells)
    for shift in _BIT_SHIFTS:
        positions = positions[
            (cells[positions] >> ((ngrams[positions] >> shift) & 63)) & 1 == 1
        ]
    return positions
