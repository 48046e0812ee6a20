"""Deduplicate passages across a corpus using content-defined chunking of lines.

A rolling hash over adjacent line hashes determines chunk boundaries. A passage is therefore split
the same way regardless of its position, and inserting text before it does not shift its internal
boundaries. A short passage may not contain a full chunk, so the shortest paragraph-length spans
starting and ending at each line are also treated as chunks.

Chunk hashes identify duplicate candidates; only their bytes are shuffled and compared.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from xxhash import xxh3_64_intdigest

from quotemill.llm.batches import (
    with_batch_columns,
    vectorize_row_function,
    iter_slices,
)
from quotemill.llm.columns import document_key, unused_name
from quotemill.operators.joins import lookup, semi_join
from quotemill.storage.scratch import materialize

# Base and Mersenne prime modulus of the polynomial rolling hash.
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
# A span is packed into one long as start offset * multiplier + length. Spark hashes a long by
# XORing its halves, so storing the end offset instead of the length would make most spans collide.
_SPAN_OFFSET_MULTIPLIER = 1 << 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Blank lines are not counted and do not affect boundaries.

    The rolling hash covers ``window`` lines. On average one in ``spacing`` line breaks is a
    boundary, subject to ``min_lines`` and ``max_lines``; a shorter remainder joins the last chunk.

    Chunks at the edges of a passage include surrounding lines and so fail to match. Each text is
    therefore chunked ``cuttings`` times, using independent digits of the rolling hash.
    A line with more than ``paragraph_words`` words is treated as an unwrapped paragraph and also
    forms its own chunk, as do the spans from ``passage_spans``. Set it to None to disable both.
    """

    window: int = 2
    spacing: int = 2
    min_lines: int = 2
    max_lines: int = 16
    cuttings: int = 3
    paragraph_words: int | None = 50

    def spans(self, text: bytes) -> list[tuple[int, int]]:
        """Return the byte range of each chunk, excluding its trailing newline."""
        lines = [(start, line) for start, line in _iter_lines(text) if line.strip()]
        window_hashes = self._rolling_hashes(
            [xxh3_64_intdigest(line) for _, line in lines]
        )
        line_ranges = {
            (i, i + 1) for i, (_, line) in enumerate(lines) if self._is_paragraph(line)
        }
        if len(lines) >= self.min_lines:
            for pass_index in range(self.cuttings):
                line_ranges.update(
                    pairwise(self._boundaries(window_hashes, self.spacing**pass_index))
                )
        ends = [start + len(line) for start, line in lines]
        return [
            (lines[first][0], ends[stop - 1]) for first, stop in sorted(line_ranges)
        ]

    def passage_spans(self, text: bytes) -> list[tuple[int, int]]:
        """Return the shortest byte ranges over ``paragraph_words`` that start or end at each line.

        The ranges inside a passage of that length cover all its lines, regardless of context.
        """
        if (threshold := self.paragraph_words) is None:
            return []
        lines = [(start, line) for start, line in _iter_lines(text) if line.strip()]
        word_offsets = [0, *accumulate(len(line.split()) for _, line in lines)]
        line_ranges = set()
        for i, offset in enumerate(word_offsets):
            if offset + threshold < word_offsets[-1]:
                line_ranges.add((i, bisect_right(word_offsets, offset + threshold)))
            if offset > threshold:
                line_ranges.add((bisect_left(word_offsets, offset - threshold) - 1, i))
        ends = [start + len(line) for start, line in lines]
        return [
            (lines[first][0], ends[stop - 1]) for first, stop in sorted(line_ranges)
        ]

    def _rolling_hashes(self, line_hashes: list[int]) -> list[int]:
        """Return the hash of the window ending at each line."""
        outgoing_weight = pow(_BASE, self.window, _PRIME)
        window_hash, hashes = 0, []
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            window_hash = (
                window_hash * _BASE + incoming - outgoing * outgoing_weight
            ) % _PRIME
            hashes.append(window_hash)
        return hashes

    def _boundaries(self, window_hashes: list[int], divisor: int) -> list[int]:
        """Return the index of each chunk's first line, followed by the total line count."""
        starts = [0]
        for i in range(1, len(window_hashes) - self.min_lines + 1):
            is_cut_point = window_hashes[i] // divisor % self.spacing == 0
            if i - starts[-1] >= (self.min_lines if is_cut_point else self.max_lines):
                starts.append(i)
        return [*starts, len(window_hashes)]

    def _is_paragraph(self, line: bytes) -> bool:
        threshold = self.paragraph_words
        return (
            threshold is not None
            and len(line) > 2 * threshold
            and len(line.split(None, threshold)) > threshold
        )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove chunks that exactly duplicate an earlier chunk in the corpus, keeping every row.

    Adds ``n_removed_chunks`` and ``n_removed_lines``. Chunks are ordered by id (nulls last), then
    text hash, then position in the text, so the first occurrence of every line is kept. A later
    duplicate of an entire multi-line text becomes empty. Rows with the same id and text count as
    one document and get the same result. Null and empty texts are unchanged.
    """
    key_col, candidates_col, first_spans_col, deduped_col = map(
        unused_name, ("key", "suspects", "firsts", "rest")
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    text = F.col(text_col).cast("string")
    text_bytes = text.cast("binary")

    candidate_spans_df = _find_candidate_spans(
        keyed_df.select(key_col, text_bytes), chunking
    )
    annotated_df = lookup(
        keyed_df, candidate_spans_df.toDF(key_col, candidates_col), [key_col]
    )
    # The corpus is shuffled once and read twice. Exchange reuse requires both branches to need the
    # same columns (so the id is derived from the key) and both join keys to have identical types.
    annotated_df = annotated_df.withColumn(id_col, F.col(key_col)["id"])
    other_fields = F.struct("*").dropFields(text_col, candidates_col)
    candidate_docs = annotated_df.where(F.isnotnull(candidates_col)).select(
        key_col, text_bytes, candidates_col, other_fields
    )
    first_spans_df = _find_first_occurrences(
        _extract_candidate_chunks(
            candidate_docs, candidate_spans_df.schema["key"].dataType
        )
    )
    joined_df = lookup(
        annotated_df, first_spans_df.toDF(key_col, first_spans_col), [key_col]
    )

    duplicate_spans = F.coalesce(
        F.array_except(candidates_col, first_spans_col), candidates_col
    )
    removal_input = F.when(
        F.size(duplicate_spans) > 0,
        F.struct(text_bytes.alias("text"), duplicate_spans.alias("spans")),
    )
    output_schema = (
        f"{deduped_col} binary, n_removed_chunks bigint, n_removed_lines bigint"
    )
    deduped_df = with_batch_columns(
        joined_df, removal_input, vectorize_row_function(_remove_spans), output_schema
    )
    result_df = deduped_df.withColumn(
        text_col, F.coalesce(F.col(deduped_col).cast("string"), text)
    )
    return result_df.drop(key_col, candidates_col, first_spans_col, deduped_col)


def _find_candidate_spans(texts_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the spans of chunks with a duplicate hash, for each (key, text) row that has any."""

    def hash_chunks(text: bytes | None) -> tuple:
        spans = sorted(
            {*chunking.spans(text or b""), *chunking.passage_spans(text or b"")}
        )
        return (
            [
                (
                    start * _SPAN_OFFSET_MULTIPLIER + end - start,
                    xxh3_64_intdigest(text[start:end]) >> 1,
                )
                for start, end in spans
            ],
        )

    output_schema = "chunks array<struct<span bigint, hash bigint>>"
    hashed_df = with_batch_columns(
        texts_df.toDF("key", "text"),
        F.col("text"),
        vectorize_row_function(hash_chunks),
        output_schema,
    )
    chunks_df = materialize(hashed_df.select("key", F.inline("chunks")))
    duplicate_hashes_df = chunks_df.groupBy("hash").count().where(F.col("count") > 1)
    candidates_df = semi_join(chunks_df, duplicate_hashes_df, ["hash"])
    return materialize(
        candidates_df.groupBy("key").agg(F.collect_set("span").alias("spans"))
    )


def _extract_candidate_chunks(
    candidate_docs: DataFrame, key_type: DataType
) -> DataFrame:
    """Explode (key, text, spans, other columns) rows into (key, span, bytes) candidate chunks."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in iter_slices(batch)):
            texts, spans = rows["text"].to_pylist(), rows["spans"]
            chunks = [
                text[slice(*_unpack_span(span))]
                for text, doc_spans in zip(texts, spans.to_pylist())
                for span in doc_spans
            ]
            keys = rows["key"].take(spans.value_parent_indices())
            yield pa.record_batch(
                {"key": keys, "span": spans.flatten(), "bytes": chunks}
            )

    schema = (
        StructType().add("key", key_type).add("span", "long").add("bytes", "binary")
    )
    return candidate_docs.toDF("key", "text", "spans", "others").mapInArrow(
        extract_chunks, schema
    )


def _find_first_occurrences(chunks_df: DataFrame) -> DataFrame:
    """Return first-occurrence spans per key. Duplicates are pre-aggregated before the shuffle."""
    first_occurrences_df = chunks_df.groupBy("bytes").agg(
        F.min(F.struct("key", "span")).alias("first")
    )
    return first_occurrences_df.groupBy("first.key").agg(F.collect_list("first.span"))


def _remove_spans(row: dict | None) -> tuple[bytes | None, int, int]:
    """Remove the lines in the row's spans. Return (text, spans removed, lines removed)."""
    if row is None:
        return None, 0, 0
    span_ends = dict(map(_unpack_span, sorted(row["spans"])))
    retained_lines, n_removed, skip_until = [], 0, 0
    for start, line in _iter_lines(row["text"]):
        skip_until = max(skip_until, span_ends.get(start, 0))
        if start < skip_until:
            n_removed += 1
        else:
            retained_lines.append(line)
    return b"\n".join(retained_lines), len(row["spans"]), n_removed


def _unpack_span(span: int) -> tuple[int, int]:
    start, length = divmod(span, _SPAN_OFFSET_MULTIPLIER)
    return start, start + length


def _iter_lines(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (byte offset, line) for each line of the text."""
    start = 0
    for line in text.split(b"\n"):
        yield start, line
        start += len(line) + 1
