"""Link 64-bit fingerprints within a given Hamming distance using multi-index hashing.

If two fingerprints are close, at least one of their segments is within a smaller radius. Each
segment has a hash table mapping segment values to fingerprints. A fingerprint probes the table at
every value in a small Hamming ball around its own segment value, and each candidate is verified on
all 64 bits (Norouzi, Punjani and Fleet, 2012). The search is exact.

The tables stay distributed: a shuffle co-locates entries and probes. Skewed buckets are split into
tiles of bounded size, and each task emits a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import concat_ranges
from quotemill.operators.joins import lookup
from quotemill.operators.reshape import union_all
from quotemill.storage.scratch import materialize

TILE_ROWS = 1_000
# Buckets and tiles are grouped into cells of about this many rows for verification.
_CELL_ROWS = 4_000
_CANDIDATE_BATCH_SIZE = 1 << 20
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 100


@dataclass(frozen=True)
class Segment:
    """A slice of ``width`` bits starting at ``shift``, searched within a Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits of the segment."""
        return [
            sum(1 << bit for bit in bits)
            for distance in range(self.radius + 1)
            for bits in combinations(range(self.width), distance)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost of one search, assuming uniformly distributed fingerprints."""
        num_probes = sum(
            math.comb(self.width, distance) for distance in range(self.radius + 1)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**self.width)


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits so any pair within ``max_distance`` is within at least one segment's radius."""
    widths = [len(range(i, 64, num_segments)) for i in range(num_segments)]
    radii = [
        len(range(i, max_distance + 1, num_segments)) - 1 for i in range(num_segments)
    ]
    segments = [
        Segment(sum(widths[:i]), widths[i], radii[i]) for i in range(num_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def find_spanning_edges(
    df: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all matching ``fingerprint`` pairs.

    Neither ``num_segments`` nor ``tile_rows`` affects connectivity. The default is three segments,
    or two wider segments with larger Hamming balls when three would produce oversized buckets.
    """
    fingerprints = materialize(df.select("fingerprint").distinct())
    num_fingerprints = fingerprints.count()
    layouts = [
        split_into_segments(n, max_distance)
        for n in ([num_segments] if num_segments else [3, 2])
    ]
    best_layout = min(
        layouts,
        key=lambda layout: sum(segment.cost(num_fingerprints) for segment in layout),
    )

    probes = union_all(
        [_generate_probes(fingerprints, segment) for segment in best_layout]
    )
    num_probes = (
        num_fingerprints * sum(len(segment.ball()) + 1 for segment in best_layout) // 2
    )
    cell_id = F.pmod("bucket", F.lit(1 + num_probes // _CELL_ROWS))
    cells = (
        _split_skewed_buckets(probes, tile_rows)
        .withColumn("cell", cell_id)
        .groupBy("cell")
    )
    return cells.applyInArrow(
        lambda cell: _build_spanning_forest(cell, max_distance), "a bigint, b bigint"
    )


def _generate_probes(fingerprints: DataFrame, segment: Segment) -> DataFrame:
    """Return (bucket, fingerprint, is_entry) rows for the Hamming ball around each segment value.

    The centre of the ball is the fingerprint's own table entry. Smaller values are skipped
    because fingerprints in those buckets already probe this one.
    """
    segment_value = F.shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
        (1 << segment.width) - 1
    )
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in segment.ball()))
    probe_value = segment_value.bitwiseXOR(F.col("mask"))
    probes = fingerprints.withColumn("mask", F.explode(masks)).where(
        probe_value >= segment_value
    )
    return probes.select(
        (probe_value * 64 + segment.shift).alias("bucket"),
        "fingerprint",
        (F.col("mask") == 0).alias("is_entry"),
    )


def _split_skewed_buckets(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets and create one bucket (tile) for each unordered pair of salts."""
    salt_counts = probes.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_buckets = materialize(salt_counts.where(F.col("parts") > 1))
    num_salts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    with_salt_counts = lookup(probes, skewed_buckets, ["bucket"])
    replicated = with_salt_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    tile_id = F.xxhash64("bucket", F.least(salt, "other"), F.greatest(salt, "other"))
    return replicated.select(tile_id.alias("bucket"), "fingerprint", "is_entry")


def _build_spanning_forest(cell: pa.Table, max_distance: int) -> pa.Table:
    """Return edges linking each fingerprint to the minimum of its connected component in the cell."""
    fingerprints, nodes = np.unique(cell["fingerprint"].to_numpy(), return_inverse=True)
    bits = fingerprints.view(np.uint64)[nodes]
    roots = np.arange(len(fingerprints))
    for probes, entries in _iter_candidate_pairs(
        cell["bucket"].to_numpy(), cell["is_entry"].to_numpy()
    ):
        is_match = np.bitwise_count(bits[probes] ^ bits[entries]) <= max_distance
        roots = _union_sets(roots, nodes[probes[is_match]], nodes[entries[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})


def _iter_candidate_pairs(
    buckets: np.ndarray, is_entry: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of row indices pairing each row with every table entry in its bucket."""
    entries = np.flatnonzero(is_entry)
    entries = entries[np.argsort(buckets[entries])]
    starts = np.searchsorted(buckets[entries], buckets, "left")
    counts = np.searchsorted(buckets[entries], buckets, "right") - starts
    batch_ids = np.cumsum(counts) // _CANDIDATE_BATCH_SIZE
    for rows in np.split(
        np.arange(len(buckets)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        yield np.repeat(rows, counts[rows]), entries[
            concat_ranges(starts[rows], counts[rows])
        ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs and return each node's root, the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
