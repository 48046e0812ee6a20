"""Group near-duplicate documents using SimHash fingerprints of their word shingles.

Fingerprints are deduplicated before matching, so exact duplicates add no search cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.llm.batches import with_batch_columns, vectorize_row_function
from quotemill.llm.columns import document_key, unused_name, utf8_or_empty
from quotemill.llm.hamming import find_spanning_edges
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``.

    Text is split on ASCII whitespace and A-Z is lowercased; a text with fewer than
    ``shingle_words`` words is a single shingle. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so ties give 0. Null and blank texts get fingerprint zero,
    which is matched like any other.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum id in the connected component, and is null only if all of its
    ids are null. Duplicate rows are preserved.
    """
    members = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    component_ids = members.groupBy("root").agg(F.min("key.id").alias("component_id"))
    joined = lookup(members, component_ids, ["root"])
    return joined.select(F.col("key.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest text hash,
    then by the row's JSON representation, so identical rows are also deduplicated.
    """
    key = unused_name("key")
    rank_col = unused_name("place")
    members = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = members.groupBy("root", "key").count()
    canonical = members.groupBy("root").agg(F.min("key").alias("keeper"))
    is_canonical = F.col("key") == F.col("keeper")
    # Most rows are kept and have a unique key, so list only the exceptions to keep the join small.
    dup_keys = lookup(key_counts, canonical, ["root"]).where(
        ~is_canonical | (F.col("count") > 1)
    )
    dup_keys = materialize(
        dup_keys.select(F.col("key").alias(key), is_canonical.alias("stays"))
    )

    keyed = docs.withColumn(key, document_key(id_col, text_col))
    unique = lookup(keyed, dup_keys.select(key), [key], "left_anti")
    tied = lookup(keyed, dup_keys.where("stays").select(key), [key], "left_semi")
    tied = tied.withColumn(rank_col, F.to_json(F.struct("*")))
    ranked = tied.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(rank_col))
    )
    return unique.union(ranked.where(F.col(rank_col) == 1).drop(rank_col)).drop(key)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return (key, fingerprint, root) per row, where root is the group's minimum fingerprint."""
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        utf8_or_empty(text_col).alias("text"),
    )
    hash_fn = vectorize_row_function(
        partial(_compute_simhash, shingle_words=shingle_words)
    )
    hashed = with_batch_columns(
        texts, F.col("text").cast("binary"), hash_fn, "fingerprint bigint"
    )
    fingerprints = materialize(hashed.select("key", "fingerprint"))
    roots = connected_components(find_spanning_edges(fingerprints, max_distance))
    joined = lookup(
        fingerprints, materialize(roots.toDF("fingerprint", "root")), ["fingerprint"]
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        ),
    )
