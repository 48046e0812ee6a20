"""Size-bounded stratified sampling of labelled texts for training classifiers."""

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52
# Oversampling factor and minimum expected texts per label for the hash prefilter, so that enough
# candidates remain for the exact byte cutoff that follows.
_SURPLUS, _FEWEST_TEXTS = 1.5, 32


def sample_by_label(labelled: DataFrame, most_bytes: int) -> dict[object, list[str]]:
    """Sample distinct, untruncated texts for each non-null label from (label, text) rows.

    ``most_bytes`` is split evenly across labels, and texts are added in random order until the
    label's budget is reached. The sample depends only on the texts, not row order or partitioning.
    """
    size = F.octet_length("text")
    valid = labelled.where(F.isnotnull("label") & (size > 0))
    totals = valid.groupBy("label").agg(F.sum(size), F.count("*")).collect()
    if not totals:
        return {}
    budget = most_bytes / len(totals)
    fractions = F.map_from_arrays(
        F.lit([label for label, _, _ in totals]),
        F.lit(
            [
                max(_SURPLUS * budget / n_bytes, _FEWEST_TEXTS / n)
                for _, n_bytes, n in totals
            ]
        ),
    )
    unit_hash = F.pmod(F.xxhash64("text"), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    candidates = (
        valid.where(unit_hash < fractions[F.col("label")])
        .select("label", "text")
        .distinct()
    )
    window = Window.partitionBy("label").orderBy(unit_hash, "text")
    ranked = candidates.withColumn("bytes_before", F.sum(size).over(window) - size)
    sampled = ranked.where(F.col("bytes_before") < budget).select(
        "label", "bytes_before", "text"
    )
    texts_by_label = defaultdict(list)
    for label, _, text in sorted(sampled.collect()):
        texts_by_label[label].append(text)
    return dict(texts_by_label)
