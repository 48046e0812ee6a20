"""Test DataFrame operators against brute-force results, with a hot key on half of the rows."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.operators import graph, joins, keyed, ordered
from quotemill.operators.as_of import as_of_join
from quotemill.operators.bloom import BloomFilter
from quotemill.operators.compare import count_changes
from quotemill.operators.ranks import exact_percentiles
from quotemill.operators.reshape import create_local_dataframe
from tests.support import assert_same_rows, get_query_plan, arrow_to_rows

SCHEMA = "key string, turn int, value int"


def generate_skewed_rows(seed: int, count: int = 400) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            seq,
            None if 100 < seq < 300 or rng.random() < 0.2 else rng.randrange(-9, 50),
        )
        for seq in range(count)
    ]


def test_scan_carries_state_across_range_partitions(split_spark):
    rows = generate_skewed_rows(1)
    value_col = F.col("value")
    scanned = ordered.range_partition_and_sort(
        create_local_dataframe(split_spark, rows, SCHEMA), ["key"], ["turn"]
    ).scan(
        total=ordered.sum_preceding(value_col),
        greatest=ordered.max_preceding(value_col),
        last=ordered.last_preceding(value_col),
        next=ordered.first_following(value_col),
    )

    def compute_expected_row(key, seq, value):
        preceding = [v for k, t, v in rows if k == key and t < seq and v is not None]
        following = [v for k, t, v in rows if k == key and t > seq and v is not None]
        neighbours = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        return (
            key,
            seq,
            value,
            sum(preceding),
            max(preceding, default=None),
            *neighbours,
        )

    assert_same_rows(scanned.rows(), [compute_expected_row(*row) for row in rows])


def test_scan_without_keys_assigns_global_row_numbers(split_spark):
    sorted_rows = ordered.range_partition_and_sort(
        split_spark.range(500), [], [F.desc("id")]
    )
    result_df = sorted_rows.scan(ahead=ordered.sum_preceding(F.lit(1))).rows()
    assert_same_rows(result_df, [(i, 499 - i) for i in range(500)])


def test_scan_distributes_hot_key_across_partitions(split_spark):
    df = split_spark.range(8000).withColumn("key", F.lit("hot"))
    result_df = ordered.with_previous(df, ["key"], ["id"], ["id"])
    partition_sizes = Counter(
        pid
        for pid, _ in arrow_to_rows(
            result_df.select(F.spark_partition_id(), "previous")
        )
    )
    assert max(partition_sizes.values()) < 4000


def test_as_of_join_matches_latest_history_row(split_spark):
    history = [
        (key, seq // 4, value) for key, seq, value in generate_skewed_rows(2)
    ] + [("hot", None, 1)]
    lookups = [(key, seq - 5) for key, seq, _ in generate_skewed_rows(3, 110)] * 2 + [
        ("hot", None)
    ]
    result_df = as_of_join(
        create_local_dataframe(split_spark, lookups, "key string, asked int"),
        create_local_dataframe(split_spark, history, SCHEMA),
        ["key"],
        "asked",
        "turn",
    )

    def find_match(key, as_of):
        key_history = [
            (t, v) for k, t, v in history if k == key and None not in (k, t, as_of)
        ]
        candidates = [(t, v) for t, v in key_history if t <= as_of]
        return max(
            candidates,
            key=lambda row: (row[0], row[1] is not None, row[1]),
            default=(None, None),
        )

    assert_same_rows(result_df, [(*lookup, *find_match(*lookup)) for lookup in lookups])


def test_percentiles_are_exact(split_spark):
    rows = generate_skewed_rows(4)
    df = create_local_dataframe(split_spark, rows, SCHEMA)
    expected = []
    for key in {key for key, _, value in rows if value is not None}:
        values = [v for k, _, v in rows if k == key and v is not None]
        expected.append(
            (key, len(values), *np.percentile(values, [0, 37, 100]).tolist())
        )
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", low=0, p37=0.37, top=1), expected
    )


def test_latest_and_earliest_per_key_rank_nulls_last(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 1, 5),
        ("a", 2, None),
        (None, None, 1),
    ]
    df = create_local_dataframe(spark, rows * 2, SCHEMA)
    assert_same_rows(keyed.latest_per_key(df, ["key"], ["turn"]), [rows[3], rows[4]])
    assert_same_rows(keyed.earliest_per_key(df, ["key"], ["turn"]), [rows[2], rows[4]])


@pytest.mark.parametrize("match_nulls", [False, True])
def test_null_keys_match_only_in_null_safe_joins(spark, match_nulls):
    df = create_local_dataframe(spark, [("a",), ("a",), ("",), (None,)], "key string")
    keys_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    matched_df = joins.semi_join(df, keys_df, ["key"], match_nulls)
    assert_same_rows(matched_df, [("a",), ("a",)] + [(None,)] * match_nulls)
    unmatched_df = joins.anti_join(df, keys_df, ["key"], match_nulls)
    assert_same_rows(unmatched_df, [("",)] + [(None,)] * (not match_nulls))


def test_lookup_supports_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 20 = 0, id, -1) AS key"
    )
    joined_df = joins.lookup(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df)


def test_count_changes_includes_duplicates(spark):
    before_df = create_local_dataframe(
        spark, [("a",), ("a",), ("a",), (None,), ("b",)], "key string"
    )
    after_df = create_local_dataframe(
        spark, [("a",), (None,), (None,), ("b",)], "key string"
    )
    assert arrow_to_rows(count_changes(before_df, after_df)) == [(5, 4, 1, 2)]


def test_find_roots_handles_deep_chains_orphans_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 300))]
    orphans = [(400, -1), (401, 400)]
    cycles = [(500, 500), (510, 511), (511, 512), (512, 510), (513, 510)]
    edges_df = create_local_dataframe(
        spark, chain + orphans + cycles, "node int, parent int"
    )
    expected = [
        *((node, parent, 0, node, False) for node, parent in chain),
        *((node, parent, -1, node - 399, True) for node, parent in orphans),
        *((node, parent, None, None, False) for node, parent in cycles),
    ]
    assert_same_rows(graph.find_roots(edges_df), expected)


def test_connected_components_handles_long_randomly_ordered_path(spark):
    path = Random(5).sample(range(120), 120)
    star = [(1000, leaf) for leaf in range(900, 950)]
    edges_df = create_local_dataframe(
        spark, [*zip(path, path[1:]), *star, (7, 7), (2000, 2000)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 120)] + [
        (n, 900) for n in (*range(901, 950), 1000)
    ]
    assert_same_rows(graph.connected_components(edges_df), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).withColumn("key", F.format_string("Q%d", "id"))
    is_member = F.col("id") < 100_000
    probed_df = BloomFilter.of(keys_df.where(is_member), "key", 100_000).probe(
        keys_df, "key", "maybe"
    )
    hit_rates = dict(
        arrow_to_rows(
            probed_df.groupBy(is_member).agg(F.avg(F.col("maybe").cast("int")))
        )
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.012
