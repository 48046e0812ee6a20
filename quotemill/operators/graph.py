"""Graph traversal by pointer jumping, with an iteration count logarithmic in the path length.

Each iteration is materialized, so losing an executor costs at most one iteration and query plans
do not grow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup
from quotemill.operators.reshape import union_all
from quotemill.storage.scratch import materialize

# Three hops against the same pointer table quadruple the distance each pointer covers per iteration.
_HOPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each node, given one (node, parent) row per node.

    A path ends at a node with a null parent, or at a parent that has no row of its own, in which
    case it is flagged as ``dangling``. Root and depth are null for paths that lead into a cycle.
    """
    is_resolved = F.col("ended")
    pointers = materialize(
        edges.select(
            "node",
            "parent",
            F.coalesce("parent", "node").alias("target"),
            F.isnotnull("parent").cast("bigint").alias("depth"),
            F.isnull("parent").alias("ended"),
            F.lit(False).alias("dangling"),
        )
    )
    resolved_dfs, previous_count = [], None
    # Each iteration resolves at least the shortest pending path, so no progress means only cycles remain.
    while (pending_count := pointers.where(~is_resolved).count()) not in (
        0,
        previous_count,
    ):
        all_pointers = union_all([*resolved_dfs, pointers])
        resolved_dfs.append(pointers.where(is_resolved))
        pointers = materialize(
            _advance_pointers(pointers.where(~is_resolved), all_pointers)
        )
        previous_count = pending_count
    return union_all([*resolved_dfs, pointers]).select(
        "node",
        "parent",
        F.when(is_resolved, F.col("target")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
        "dangling",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (a, b) edge list to ``root``, the smallest node in its component.

    Roots themselves get no row. In each phase, every node attaches to its smallest neighbour if
    that neighbour is smaller than the node, and the resulting trees are contracted into their
    roots. The number of nodes that still have edges at least halves every two phases.
    """
    roots_by_phase = []
    while not (edges := materialize(_normalize_edges(edges))).isEmpty():
        parent_edges = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parent_edges).select("node", "root")
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        roots_by_phase.append(roots)
    # Resolve phases in reverse, smallest first, so each phase's nodes are looked up only once.
    components = roots_by_phase.pop() if roots_by_phase else edges.toDF("node", "root")
    for roots in reversed(roots_by_phase):
        components = components.unionByName(
            materialize(_replace_with_roots(roots, "root", components))
        )
    return components


def _advance_pointers(pointers: DataFrame, all_pointers: DataFrame) -> DataFrame:
    """Advance each pointer to its target's target, once per hop. A missing target ends the path."""
    next_pointers = all_pointers.select(
        F.col("node").alias("target"),
        F.struct("target", "depth", "ended", "dangling").alias("next"),
    )
    hop_columns = [
        F.coalesce("next.target", "target").alias("target"),
        (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
        F.coalesce("next.ended", F.lit(True)).alias("ended"),
        F.coalesce("next.dangling", F.lit(True)).alias("dangling"),
    ]
    for _ in range(_HOPS_PER_PASS):
        pointers = lookup(pointers, next_pointers, ["target"]).select(
            "node", "parent", *hop_columns
        )
    return pointers


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that a < b, and deduplicate."""
    valid_edges = edges.where(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = lookup(df, roots.toDF(column, "_root"), [column])
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
