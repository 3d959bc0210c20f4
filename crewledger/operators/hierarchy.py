"""Traverse parent-child hierarchies of any depth, including cycles, by pointer jumping.

``links_df`` has one row per ``node``; its ``parent`` is another node, or null for a root. In each
iteration every node jumps three times to its target's own target, which quadruples the distance
covered, so a chain of a thousand nodes takes five iterations. Only non-leaf nodes are iterated;
the leaves, which are the majority, are attached by one final join. Each iteration is checkpointed
to shared storage, so query plans stay short and losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from crewledger.operators.joins import lookup_join
from crewledger.sources.scratch import materialize, materialize_partitioned

JUMPS_PER_PASS = 3


def find_roots(links_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``; both are null if its chain leads to a cycle."""
    rooted_df, _ = _run_pointer_jumping(links_df)
    is_root = col("parent").isNull()
    return _join_ancestor(links_df, "parent", rooted_df, "left").select(
        "node",
        when(is_root, col("node")).otherwise(col("above.target")).alias("root"),
        when(is_root, 0).otherwise(col("above.steps") + 1).cast("int").alias("depth"),
    )


def find_cycles(links_df: DataFrame) -> DataFrame:
    """Return the nodes that never reach a root, with their ``parent``.

    ``loop`` is the smallest node of the cycle they lead to, and ``on_loop`` indicates whether they
    are part of that cycle.
    """
    _, cyclic_df = _run_pointer_jumping(links_df)
    # All pointers have advanced equally far and ended on a cycle, so every cycle node is a target.
    members_df = cyclic_df.select(
        col("target").alias("node"), lit(True).alias("member")
    ).distinct()
    unrooted_df = _join_ancestor(links_df, "parent", cyclic_df).select(
        "node", "parent", "above.loop"
    )
    return unrooted_df.join(members_df, "node", "left").select(
        "node", "parent", "loop", col("member").isNotNull().alias("on_loop")
    )


def find_ancestors(links_df: DataFrame) -> DataFrame:
    """Return the transitive closure as ``node``, ``ancestor`` and ``distance``, without self-pairs.

    Each path is stored as one array. A path of n steps implies at least n * (n + 1) / 2 result
    rows, so the arrays stay small relative to the result.
    """
    is_open = col("open")
    paths_df, open_flags = materialize_partitioned(
        _non_leaf_links(links_df).select(
            "node",
            array_distinct(array_compact(array("node", "parent"))).alias("walk"),
            (col("parent") != col("node")).eqNullSafe(True).alias("open"),
        ),
        "open",
    )
    last_node = element_at("walk", -1)
    extended_path = array_union("walk", "above.walk")
    is_acyclic = size(extended_path) == size("walk") + size("above.walk") - 1
    jump_cols = [
        "node",
        extended_path.alias("walk"),
        (col("above.open") & is_acyclic).alias("open"),
    ]
    completed_df = paths_df.filter(~is_open)
    while "true" in open_flags:
        paths_df = paths_df.filter(is_open)
        lookup_df = completed_df.unionByName(paths_df)
        for _ in range(JUMPS_PER_PASS):
            paths_df = _join_ancestor(
                paths_df.withColumn("tip", last_node), "tip", lookup_df
            ).select(*jump_cols)
        paths_df, open_flags = materialize_partitioned(paths_df, "open")
        completed_df = completed_df.unionByName(paths_df.filter(~is_open))
    return (
        _join_ancestor(links_df, "parent", completed_df)
        .select("node", posexplode("above.walk").alias("index", "ancestor"))
        .filter(col("ancestor") != col("node"))
        .select("node", "ancestor", (col("index") + 1).alias("distance"))
    )


def subtree_totals(links_df: DataFrame, weight_col: str) -> DataFrame:
    """Aggregate over the descendants of each non-leaf node that reaches a root.

    The columns are ``children``, ``descendants``, ``height`` and the sum of ``weight_col``. In
    each iteration a node propagates its partial totals to the ancestors it jumps to, so the cost
    is a few rows per parent and iteration rather than one per ancestor-descendant pair.
    """
    child_totals_df = (
        links_df.filter(col("parent").isNotNull())
        .groupBy(col("parent").alias("node"))
        .agg(
            count("*").alias("children"),
            zeroifnull(F.sum(weight_col)).alias(weight_col),
        )
        .withColumns({"descendants": col("children"), "height": lit(1)})
    )
    totals_df = materialize(
        child_totals_df.join(
            links_df.select("node", col("parent").alias("target")), "node"
        )
    )
    stride = 1
    while True:
        totals_df, states = materialize_partitioned(
            _propagate_totals(totals_df, weight_col, stride), "state"
        )
        # Depths are contiguous, so if no node finished on the last jump, only cycles remain.
        if not states >= {"climbing", "just_home"}:
            return totals_df.filter(col("target").isNull()).drop("target", "state")
        stride *= JUMPS_PER_PASS + 1


def _propagate_totals(totals_df: DataFrame, weight_col: str, stride: int) -> DataFrame:
    """Run one ``subtree_totals`` iteration on nodes whose ``target`` is ``stride`` levels up."""
    pointers_df = totals_df.select("node", "target")
    jump_cols = {
        "path": array_append("path", col("target")),
        "target": col("above.target"),
    }
    paths_df = totals_df.withColumn("path", array("node"))
    for _ in range(JUMPS_PER_PASS):
        paths_df = (
            _join_ancestor(paths_df, "target", pointers_df, "left")
            .withColumns(jump_cols)
            .drop("above")
        )
    is_self = col("jumps") == 0
    target = F.max(when(is_self, col("target")))
    used_all_jumps = bool_or(is_self & element_at("path", -1).isNotNull())
    state = when(target.isNotNull(), "climbing").when(used_all_jumps, "just_home")
    return (
        paths_df.select("*", posexplode("path").alias("jumps", "receiver"))
        .filter(col("receiver").isNotNull())
        .groupBy(col("receiver").alias("node"))
        .agg(
            F.max(when(is_self, col("children"))).alias("children"),
            F.sum("descendants").alias("descendants"),
            F.sum(weight_col).alias(weight_col),
            F.max(col("height") + col("jumps") * stride).alias("height"),
            target.alias("target"),
            state.otherwise("home").alias("state"),
        )
    )


def _run_pointer_jumping(links_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the non-leaf nodes into those that reach a root and those that lead to a cycle.

    Each row has the ``target`` it reached and the number of ``steps`` taken. Two consecutive jumps
    visit the same minimum node only if together they cover a whole cycle. That node then
    identifies the cycle in ``loop``.
    """
    is_root = col("parent").isNull()
    state = col("state")
    target = coalesce("parent", "node")
    active_df, states = materialize_partitioned(
        _non_leaf_links(links_df).select(
            "node",
            target.alias("target"),
            (~is_root).cast("bigint").alias("steps"),
            target.alias("least"),
            target.alias("loop"),
            when(is_root, "home").otherwise("climbing").alias("state"),
        ),
        "state",
    )
    new_state = (
        when(col("above.state") == "home", "home")
        .when(col("above.least") == col("loop"), "circling")
        .otherwise("climbing")
    )
    jump_cols = [
        "node",
        "above.target",
        (col("steps") + col("above.steps")).alias("steps"),
        least("least", "above.least").alias("least"),
        col("above.least").alias("loop"),
        new_state.alias("state"),
    ]
    rooted_df = active_df.filter(state == "home")
    active_df = active_df.filter(state != "home")
    while "climbing" in states:
        lookup_df = rooted_df.unionByName(active_df)
        for _ in range(JUMPS_PER_PASS):
            active_df = _join_ancestor(active_df, "target", lookup_df).select(
                *jump_cols
            )
        active_df, states = materialize_partitioned(active_df, "state")
        rooted_df = rooted_df.unionByName(active_df.filter(state == "home"))
        active_df = active_df.filter(state != "home")
    return rooted_df, active_df


def _non_leaf_links(links_df: DataFrame) -> DataFrame:
    """Return the links of nodes that have children."""
    return links_df.join(
        links_df.select(col("parent").alias("node")).distinct(), "node", "semi"
    )


def _join_ancestor(
    df: DataFrame, pointer_col: str, nodes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the node referenced by ``pointer_col`` as struct ``above``. The key may be skewed."""
    lookup_df = nodes_df.select("node", struct("*")).toDF(pointer_col, "above")
    return lookup_join(df, lookup_df, [pointer_col], how)
