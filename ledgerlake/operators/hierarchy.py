"""Walking a parent-pointer tree (the category tree) by pointer jumping.

Each node starts with its own one-element path and a pointer to its parent.
In every round a node whose chain is still open adopts the path of the node
its pointer names, so the covered distance doubles and a chain of depth ``d``
is resolved in about ``log2(d)`` rounds of one self-join each. A chain that
reaches a parent id missing from the table, or that revisits a node (a
cycle), yields nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def tree_paths(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Per node: ``root_id``, ``depth`` (edges to the root) and ``path`` ('root/.../node').

    The result of every round is checkpointed to the shared folder, which cuts
    the lineage of the iterative self-join.
    """
    spark: SparkSession = nodes.sparkSession
    checkpoint_root(spark)
    state = nodes.select(F.col(node_col).alias("node"), F.array(F.col(node_col)).alias("path"),
                         F.col(parent_col).alias("next"), F.lit(0).alias("depth"),
                         F.lit(False).alias("broken"))
    ids = nodes.select(F.col(node_col).alias("_id")).distinct()
    open_rows = F.col("next").isNotNull() & ~F.col("broken")
    # Ends by itself: paths double in every round, and a cycle is marked broken.
    while not state.filter(open_rows).isEmpty():
        parent = state.select(F.col("node").alias("p_node"), F.col("path").alias("p_path"),
                              F.col("next").alias("p_next"), F.col("depth").alias("p_depth"),
                              F.col("broken").alias("p_broken"))
        stepped = (state.join(parent, open_rows & (F.col("next") == F.col("p_node")), "left")
                   .join(ids, F.col("next") == F.col("_id"), "left"))
        jumped = F.col("p_node").isNotNull()
        missing = open_rows & F.col("_id").isNull()
        new_path = F.when(jumped, F.concat(F.col("p_path"), F.col("path"))).otherwise(F.col("path"))
        state = stepped.select(
            "node",
            new_path.alias("path"),
            F.when(jumped, F.col("p_next")).otherwise(F.col("next")).alias("next"),
            F.when(jumped, F.col("p_depth") + 1 + F.col("depth")).otherwise(F.col("depth")).alias("depth"),
            (F.col("broken") | missing | (jumped & F.col("p_broken"))
             | (F.size(F.array_distinct(new_path)) < F.size(new_path))).alias("broken"),
        ).checkpoint()
    ok = ~F.col("broken") & F.col("next").isNull()
    return state.select(
        F.col("node").alias(node_col),
        F.when(ok, F.col("path")[0]).alias("root_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.transform("path", lambda x: x.cast("string")), "/")).alias("path"),
    )


def covered_nodes(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Pairs ``ancestor, node``: every node with itself and with all nodes that its ancestors' chain leads to.

    Nodes of a cycle cover each other, and parents missing from the table cover nothing. Known reaches are joined with
    each other until none is new, so a chain of depth ``d`` takes about ``log2(d)`` rounds.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col(node_col).alias("ancestor")).distinct()
    links = nodes.select(F.col(parent_col).alias("ancestor"), F.col(node_col).alias("node")).join(ids, "ancestor")
    reach, known = links.unionByName(ids.withColumn("node", F.col("ancestor"))).distinct().checkpoint(), 0
    while (size := reach.count()) > known:
        known = size
        further = reach.select("ancestor", F.col("node").alias("_via")).join(
            reach.select(F.col("ancestor").alias("_via"), "node"), "_via")
        reach = further.select("ancestor", "node").distinct().checkpoint()
    return reach
