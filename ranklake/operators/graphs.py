"""Graph algorithms implemented with joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ranklake.operators.joins import join_lookup
from ranklake.sources.scratch import create_scratch_folder, materialize
from ranklake.sources.tables import create_small_dataframe

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The steps never increase the edge count, and shorten paths by a factor in each iteration.
    """
    pairs_df = edges.toDF("a", "b").filter(col("a") != col("b"))
    links_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    scratch_dir = create_scratch_folder(edges.sparkSession, "components")
    links_df = materialize(links_df.distinct(), str(scratch_dir))
    while not _is_star_forest(links_df):
        previous_dir = scratch_dir
        scratch_dir = create_scratch_folder(edges.sparkSession, "components")
        links_df = materialize(
            _small_star(_large_star(links_df)).distinct(), str(scratch_dir)
        )
        previous_dir.remove()
    return links_df


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node"), col("root").alias("neighbour"))
    backward = struct(col("root").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        join_lookup(edges, min_neighbour_df, ["root"], "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return join_lookup(edges, min_neighbour_df, ["node"]).select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("has_lesser"),
        )
    )
    return degrees_df.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over edges with `source`, `target` and a positive `weight`.

    Returns `node`, `weight_in`, `weight_out` and `score`. Scores are initialized uniformly and always sum to 1.
    The scores of dangling nodes (no outgoing edges) are redistributed uniformly across all nodes.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(spark, "page-rank")
    edges = materialize(edges, str(scratch_dir / "edges"))
    endpoints_df = edges.unpivot("weight", ["source", "target"], "end", "node")
    nodes_df = materialize(
        endpoints_df.groupBy("node").agg(
            F.sum(when(col("end") == "target", col("weight")).otherwise(0)).alias(
                "weight_in"
            ),
            F.sum(when(col("end") == "source", col("weight")).otherwise(0)).alias(
                "weight_out"
            ),
        ),
        str(scratch_dir / "nodes"),
    )
    node_count = max(nodes_df.count(), 1)

    # Teleport and dangling-node mass goes to a virtual node (null ID) whose rank is shared equally by all nodes.
    # Its transitions are therefore the average over all nodes, and each iteration needs only one join and one sum.
    edge_transitions_df = join_lookup(
        edges.withColumnRenamed("source", "node"), nodes_df, ["node"]
    ).select(
        "node", "target", (damping * col("weight") / col("weight_out")).alias("share")
    )
    teleport_df = nodes_df.select(
        "node", lit(None), when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    node_transitions_df = edge_transitions_df.union(teleport_df)
    virtual_transitions_df = node_transitions_df.groupBy(lit(None), "target").agg(
        F.sum("share") / node_count
    )
    transitions_df = materialize(
        node_transitions_df.union(virtual_transitions_df), str(scratch_dir / "shares")
    )

    ranks_df = create_small_dataframe(
        spark,
        [(None, 1.0)],
        f"{nodes_df.select('node').schema.toNullable().toDDL()}, held double",
    )
    for iteration in range(1, iterations + 1):
        contributions_df = join_lookup(transitions_df, ranks_df, ["node"])
        ranks_df = contributions_df.groupBy(col("target").alias("node")).agg(
            F.sum(col("share") * col("held")).alias("held")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            ranks_df = materialize(ranks_df, str(scratch_dir / f"step-{iteration}"))
    virtual_rank = ranks_df.filter(col("node").isNull()).select("held").scalar()
    score = zeroifnull("held") + virtual_rank / node_count
    return join_lookup(nodes_df, ranks_df, ["node"], "left").select(
        "node", "weight_in", "weight_out", score.alias("score")
    )
