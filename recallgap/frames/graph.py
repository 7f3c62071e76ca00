"""Connected components on DataFrames."""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap.folders import TempFolderManager
from recallgap.frames.scratch import materialize, new_scratch_path


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among it and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.where(F.col("a") != F.col("b")).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace every node with its leader and return the remaining edges."""
    for endpoint, other_endpoint in [("a", "b"), ("b", "a")]:
        edges = edges.join(
            leaders.withColumnRenamed("node", endpoint), endpoint
        ).select(F.col("component").alias(endpoint), other_endpoint)
    return _simplify_edges(edges)


def _run_contraction_passes(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the node-to-leader mapping of each contraction pass until no edges remain.

    Edges are written to Parquet and read back instead of checkpointed. A checkpoint preserves the
    plan's size estimate, which the joins would cube on every pass until query planning stalls.
    """
    spark = edges.sparkSession
    temp_folders = TempFolderManager(spark)
    previous_path = None
    for iteration in count():
        edges_path = temp_folders.claim(new_scratch_path(spark, "edges"))
        edges.write.parquet(edges_path)
        if previous_path:
            temp_folders.remove(previous_path)
        edges = spark.read.schema(edges.schema).parquet(edges_path)
        previous_path = edges_path
        if edges.isEmpty():
            temp_folders.remove(edges_path)
            return
        leaders = materialize(_elect_leaders(edges, seed=iteration // 2))
        yield leaders
        edges = _contract_edges(edges, leaders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an edge (`a`, `b`).

    Each component is identified by one of its nodes. Uses randomised contraction (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020): every pass merges each node into
    a leader, which shrinks the graph by a constant factor on average, so even a long chain takes
    a logarithmic number of passes. Adjacency lists are never collected, so high-degree nodes are
    safe. Each hash seed is used for two passes, the number needed to collapse a star graph.
    """
    leaders_by_pass = list(_run_contraction_passes(_simplify_edges(edges)))
    if not leaders_by_pass:
        return edges.select("a", "b").limit(0).toDF("node", "component")
    components = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        joined = leaders.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def with_component(
    nodes: DataFrame, edges: DataFrame, node_cols: Sequence[str]
) -> DataFrame:
    """Add a `component` column, given edges whose endpoints are structs of `node_cols`.

    An isolated node forms its own component.
    """
    components = connected_components(edges).select("node.*", "component")
    joined = nodes.join(components, list(node_cols), "left")
    return joined.withColumn("component", F.coalesce("component", F.struct(*node_cols)))
