"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sensorloom.operators.skew import skew_safe_join
from sensorloom.scratch import new_scratch_path


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. The number of iterations is logarithmic in the longest path.
    Adjacency lists are never collected: minima are aggregated map-side, and adaptive execution splits skewed joins.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = _stored(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return skew_safe_join(edges, min_neighbours, ["node"], "inner").select(
        source_node.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").count() == 0


def _stored(edges: DataFrame) -> DataFrame:
    """Materialize to Parquet for accurate size statistics. A checkpoint would keep an estimate that each join inflates."""
    path = new_scratch_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)
