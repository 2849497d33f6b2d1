"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with the minimum node id in its component.

    Each iteration finds edges whose endpoints have different labels and maps each label to its
    smallest adjacent label. Mappings are resolved by pointer doubling, so even a long chain needs
    only a logarithmic number of steps. Each step is materialized to truncate the query plan.
    """
    edges = edges.toDF("node", "other")
    undirected = edges.union(edges.select("other", "node"))
    labels = undirected.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("label")
    )
    while True:
        labels = materialize(labels, "components")
        edge_labels = undirected.join(labels, "node").join(
            labels.toDF("other", "target"), "other"
        )
        mismatched = edge_labels.where(F.col("target") < F.col("label"))
        parents = materialize(
            mismatched.groupBy("label").agg(F.min("target").alias("target"))
        )
        if parents.isEmpty():
            return labels
        resolved = labels.join(_resolve_to_roots(parents), "label", "left")
        labels = resolved.select("node", F.coalesce("target", "label").alias("label"))


def _resolve_to_roots(parents: DataFrame) -> DataFrame:
    while True:
        hops = parents.join(parents.toDF("target", "further"), "target", "left")
        if hops.where(F.col("further").isNotNull()).isEmpty():
            return parents
        parents = materialize(
            hops.select("label", F.coalesce("further", "target").alias("target"))
        )
