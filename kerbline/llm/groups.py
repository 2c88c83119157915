"""Group deduplicated rows into connected components, each represented by its first member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.components import connected_components
from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize


def find_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `(node, first)` with an edge `(a, b)`, return the minimum `first` in its component as `leader`.

    Partial aggregation and a salted join avoid collecting a whole component in one task.
    """
    node_components = materialize(
        nodes.select("node", "first").join(connected_components(edges), "node"),
        "linked",
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return lookup_join(
        node_components, representatives, ["component"], salt_by=["node"], salts=2
    ).select("node", "leader")
