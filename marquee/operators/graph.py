"""Connected components of graphs given as edge tables.

Components are found by alternating two steps that rewire edges towards each
neighbourhood's smallest node: the large-star step links a node's larger
neighbours to that smallest node, the small-star step does the same for its
smaller neighbours.  Chains shrink geometrically, so the number of rounds
grows with the logarithm of the longest chain.  A popular node's edges are
reduced by partial aggregation; the reduced table is staged and joined back
with a plain join of two scans, which adaptive execution can split.  Staging
in the shared checkpoint folder also keeps the lineage short and lets a lost
executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.staging import new_work_dir, stage_table


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one edge only, to a node that has none."""
    edges, nodes = stars.agg(F.count(F.lit(1)), F.count_distinct("node")).first()
    centres = stars.select(F.col("near").alias("node")).distinct()
    return edges == nodes and centres.join(stars, "node", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``node`` and ``near``, any direction) with its component.

    Returns ``node`` and ``component``, the component's smallest node.  Edges
    of a node to itself keep that node in the result; edges with a null end
    are ignored.
    """
    work_dir = new_work_dir(edges.sparkSession, "components")
    given = stage_table(edges.select("node", "near").dropna().distinct(), f"{work_dir}/given")
    stars, step = given.filter("node <> near"), 0
    while True:
        both = stars.union(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        step += 1
        smallest = stage_table(
            both.groupBy("node").agg(F.min("near").alias("_least")), f"{work_dir}/smallest-{step}"
        )
        large = (
            both.filter("near > node")
            .join(smallest, "node")
            .select(F.col("near").alias("node"), F.least("node", "_least").alias("near"))
            .distinct()
        )
        large = stage_table(large, f"{work_dir}/large-{step}")
        least = stage_table(large.groupBy("node").agg(F.min("near").alias("_least")), f"{work_dir}/least-{step}")
        small = (
            large.join(least, "node")
            .filter("near > _least")
            .select(F.col("near").alias("node"), F.col("_least").alias("near"))
            .union(least)
            .distinct()
        )
        stars = stage_table(small, f"{work_dir}/round-{step}")
        if _settled(stars):
            break
    nodes = given.select("node").union(given.select("near")).distinct()
    return nodes.join(stars, "node", "left").select("node", F.coalesce("near", "node").alias("component"))


def hub_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component, nodes being linked by shared hubs.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and
    ``hub``.  Every member of a hub is linked to the hub's smallest node
    only, so a hub makes as many edges as it has members.
    """
    links = memberships.select("node", "hub")
    centres = stage_table(
        links.groupBy("hub").agg(F.min("node").alias("near")), f"{new_work_dir(nodes.sparkSession, 'hubs')}/centres"
    )
    edges = links.join(centres, "hub").select("node", "near")
    return connected_components(edges.union(nodes.select("node", F.col("node").alias("near"))))
