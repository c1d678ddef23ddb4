"""Connected components of large graphs given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node``, and ``root``: the smallest node that it is linked with, itself included.

    ``edges`` has ``a`` and ``b``, each link in either direction or both. Every
    round a node takes the smallest root among its neighbours, and then the
    root of that root, so long chains shorten by half. Rounds are written to
    the checkpoint folder; only a count reaches the driver.
    """
    links = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    roots = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")))
    while True:
        near = (
            links.join(roots, links.b == roots.node)
            .groupBy("a").agg(F.min("root").alias("near"))
        )
        closer = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("was"), F.least("root", "near").alias("to"))
        beyond = roots.select(F.col("node").alias("to"), F.col("root").alias("further"))
        moved = cut_lineage(closer.join(beyond, "to").select("node", "was", F.least("to", "further").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return roots
