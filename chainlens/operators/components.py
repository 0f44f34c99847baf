"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: node, component. ``links``: node, other.

    Each round takes the smallest component among neighbours and then that component's own one,
    which doubles the reach, until nothing changes.
    """
    both = written(links.unionByName(links.select(F.col("other").alias("node"),
                                                  F.col("node").alias("other"))), "links")
    found = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    while True:
        found = written(found, "components")
        near = (both.join(found.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        above = found.select(F.col("node").alias("component"), F.col("component").alias("above"))
        following = written(
            found.join(near, "node").join(above, "component")
            .select("node", F.least("near", "above").alias("component"),
                    (F.least("near", "above") < F.col("component")).alias("moved")), "components")
        if following.where("moved").isEmpty():
            return found
        found = following.drop("moved")
