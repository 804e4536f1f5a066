"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.sources.sinks import written
from flowlens.sources.tables import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named after its smallest node.

    Each round gives every node the smallest name among its neighbours and
    then that name's own name, so chains shrink by half or more. Rounds are
    stored; nothing but whether names still change reaches the driver.
    """
    folder, turn = run_folder(links.sparkSession, "components"), 0
    both = written(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/links")
    names = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), f"{folder}/0")
    while True:
        turn += 1
        heard = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = names.join(heard, names["node"] == heard["a"]).select("node", "component", F.least("component", "heard").alias("next"))
        jumped = nearer.join(names.select(F.col("node").alias("next"), F.col("component").alias("beyond")), "next", "left")
        moved = written(jumped.select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") != F.col("component")).alias("changed")), f"{folder}/{turn}")
        names = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return names
