"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task takes at least, so that small rounds do not leave thousands of tiny files.
LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has columns a and b (long). Returns node, component, one row for
    each node except those that are the smallest of their component. Each round
    points every node at the smallest neighbour it knows; long chains shorten
    by about half a round, and a state written to the shared checkpoint folder
    after each round keeps lineage short. Links of one heavily linked node meet in
    one join key; adaptive execution splits that key when it is large.
    """
    cores = links.sparkSession.sparkContext.defaultParallelism
    edges = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.selectExpr("a AS node", "b AS component")
        state = now
        tasks = max(cores, now[0] // LINKS_PER_TASK)
        # Larger neighbours of each node move to the smallest node around it.
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").coalesce(tasks)
        # Then the smaller neighbours of each node, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        edges = small.unionByName(least.selectExpr("a", "m AS b")).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
