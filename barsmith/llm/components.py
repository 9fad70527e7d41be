"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import materialize


def _star(links: DataFrame, keep: str) -> DataFrame:
    """Relink every node's neighbours to the smallest node of its neighbourhood.

    ``links`` holds each link once per direction that matters (``node``,
    ``other``); ``keep`` selects the neighbours that move.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    return links.join(lowest, "node").where(keep).select(F.col("other").alias("a"), F.col("lowest").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, root)``.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Rounds
    alternate two relinking steps (neighbours above a node, then a node and
    its neighbours below it) until every node points at its component's
    smallest node; the number of rounds grows with the logarithm of the
    component size.  Each round is written to the shared folder, so lineage
    stays short and a lost executor re-reads files.  Self links, repeated
    links and NULL ends are ignored; nodes without links do not appear.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = materialize(links, "links")
    while True:
        both = links.selectExpr("a AS node", "b AS other").union(links.selectExpr("b AS node", "a AS other"))
        above = _star(both, "other > node").distinct()
        # The lower end of a link keeps pointing at the smallest neighbour too.
        down = above.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        lowest = down.groupBy("node").agg(F.min("other").alias("lowest"))
        moved = down.join(lowest, "node").select(F.explode(F.array("node", "other")).alias("a"), F.col("lowest").alias("b"))
        relinked = materialize(moved.where("a != b").distinct(), "links")
        changed = relinked.exceptAll(links).limit(1).count() or links.exceptAll(relinked).limit(1).count()
        links = relinked
        if not changed:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
