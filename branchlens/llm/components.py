"""Connected components of a large graph by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import settle


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b); the root is the smallest
    node of the component.

    Each round hooks every node to its smallest neighbour, follows the hooks to
    their ends and contracts the graph, so chains and stars take few rounds.
    """
    links = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links, roots = settle(links, "links"), None
    while roots is None or not links.isEmpty():
        hooks = settle(links.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")), "hooks")
        moved = True
        while moved:
            ends = hooks.select(F.col("a").alias("to"), F.col("to").alias("end"))
            hooks = settle(hooks.join(ends, "to").select("a", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")), "hooks")
            moved = not hooks.filter("moved").isEmpty()
        hooks = hooks.select("a", "to")
        if roots is None:
            roots = hooks.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            ends = hooks.select(F.col("a").alias("root"), F.col("to").alias("end"))
            roots = settle(roots.join(ends, "root", "left").select("node", F.coalesce("end", "root").alias("root")), "roots")
        left = links.join(hooks.select("a", F.col("to").alias("x")), "a")
        both = left.join(hooks.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        links = settle(both.filter("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return roots
