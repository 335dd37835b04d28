"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshop.llm.rows import written
from reelshop.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                          F.struct(F.col("b").alias("u"), F.col("a").alias("v"))
                                          )).alias("e")).select("e.u", "e.v")


def _hook(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node next to it."""
    lowest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = pairs.join(lowest, "u")
    if larger:
        found = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        found = joined.select(F.explode(F.array("v", "u")).alias("a"), F.col("m").alias("b"))
    return found.where("a != b").distinct()


def shortened(edges: DataFrame, steps: float = float("inf")) -> DataFrame:
    """Edges ``(a, b)`` with ``a > b`` that connect the same nodes as ``edges(a, b)``, by shorter ways.

    Every step hooks neighbours to the smallest node in reach (alternating "large star"
    and "small star" steps), so a chain of n nodes needs about log(n) steps until each node
    has one edge, to its component's smallest node. Fewer ``steps`` may leave longer ways. Each step is
    checkpointed to the shared folder, which keeps the plan short and survives lost
    executors. No component is gathered in one task. The given edges are read twice.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a != b")
    before, state = None, {}
    while state != before and state.get("rows") != 0 and steps > 0:
        before, steps = state, steps - 1
        stars = _hook(_both_ways(edges), larger=True)
        edges, state = written(_hook(stars.select(F.col("a").alias("u"), F.col("b").alias("v")), larger=False),
                               digest=F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return edges


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the component's smallest node.

    An empty edge table gives no rows.
    """
    edges = shortened(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b").distinct()))
