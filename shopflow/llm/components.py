"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components", rounds: int | None = None) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it is connected to.

    Returns ``node, component``, one row per node that has a link to another node; nulls and
    links of a node with itself take no part.  Each round lets every node join its smallest
    neighbour and contracts the links accordingly.  Rounds after the first rank nodes by a
    fresh hash, which removes a constant share of the nodes whatever the shape of the graph,
    so long chains take logarithmically many rounds.  The minimum over a hub's links is
    combined before its shuffle, and the joins leave hubs to adaptive skew splitting.

    With ``rounds`` the search ends after so many; a large component may then come in several parts, each
    named after its smallest node.
    """
    links = scratch.table(links.select("a", "b").where("a <> b").distinct(), f"{name}-links-0")
    steps: list[DataFrame] = []
    while len(steps) != rounds and not links.isEmpty():
        turn = len(steps)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if turn == 0:
            joined = both.groupBy("a").agg(F.min("b").alias("b"))
            rep = F.least("a", "b")
        else:
            rank = lambda c: F.xxhash64(F.lit(turn), F.col(c))
            joined = (both.withColumn("r", rank("b")).groupBy("a")
                      .agg(F.min("r").alias("r"), F.min_by("b", "r").alias("b")))
            rep = F.when(F.col("r") < rank("a"), F.col("b")).otherwise(F.col("a"))
        near = joined.select(F.col("a").alias("node"), rep.alias("rep"))
        # the neighbour has joined a smaller one in turn
        beyond = near.select(F.col("node").alias("rep"), F.col("rep").alias("next"))
        step = scratch.table(near.join(beyond, "rep").select("node", F.col("next").alias("rep")), f"{name}-step-{turn}")
        left = step.select(F.col("node").alias("a"), F.col("rep").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("rep").alias("rb"))
        links = scratch.table(
            links.join(left, "a").join(right, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            f"{name}-links-{turn + 1}")
        steps.append(step)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        later = labels.select(F.col("node").alias("rep"), F.col("rep").alias("root"))
        labels = (step.join(later, "rep", "left")
                  .select("node", F.coalesce("root", "rep").alias("rep")))
    labels = scratch.table(labels, f"{name}-labels")
    smallest = labels.groupBy("rep").agg(F.min("node").alias("component"))
    return labels.join(smallest, "rep").select("node", "component")
