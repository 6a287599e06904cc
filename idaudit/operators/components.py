"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.session import reliable_checkpoint


def connected_components(links: DataFrame, files: int | None = None) -> DataFrame:
    """Group the nodes of ``links`` (``a, b``): ``node, root``, the root being the smallest node of its group.

    A node whose only link leads to a smaller one belongs wherever that one
    does, so it is set aside first.  What is left goes through a round that
    hangs the neighbours of each node on the smallest of them, first the larger
    ones and then the smaller ones, which turns groups into stars.  Most nodes
    leave in the first rounds, and only the others are shuffled again.  Minima
    are combined before the shuffle, and a node with very many links is on the
    side of the join that can be split.  Nodes without a link don't appear.
    ``files`` limits the files of each round's table.
    """
    links = reliable_checkpoint(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), files)
    hanging = []
    while not links.isEmpty():
        ends = links.select(F.explode(F.array("a", "b")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("links"))
        marked = reliable_checkpoint(links.join(ends, "a").select("a", "b", (F.col("links") == 1).alias("leaf")), files)
        hanging.append(marked.filter("leaf").select("a", "b"))
        links = marked.filter("not leaf").select("a", "b")
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").filter("b > a or b = least")
        large = hung.select(F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(F.col("a")).alias("a"),
                            F.col("least").alias("b")).filter("a > b")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = reliable_checkpoint(
            small.select("b", "least").filter("b <> least").toDF("a", "b")
            .unionByName(small.select("a", "least").toDF("a", "b")).distinct(), files)
    roots = links.toDF("node", "root")
    # What a node hangs on left in a later round or is a root itself.
    for part in reversed(hanging):
        later = roots.toDF("b", "root")
        roots = reliable_checkpoint(roots.unionByName(
            part.join(later, "b", "left").select(F.col("a").alias("node"), F.coalesce("root", "b").alias("root"))), files)
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
