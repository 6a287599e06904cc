"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of its source's words up to and including it, divided by
the source's target; a source that is repeated goes on counting in its next
pass.  Sorting all documents by that time interleaves the sources in the
wanted proportions, and cutting the order at the total budget leaves each
source near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.llm.running import running_total, shuffled_stretch, stretch_of
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

WEIGHTS = (5, 2, 1)
# Words in the mix as a share of all words, and how often a source may be repeated.
BUDGET = 1.5
MAX_PASSES = 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_queue(source: Column) -> Column:
    """A key that is never null and sorts sources by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: ``queue, source_size, target, until``.

    Sources in order of ``queue`` get ``weights``, repeating, and share
    ``budget`` times all words.  No target exceeds ``max_passes`` times its
    source; what is over is shared by weight among the others.  That leaves
    one level of words per unit of weight for all sources under their
    limit.  Sorted by limit per weight, the level is the largest of what
    remains at each source if all before it are at their limits.

    ``until`` is a time by which the budget is surely spent, equal for all
    sources.  Those at their limit are through at time 1, and each other one
    is behind its target by less than the documents between two points of its
    order, for which its largest ``stretch`` stands: rows that repeat an id are
    taken together, but never leave their stretch.
    """
    sources = (sized.groupBy("queue", "stretch").agg(F.sum("size").alias("size"))
               .groupBy("queue").agg(F.sum("size").alias("source_size"), F.max("size").alias("largest")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy("queue")) - 1) % len(weights) + 1)
    total = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "queue")
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(max_passes))
            .withColumn("level", (F.sum("source_size").over(total) * budget
                                  - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0.0)))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.least("limit", F.max("level").over(total) * F.col("weight")))
            .withColumn("open", F.col("target") < F.col("limit"))
            .select("queue", "source_size", "target", F.coalesce(
                F.sum(F.when(F.col("open"), F.col("largest"))).over(total)
                / F.nullif(F.sum(F.when(F.col("open"), F.col("target"))).over(total), F.lit(0.0)), F.lit(0.0)).alias("behind"))
            .select("queue", "source_size", "target", (F.col("behind") * 1.001 + 1.001).alias("until")))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
            max_passes: int = MAX_PASSES, text_col: str = "text", source_col: str = "source",
            id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: ``id_col, size, source_size, target, taken,
    passes``.  ``passes`` is the number of times the document is in the mix
    (0 to ``max_passes``) and ``taken`` the words that makes.  The order
    inside a source depends on ``id_col`` and ``seed`` alone, so reruns agree;
    rows that repeat an id stand together and are taken alike.  Null sources
    form a source of their own, and null texts are empty.  A source without
    words has target 0 and its documents are left out.
    """
    sized = reliable_checkpoint(docs.select(
        F.col(id_col).alias("id"), source_queue(F.col(source_col)).alias("queue"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("place")))
    placed = sized.withColumn("stretch", shuffled_stretch(F.col("place")))
    targets = source_targets(placed, weights, budget, max_passes)
    queued = running_total(placed, "size", "stretch",
                           ["place"], within=["queue"], name="queued").drop("stretch")
    queued = reliable_checkpoint(queued.join(targets, "queue"))

    def finish(done: Column) -> Column:
        return F.when(F.col("target") > 0, (done * F.col("source_size") + F.col("queued")) / F.col("target"))

    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    served = (queued.select("queue", "place", "size", "source_size", "target", "until", "queued", passes.alias("done"))
              .select("queue", "place", "size", "until", finish(F.col("done")).alias("finish"))
              .filter("finish <= until"))
    served = running_total(served.withColumn("stretch", stretch_of(F.col("finish") / F.col("until"))),
                           "size", "stretch", ["finish"], name="mixed")
    # The latest finish time inside the budget: one row.
    last = (served.filter(F.col("mixed") <= F.lit(budget) * sized.agg(F.sum("size")).scalar())
            .agg(F.max("finish")).scalar())
    taken = sum((F.coalesce((finish(F.lit(done)) <= F.col("last")).cast("long"), F.lit(0))
                 for done in range(max_passes)), F.lit(0).cast("long"))
    return (queued.withColumn("last", last).withColumn("passes", taken)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("passes")).alias("taken"), "passes"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it (see ``mixture``)."""
    often = (mixture(docs, id_col=id_col, **options).filter("passes > 0")
             .groupBy(F.col(id_col).alias("id")).agg(F.max("passes").alias("passes")))
    # The row travels as one column, so that its column names can't clash.
    return (docs.select(F.struct("*").alias("doc"))
            .join(often.hint("shuffle_hash"), F.col("doc")[id_col].eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes"))))
            .select("doc.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document stands in the training mix, with its source's target."""
    return mixture(read_table(spark, folder, "documents"))
