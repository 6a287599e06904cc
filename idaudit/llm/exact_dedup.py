"""Exact deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries summary per task finds the digests that fill a large share of
all rows.  Their exact counts and winners form a table of at most
``FREQUENT`` rows, which is broadcast; the rows of those texts are decided
where they are read.  All other digests meet in an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

# A digest that holds more than 2 / FREQUENT of all rows is sure to be found.
FREQUENT = 1024


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Misra-Gries counters of one task: at most ``FREQUENT`` digests, each undercounted by rows / FREQUENT at most."""
    counters = pd.Series(dtype="int64")
    for batch in batches:
        counters = counters.add(batch["digest"].value_counts(), fill_value=0).astype("int64")
        if len(counters) > FREQUENT:
            counters = counters - counters.nlargest(FREQUENT + 1).iloc[-1]
            counters = counters[counters > 0]
    yield pd.DataFrame({"digest": list(counters.index), "seen": counters.to_numpy()})


def frequent_digests(digests: DataFrame) -> DataFrame:
    """The digests that may hold more than 2 / FREQUENT of all rows: at most ``FREQUENT`` rows."""
    least = digests.count() / FREQUENT
    return (digests.select("digest").mapInPandas(_summaries, "digest binary, seen long")
            .groupBy("digest").agg(F.sum("seen").alias("seen"))
            .filter(F.col("seen") > least).select("digest"))


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row: the id of the row that stays of its equal texts, and the size of that group.

    Texts are compared whole and unchanged; null counts as an empty text.
    The row with the largest id stays.  A null id is smaller than any other;
    rows that repeat both text and id are copies of one row and are marked
    alike.  Other columns are ignored.  Returns ``id_col, keep_id,
    group_size, kept, text_sha256``.
    """
    digests = reliable_checkpoint(docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest")))
    # At most FREQUENT rows, so the broadcasts below are bounded.
    frequent = F.broadcast(frequent_digests(digests))
    winners = (digests.join(frequent, "digest", "left_semi").groupBy("digest")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = F.broadcast(reliable_checkpoint(winners))
    same = Window.partitionBy("digest")
    rest = (digests.join(winners, "digest", "left_anti")
            .withColumns({"keep_id": F.max("id").over(same), "group_size": F.count(F.lit(1)).over(same)}))
    return (digests.join(winners, "digest").unionByName(rest)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its exact copies."""
    return exact_duplicates(read_table(spark, folder, "documents"))
