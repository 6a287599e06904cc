"""Duplicate detection over numbered ID records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.functions.combos import bit_of, check_names, mask_label, mask_size, mask_union
from idaudit.operators.numbering import number_rows
from idaudit.operators.skew import HOT_KEY_ROWS, split_hot_join

RECORD_ORDER = ("entity_rank", "line_no")


def numbered_records(present: DataFrame, order_cols: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Present records with their ``serial_no``; exact copies get consecutive numbers."""
    return number_rows(present, order_cols)


def per_id_stats(records: DataFrame, names: Sequence[str] | None = None,
                 entity_col: str = "entity") -> DataFrame:
    """Per ID: ``occurrences`` (records, copies included), ``first_serial``, and
    ``mask`` of the entities holding it when ``names`` is given."""
    aggs = [F.count(F.lit(1)).alias("occurrences"), F.min("serial_no").alias("first_serial")]
    if names is not None:
        aggs.append(mask_union(bit_of(entity_col, check_names(names)), len(names)).alias("mask"))
    return records.groupBy("id_value").agg(*aggs)


def with_flags(records: DataFrame, stats: DataFrame, keys: Sequence[str] = ("id_value",),
               hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Attach per-ID statistics, ``duplicated`` and ``duplicated_serial_no`` to numbered records.

    IDs on more than ``hot_threshold`` records (placeholders) are joined by
    broadcast, the rest by a shuffle join, so no hot ID sits in one task.
    """
    return (split_hot_join(records, stats, keys, "occurrences", threshold=hot_threshold)
            .withColumn("duplicated", F.col("occurrences") > 1)
            .withColumn("duplicated_serial_no", F.when(F.col("occurrences") > 1, F.col("first_serial"))))


def flag_duplicates(records: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Numbered records with what their ID's other records say about them (see ``with_flags``)."""
    return with_flags(records, per_id_stats(records, names))


def entity_columns(names: Sequence[str], only_first: bool = False) -> list:
    """``entity_count`` and ``entities`` from ``mask``; on the first record only if asked."""
    count = mask_size("mask", len(names)).cast("bigint")
    label = mask_label("mask", names)
    if only_first:
        first = F.col("serial_no") == F.col("first_serial")
        count, label = F.when(first, count), F.when(first, label)
    return [count.alias("entity_count"), label.alias("entities")]


def within_table_duplicates(df: DataFrame, table_name: str, bvn_col: str, cust_col: str) -> DataFrame:
    """BVN values on two or more rows, per (BVN, customer) pair with its row count.

    Values compare exactly as stored; null BVNs are ignored.
    """
    pairs = (df.filter(F.col(bvn_col).isNotNull())
             .groupBy(F.col(bvn_col).cast("string").alias("bvn"), F.col(cust_col).cast("string").alias("customer_id"))
             .agg(F.count(F.lit(1)).alias("count")))
    repeated = (pairs.groupBy("bvn").agg(F.sum("count").alias("_rows"), F.count(F.lit(1)).alias("_pairs"))
                .filter(F.col("_rows") > 1))
    return (split_hot_join(pairs, repeated.select("bvn", "_pairs"), ["bvn"], "_pairs", "left_semi")
            .select(F.lit(table_name).alias("table_name"), "bvn", "customer_id", F.col("count").cast("bigint")))
