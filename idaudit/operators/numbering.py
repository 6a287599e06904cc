"""Global 1-based serial numbers in a given order, without a single-task window.

``row_number() over (order by ...)`` with no partition moves every row into
one task.  ``number_rows`` sorts the rows into ranges, writes them to the
reliable checkpoint folder with their place, and adds what all earlier ranges
hold.  ``number_keys`` does the same for rows that stand for several copies
each, which takes a running sum inside every range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idaudit.session import reliable_checkpoint


def _order_exprs(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_keys(keys: DataFrame, order_cols: Sequence[str], count_col: str,
                first_col: str = "first_serial", restart_col: str | None = None) -> DataFrame:
    """Add ``first_col``: 1 + total ``count_col`` of all rows before this one.

    ``keys`` must hold distinct rows; ties in ``order_cols`` are broken by
    the remaining columns so the result is deterministic.  With
    ``restart_col`` numbering starts again at 1 for each of its values (the
    column leads the order, and the offset of each value is subtracted
    through a broadcast table with one row per value).
    """
    lead = [restart_col] if restart_col else []
    rest = [c for c in keys.columns if c not in order_cols and c != count_col and c not in lead]
    order = _order_exprs(lead + list(order_cols) + rest)
    ranged = keys.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)

    in_part = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_before", F.sum(count_col).over(in_part) - F.col(count_col))

    # One row per partition: bounded by the partition count, so a broadcast is safe.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.sum(count_col).alias("_in_part"))
               .withColumn("_offset", F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)))
               .select("_pid", "_offset"))
    out = (local.join(F.broadcast(offsets), "_pid")
           .withColumn(first_col, (F.col("_offset") + F.col("_before") + 1).cast("bigint"))
           .drop("_pid", "_offset", "_before"))
    if restart_col:
        # One row per restart value (a handful of ID types), so a broadcast is safe.
        starts = out.groupBy(restart_col).agg((F.min(first_col) - 1).alias("_start"))
        out = (out.join(F.broadcast(starts), restart_col)
               .withColumn(first_col, (F.col(first_col) - F.col("_start")).cast("bigint")).drop("_start"))
    return out


def number_rows(df: DataFrame, order_cols: Sequence[str], serial_col: str = "serial_no",
                restart_col: str | None = None) -> DataFrame:
    """Every row of ``df`` with a serial number 1..N following ``order_cols``.

    Rows that tie there are ordered by their other columns.  With
    ``restart_col`` numbering starts again at 1 for each of its values, of
    which there must be few.

    One shuffle sorts the rows into ranges, and they are written with their
    place in it.  The number of rows in all ranges before gives each range its
    first serial: one row per partition, which is broadcast.
    """
    lead = [restart_col] if restart_col else []
    order = _order_exprs(lead + list(order_cols) + [c for c in df.columns if c not in order_cols and c not in lead])
    # The id comes last, so that a large group of equal rows is dealt over several ranges.
    placed = (df.withColumn("_row", F.monotonically_increasing_id())
              .repartitionByRange(*order, F.col("_row")).sortWithinPartitions(*order).drop("_row")
              .withColumn("_place", F.monotonically_increasing_id()))
    # The place holds the partition in its upper bits and the row's index in the lower 33.
    written = reliable_checkpoint(placed.select("*", F.shiftright("_place", 33).alias("_pid"))
                                  .withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1)))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (written.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    out = (written.join(F.broadcast(offsets), "_pid")
           .withColumn(serial_col, F.col("_offset") + F.col("_place") + 1).drop("_pid", "_offset", "_place"))
    if restart_col:
        starts = out.groupBy(restart_col).agg((F.min(serial_col) - 1).alias("_start"))
        out = (out.join(F.broadcast(starts), restart_col)
               .withColumn(serial_col, F.col(serial_col) - F.col("_start")).drop("_start"))
    return out.select(*df.columns, serial_col)
