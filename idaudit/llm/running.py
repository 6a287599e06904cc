"""Running totals over a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stretches that an order is cut into.  Constant, so that the table of their
# sums stays small whatever the number of rows.
STRETCHES = 4096


def stretch_of(share: Column) -> Column:
    """The stretch of a position given as a share of the whole order (0 to 1)."""
    return F.greatest(F.lit(0), F.least(F.lit(STRETCHES - 1), F.floor(share * STRETCHES))).cast("int")


def shuffled_stretch(key: Column) -> Column:
    """The stretch of a 64-bit hash when rows are ordered by that hash."""
    return F.shiftright(key, 52).cast("int") + F.lit(STRETCHES // 2)


def running_total(df: DataFrame, value: str, stretch: str, order: Sequence[str],
                  within: Sequence[str] = (), name: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one.

    ``stretch`` is a column that cuts the order into at most ``STRETCHES``
    parts: every row of a lower stretch comes before every row of a higher
    one.  Sums per stretch give each stretch its start; a window adds up
    inside it.  Rows that tie in ``order`` get the same total, which includes
    all of them.  The columns ``within`` (never null) restart the total.
    """
    within = list(within)
    keys = [*within, stretch]
    earlier = Window.partitionBy(*within).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if len(order) > 1:
        inside = Window.partitionBy(*keys).orderBy(F.struct(*order)).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)
    return (df.join(starts, keys)
            .withColumn(name, F.col("_start") + F.sum(value).over(inside)).drop("_start"))
