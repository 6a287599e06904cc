"""Shared pieces of the table profile: column kinds, long form, exact ranks.

Statistics over many columns are computed on a *long* table
``(column, value)`` so that one aggregation (one shuffle) serves every
column, instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idaudit.operators.numbering import number_keys

NUMERIC = "numeric"
BOOLEAN = "boolean"
DATETIME = "datetime"
STRING = "string"
OTHER = "other"

# Categorical string columns have at most this many distinct values.
CATEGORICAL_MAX_DISTINCT = 50


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return NUMERIC
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    return OTHER


def columns_of(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == kind]


def q(name: str) -> Column:
    """Column by exact name (names may hold dots or spaces)."""
    return F.col(f"`{name}`")


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def finite_value(df: DataFrame, name: str) -> Column:
    """The value as DOUBLE when it is non-null and finite, else null."""
    c = q(name).cast("double")
    if is_floating(df, name):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(math.inf)), c)
    return c


def long_form(df: DataFrame, names: Sequence[str], value: Callable[[str], Column],
              keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``names`` into rows ``(column, value)``; ``value`` builds each column's value."""
    if not names:
        raise ValueError("no columns to stack")
    items = F.array(*[F.struct(F.lit(n).alias("column"), value(n).alias("value")) for n in names])
    return df.select(*keep, F.explode(items).alias("_l")).select(*keep, "_l.column", "_l.value")


def stack_row(wide: DataFrame, names: Sequence[str], fields: dict[str, Callable[[int, str], Column]]) -> DataFrame:
    """Turn a one-row aggregate into one row per column name.

    ``fields`` maps output field name to a function of (index, column name)
    returning the expression over the wide row.
    """
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), *[f(i, n).alias(k) for k, f in fields.items()])
        for i, n in enumerate(names)])).alias("_s")).select("_s.*")


def ranked_values(long_df: DataFrame) -> DataFrame:
    """Distinct ``(column, value)`` with ``copies`` and ``first`` (1-based rank of its
    first copy among the column's sorted values); nulls dropped.

    The numbering is distributed (range partitioning and prefix sums), so a
    column with billions of distinct values never sits in one task.
    """
    counts = (long_df.filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("copies")))
    return number_keys(counts, ["value"], "copies", "first", restart_col="column")


def average_rank() -> Column:
    """Mean rank of tied values: ``first + (copies - 1) / 2``."""
    return F.col("first") + (F.col("copies") - 1) / 2.0


def exact_quantiles(long_df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation: ``(column, p, value)``.

    For n sorted values x0..x(n-1), h = p*(n-1) and the quantile is
    x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).  The two order
    statistics are read from the ranked distinct values, whose per-column
    targets (a few rows per column) are broadcast.
    """
    ranked = ranked_values(long_df)
    sizes = ranked.groupBy("column").agg(F.sum("copies").alias("n"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = (sizes.select("column", "n", F.explode(probs).alias("p"))
               .withColumn("h", F.col("p") * (F.col("n") - 1))
               .withColumn("r_lo", F.floor("h") + 1).withColumn("r_hi", F.ceil("h") + 1)
               .withColumn("frac", F.col("h") - F.floor("h")))
    last = F.col("first") + F.col("copies") - 1
    hit_lo = (F.col("first") <= F.col("r_lo")) & (F.col("r_lo") <= last)
    hit_hi = (F.col("first") <= F.col("r_hi")) & (F.col("r_hi") <= last)
    # One row per (column, probability): bounded by the column count, so broadcast.
    picked = (ranked.join(F.broadcast(targets), "column")
              .filter(hit_lo | hit_hi)
              .groupBy("column", "p", "frac")
              .agg(F.max(F.when(hit_lo, F.col("value"))).alias("v_lo"),
                   F.max(F.when(hit_hi, F.col("value"))).alias("v_hi")))
    return picked.select("column", "p", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
                         .alias("value"))
