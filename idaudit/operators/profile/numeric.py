"""Numeric column statistics: moments, quantiles, deviation, histograms, 2-D bins.

Statistics use the column's non-null finite values; counts of zeros,
negatives and infinities use every non-null value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idaudit.operators.profile.base import (exact_quantiles, finite_value, long_form, q, stack_row)

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_NAMES = ("q05", "q25", "q50", "q75", "q95")
BINS = 10


def _moments(n: Column, var_pop_skew: Column, kurt_pop: Column) -> tuple[Column, Column]:
    """Sample-adjusted skewness and excess kurtosis from Spark's population values."""
    skew = F.when(n > 2, F.sqrt(n * (n - 1)) / (n - 2) * var_pop_skew)
    kurt = F.when(n > 3, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * kurt_pop + 6))
    return skew, kurt


def numeric_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One aggregation over all numeric columns, stacked to one row per column."""
    aggs = []
    for i, n in enumerate(names):
        v = finite_value(df, n)
        raw = q(n).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.sum(v).alias(f"s{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.var_samp(v).alias(f"vr{i}"), F.skewness(v).alias(f"sk{i}"), F.kurtosis(v).alias(f"ku{i}"),
                 F.count_if(raw == 0).alias(f"z{i}"), F.count_if(raw < 0).alias(f"ng{i}"),
                 F.count_if(F.abs(raw) == F.lit(math.inf)).alias(f"inf{i}")]
    wide = df.agg(*aggs)

    def c(prefix):
        return lambda i, _n: F.col(f"{prefix}{i}")

    def pos_var(i):
        return F.col(f"vr{i}") > 0

    def skew(i, _n):
        return _moments(F.col(f"n{i}").cast("double"), F.col(f"sk{i}"), F.col(f"ku{i}"))[0].cast("double")

    def kurt(i, _n):
        return _moments(F.col(f"n{i}").cast("double"), F.col(f"sk{i}"), F.col(f"ku{i}"))[1].cast("double")

    return stack_row(wide, names, {
        "count": lambda i, _n: F.col(f"n{i}").cast("bigint"),
        "min": c("mn"), "max": c("mx"),
        "range": lambda i, _n: F.col(f"mx{i}") - F.col(f"mn{i}"),
        "sum": c("s"), "mean": c("m"),
        "std": lambda i, _n: F.when(F.col(f"n{i}") > 1, F.col(f"sd{i}")),
        "variance": lambda i, _n: F.when(F.col(f"n{i}") > 1, F.col(f"vr{i}")),
        "cv": lambda i, _n: F.when((F.col(f"n{i}") > 1) & (F.col(f"m{i}") != 0), F.col(f"sd{i}") / F.col(f"m{i}")),
        "skewness": lambda i, n: F.when(pos_var(i), skew(i, n)),
        "kurtosis": lambda i, n: F.when(pos_var(i), kurt(i, n)),
        "zeros": lambda i, _n: F.col(f"z{i}").cast("bigint"),
        "negatives": lambda i, _n: F.col(f"ng{i}").cast("bigint"),
        "infinites": lambda i, _n: F.col(f"inf{i}").cast("bigint"),
    })


def finite_long(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(column, value)`` of every non-null finite numeric value."""
    return long_form(df, names, lambda n: finite_value(df, n)).filter(F.col("value").isNotNull())


def quantiles(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exact 5/25/50/75/95 % quantiles and IQR per column (null when no values)."""
    got = exact_quantiles(finite_long(df, names), QUANTILES)
    wide = got.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(nm)
                                       for p, nm in zip(QUANTILES, QUANTILE_NAMES)])
    base = df.sparkSession.createDataFrame([(n,) for n in names], "column string")
    return (base.join(wide, "column", "left")
            .withColumn("iqr", F.col("q75") - F.col("q25")))


def mad(df: DataFrame, names: Sequence[str], medians: DataFrame | None = None) -> DataFrame:
    """Median and median absolute deviation from it, per column (exact).

    ``medians`` (``column``, ``median``) may come from ``quantiles`` to save
    one ranking pass.
    """
    values = finite_long(df, names)
    if medians is None:
        medians = exact_quantiles(values, [0.5]).select("column", F.col("value").alias("median"))
    medians = medians.filter(F.col("median").isNotNull())
    # One row per column, so the broadcast is bounded by the column count.
    deviations = (values.join(F.broadcast(medians), "column")
                  .select("column", F.abs(F.col("value") - F.col("median")).alias("value")))
    mads = exact_quantiles(deviations, [0.5]).select("column", F.col("value").alias("mad"))
    base = df.sparkSession.createDataFrame([(n,) for n in names], "column string")
    return base.join(medians, "column", "left").join(mads, "column", "left")


def quantiles_approx(df: DataFrame, names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / ``accuracy``) in one aggregation."""
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    wide = df.agg(*[F.percentile_approx(finite_value(df, n), probs, accuracy).alias(f"p{i}")
                    for i, n in enumerate(names)])
    return stack_row(wide, names, {nm: (lambda k: lambda i, _n: F.col(f"p{i}")[k])(k)
                                   for k, nm in enumerate(QUANTILE_NAMES)})


def ranges(df: DataFrame, names: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Finite minimum and maximum per column (one small aggregate read on the driver)."""
    row = df.agg(*[x for i, n in enumerate(names) for x in
                   (F.min(finite_value(df, n)).alias(f"a{i}"), F.max(finite_value(df, n)).alias(f"b{i}"))]).first()
    return {n: (row[f"a{i}"], row[f"b{i}"]) for i, n in enumerate(names)}


def bin_of(value: Column, lo: float, hi: float, bins: int = BINS) -> Column:
    """Equal-width bin of ``value`` in [lo, hi]: the maximum goes to the last bin."""
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(value.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    # least() skips nulls, so a missing value must stay null explicitly.
    return F.when(value.isNotNull(),
                  F.least(F.floor((value - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, names: Sequence[str], bins: int = BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, empty bins kept."""
    lims = ranges(df, names)
    present = [n for n in names if lims[n][0] is not None]
    spark = df.sparkSession
    if not present:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, count bigint")
    binned = long_form(df, present, lambda n: bin_of(finite_value(df, n), *lims[n], bins))
    counts = binned.filter(F.col("value").isNotNull()).groupBy("column", F.col("value").alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    width = {n: (lims[n][1] - lims[n][0]) / bins for n in present}
    grid = spark.createDataFrame(
        [(n, b, lims[n][0] + b * width[n], lims[n][0] + (b + 1) * width[n]) for n in present for b in range(bins)],
        "column string, bin int, lower double, upper double")
    return (grid.join(counts, ["column", "bin"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))


def pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    ordered = sorted(names)
    return [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1:]]


def interactions(df: DataFrame, names: Sequence[str], bins: int = BINS) -> DataFrame:
    """Occupied cells of the 2-D bin grid of every column pair (rows with both values)."""
    lims = ranges(df, names)
    binned = df.select(*[bin_of(finite_value(df, n), *lims[n], bins).alias(f"b_{i}") for i, n in enumerate(names)])
    idx = {n: i for i, n in enumerate(names)}
    cells = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"b_{idx[a]}").alias("bin_a"), F.col(f"b_{idx[b]}").alias("bin_b"))
                      for a, b in pairs(names)])
    return (binned.select(F.explode(cells).alias("_c")).select("_c.*")
            .filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("column_a", "column_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count")))
