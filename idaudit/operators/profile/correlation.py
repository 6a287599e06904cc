"""Pairwise association: Pearson, Spearman (exact average ranks), Cramér's V."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idaudit.operators.profile.base import average_rank, finite_value, q, ranked_values
from idaudit.operators.profile.numeric import pairs
from idaudit.operators.skew import split_hot_join


def _pair_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, a, b)`` for every pair and row where both values are finite."""
    idx = {n: i for i, n in enumerate(names)}
    vals = df.select(*[finite_value(df, n).alias(f"v{i}") for i, n in enumerate(names)])
    items = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"v{idx[a]}").alias("a"), F.col(f"v{idx[b]}").alias("b"))
                      for a, b in pairs(names)])
    return (vals.select(F.explode(items).alias("_p")).select("_p.*")
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))


def _corr_by_pair(rows: DataFrame, x: str, y: str, out: str) -> DataFrame:
    """Pearson per pair; null with fewer than two rows or a constant side."""
    agg = rows.groupBy("column_a", "column_b").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("_r"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("column_a", "column_b", F.col("n").cast("bigint"), F.when(ok, F.col("_r")).alias(out))


def _all_pairs(df: DataFrame, names: Sequence[str], got: DataFrame, out: str) -> DataFrame:
    base = df.sparkSession.createDataFrame(pairs(names), "column_a string, column_b string")
    return (base.join(got, ["column_a", "column_b"], "left")
            .select("column_a", "column_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), out))


def pearson(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return _all_pairs(df, names, _corr_by_pair(_pair_rows(df, names), "a", "b", "pearson"), "pearson")


def spearman(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson correlation of average ranks, ranked within each pair's usable rows.

    Ranks come from the distributed numbering of distinct values (one key
    per pair, side and value), joined back to the rows on the value.
    """
    rows = _pair_rows(df, names)
    pair_key = F.concat_ws("\u0000", "column_a", "column_b")
    sides = rows.select(pair_key.alias("_pair"), F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("a").alias("value")),
        F.struct(F.lit("b").alias("side"), F.col("b").alias("value")))).alias("_s"))
    long = sides.select(F.concat_ws("\u0000", "_pair", "_s.side").alias("column"), "_s.value")
    ranks = ranked_values(long).select("column", "value", "copies", average_rank().alias("rank"))
    ra = ranks.select(F.col("column").alias("_ka"), F.col("value").alias("a"), F.col("rank").alias("rank_a"),
                      F.col("copies").alias("_wa"))
    rb = ranks.select(F.col("column").alias("_kb"), F.col("value").alias("b"), F.col("rank").alias("rank_b"),
                      F.col("copies").alias("_wb"))
    keyed = rows.withColumn("_ka", F.concat_ws("\u0000", pair_key, F.lit("a"))) \
                .withColumn("_kb", F.concat_ws("\u0000", pair_key, F.lit("b")))
    # A value held by very many rows (a common zero) is joined by broadcast.
    ranked = split_hot_join(split_hot_join(keyed, ra, ["_ka", "a"], "_wa"), rb, ["_kb", "b"], "_wb")
    return _all_pairs(df, names, _corr_by_pair(ranked, "rank_a", "rank_b", "spearman"), "spearman")


def cramers_v(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Bias-corrected Cramér's V of every pair of the given categorical columns.

    The contingency table of a pair has at most (distinct a) x (distinct b)
    cells, which the caller bounds by choosing categorical columns.
    """
    spark = df.sparkSession
    if len(names) < 2:
        return spark.createDataFrame([], "column_a string, column_b string, n bigint, v double")
    items = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               q(a).cast("string").alias("x"), q(b).cast("string").alias("y"))
                      for a, b in pairs(names)])
    cells = (df.select(F.explode(items).alias("_c")).select("_c.*")
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
             .groupBy("column_a", "column_b", "x", "y").agg(F.count(F.lit(1)).alias("o")))
    pair = Window.partitionBy("column_a", "column_b")
    # As doubles, since products of two counts outgrow 64 bits on large tables.
    with_margins = (cells.withColumn("o", F.col("o").cast("double"))
                    .withColumn("n", F.sum("o").over(pair))
                    .withColumn("rx", F.sum("o").over(Window.partitionBy("column_a", "column_b", "x")))
                    .withColumn("cy", F.sum("o").over(Window.partitionBy("column_a", "column_b", "y"))))
    # Chi-square over present cells; empty cells add their expected count E.
    agg = with_margins.groupBy("column_a", "column_b").agg(
        F.first("n").alias("n"),
        F.sum((F.col("o") - F.col("rx") * F.col("cy") / F.col("n")) ** 2 / (F.col("rx") * F.col("cy") / F.col("n"))
              - F.col("rx") * F.col("cy") / F.col("n")).alias("_present"),
        F.count_distinct("x").alias("r"), F.count_distinct("y").alias("k"))
    # Every cell's expected counts sum to n, so chi2 = present terms + (n - sum of their E).
    n = F.col("n").cast("double")
    chi2 = F.col("_present") + n
    r, k = F.col("r").cast("double"), F.col("k").cast("double")
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) ** 2 / (n - 1)
    kc = k - (k - 1) ** 2 / (n - 1)
    den = F.least(kc - 1, rc - 1)
    got = agg.select("column_a", "column_b", F.col("n"),
                     F.when((F.col("n") >= 2) & (den > 0), F.sqrt(phi2 / den)).alias("v"))
    return _all_pairs(df, names, got, "v")
