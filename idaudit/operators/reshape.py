"""Pivots, merges back and wide/long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.operators.skew import split_hot_join


def first_value_pivot(df: DataFrame, key: str, type_col: str, value_col: str, order_col: str,
                      types: Mapping[str, str], numeric: bool = False, with_rows: bool = False) -> DataFrame:
    """One row per ``key`` with the first non-null value of each listed type.

    ``types`` maps the exact type text to the output column.  "First" is the
    lowest ``order_col``.  Rows of other types or with a null value are
    dropped before grouping, so keys without any value vanish.  One
    aggregation with a conditional minimum per type replaces a pivot, so the
    type list fixes the schema and no discovery job runs.  With ``numeric``
    the values are cast to BIGINT, non-numeric text becoming null.  With
    ``with_rows`` a ``_rows`` column counts the key's kept rows.
    """
    kept = df.filter(F.col(type_col).isin(*types.keys()) & F.col(value_col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_rows")] if with_rows else []
    for text, out in types.items():
        pick = F.min(F.when(F.col(type_col) == text,
                            F.struct(F.col(order_col).alias("o"), F.col(value_col).cast("string").alias("v"))))
        aggs.append(pick.getField("v").alias(out))
    out = kept.groupBy(key).agg(*aggs)
    if numeric:
        out = out.select(key, *(["_rows"] if with_rows else []),
                         *[F.col(c).try_cast("bigint").alias(c) for c in types.values()])
    return out


def merge_back(source: DataFrame, pivoted: DataFrame, key: str, weight_col: str | None = None) -> DataFrame:
    """Every source row of the keys present in ``pivoted``, with the pivoted columns added.

    With ``weight_col`` (source rows per key, carried by ``pivoted``) keys
    with very many rows are joined by broadcast, the rest by a shuffle.
    """
    if weight_col is None:
        return source.join(pivoted, key, "inner")
    return split_hot_join(source, pivoted, [key], weight_col).drop(weight_col)


def crosstab_zero_filled(df: DataFrame, row_col: str, col_col: str, count_name: str = "count") -> DataFrame:
    """Counts for every pair of distinct non-null row and column values, zeros included.

    Only pairs that occur are counted; the others come from the distinct
    values, which are the grid's own edges.
    """
    counts = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_name))
    columns = df.agg(F.collect_set(col_col)).scalar()
    grid = (df.filter(F.col(row_col).isNotNull()).select(row_col).distinct().withColumn("_columns", columns)
            .select(row_col, F.explode("_columns").alias(col_col)))
    return grid.join(counts, [row_col, col_col], "left").na.fill(0, [count_name])


def melt(df: DataFrame, ids: Sequence[str], values: Mapping[str, str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long: one row per id and listed column (``values`` maps column to label)."""
    return df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(label).alias(var_name), F.col(c).alias(value_name)) for c, label in values.items()
    ])).alias("_m")).select(*ids, f"_m.{var_name}", f"_m.{value_name}")
