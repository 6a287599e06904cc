"""Column- and table-level profile statistics that are not numeric moments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idaudit.operators.profile.base import is_floating, long_form, q, stack_row

TOP_VALUES = 10
SAMPLE_ROWS = 10


def text_value(df: DataFrame, name: str):
    """Exact text of a value for distinct counting.

    A float zero is written one way; a timestamp as its epoch microseconds, so
    two instants never share a local-time text.
    """
    c = q(name)
    if is_floating(df, name):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    elif isinstance(df.schema[name].dataType, T.TimestampType):
        c = F.unix_micros(c)
    return c.cast("string")


def missing(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, null percentage (NaN and empty strings are values)."""
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(q(c).isNull()).alias(f"m{i}") for i, c in enumerate(names)])
    return stack_row(wide, names, {
        "n": lambda i, _c: F.col("_n").cast("bigint"),
        "missing": lambda i, _c: F.col(f"m{i}").cast("bigint"),
        "missing_percent": lambda i, _c: F.when(F.col("_n") > 0, F.col(f"m{i}") * 100.0 / F.col("_n")),
    })


def value_counts(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Long value counts ``(column, value, count)`` of non-null values, one shuffle for all columns."""
    names = list(df.columns if names is None else names)
    long = long_form(df, names, lambda n: text_value(df, n)).filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: non-null count, distinct and unique values with shares, all-unique flag.

    ``counts`` may be a ``value_counts`` table shared with other statistics.
    """
    counts = value_counts(df) if counts is None else counts
    per_col = (counts.groupBy("column")
               .agg(F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("distinct"),
                    F.count_if(F.col("count") == 1).cast("bigint").alias("unique")))
    base = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    out = base.join(per_col, "column", "left").na.fill(0, ["count", "distinct", "unique"])
    pct = lambda c: F.when(F.col("count") > 0, F.col(c) * 100.0 / F.col("count"))
    return out.select("column", "count", "distinct", pct("distinct").alias("distinct_percent"), "unique",
                      pct("unique").alias("unique_percent"),
                      ((F.col("count") > 0) & (F.col("distinct") == F.col("count"))).alias("is_unique"))


def distinct_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates for every column.

    The columns are stacked first, so each column keeps one sketch in an
    ordinary grouped aggregation rather than one very wide row of sketches.
    """
    long = long_form(df, df.columns, lambda n: text_value(df, n))
    est = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate"))
    base = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return (base.join(est, "column", "left")
            .select("column", F.coalesce("distinct_estimate", F.lit(0)).cast("bigint").alias("distinct_estimate")))


def top_values(df: DataFrame, names: Sequence[str], k: int = TOP_VALUES,
               counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent values per column (ties by value), with count and share.

    The per-column limit is applied before the shuffle to the window, so at
    most ``k`` rows per column and partition move.
    """
    counts = value_counts(df, names) if counts is None else counts.filter(F.col("column").isin(*names))
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    # One row per column in the totals, so the broadcast is bounded.
    return (top.join(F.broadcast(totals), "column")
            .select("column", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
                    (F.col("count") * 100.0 / F.col("_total")).alias("percent")))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows per null pattern: one character per column, '1' where null."""
    pattern = F.concat(*[F.when(q(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the null indicators of every pair of partly-null columns."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    n = counts["_n"]
    chosen = sorted(c for i, c in enumerate(df.columns) if 0 < counts[f"c{i}"] < n)
    spark = df.sparkSession
    pairs = [(a, b) for i, a in enumerate(chosen) for b in chosen[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, correlation double")
    ind = {c: q(c).isNull().cast("double") for c in chosen}
    wide = df.agg(*[F.corr(ind[a], ind[b]).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"r{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)])).alias("_p")).select("_p.*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their counts (nulls compare equal)."""
    return (df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))


def overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows with percentages.

    One aggregation over the distinct rows (with their multiplicities) gives
    all three counts: copies share their missing cells.
    """
    ncols = len(df.columns)
    missing_cells = sum((F.when(q(c).isNull(), 1).otherwise(0) for c in df.columns), F.lit(0))
    distinct_rows = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    tot = distinct_rows.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_k") * missing_cells), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return tot.select(
        "rows", F.lit(ncols).cast("bigint").alias("columns"), "missing_cells",
        F.when(F.col("rows") * ncols > 0, F.col("missing_cells") * 100.0 / (F.col("rows") * ncols)).alias("missing_percent"),
        "duplicate_rows",
        F.when(F.col("rows") > 0, F.col("duplicate_rows") * 100.0 / F.col("rows")).alias("duplicate_percent"))


def sample(df: DataFrame, order_col: str = "line_no", k: int = SAMPLE_ROWS) -> DataFrame:
    """First and last ``k`` rows by ``order_col`` (top-k per end, no full sort)."""
    head = df.orderBy(q(order_col).asc()).limit(k)
    tail = df.orderBy(q(order_col).desc()).limit(k)
    w_head = Window.orderBy(q(order_col).asc())
    w_tail = Window.orderBy(q(order_col).desc())
    # Each side holds at most k rows, so these windows are tiny.
    return (head.select(F.lit("head").alias("position"), F.row_number().over(w_head).cast("int").alias("rank"), "*")
            .unionByName(tail.select(F.lit("tail").alias("position"),
                                     F.row_number().over(w_tail).cast("int").alias("rank"), "*")))


def boolean_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    wide = df.agg(*[x for i, c in enumerate(names) for x in (
        F.count_if(q(c) == F.lit(True)).alias(f"t{i}"), F.count_if(q(c) == F.lit(False)).alias(f"f{i}"),
        F.count_if(q(c).isNull()).alias(f"n{i}"))])
    return stack_row(wide, names, {
        "true_count": lambda i, _c: F.col(f"t{i}").cast("bigint"),
        "false_count": lambda i, _c: F.col(f"f{i}").cast("bigint"),
        "null_count": lambda i, _c: F.col(f"n{i}").cast("bigint")})


def datetime_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    wide = df.agg(*[x for i, c in enumerate(names) for x in (
        F.count(q(c)).alias(f"n{i}"), F.min(q(c).cast("timestamp")).alias(f"a{i}"),
        F.max(q(c).cast("timestamp")).alias(f"b{i}"))])
    return stack_row(wide, names, {
        "count": lambda i, _c: F.col(f"n{i}").cast("bigint"),
        "min_value": lambda i, _c: F.col(f"a{i}"),
        "max_value": lambda i, _c: F.col(f"b{i}"),
        "range_seconds": lambda i, _c: F.floor(
            (F.unix_micros(F.col(f"b{i}")) - F.unix_micros(F.col(f"a{i}"))) / 1_000_000).cast("bigint")})


def monotonic(df: DataFrame, names: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """Whether each column rises or falls along ``order_col`` (nulls and NaN skipped).

    Rows are sorted into ranges.  Each range tells for every column its first
    and last value and whether neighbours rise, fall or stay equal in it; one
    row per range and column is then enough to compare the edges.
    """
    def comparable(n: str) -> Column:
        # Whole numbers and times are compared as such: above 2^53, neighbours are equal as doubles.
        kind = df.schema[n].dataType.typeName()
        if kind in ("date", "timestamp", "timestamp_ntz"):
            return F.unix_micros(q(n).cast("timestamp"))
        return q(n).cast("long" if kind in ("byte", "short", "integer", "long") else "double")

    values = df.select(F.col(f"`{order_col}`").alias("_at"), F.monotonically_increasing_id().alias("_row"),
                       *[comparable(n).alias(f"v{i}") for i, n in enumerate(names)])
    ranged = (values.repartitionByRange("_at", *[f"v{i}" for i in range(len(names))], "_row")
              .sortWithinPartitions("_at", *[f"v{i}" for i in range(len(names))]).drop("_at", "_row")
              .withColumn("_range", F.spark_partition_id()))
    # Whole and real numbers take a field each, so that neither loses digits.
    value = "struct<whole: long, real: double>"
    edges = ranged.mapInArrow(_directions, f"i int, part int, first {value}, last {value}, up boolean, down boolean, flat boolean")
    last = F.lag("last").over(Window.partitionBy("i").orderBy("part"))
    agg = (edges.withColumn("before", last).groupBy("i").agg(
        F.max(F.col("up") | F.coalesce(F.col("before") < F.col("first"), F.lit(False))).alias("up"),
        F.max(F.col("down") | F.coalesce(F.col("before") > F.col("first"), F.lit(False))).alias("down"),
        F.max(F.col("flat") | F.coalesce(F.col("before") == F.col("first"), F.lit(False))).alias("flat")))
    base = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column string")
    out = base.join(agg, "i", "left").na.fill(False, ["up", "down", "flat"])
    return out.select("column", (~F.col("down")).alias("increasing"), (~F.col("down") & ~F.col("flat")).alias("strictly_increasing"),
                      (~F.col("up")).alias("decreasing"), (~F.col("up") & ~F.col("flat")).alias("strictly_decreasing"))


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges and directions of every column of one sorted range, one row each."""
    found: dict[int, dict] = {}
    for batch in batches:
        for i in range(batch.num_columns - 1):
            values = batch.column(i).drop_null().to_numpy(zero_copy_only=False)
            values = values[~np.isnan(values)]
            if len(values):
                own = found.setdefault(i, {"i": i, "part": batch.column(batch.num_columns - 1)[0], "first": values[:1],
                                           "last": values[:0], "up": False, "down": False, "flat": False})
                series = np.concatenate([own["last"], values])
                own["up"] |= bool((series[:-1] < series[1:]).any())
                own["down"] |= bool((series[:-1] > series[1:]).any())
                own["flat"] |= bool((series[:-1] == series[1:]).any())
                own["last"] = values[-1:]

    def edge(value: np.ndarray) -> dict:
        return {"whole": 0, "real": value[0]} if value.dtype.kind == "f" else {"whole": value[0], "real": 0.0}

    edges = pa.struct([("whole", pa.int64()), ("real", pa.float64())])
    yield pa.RecordBatch.from_pylist(
        [own | {"part": own["part"].as_py(), "first": edge(own["first"]), "last": edge(own["last"])} for own in found.values()],
        pa.schema([("i", pa.int32()), ("part", pa.int32()), ("first", edges), ("last", edges),
                   ("up", pa.bool_()), ("down", pa.bool_()), ("flat", pa.bool_())]))


def compare(first: DataFrame, second: DataFrame, leave_out: Sequence[str] = ("line_no",)) -> DataFrame:
    """How far the values of each column that two tables share differ.

    Returns per column: the shares of nulls, the distinct values of each table
    and those ``common`` to both, and ``distance``, half the sum of the
    absolute differences between the values' shares of rows (0: the same
    distribution, 1: nothing in common).  A null counts as one more value
    there.  Shares of a table without rows are null.

    Both tables are counted together in one pass over ``(column, value)``.
    """
    names = [c for c in first.columns if c in second.columns and c not in leave_out]
    if not names:
        return first.sparkSession.createDataFrame([], "column string, first_missing double, second_missing double, "
                                                      "first_distinct bigint, second_distinct bigint, common_values bigint, "
                                                      "distance double")

    def stacked(df: DataFrame, side: int) -> DataFrame:
        return (long_form(df, names, lambda c: q(c).cast("string"))
                .select("column", "value", F.lit(1 - side).alias("in_first"), F.lit(side).alias("in_second")))

    counts = (stacked(first, 0).unionByName(stacked(second, 1)).groupBy("column", "value")
              .agg(F.sum("in_first").alias("a"), F.sum("in_second").alias("b")))
    rows_a, rows_b = (df.agg(F.count(F.lit(1)).cast("double")).scalar() for df in (first, second))
    share_a, share_b = (F.col(c) / F.when(F.col(rows) > 0, F.col(rows)) for c, rows in (("a", "rows_a"), ("b", "rows_b")))
    present = F.col("value").isNotNull()
    found = (counts.withColumns({"rows_a": rows_a, "rows_b": rows_b}).groupBy("column")
             .agg(F.coalesce(F.sum(F.when(~present, share_a)), F.max(share_a * 0)).alias("first_missing"),
                  F.coalesce(F.sum(F.when(~present, share_b)), F.max(share_b * 0)).alias("second_missing"),
                  F.count_if(present & (F.col("a") > 0)).alias("first_distinct"),
                  F.count_if(present & (F.col("b") > 0)).alias("second_distinct"),
                  F.count_if(present & (F.col("a") > 0) & (F.col("b") > 0)).alias("common_values"),
                  (F.sum(F.abs(share_a - share_b)) / 2).alias("distance")))
    named = first.sparkSession.createDataFrame([(c,) for c in names], "column string")
    return (named.join(found, "column", "left")
            .na.fill(0, ["first_distinct", "second_distinct", "common_values"]))
