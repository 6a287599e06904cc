"""Variable types, quality alerts and the one-row-per-variable profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.functions.schema_match import SENSITIVE_DESCRIPTION
from idaudit.operators.profile import correlation, numeric, table, text
from idaudit.operators.profile.base import (BOOLEAN, CATEGORICAL_MAX_DISTINCT, DATETIME, NUMERIC, STRING,
                                            columns_of, kind_of)
from idaudit.session import reliable_checkpoint

# Alert thresholds.
HIGH_CARDINALITY_DISTINCT = 50
HIGH_CARDINALITY_SHARE = 0.5
MISSING_SHARE = 0.10
ZEROS_SHARE = 0.10
SKEWNESS_LIMIT = 20.0
IMBALANCE_SHARE = 0.80
CORRELATION_LIMIT = 0.9


def _kinds(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([(f.name, kind_of(f.dataType)) for f in df.schema.fields],
                                           "column string, kind string")


def variable_types(df: DataFrame, distinct_table: DataFrame | None = None) -> DataFrame:
    """numeric, boolean, datetime, categorical, text, or constant (at most one distinct value)."""
    d = table.distinct(df) if distinct_table is None else distinct_table
    joined = _kinds(df).join(d.select("column", "distinct"), "column", "left")
    vt = (F.when(F.col("distinct") <= 1, F.lit("constant"))
          .when(F.col("kind") == NUMERIC, F.lit("numeric"))
          .when(F.col("kind") == BOOLEAN, F.lit("boolean"))
          .when(F.col("kind") == DATETIME, F.lit("datetime"))
          .when((F.col("kind") == STRING) & (F.col("distinct") <= CATEGORICAL_MAX_DISTINCT), F.lit("categorical"))
          .when(F.col("kind") == STRING, F.lit("text"))
          .otherwise(F.lit("other")))
    return joined.select("column", vt.alias("variable_type"))


def categorical_columns(df: DataFrame, distinct_table: DataFrame | None = None) -> list[str]:
    """String columns with 2..50 distinct non-null values (read from a small per-column table)."""
    d = table.distinct(df) if distinct_table is None else distinct_table
    strings = set(columns_of(df, STRING))
    rows = d.filter((F.col("distinct") >= 2) & (F.col("distinct") <= CATEGORICAL_MAX_DISTINCT)).collect()
    return sorted(r["column"] for r in rows if r["column"] in strings)


def alerts(df: DataFrame) -> DataFrame:
    """One row per raised alert: ``column`` (null for the table) and ``alert``."""
    spark = df.sparkSession
    strings = columns_of(df, STRING)
    nums = columns_of(df, NUMERIC)
    d = table.distinct(df)
    miss = table.missing(df)
    per_col = (_kinds(df).join(d, "column", "left").join(miss.select("column", "n", "missing"), "column", "left"))
    frames = []

    def rule(cond, name):
        frames.append(per_col.filter(cond).select("column", F.lit(name).alias("alert")))

    rule(F.col("distinct") <= 1, "constant")
    rule((F.col("count") > 0) & (F.col("distinct") == F.col("count")), "unique")
    rule((F.col("kind") == STRING) & (F.col("distinct") > HIGH_CARDINALITY_DISTINCT)
         & (F.col("distinct") > HIGH_CARDINALITY_SHARE * F.col("count")), "high_cardinality")
    rule(F.col("missing") > MISSING_SHARE * F.col("n"), "missing")
    if nums:
        st = numeric.numeric_stats(df, nums)
        non_null = d.select("column", F.col("count").alias("_non_null"))
        frames.append(st.join(non_null, "column").filter(F.col("zeros") > ZEROS_SHARE * F.col("_non_null"))
                      .select("column", F.lit("zeros").alias("alert")))
        frames.append(st.filter(F.abs(F.col("skewness")) > SKEWNESS_LIMIT).select("column", F.lit("skewed").alias("alert")))
        if len(nums) > 1:
            corr = correlation.pearson(df, nums).filter(F.abs(F.col("pearson")) > CORRELATION_LIMIT)
            frames.append(corr.select(F.col("column_a").alias("column"), F.lit("high_correlation").alias("alert"))
                          .unionByName(corr.select(F.col("column_b").alias("column"),
                                                   F.lit("high_correlation").alias("alert"))))
    if strings:
        top = table.top_values(df, strings, k=1)
        frames.append(top.filter(F.col("percent") > IMBALANCE_SHARE * 100)
                      .select("column", F.lit("imbalanced").alias("alert")))
    dup = table.overview(df).filter(F.col("duplicate_rows") > 0).select(
        F.lit(None).cast("string").alias("column"), F.lit("duplicates").alias("alert"))
    frames.append(dup)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def variables(df: DataFrame) -> DataFrame:
    """The final profile: one row per variable joining every per-column statistic.

    Columns that do not apply to a variable's kind are null.  A column whose
    schema metadata describes it (for example as hashed sensitive data)
    carries that description.
    """
    spark = df.sparkSession
    # Written out, since several statistics start from them.
    counts = reliable_checkpoint(table.value_counts(df))
    d = reliable_checkpoint(table.distinct(df, counts), 1)
    descr = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), (f.metadata or {}).get("description")) for f in df.schema.fields],
        "column string, data_type string, description string")
    out = (descr.join(variable_types(df, d), "column", "left")
           .join(table.missing(df), "column", "left")
           .join(d, "column", "left"))
    nums = columns_of(df, NUMERIC)
    if nums:
        st = numeric.numeric_stats(df, nums).withColumnRenamed("count", "finite_count")
        qs = numeric.quantiles(df, nums)
        md = numeric.mad(df, nums, qs.select("column", F.col("q50").alias("median"))).drop("median")
        out = out.join(st, "column", "left").join(qs, "column", "left").join(md, "column", "left")
    strings = columns_of(df, STRING)
    if strings:
        out = out.join(text.text_stats(df, strings), "column", "left")
        top = table.top_values(df, strings, k=1, counts=counts).select(
            "column", F.col("value").alias("top_value"), F.col("count").alias("top_count"))
        out = out.join(top, "column", "left")
    dts = columns_of(df, DATETIME)
    if dts:
        dt = table.datetime_stats(df, dts).drop("count")
        out = out.join(dt, "column", "left")
    bools = columns_of(df, BOOLEAN)
    if bools:
        out = out.join(table.boolean_counts(df, bools).drop("null_count"), "column", "left")
    order = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column string, position int")
    return out.join(order, "column").orderBy("position")


def with_sensitive_descriptions(profile: DataFrame, hashed_columns) -> DataFrame:
    """Mark the given columns as hashed sensitive data in a profile table."""
    return profile.withColumn("description", F.when(F.col("column").isin(*hashed_columns),
                                                    F.lit(SENSITIVE_DESCRIPTION)).otherwise(F.col("description")))
