"""Quality checks on ID records and on whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.functions.combos import bit_of, mask_size, mask_union


def null_counts(df: DataFrame, only_with_nulls: bool = True) -> DataFrame:
    """Nulls per column in one pass: ``column``, ``null_count``.

    NaN and empty strings are values, not nulls.  With ``only_with_nulls``
    columns without nulls are left out.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column string, null_count bigint")
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    stack = ", ".join(f"'{c.replace(chr(39), chr(92) + chr(39))}', n{i}" for i, c in enumerate(df.columns))
    out = wide.selectExpr(f"stack({len(df.columns)}, {stack}) as (column, null_count)")
    out = out.withColumn("null_count", F.col("null_count").cast("bigint"))
    return out.filter(F.col("null_count") > 0) if only_with_nulls else out


def duplicates_in_entity(present: DataFrame, entity_col: str = "report_entity") -> DataFrame:
    """Per entity: present records minus distinct IDs, only where positive."""
    per_id = present.groupBy(F.col(entity_col).alias("entity"), "id_value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy("entity")
            .agg((F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_records"))
            .filter(F.col("duplicate_records") > 0))


def records_per_entity(present: DataFrame, entity_col: str = "report_entity") -> DataFrame:
    return (present.groupBy(F.col(entity_col).alias("entity"))
            .agg(F.count(F.lit(1)).alias("records")))


def totals(present: DataFrame) -> DataFrame:
    """One row: distinct IDs and present records over all entities."""
    per_id = present.groupBy("id_value").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
                      F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"))


def merge_audit(present: DataFrame, names_before, names_after) -> DataFrame:
    """Records, distinct IDs and entities before and after folding to report entities.

    One aggregation per ID carries both entity masks, so a single pass gives
    both stages.
    """
    per_id = present.groupBy("id_value").agg(
        F.count(F.lit(1)).alias("_n"),
        mask_union(bit_of("entity", names_before), len(names_before)).alias("_mb"),
        mask_union(bit_of("report_entity", names_after), len(names_after)).alias("_ma"))
    tot = per_id.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
                     F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
                     F.coalesce(mask_size(mask_union("_mb", len(names_before)), len(names_before)), F.lit(0)).cast("bigint").alias("before"),
                     F.coalesce(mask_size(mask_union("_ma", len(names_after)), len(names_after)), F.lit(0)).cast("bigint").alias("after"))
    return tot.select(F.explode(F.array(
        F.struct(F.lit("before").alias("stage"), "records", "distinct_ids", F.col("before").alias("entities")),
        F.struct(F.lit("after").alias("stage"), "records", "distinct_ids", F.col("after").alias("entities")),
    )).alias("s")).select("s.*")
