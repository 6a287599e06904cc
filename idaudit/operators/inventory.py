"""Data-inventory (catalogue) filters and statistics.

The catalogue has one row per field of a table of a company.  Filters are
plain predicates (pushed to the scan where Catalyst can); statistics are
single aggregations.  Text patterns are Java regular expressions searched
anywhere in the value, ignoring case; a null value never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idaudit.operators.reshape import crosstab_zero_filled, melt

NULLABLE_YES = "Yes"
NULLABLE_NO = "No"
FILTER_COLUMNS = ("company", "domain", "table_name", "data_type")


def search(col: str, pattern: str, literal: bool = False) -> Column:
    """Case-insensitive search of ``pattern`` in ``col``; false for null values."""
    c = F.col(col)
    hit = F.lower(c).contains(pattern.lower()) if literal else c.rlike(f"(?i){pattern}")
    return F.coalesce(hit, F.lit(False))


def filter_text(df: DataFrame, patterns: Mapping[str, str | None], literal: bool = False) -> DataFrame:
    """Keep rows where every non-empty pattern is found in its column."""
    cond = F.lit(True)
    for col, pattern in patterns.items():
        if pattern:
            cond = cond & search(col, pattern, literal)
    return df.filter(cond)


def filter_select(df: DataFrame, picks: Mapping[str, Sequence[str] | None] | None = None,
                  field_pattern: str | None = None, nullable: str | None = None,
                  relationships: str | None = None, field_col: str = "field_name",
                  relation_col: str = "relationship_mapping") -> DataFrame:
    """Keep rows passing every given test.

    ``picks`` maps a column to a list of exact values (empty or ``None`` = no
    test); ``field_pattern`` is searched in the field name ignoring case;
    ``nullable`` must equal exactly; ``relationships`` is ``'has'``,
    ``'none'`` or ``None``.  A null never passes a test.
    """
    # Only conjunctions: a test on a null yields null, which drops the row like
    # false does, and the plain form lets Parquet skip row groups.
    cond = F.lit(True)
    for col, values in (picks or {}).items():
        if values:
            cond = cond & F.col(col).isin(*values)
    if field_pattern:
        cond = cond & search(field_col, field_pattern)
    if nullable:
        cond = cond & (F.col("nullable") == nullable)
    if relationships == "has":
        cond = cond & F.col(relation_col).isNotNull()
    elif relationships == "none":
        cond = cond & F.col(relation_col).isNull()
    return df.filter(cond)


def filter_options(df: DataFrame, columns: Sequence[str] = FILTER_COLUMNS) -> DataFrame:
    """Distinct non-null values of each filter column: ``column_name``, ``value``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_o")).select("_o.*")
    return stacked.filter(F.col("value").isNotNull()).distinct()


def metrics(df: DataFrame) -> DataFrame:
    """Headline counts in one aggregation."""
    return df.agg(F.count_distinct("table_name").alias("tables"),
                  F.count(F.lit(1)).alias("total_fields"),
                  F.count_distinct("data_type").alias("data_types"),
                  F.count("relationship_mapping").alias("related_fields"),
                  F.count_distinct("field_name").alias("field_names"))


def counts_by(df: DataFrame, col: str, count_name: str = "fields") -> DataFrame:
    """Rows per value of ``col`` (a null value is its own group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def relationship_presence(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.col("relationship_mapping").isNotNull().alias("has_relationship"))
            .agg(F.count(F.lit(1)).alias("fields")))


def _nullable_counts():
    return [F.count_if(F.col("nullable") == NULLABLE_YES).cast("bigint").alias("nullable_fields"),
            F.count_if(F.col("nullable") == NULLABLE_NO).cast("bigint").alias("non_nullable_fields")]


def stats_company_domain(df: DataFrame) -> DataFrame:
    return (df.groupBy("company", "domain")
            .agg(F.count_distinct("table_name").alias("tables"),
                 F.count("field_name").alias("total_fields"),
                 F.count_distinct("data_type").alias("data_types"),
                 *_nullable_counts(),
                 F.count("relationship_mapping").alias("related_fields")))


def structure_by_entity_domain(df: DataFrame, entity_col: str = "company") -> DataFrame:
    return (df.groupBy(entity_col, "domain")
            .agg(F.count_distinct("table_name").alias("unique_tables"),
                 F.count("field_name").alias("total_fields"),
                 F.count_distinct("data_type").alias("distinct_data_types"),
                 F.count("relationship_mapping").alias("related_fields")))


def datatype_crosstab(df: DataFrame, entity_col: str = "company") -> DataFrame:
    return crosstab_zero_filled(df, entity_col, "data_type", "fields")


def relationship_density(df: DataFrame, entity_col: str = "company") -> DataFrame:
    agg = (df.filter(F.col(entity_col).isNotNull()).groupBy(entity_col)
           .agg(F.count("field_name").alias("fields"), F.count("relationship_mapping").alias("related_fields")))
    return agg.withColumn("density", F.when(F.col("fields") > 0, F.bround(
        F.col("related_fields") * 100.0 / F.col("fields"), 2)).cast("double"))


def nullable_melt(df: DataFrame) -> DataFrame:
    wide = df.groupBy("company", "domain").agg(*_nullable_counts())
    return melt(wide, ["company", "domain"],
                {"nullable_fields": "Nullable_Fields", "non_nullable_fields": "Non_Nullable_Fields"},
                "field_type", "count")


def fields_by_company(df: DataFrame) -> DataFrame:
    """Total fields per company, summed over its domains (one aggregation by company)."""
    return df.groupBy("company").agg(F.count("field_name").cast("bigint").alias("total_fields"))


def tables_by_company_domain(df: DataFrame) -> DataFrame:
    """Distinct tables per company and domain (the series behind a grouped bar chart)."""
    return stats_company_domain(df).select("company", "domain", "tables")


def types_by_company_domain(df: DataFrame) -> DataFrame:
    """Distinct data types per company and domain (the series behind a heat map)."""
    return stats_company_domain(df).select("company", "domain", "data_types")


def type_conflicts(df: DataFrame) -> DataFrame:
    """Each data type of the fields that have several: ``field_name, data_type, fields, companies, tables``.

    Types are compared without case and outer spaces.  Rows without a field
    name or a type are left out.
    """
    per_type = (df.filter("field_name is not null and data_type is not null")
                .groupBy("field_name", F.lower(F.trim("data_type")).alias("data_type"))
                .agg(F.count(F.lit(1)).alias("fields"), F.count_distinct("company").alias("companies"),
                     F.count_distinct(F.struct("company", "table_name")).alias("tables")))
    several = per_type.groupBy("field_name").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("field_name")
    return per_type.join(several, "field_name", "left_semi")
