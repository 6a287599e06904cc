"""Which IDs are shared by which entities.

The only large shuffle is ``id_masks``: one ``groupBy(id_value)`` that folds
the entities holding each ID into a bit mask (partial aggregation absorbs hot
IDs such as placeholders).  Every overlap statistic then derives from the
table of occurring masks, which has at most ``2^n`` rows for ``n`` entities.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.functions.combos import (bit_of, check_names, combinations_frame, explode_submasks, mask_common,
                                      mask_label, mask_of, mask_size, mask_union)


def id_masks(present: DataFrame, names: Sequence[str], entity_col: str = "entity",
             id_col: str = "id_value", extra_aggs: Sequence = ()) -> DataFrame:
    """One row per distinct ID: ``id_value``, ``mask`` of the entities holding it."""
    names = check_names(names)
    return (present.groupBy(F.col(id_col).alias("id_value"))
            .agg(mask_union(bit_of(entity_col, names), len(names)).alias("mask"), *extra_aggs))


def mask_counts(masks: DataFrame) -> DataFrame:
    """IDs per exact entity set: ``mask``, ``ids`` (at most 2^n rows)."""
    return masks.groupBy("mask").agg(F.count(F.lit(1)).alias("ids"))


def cross_entity_summary(masks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per ID: number of distinct entities holding it and their names."""
    return masks.select("id_value",
                        mask_size("mask", len(names)).cast("bigint").alias("entity_count"),
                        mask_label("mask", names).alias("entities"))


def unique_ids_per_entity(present: DataFrame, entity_col: str = "entity") -> DataFrame:
    return (present.select(F.col(entity_col).alias("entity"), "id_value").distinct()
            .groupBy("entity").agg(F.count(F.lit(1)).alias("unique_ids")))


def superset_counts(counts: DataFrame, n: int, max_size: int | None = None) -> DataFrame:
    """IDs held by all entities of each combination (``combo_mask``, ``ids``).

    Each exact set contributes to every one of its sub-combinations
    of at most ``max_size`` entities.  The input has at most 2^n rows, so the
    expansion is bounded by 3^n.
    """
    return (explode_submasks(counts, "mask", n, max_size=max_size)
            .groupBy("combo_mask").agg(F.sum("ids").cast("bigint").alias("ids")))


def overlap_all_combinations(spark: SparkSession, masks: DataFrame, names: Sequence[str],
                             min_size: int = 1, max_size: int | None = None) -> DataFrame:
    """Every combination of ``min_size``..``max_size`` names with its shared-ID count, zeros kept.

    Columns: ``entities``, ``quantity``, ``intersections``.
    """
    names = check_names(names)
    sup = superset_counts(mask_counts(masks), len(names), max_size)
    combos = combinations_frame(spark, names, min_size, max_size)
    return (combos.join(sup, "combo_mask", "left")
            .select(F.col("label").alias("entities"), F.col("size").alias("quantity"),
                    F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("intersections")))


def venn_regions(masks: DataFrame, names: Sequence[str]) -> DataFrame:
    """IDs per exact set of holders: ``entities``, ``size``, ``id_count``."""
    return (mask_counts(masks)
            .select(mask_label("mask", names).alias("entities"), mask_size("mask", len(names)).alias("size"),
                    F.col("ids").cast("bigint").alias("id_count")))


def group_regions(masks: DataFrame, names: Sequence[str], sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Exclusive regions inside every group of the given sizes (Venn numbers).

    For group ``g`` an ID's region is ``mask & g``; IDs outside the group
    (region 0) are dropped.  The fixed list of group masks is attached to each
    exact-set row, so no join is needed.
    """
    names = check_names(names)
    groups = [mask_of(group, len(names)) for size in sizes for group in combinations(range(len(names)), size)]
    counts = mask_counts(masks)
    return (counts.withColumn("group_mask", F.explode(F.array(*groups)))
            .withColumn("region_mask", mask_common("mask", "group_mask", len(names)))
            .filter(mask_size("region_mask", len(names)) > 0)
            .groupBy("group_mask", "region_mask").agg(F.sum("ids").cast("bigint").alias("id_count"))
            .select(mask_label("group_mask", names).alias("group_entities"),
                    mask_size("group_mask", len(names)).alias("group_size"),
                    mask_label("region_mask", names).alias("region_entities"), "id_count"))


def combination_members(masks: DataFrame, names: Sequence[str], min_size: int = 2,
                        max_size: int | None = None) -> DataFrame:
    """Long form of shared IDs: one row per (combination, ID held by all its entities).

    Columns: ``combo_mask``, ``id_value`` plus any other column of ``masks``.
    Each ID expands to its sub-combinations only (at most 2^n - 1 rows).
    """
    n = len(check_names(names))
    max_size = n if max_size is None else max_size
    return (explode_submasks(masks, "mask", n, max_size=max_size)
            .withColumn("size", mask_size("combo_mask", n))
            .filter((F.col("size") >= min_size) & (F.col("size") <= max_size)))


def combination_counts(masks: DataFrame, names: Sequence[str], min_size: int = 2,
                       max_size: int | None = None) -> DataFrame:
    """Combinations with at least one shared ID and their count, from the exact-set table."""
    n = len(check_names(names))
    max_size = n if max_size is None else max_size
    return (superset_counts(mask_counts(masks), n, max_size)
            .withColumn("size", mask_size("combo_mask", n))
            .filter((F.col("size") >= min_size) & (F.col("size") <= max_size) & (F.col("ids") > 0))
            .select(mask_label("combo_mask", names).alias("combination"), "size",
                    F.col("ids").cast("bigint").alias("id_count")))


def combination_member_rows(masks: DataFrame, names: Sequence[str], min_size: int = 2,
                            max_size: int | None = None) -> DataFrame:
    """The shared IDs of each combination as rows: ``combination``, ``size``, ``id_value``."""
    return (combination_members(masks.select("id_value", "mask"), names, min_size, max_size)
            .select(mask_label("combo_mask", names).alias("combination"), "size", "id_value"))


def entity_combinations(masks: DataFrame, names: Sequence[str], min_size: int = 2,
                        max_size: int | None = None) -> DataFrame:
    """Every combination with at least one shared ID, with the sorted ID list.

    Columns: ``combination``, ``size``, ``id_count``, ``ids``.  The list of
    a combination is complete, so its row grows with the data; for bounded
    rows use ``combination_members`` (long form) or ``capped_combinations``.
    """
    members = combination_members(masks.select("id_value", "mask"), names, min_size, max_size)
    return (members.groupBy("combo_mask", "size")
            .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id_value")).alias("ids"))
            .select(mask_label("combo_mask", names).alias("combination"), "size", "id_count", "ids"))


def capped_combinations(masks: DataFrame, names: Sequence[str], value_col: str, cap: int = 1000,
                        min_size: int = 2, max_size: int | None = None,
                        list_col: str = "serials") -> DataFrame:
    """Per combination: complete shared-ID count and ``value_col`` of the ``cap`` smallest IDs.

    The list is cut in two bounded steps: the ``cap`` smallest IDs of each
    exact set (a per-group limit that Spark applies before the shuffle), then
    the ``cap`` smallest of the union of a combination's exact sets, which
    holds at most 2^n * cap rows.
    """
    n = len(check_names(names))
    max_size = n if max_size is None else max_size
    counts = (superset_counts(mask_counts(masks), n, max_size)
              .withColumn("size", mask_size("combo_mask", n))
              .filter((F.col("size") >= min_size) & (F.col("size") <= max_size) & (F.col("ids") > 0)))
    by_id = Window.partitionBy("mask").orderBy("id_value")
    head = (masks.select("id_value", "mask", value_col)
            .withColumn("_rn", F.row_number().over(by_id)).filter(F.col("_rn") <= cap).drop("_rn"))
    by_combo = Window.partitionBy("combo_mask").orderBy("id_value")
    listed = (combination_members(head, names, min_size, max_size)
              .withColumn("_rn", F.row_number().over(by_combo)).filter(F.col("_rn") <= cap)
              .groupBy("combo_mask")
              .agg(F.array_sort(F.collect_list(F.struct("id_value", value_col))).alias("_items"))
              .select("combo_mask", F.transform("_items", lambda s: s[value_col]).alias(list_col)))
    return (counts.join(listed, "combo_mask", "left")
            .select(mask_label("combo_mask", names).alias("combination"), "size",
                    F.col("ids").cast("bigint").alias("id_count"), list_col))


def ids_in_all(members: DataFrame, set_col: str, names: Sequence[str], id_col: str = "id_value") -> DataFrame:
    """Distinct values present in every one of the named sets (a semi-join chain as one aggregate)."""
    names = check_names(names)
    return (members.filter(F.col(set_col).isin(*names))
            .groupBy(F.col(id_col).alias("id_value"))
            .agg(mask_union(bit_of(set_col, names), len(names)).alias("_m"))
            .filter(mask_size("_m", len(names)) == len(names)).select("id_value"))


def sorted_combinations(df: DataFrame, count_col: str = "id_count", label_col: str = "combination",
                        size_col: str = "size") -> DataFrame:
    """Report order of a combination table: size ascending, count descending, then name."""
    return df.orderBy(F.col(size_col).asc(), F.col(count_col).desc(), F.col(label_col).asc())
