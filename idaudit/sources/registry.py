"""The entity registry: which table and columns hold each entity's IDs.

The registry is a small configuration table (one row per entity and ID
type).  It is read onto the driver because it decides which
tables to scan; its size is checked before it is collected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.ids import normalize_id, is_missing_id
from idaudit.sources.tables import read_table, scan_entity_columns, tolerant_union

log = logging.getLogger(__name__)

REGISTRY_TABLE = "entity_sources"


@dataclass(frozen=True)
class EntitySource:
    entity: str
    entity_rank: int
    source_table: str
    id_type: str
    customer_id_column: str
    id_value_column: str
    report_entity: str


def load_registry(spark: SparkSession, folder: str, table: str = REGISTRY_TABLE) -> list[EntitySource]:
    rows = read_table(spark, folder, table).collect()
    # Rows repeating an (entity, ID type) pair are copies; keep one of each.
    unique = {(r["entity"], r["id_type"]): r for r in rows}
    out = [EntitySource(r["entity"], int(r["entity_rank"]), r["source_table"], r["id_type"],
                        r["customer_id_column"], r["id_value_column"], r["report_entity"]) for r in unique.values()]
    return sorted(out, key=lambda s: (s.id_type, s.entity_rank, s.entity))


def sources_for(registry: list[EntitySource], id_type: str) -> list[EntitySource]:
    return [s for s in registry if s.id_type == id_type]


def id_records(spark: SparkSession, folder: str, id_type: str,
               registry: list[EntitySource] | None = None) -> DataFrame:
    """Every row of every source mapped for ``id_type`` as one ID record.

    Columns: ``entity``, ``entity_rank``, ``report_entity``, ``customer_id``,
    ``raw`` (ID as stored), ``line_no``.  Only the mapped columns are read
    (Catalyst prunes the rest at the Parquet scan).  Unreadable sources are
    skipped with a logged error; no usable source at all is an error.
    """
    registry = load_registry(spark, folder) if registry is None else registry
    chosen = sources_for(registry, id_type)
    if not chosen:
        raise ValueError(f"no source is mapped for ID type {id_type}")

    def build(s: EntitySource):
        return lambda: scan_entity_columns(
            spark, folder, s.source_table, s.customer_id_column, s.id_value_column, s.entity
        ).select("entity", F.lit(s.entity_rank).alias("entity_rank"),
                 F.lit(s.report_entity).alias("report_entity"), "customer_id", "raw", "line_no")

    return tolerant_union((f"{s.entity}/{s.source_table}", build(s)) for s in chosen)


def with_id_value(records: DataFrame) -> DataFrame:
    return records.withColumn("id_value", normalize_id("raw"))


def present_records(records: DataFrame) -> DataFrame:
    """Records carrying an ID, with its normalised ``id_value``."""
    return with_id_value(records).filter(~is_missing_id("raw"))


def missing_records(records: DataFrame, id_label: str) -> DataFrame:
    """Records without an ID, the raw value kept, with ``reason = 'Missing <ID>'``."""
    return (records.filter(is_missing_id("raw"))
            .select("customer_id", F.col("raw").alias("id_value"), "entity",
                    F.lit(f"Missing {id_label}").alias("reason")))


def entity_names(registry: list[EntitySource], id_type: str, merged: bool = False) -> list[str]:
    """Entity names of ``id_type`` ascending; report names when ``merged``."""
    chosen = sources_for(registry, id_type)
    return sorted({s.report_entity if merged else s.entity for s in chosen})
