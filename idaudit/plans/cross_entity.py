"""Cross-entity ID reports: who holds which national ID, and where it repeats.

Every job takes ``(spark, folder)``: the folder holds the entity tables and
the ``entity_sources`` registry that maps each entity to its table and
columns.  Records are the rows of the mapped tables; an ID is normalised
(trimmed, blanks removed, one trailing ``.0`` dropped, case kept) and a
record whose ID is null, empty or ``-`` is *missing*, otherwise *present*.
Present records are numbered 1.. by entity rank, then line number, so
re-delivered copies of a line are separate, consecutive records.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.combos import mask_label
from idaudit.functions.ids import is_missing_id, keyed_hash, normalize_id
from idaudit.operators import duplicates as dup
from idaudit.operators import overlap, quality
from idaudit.session import scratch_tables
from idaudit.sinks.writers import write_report_bundle, write_table
from idaudit.sources.registry import (entity_names, id_records, load_registry, missing_records,
                                      present_records)

log = logging.getLogger(__name__)

BVN = "BVN"
NIN = "NIN"
COMBINATION_SERIAL_CAP = 1000


def combination_order() -> list:
    """Report order of combination tables: size ascending, shared IDs descending, then name."""
    return [F.col("size").asc(), F.col("id_count").desc(), F.col("combination").asc()]


class IdTables:
    """Lazy inputs of one ID type: registry, records, present records, entity names.

    In a ``private`` run the ``id_value`` of present records is a hash with a
    key that exists only for that run, so that no table on the way holds an ID.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = BVN, private: bool = False):
        self.spark = spark
        self.id_type = id_type
        self.registry = load_registry(spark, folder)
        self.records = id_records(spark, folder, id_type, self.registry)
        self.present = present_records(self.records)
        if private:
            self.present = self.present.withColumn("id_value", keyed_hash("id_value", secrets.token_hex(32))).drop("raw")
        self.names = entity_names(self.registry, id_type)
        self.merged_names = entity_names(self.registry, id_type, merged=True)

    def present_merged(self) -> DataFrame:
        return self.present.withColumn("entity", F.col("report_entity"))

    def masks(self, merged: bool = False) -> DataFrame:
        if merged:
            return overlap.id_masks(self.present_merged(), self.merged_names)
        return overlap.id_masks(self.present, self.names)

    def numbered(self, merged_after: bool = False) -> DataFrame:
        """Present records with serial numbers; entity merged after numbering if asked."""
        numbered = dup.numbered_records(
            self.present.select("entity", "entity_rank", "report_entity", "customer_id", "id_value", "line_no"))
        return numbered.withColumn("entity", F.col("report_entity")) if merged_after else numbered

    def flagged(self, merged_after: bool = False) -> DataFrame:
        """One row per present record: numbered, flagged, with the ID's entity mask."""
        return dup.flag_duplicates(self.numbered(merged_after), self.merged_names if merged_after else self.names)


# -- record listings --------------------------------------------------------

def present_ids(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """All records carrying an ID, with the normalised value (repeats kept)."""
    t = IdTables(spark, folder, id_type)
    return t.present.select("entity", "customer_id", "id_value", "line_no")


def missing_ids(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Every record without an ID, raw value kept, reason ``Missing <type>``."""
    t = IdTables(spark, folder, id_type)
    return missing_records(t.records, id_type)


# -- per-ID and per-entity statistics ---------------------------------------

def unique_ids_per_entity(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return overlap.unique_ids_per_entity(t.present)


def cross_entity_summary(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Per distinct ID: how many entities hold it and which."""
    t = IdTables(spark, folder, id_type)
    return overlap.cross_entity_summary(t.masks(), t.names)


def entity_combinations(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Combinations of two or more entities with the sorted IDs all of them hold."""
    t = IdTables(spark, folder, id_type)
    return overlap.entity_combinations(t.masks(), t.names, min_size=2)


def entity_combination_members(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Long form of ``entity_combinations``: one row per (combination, shared ID).

    Every row is bounded, however many IDs a combination shares, so this is
    the form to write or join at scale.
    """
    t = IdTables(spark, folder, id_type)
    return overlap.combination_member_rows(t.masks(), t.names, min_size=2)


def entity_combinations_capped(spark: SparkSession, folder: str, id_type: str = BVN,
                               cap: int = COMBINATION_SERIAL_CAP) -> DataFrame:
    """Per combination of report entities: full shared-ID count, first serials of the
    ``cap`` smallest shared IDs (no raw ID in the output)."""
    t = IdTables(spark, folder, id_type)
    per_id = dup.per_id_stats(t.numbered(merged_after=True), t.merged_names)
    return overlap.capped_combinations(per_id, t.merged_names, "first_serial", cap=cap, min_size=2)


def overlap_all_combinations(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Shared-ID counts for every combination of one to all entities, zeros kept."""
    t = IdTables(spark, folder, id_type)
    return overlap.overlap_all_combinations(spark, t.masks(), t.names)


def venn_regions(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return overlap.venn_regions(t.masks(), t.names)


def write_venn_region_report(spark: SparkSession, folder: str, out_path: str, id_type: str = BVN) -> str:
    """Write the region table behind the two- and three-entity Venn diagrams as CSV."""
    return write_table(venn_region_report(spark, folder, id_type).orderBy("group_size", "group_entities",
                                                                        "region_entities"), out_path, "csv")


def venn_regions_merged(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Exclusive regions over the report entities (both trustees entities as one)."""
    t = IdTables(spark, folder, id_type)
    return overlap.venn_regions(t.masks(merged=True), t.merged_names)


def missing_ids_per_entity(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Per entity: records, records without an ID, and their share (2 decimals, half-even)."""
    t = IdTables(spark, folder, id_type)
    per = t.records.groupBy("entity").agg(F.count(F.lit(1)).alias("records"),
                                          F.count_if(is_missing_id("raw")).cast("bigint").alias("missing"))
    return per.withColumn("missing_percent",
                          F.when(F.col("records") > 0, F.bround(F.col("missing") * 100.0 / F.col("records"), 2))
                          .cast("double"))


# Placeholder BVN that stands in for an unknown value in some exports.
PLACEHOLDER_BVN = "22222222222"


def bvn_format_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, how raw BVNs are spelled: the shapes normalisation has to handle.

    Each record falls in exactly one ``shape``, tested in this order:
    missing (null, empty, '-'), placeholder, scientific (E notation),
    float_suffix ('.0'), spaced (blanks inside or around), wrong_prefix
    (11 digits not starting 22), wrong_length (digits, not 11), other
    (non-digits), ok.
    """
    t = IdTables(spark, folder, BVN)
    raw = F.col("raw")
    v = normalize_id("raw")
    shape = (F.when(is_missing_id("raw"), "missing")
             .when(v == PLACEHOLDER_BVN, "placeholder")
             .when(raw.rlike("[eE][+-]?[0-9]+"), "scientific")
             .when(raw.rlike(r"\.0\s*$"), "float_suffix")
             .when(raw.contains(" "), "spaced")
             .when(v.rlike("^[0-9]{11}$") & ~v.startswith("22"), "wrong_prefix")
             .when(v.rlike("^[0-9]+$") & (F.length(v) != 11), "wrong_length")
             .when(~v.rlike("^[0-9]+$"), "other")
             .otherwise("ok"))
    return (t.records.groupBy("entity", shape.alias("shape")).agg(F.count(F.lit(1)).alias("records")))


# Full-match pattern of a well-formed BVN after normalisation.
BVN_PATTERN = r"^22[0-9]{9}$"


def bvn_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed BVNs that a known export fault explains, with the repaired value.

    Repairs: ``prefix_99`` (a wrong '99' prefix becomes '22'),
    ``dropped_first`` (ten digits starting with '2' get their first '2' back),
    ``scientific`` (E notation that still has all eleven digits; with fewer,
    many BVNs would fit).  ``matched`` tells whether the repaired value is a BVN
    some record holds, which makes the repair credible.
    """
    t = IdTables(spark, folder, BVN)
    v = F.col("id_value")
    repair = (F.when(v.rlike("^99[0-9]{9}$"), F.lit("prefix_99"))
              .when(v.rlike("^2[0-9]{9}$"), F.lit("dropped_first"))
              .when(v.rlike("^[0-9][.][0-9]{10}[eE][+]?10$"), F.lit("scientific")))
    repaired = (F.when(repair == "prefix_99", F.concat(F.lit("22"), F.substring(v, 3, 9)))
                .when(repair == "dropped_first", F.concat(F.lit("2"), v))
                .when(repair == "scientific", F.concat(F.substring(v, 1, 1), F.substring(v, 3, 10))))
    candidates = (t.present.filter(~v.rlike(BVN_PATTERN))
                  .select("entity", "customer_id", "id_value", repair.alias("repair"), repaired.alias("repaired_id"))
                  .filter(F.col("repair").isNotNull()))
    held = t.present.select(F.col("id_value").alias("repaired_id")).distinct().withColumn("matched", F.lit(True))
    return (candidates.join(held, "repaired_id", "left")
            .select("entity", "customer_id", "id_value", "repair", "repaired_id",
                    F.coalesce("matched", F.lit(False)).alias("matched")))


def venn_region_report(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Exclusive region counts inside every two- and three-entity group."""
    t = IdTables(spark, folder, id_type)
    return overlap.group_regions(t.masks(), t.names, sizes=(2, 3))


# -- record-level reports ----------------------------------------------------

def comparison_table(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """One row per present record with its serial and duplicate flags (raw entity names)."""
    t = IdTables(spark, folder, id_type)
    return (t.flagged()
            .select("customer_id", "id_value", "entity", "serial_no", "duplicated", "duplicated_serial_no"))


def detail_by_id(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Comparison rows with the entity count and names of each record's ID."""
    t = IdTables(spark, folder, id_type)
    return (t.flagged()
            .select("id_value", "customer_id", "entity", "serial_no", "duplicated", "duplicated_serial_no",
                    *dup.entity_columns(t.names)))


def detail_by_serial(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    """Privacy-aware detail: keyed by serial, raw ID removed, entities merged.

    Entity count and names appear only on the first record of each ID.
    """
    t = IdTables(spark, folder, id_type, private=True)
    return (t.flagged(merged_after=True)
            .select("serial_no", "customer_id", "entity", "duplicated", "duplicated_serial_no",
                    *dup.entity_columns(t.merged_names, only_first=True)))


def serial_summary(per_id: DataFrame, entities: Column, *keys: str) -> DataFrame:
    """Per ID, known by its first serial: how many and which entities hold it."""
    return per_id.select(*keys, F.col("first_serial").alias("serial_no"),
                         F.bit_count("mask").cast("bigint").alias("entity_count"), entities.alias("entities"))


def pii_cross_entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For every BVN and every NIN, how many and which entities hold it, by first serial instead of the ID."""
    found = None
    for id_type in (BVN, NIN):
        t = IdTables(spark, folder, id_type, private=True)
        per_id = dup.per_id_stats(t.numbered(merged_after=True), t.merged_names).withColumn("id_type", F.lit(id_type))
        part = serial_summary(per_id, mask_label("mask", t.merged_names), "id_type")
        found = part if found is None else found.unionByName(part)
    return found


def pii_bvn_detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail_by_serial(spark, folder, BVN)


def pii_nin_detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail_by_serial(spark, folder, NIN)


# -- quality checks (report entities) ------------------------------------------

def merge_trustees_audit(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return quality.merge_audit(t.present, t.names, t.merged_names)


def quality_duplicates_in_entity(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return quality.duplicates_in_entity(t.present)


def quality_records_per_entity(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return quality.records_per_entity(t.present)


def quality_totals(spark: SparkSession, folder: str, id_type: str = BVN) -> DataFrame:
    t = IdTables(spark, folder, id_type)
    return quality.totals(t.present)


# -- full runs that write their tables -----------------------------------------

def write_cross_entity_report(spark: SparkSession, folder: str, out_dir: str, id_type: str = BVN) -> list[dict]:
    """Plain report: comparison and missing tables, then the overlap bundle.

    The plain report lists raw IDs, as the parties running it are the data
    owners; use ``write_private_report`` for anything shared.  The IDs of each
    combination are written one per row, so no row grows with the data.
    """
    with scratch_tables(spark):
        t = IdTables(spark, folder, id_type)
        expanded = t.flagged()
        comparison = expanded.select("customer_id", "id_value", "entity", "serial_no", "duplicated",
                                     "duplicated_serial_no")
        write_table(comparison, os.path.join(out_dir, f"{id_type.lower()}_comparison"))
        write_table(missing_records(t.records, id_type), os.path.join(out_dir, f"missing_{id_type.lower()}s"))
        masks = t.masks()
        tables = {
            "unique_ids_per_entity": overlap.unique_ids_per_entity(t.present),
            "cross_entity_summary": overlap.cross_entity_summary(masks, t.names),
            "entity_combinations": overlap.combination_counts(masks, t.names, min_size=2),
            "entity_combination_members": overlap.combination_member_rows(masks, t.names, min_size=2),
            "detail_by_id": expanded.select("id_value", "customer_id", "entity", "serial_no", "duplicated",
                                            "duplicated_serial_no", *dup.entity_columns(t.names)),
        }
        order = {"cross_entity_summary": ["id_value"], "detail_by_id": ["id_value", "entity", "serial_no"],
                 "entity_combinations": combination_order(), "entity_combination_members": ["combination", "id_value"]}
        return write_report_bundle(spark, tables, os.path.join(out_dir, "report"), large_tables=("detail_by_id",),
                                   order_by=order)


def quality_tables(t: IdTables) -> dict[str, DataFrame]:
    return {
        "quality_null_counts": _record_null_counts(t),
        "quality_duplicates_in_entity": quality.duplicates_in_entity(t.present),
        "quality_records_per_entity": quality.records_per_entity(t.present),
        "quality_totals": quality.totals(t.present),
    }


def _record_null_counts(t: IdTables) -> DataFrame:
    """Nulls per column of the stacked records (no values, only counts)."""
    return quality.null_counts(t.records.select("customer_id", F.col("raw").alias("id_value"), "entity"))


def write_private_report(spark: SparkSession, folder: str, out_dir: str, id_type: str = BVN,
                         cap: int = COMBINATION_SERIAL_CAP, prefix: str = "") -> list[dict]:
    """Privacy-aware report: no table written here carries the raw ID.

    Logs the trustees merge audit and the quality checks, writes the missing
    records (customer id and reason only), the capped combination table and
    the detail keyed by serial.  A detail table over the sheet limit is also
    exported as its own CSV file.
    """
    with scratch_tables(spark):
        t = IdTables(spark, folder, id_type, private=True)
        for row in quality.merge_audit(t.present, t.names, t.merged_names).collect():
            log.info("%s %s: %d records, %d distinct IDs, %d entities", id_type, row["stage"],
                     row["records"], row["distinct_ids"], row["entities"])
        records = t.numbered(merged_after=True)
        per_id = dup.per_id_stats(records, t.merged_names)
        detail = (dup.with_flags(records, per_id)
                  .select("serial_no", "customer_id", "entity", "duplicated", "duplicated_serial_no",
                          *dup.entity_columns(t.merged_names, only_first=True)))
        tables = quality_tables(t)
        tables["missing"] = missing_records(t.records, id_type).drop("id_value")
        tables["unique_ids_per_entity"] = overlap.unique_ids_per_entity(t.present_merged())
        tables["cross_entity_summary"] = serial_summary(per_id, mask_label("mask", t.merged_names))
        # The first serials of each combination: an ID is known by its serial only.
        tables["entity_combinations"] = overlap.capped_combinations(
            per_id.withColumn("id_value", F.col("first_serial")), t.merged_names, "first_serial", cap=cap, min_size=2)
        tables["detail"] = detail
        order = {"detail": ["serial_no", "entity"], "entity_combinations": combination_order()}
        return write_report_bundle(spark, tables, out_dir, prefix=prefix, large_tables=("detail",), order_by=order)


# -- reference SQL (DuckDB) over the registry as shipped --------------------------
# The registry maps five BVN entities; the SQL below spells that mapping out so
# the jobs above can be checked against an independent engine.

_BVN_SOURCES_SQL = """
  select 'asset-management' as entity, 1 as entity_rank, 'asset-management' as report_entity,
         cust_aid as customer_id, customer_bvn as raw, line_no from asset_customers
  union all select 'trustees-digital', 2, 'trustees', platformuserid, bvn, line_no from trustees_digital
  union all select 'trustees-traditional', 3, 'trustees', cust_aid, customer_bvn, line_no from trustees_traditional
  union all select 'registrars', 4, 'registrars', acctno, bvn, line_no from registrar_holders
  union all select 'securities', 5, 'securities', cust_aid, customer_bvn, line_no from securities_customers
"""

_NIN_SOURCES_SQL = """
  select 'asset-management' as entity, 1 as entity_rank, 'asset-management' as report_entity,
         cust_aid as customer_id, id_number as raw, line_no from asset_customers
  union all select 'securities', 5, 'securities', cust_aid, id_number, line_no from securities_customers
  union all select 'insurance', 6, 'insurance', customer_id, nin, line_no from insurance_individual
"""

_RECORDS_SQL = """
with records as ({sources}),
normalized as (
  select *, regexp_replace(replace(trim(raw), ' ', ''), '\\.0$', '') as id_value from records
),
present as (
  select * from normalized where raw is not null and id_value not in ('', '-')
),
numbered as (
  select *, row_number() over (order by entity_rank, line_no) as serial_no from present
),
per_id as (
  select id_value, count(*) as occurrences, min(serial_no) as first_serial,
         count(distinct entity) as entity_count,
         array_to_string(list_sort(list(distinct entity)), ', ') as entities,
         count(distinct report_entity) as merged_count,
         array_to_string(list_sort(list(distinct report_entity)), ', ') as merged_entities
  from numbered group by id_value
)
"""

BVN_RECORDS_SQL = _RECORDS_SQL.format(sources=_BVN_SOURCES_SQL)
NIN_RECORDS_SQL = _RECORDS_SQL.format(sources=_NIN_SOURCES_SQL)

PRESENT_IDS_SQL = BVN_RECORDS_SQL + """
select entity, customer_id, id_value, line_no from present
"""

MISSING_IDS_SQL = BVN_RECORDS_SQL + """
select customer_id, raw as id_value, entity, 'Missing BVN' as reason
from normalized where raw is null or id_value in ('', '-')
"""

UNIQUE_IDS_PER_ENTITY_SQL = BVN_RECORDS_SQL + """
select entity, count(distinct id_value) as unique_ids from present group by entity
"""

CROSS_ENTITY_SUMMARY_SQL = BVN_RECORDS_SQL + """
select id_value, entity_count, entities from per_id
"""

COMPARISON_TABLE_SQL = BVN_RECORDS_SQL + """
select n.customer_id, n.id_value, n.entity, n.serial_no, p.occurrences > 1 as duplicated,
       case when p.occurrences > 1 then p.first_serial end as duplicated_serial_no
from numbered n join per_id p using (id_value)
"""

DETAIL_BY_ID_SQL = BVN_RECORDS_SQL + """
select n.id_value, n.customer_id, n.entity, n.serial_no, p.occurrences > 1 as duplicated,
       case when p.occurrences > 1 then p.first_serial end as duplicated_serial_no,
       p.entity_count, p.entities
from numbered n join per_id p using (id_value)
"""

_PII_DETAIL_SQL = """
select n.serial_no, n.customer_id, n.report_entity as entity, p.occurrences > 1 as duplicated,
       case when p.occurrences > 1 then p.first_serial end as duplicated_serial_no,
       case when n.serial_no = p.first_serial then p.merged_count end as entity_count,
       case when n.serial_no = p.first_serial then p.merged_entities end as entities
from numbered n join per_id p using (id_value)
"""

PII_BVN_DETAIL_SQL = BVN_RECORDS_SQL + _PII_DETAIL_SQL
PII_NIN_DETAIL_SQL = NIN_RECORDS_SQL + _PII_DETAIL_SQL

_PII_SUMMARY_SQL = """
select '{id_type}' as id_type, min(serial_no) as serial_no, count(distinct report_entity) as entity_count,
       array_to_string(list_sort(list(distinct report_entity)), ', ') as entities
from numbered group by id_value
"""
PII_CROSS_ENTITY_SUMMARY_SQL = " union all ".join(
    f"select * from ({records} {_PII_SUMMARY_SQL.format(id_type=t)})" for t, records in ((BVN, BVN_RECORDS_SQL), (NIN, NIN_RECORDS_SQL)))

ENTITY_SETS_SQL = """,
names as (select distinct entity as name from present),
ranked as (select name, row_number() over (order by name) - 1 as bit from names),
combos as (
  select c.m as combo_mask,
         (select count(*) from ranked where (c.m >> bit) & 1 = 1)::int as size,
         (select string_agg(name, ', ' order by name) from ranked where (c.m >> bit) & 1 = 1) as label
  from (select unnest(range(1, 1 << (select count(*) from names)::int)) as m) c
),
id_mask as (
  select p.id_value, bit_or(1::bigint << r.bit) as mask
  from (select distinct entity, id_value from present) p join ranked r on r.name = p.entity
  group by p.id_value
)
"""

OVERLAP_ALL_COMBINATIONS_SQL = BVN_RECORDS_SQL + ENTITY_SETS_SQL + """
select c.label as entities, c.size as quantity,
       (select count(*) from id_mask i where i.mask & c.combo_mask = c.combo_mask) as intersections
from combos c
"""

ENTITY_COMBINATION_MEMBERS_SQL = BVN_RECORDS_SQL + ENTITY_SETS_SQL + """
select c.label as combination, c.size, i.id_value
from combos c join id_mask i on i.mask & c.combo_mask = c.combo_mask
where c.size >= 2
"""

ENTITY_COMBINATIONS_SQL = BVN_RECORDS_SQL + ENTITY_SETS_SQL + """
select c.label as combination, c.size, count(*) as id_count, list_sort(list(i.id_value)) as ids
from combos c join id_mask i on i.mask & c.combo_mask = c.combo_mask
where c.size >= 2
group by c.label, c.size
"""

VENN_REGIONS_SQL = BVN_RECORDS_SQL + ENTITY_SETS_SQL + """
select c.label as entities, c.size, count(*) as id_count
from id_mask i join combos c on c.combo_mask = i.mask
group by c.label, c.size
"""

VENN_REGION_REPORT_SQL = BVN_RECORDS_SQL + ENTITY_SETS_SQL + """
select g.label as group_entities, g.size as group_size, r.label as region_entities, count(*) as id_count
from combos g join id_mask i on i.mask & g.combo_mask <> 0
join combos r on r.combo_mask = (i.mask & g.combo_mask)
where g.size in (2, 3)
group by g.label, g.size, r.label
"""

BVN_FORMAT_ISSUES_SQL = BVN_RECORDS_SQL + """
select entity, case
    when raw is null or id_value in ('', '-') then 'missing'
    when id_value = '22222222222' then 'placeholder'
    when regexp_matches(raw, '[eE][+-]?[0-9]+') then 'scientific'
    when regexp_matches(raw, '\\.0\\s*$') then 'float_suffix'
    when contains(raw, ' ') then 'spaced'
    when regexp_full_match(id_value, '[0-9]{11}') and not starts_with(id_value, '22') then 'wrong_prefix'
    when regexp_full_match(id_value, '[0-9]+') and length(id_value) <> 11 then 'wrong_length'
    when not regexp_full_match(id_value, '[0-9]+') then 'other'
    else 'ok' end as shape, count(*) as records
from normalized group by 1, 2
"""

BVN_REPAIR_CANDIDATES_SQL = BVN_RECORDS_SQL + """,
cand as (
  select entity, customer_id, id_value,
         case when regexp_full_match(id_value, '99[0-9]{9}') then 'prefix_99'
              when regexp_full_match(id_value, '2[0-9]{9}') then 'dropped_first'
              when regexp_full_match(id_value, '[0-9][.][0-9]{10}[eE][+]?10') then 'scientific' end as repair
  from present where not regexp_full_match(id_value, '22[0-9]{9}')
),
fixed as (
  select *, case repair when 'prefix_99' then '22' || substr(id_value, 3, 9)
                        when 'dropped_first' then '2' || id_value
                        when 'scientific' then substr(id_value, 1, 1) || substr(id_value, 3, 10)
                        end as repaired_id
  from cand where repair is not null
)
select f.entity, f.customer_id, f.id_value, f.repair, f.repaired_id,
       f.repaired_id in (select id_value from present) as matched
from fixed f
"""

VENN_REGIONS_MERGED_SQL = BVN_RECORDS_SQL + """,
names as (select distinct report_entity as name from present),
ranked as (select name, row_number() over (order by name) - 1 as bit from names),
id_mask as (
  select p.id_value, bit_or(1::bigint << r.bit) as mask
  from (select distinct report_entity, id_value from present) p join ranked r on r.name = p.report_entity
  group by p.id_value
)
select (select string_agg(name, ', ' order by name) from ranked where (mask >> bit) & 1 = 1) as entities,
       (select count(*) from ranked where (mask >> bit) & 1 = 1)::int as size, count(*) as id_count
from id_mask group by mask
"""

MISSING_IDS_PER_ENTITY_SQL = BVN_RECORDS_SQL + """
select entity, count(*) as records, count(*) filter (where raw is null or id_value in ('', '-')) as missing,
       round_even(100.0 * count(*) filter (where raw is null or id_value in ('', '-')) / count(*), 2)::double
         as missing_percent
from normalized group by entity
"""

MERGE_TRUSTEES_AUDIT_SQL = BVN_RECORDS_SQL + """
select 'before' as stage, count(*) as records, count(distinct id_value) as distinct_ids,
       count(distinct entity) as entities from present
union all
select 'after', count(*), count(distinct id_value), count(distinct report_entity) from present
"""

QUALITY_DUPLICATES_IN_ENTITY_SQL = BVN_RECORDS_SQL + """
select report_entity as entity, count(*) - count(distinct id_value) as duplicate_records
from present group by report_entity having count(*) - count(distinct id_value) > 0
"""

QUALITY_RECORDS_PER_ENTITY_SQL = BVN_RECORDS_SQL + """
select report_entity as entity, count(*) as records from present group by report_entity
"""

QUALITY_TOTALS_SQL = BVN_RECORDS_SQL + """
select count(distinct id_value) as distinct_ids, count(*) as records from present
"""

ENTITY_COMBINATIONS_CAPPED_SQL = BVN_RECORDS_SQL + """,
names as (select distinct report_entity as name from present),
ranked as (select name, row_number() over (order by name) - 1 as bit from names),
combos as (
  select c.m as combo_mask,
         (select count(*) from ranked where (c.m >> bit) & 1 = 1)::int as size,
         (select string_agg(name, ', ' order by name) from ranked where (c.m >> bit) & 1 = 1) as label
  from (select unnest(range(1, 1 << (select count(*) from names)::int)) as m) c
),
id_mask as (
  select p.id_value, bit_or(1::bigint << r.bit) as mask, min(p.first_serial) as first_serial
  from (select n.report_entity, n.id_value, q.first_serial from numbered n join per_id q using (id_value)) p
  join ranked r on r.name = p.report_entity
  group by p.id_value
),
members as (
  select c.label, c.size, i.id_value, i.first_serial,
         row_number() over (partition by c.label order by i.id_value) as rn,
         count(*) over (partition by c.label) as id_count
  from combos c join id_mask i on i.mask & c.combo_mask = c.combo_mask
  where c.size >= 2
)
select label as combination, size, any_value(id_count) as id_count,
       list(first_serial order by id_value) filter (where rn <= 1000) as serials
from members group by label, size
"""
