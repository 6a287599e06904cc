"""Several ID types in one run: NIN, passport and driver licence (and BVN for overlaps).

Each source table is scanned once: the registry rows of a table become an
array of (ID type, entity, raw value) structs that is exploded, so all ID
types share one plan, with ``id_type`` as an extra grouping key.  IDs of
different types never meet because every key includes the type.
"""

from __future__ import annotations

import logging
import secrets
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.functions.combos import check_one_word, explode_submasks, mask_label, mask_size
from idaudit.functions.ids import is_missing_id, is_valid_id, keyed_hash, normalize_id
from idaudit.operators import duplicates as dup
from idaudit.operators import reshape
from idaudit.operators.numbering import number_rows
from idaudit.operators.skew import split_hot_join
from idaudit.plans.cross_entity import COMBINATION_SERIAL_CAP, combination_order, serial_summary
from idaudit.plans.identity import IDENTIFICATION_TYPES
from idaudit.session import reliable_checkpoint, scratch_tables
from idaudit.sinks.writers import write_report_bundle
from idaudit.sources.registry import EntitySource, load_registry, missing_records
from idaudit.sources.tables import read_table, require_columns, tolerant_union, with_file_position

log = logging.getLogger(__name__)

# ID types of the multi-type report and the digital-trustees document type feeding each.
REPORT_TYPES = {"NIN": "NIN", "PASSPORT": "Passport", "DRIVERS_LICENSE": "Driver License"}
TRUSTEES_ENTITY = "trustees"
TRUSTEES_RANK = 2
# The same parties before they are merged with the traditional trustees.
DIGITAL_TRUSTEES = "trustees-digital"


def typed_records(spark: SparkSession, folder: str, id_types: list[str] | None = None,
                  registry: list[EntitySource] | None = None) -> DataFrame:
    """Records of several ID types, each mapped source table scanned once.

    Columns: ``id_type``, ``entity``, ``entity_rank``, ``report_entity``,
    ``customer_id``, ``raw``, ``line_no``.  A table without a mapping for a
    type contributes nothing to it.
    """
    registry = load_registry(spark, folder) if registry is None else registry
    by_table: dict[str, list[EntitySource]] = defaultdict(list)
    for s in registry:
        if id_types is None or s.id_type in id_types:
            by_table[s.source_table].append(s)

    def build(table: str, sources: list[EntitySource]):
        def make():
            df = read_table(spark, folder, table, infer_types=False)
            mapped = sorted({c for s in sources for c in (s.customer_id_column, s.id_value_column)})
            if "line_no" not in df.columns:
                require_columns(df, mapped, f"table {table}")
                df = with_file_position(df.select(*mapped))
            require_columns(df, [*mapped, "line_no"], f"table {table}")
            items = F.array(*[F.struct(
                F.lit(s.id_type).alias("id_type"), F.lit(s.entity).alias("entity"),
                F.lit(s.entity_rank).alias("entity_rank"), F.lit(s.report_entity).alias("report_entity"),
                F.col(s.customer_id_column).cast("string").alias("customer_id"),
                F.col(s.id_value_column).cast("string").alias("raw")) for s in sources])
            return (df.select(F.explode(items).alias("_r"), F.col("line_no").cast("bigint").alias("line_no"))
                    .select("_r.*", "line_no"))
        return make

    return tolerant_union((t, build(t, ss)) for t, ss in sorted(by_table.items()))


def trustees_document_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per digital-trustees user and document type: its first number.

    Ordered by ``platformuserid`` inside the trustees entity, so ``line_no``
    is left null.
    """
    df = read_table(spark, folder, "trustees_digital")
    pivoted = reshape.first_value_pivot(df, "platformuserid", "identification_type", "identification_number",
                                        "line_no", IDENTIFICATION_TYPES)
    items = F.array(*[F.struct(F.lit(t).alias("id_type"), F.col(IDENTIFICATION_TYPES[doc]).alias("raw"))
                      for t, doc in REPORT_TYPES.items()])
    return (pivoted.select("platformuserid", F.explode(items).alias("_r"))
            .select("_r.id_type", F.lit(TRUSTEES_ENTITY).alias("entity"),
                    F.lit(TRUSTEES_RANK).alias("entity_rank"), F.lit(TRUSTEES_ENTITY).alias("report_entity"),
                    F.col("platformuserid").alias("customer_id"), "_r.raw",
                    F.lit(None).cast("bigint").alias("line_no")))


def _report_records(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, list[str]]]:
    registry = load_registry(spark, folder)
    types = [t for t in REPORT_TYPES if any(s.id_type == t for s in registry)]
    for t in REPORT_TYPES:
        if t not in types:
            log.warning("ID type %s has no mapped source; only digital trustees feed it", t)
    records = typed_records(spark, folder, list(REPORT_TYPES), registry).unionByName(
        trustees_document_records(spark, folder))
    names = {t: sorted({s.report_entity for s in registry if s.id_type == t} | {TRUSTEES_ENTITY})
             for t in REPORT_TYPES}
    return records, names


def _typed_stats(records: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """Per (id_type, id_value): occurrences, first serial and entity mask over that type's names."""
    bits = F.create_map(*[x for t, ns in names.items() for i, n in enumerate(check_one_word(ns))
                          for x in (F.lit(f"{t}\u0000{n}"), F.lit(1 << i).cast("bigint"))])
    return records.groupBy("id_type", "id_value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("serial_no").alias("first_serial"),
        F.bit_or(bits[F.concat_ws("\u0000", "id_type", "entity")]).alias("mask"))


def _label(names: dict[str, list[str]], mask_col: str = "mask") -> F.Column:
    """Entity names of a mask, using the name list of the row's ID type."""
    branches = None
    for t, ns in names.items():
        expr = mask_label(mask_col, ns)
        branches = F.when(F.col("id_type") == t, expr) if branches is None else branches.when(F.col("id_type") == t, expr)
    return branches


def _present(records: DataFrame) -> DataFrame:
    """Records with an ID, merged by report entity; ``id_value`` is a hash with a key of this run only."""
    return (records.filter(~is_missing_id("raw"))
            .select("id_type", F.col("report_entity").alias("entity"), "entity_rank", "customer_id",
                    keyed_hash(normalize_id("raw"), secrets.token_hex(32)).alias("id_value"), "line_no"))


def _numbered(records: DataFrame) -> DataFrame:
    """Present records with serials that restart at 1 for each ID type."""
    return number_rows(_present(records), ["entity_rank", "line_no", "customer_id"], restart_col="id_type")


def _detail(numbered: DataFrame, per_id: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    first = F.col("serial_no") == F.col("first_serial")
    return (dup.with_flags(numbered, per_id, ["id_type", "id_value"])
            .select("id_type", "serial_no", "customer_id", "entity", "duplicated", "duplicated_serial_no",
                    F.when(first, F.bit_count("mask").cast("bigint")).alias("entity_count"),
                    F.when(first, _label(names)).alias("entities")))


def multi_id_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per ID type, privacy-aware duplicate detail keyed by (type, serial).

    Records of a type are its mapped sources plus the digital trustees'
    first documents of that type; serials restart at 1 for each type.
    """
    records, names = _report_records(spark, folder)
    numbered = _numbered(records)
    return _detail(numbered, _typed_stats(numbered, names), names)


def multi_id_cross_entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ID type and ID, how many and which entities hold it, by first serial instead of the ID."""
    records, names = _report_records(spark, folder)
    return serial_summary(_typed_stats(_numbered(records), names), _label(names), "id_type")


def _shared(per_id: DataFrame, names: dict[str, list[str]]) -> DataFrame:
    """One row per ID and combination of two or more entities that all hold it: ``id_type, combo_mask, size, serial_no``."""
    return (explode_submasks(per_id.filter(F.bit_count("mask") > 1), "mask", max(map(len, names.values())))
            .select("id_type", "combo_mask", mask_size("combo_mask").alias("size"), F.col("first_serial").alias("serial_no"))
            .filter("size > 1"))


def multi_id_entity_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Per ID type and combination of two or more entities, every ID that all of them hold, by first serial."""
    records, names = _report_records(spark, folder)
    return (_shared(_typed_stats(_numbered(records), names), names)
            .select("id_type", _label(names, "combo_mask").alias("combination"), "size", "serial_no"))


def _first_shared(per_id: DataFrame, names: dict[str, list[str]], cap: int = COMBINATION_SERIAL_CAP) -> DataFrame:
    """Per combination the number of shared IDs and the first ``cap`` serials of them."""
    shared = _shared(per_id, names)
    combination = Window.partitionBy("id_type", "combo_mask").orderBy("serial_no")
    listed = (shared.withColumn("place", F.row_number().over(combination)).filter(F.col("place") <= cap)
              .groupBy("id_type", "combo_mask").agg(F.sort_array(F.collect_list("serial_no")).alias("serials")))
    return (shared.groupBy("id_type", "combo_mask", "size").agg(F.count(F.lit(1)).alias("id_count"))
            .join(listed, ["id_type", "combo_mask"])
            .select("id_type", _label(names, "combo_mask").alias("combination"), "size", "id_count", "serials"))


def _quality(present: DataFrame) -> DataFrame:
    """Records, distinct and repeated IDs per ID type and entity, and over all entities of a type."""
    held = present.groupBy("id_type", "entity", "id_value").agg(F.count(F.lit(1)).alias("records"))
    counts = (F.sum("records").alias("records"), F.count(F.lit(1)).alias("distinct_ids"))
    each = held.groupBy("id_type", "entity").agg(*counts)
    every = (held.groupBy("id_type", "id_value").agg(F.sum("records").alias("records"))
             .groupBy("id_type").agg(*counts).withColumn("entity", F.lit("all")))
    return (each.unionByName(every).select("id_type", "entity", "records", "distinct_ids",
                                           (F.col("records") - F.col("distinct_ids")).alias("duplicate_records")))


def multi_id_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct IDs and repeated IDs per ID type and entity, with totals under the entity ``all``."""
    return _quality(_present(_report_records(spark, folder)[0]))


def write_multi_id_report(spark: SparkSession, folder: str, out_dir: str) -> list[dict]:
    """Per ID type: comparison, missing, summary, combination and quality tables, in one bundle with type prefixes.

    No table carries a raw ID.  Records are numbered once for all types, and
    the tables on the way are deleted at the end.
    """
    manifest = []
    with scratch_tables(spark):
        records, names = _report_records(spark, folder)
        for row in records.groupBy("id_type").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("customer_id", "raw")]).collect():
            log.info("%s: %d records without customer id, %d without ID", row.id_type, row.customer_id, row.raw)
        numbered = _numbered(records)
        per_id = reliable_checkpoint(_typed_stats(numbered, names))
        checks = _quality(numbered)
        tables = {
            "comparison": _detail(numbered, per_id, names),
            "missing": records.filter(is_missing_id("raw")),
            "cross_entity_summary": serial_summary(per_id, _label(names), "id_type"),
            "entity_combinations": _first_shared(per_id, names),
            "quality_checks": checks,
            "unique_ids_per_entity": checks.filter("entity <> 'all'").select("id_type", "entity", F.col("distinct_ids").alias("unique_ids")),
        }
        for t in REPORT_TYPES:
            own = {name: df.filter(F.col("id_type") == t).drop("id_type") for name, df in tables.items()}
            own["missing"] = missing_records(own["missing"], t).drop("id_value")
            written = write_report_bundle(spark, own, out_dir, prefix=f"{t.lower()}_", large_tables=("comparison",),
                                          order_by={"entity_combinations": combination_order()})
            if written[0]["rows"] == 0:
                log.warning("ID type %s has no present records", t)
            manifest += written
    return manifest


# Registry ID types and the validity rule each one is checked with.
VALIDITY_TYPE = {"BVN": "bvn", "NIN": "nin", "PASSPORT": "passport", "DRIVERS_LICENSE": "driverslicense"}


def id_format_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Per ID type and entity, how raw IDs are spelled, ending in valid or invalid.

    Each record falls in the first matching ``shape``: missing (null, empty,
    '-'), scientific (E notation), float_suffix ('.0'), spaced (blanks),
    dashed ('-' inside), lower_case (lower-case letters), then valid or
    invalid by the type's pattern after cleaning.
    """
    registry = load_registry(spark, folder)
    types = sorted({s.id_type for s in registry if s.id_type in VALIDITY_TYPE})
    records = typed_records(spark, folder, types, registry)
    raw = F.col("raw")
    valid = None
    for t in types:
        check = is_valid_id("raw", VALIDITY_TYPE[t])
        valid = F.when(F.col("id_type") == t, check) if valid is None else valid.when(F.col("id_type") == t, check)
    shape = (F.when(is_missing_id("raw"), "missing")
             .when(raw.rlike("[0-9][eE][+-]?[0-9]+"), "scientific")
             .when(raw.rlike(r"\.0\s*$"), "float_suffix")
             .when(raw.contains(" "), "spaced")
             .when(raw.contains("-"), "dashed")
             .when(raw.rlike("[a-z]"), "lower_case")
             .when(valid, "valid")
             .otherwise("invalid"))
    return records.groupBy("id_type", "entity", shape.alias("shape")).agg(F.count(F.lit(1)).alias("records"))


# Order in which other ID types are tried for a value that fails its own type.
OTHER_TYPE_ORDER = ["nin", "bvn", "passport", "driverslicense"]


def misfiled_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Values that fail their column's ID type but are well formed as another type.

    Per registry ID type and entity, present values invalid for their own
    type are tested against the other types in the order nin, bvn, passport,
    driverslicense; the first that fits is ``valid_as``.  A column that
    mixes document types (for example passports in a NIN column) shows up
    here.  Columns: ``id_type``, ``entity``, ``valid_as``, ``records``.
    """
    registry = load_registry(spark, folder)
    types = sorted({s.id_type for s in registry if s.id_type in VALIDITY_TYPE})
    records = typed_records(spark, folder, types, registry).filter(~is_missing_id("raw"))
    own = None
    for t in types:
        check = is_valid_id("raw", VALIDITY_TYPE[t])
        own = F.when(F.col("id_type") == t, check) if own is None else own.when(F.col("id_type") == t, check)
    own_rule = F.create_map(*[F.lit(x) for kv in VALIDITY_TYPE.items() for x in kv])[F.col("id_type")]
    fits = None
    for other in OTHER_TYPE_ORDER:
        cond = is_valid_id("raw", other) & (own_rule != F.lit(other))
        fits = F.when(cond, F.lit(other)) if fits is None else fits.when(cond, F.lit(other))
    return (records.filter(~own).select("id_type", "entity", fits.alias("valid_as"))
            .filter(F.col("valid_as").isNotNull())
            .groupBy("id_type", "entity", "valid_as").agg(F.count(F.lit(1)).alias("records")))


def nin_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """NINs damaged by a known export fault, with the NINs held elsewhere that fit.

    Faults: ``float_suffix`` (a trailing '.0'), ``lost_digit`` (the first of
    the eleven digits is gone) and ``scientific`` (rounded to E notation, so
    every NIN within half a unit of the last shown digit fits).  Returns one
    row per damaged record: ``entity, customer_id, raw_value, fault,
    candidates`` (number of held NINs that fit) and ``repaired``: the digits
    themselves for a suffix, else the only candidate.

    Each held NIN is listed under every key that one of the faults would leave
    of it, so damaged values find theirs by equality and not by comparing ranges.
    """
    documents = (read_table(spark, folder, "trustees_digital", infer_types=False).filter("identification_type = 'NIN'")
                 .select(F.lit(DIGITAL_TRUSTEES).alias("entity"), F.col("platformuserid").cast("string").alias("customer_id"),
                         F.col("identification_number").cast("string").alias("raw_value")))
    records = (typed_records(spark, folder, ["NIN"]).select("entity", "customer_id", F.col("raw").alias("raw_value"))
               .unionByName(documents).withColumn("value", F.replace("raw_value", F.lit(" "), F.lit(""))))
    value = F.col("value")
    fault = (F.when(value.rlike(r"\A[0-9]{11}\.0\z"), "float_suffix").when(value.rlike(r"\A[0-9]{10}(\.0)?\z"), "lost_digit")
             .when(value.rlike(r"\A[0-9](\.[0-9]+)?[Ee]\+?10\z"), "scientific"))
    # Digits shown after the point; those beyond the tenth are fractions of a NIN, so one fits only if they are all 0.
    shown = F.regexp_replace(F.regexp_extract("value", r"\A[0-9]\.?([0-9]*)", 1), r"\A([0-9]{10})0+\z", "$1")
    damaged = records.withColumn("fault", fault).filter("fault is not null").withColumn(
        "key", F.when(F.col("fault") == "float_suffix", F.concat(F.lit("= "), F.substring("value", 1, 11)))
        .when(F.col("fault") == "lost_digit", F.concat(F.lit("- "), F.substring("value", 1, 10)))
        .otherwise(F.concat(F.char_length(shown).cast("string"), F.lit(" "), F.substring("value", 1, 1), shown)))
    held = records.filter(value.rlike(r"\A[0-9]{11}\z")).select(value.alias("nin")).distinct()

    def rounded(places: Column) -> Column:
        """Both ways to round a NIN to so many digits after the first; they differ only if it lies halfway."""
        unit = F.pow(F.lit(10), 10 - places).cast("long")
        twice = F.col("nin").cast("long") * 2 + unit
        up = F.floor(twice / (unit * 2)).cast("long")
        return F.transform(F.array_distinct(F.array(up, F.when(twice % (unit * 2) == 0, up - 1).otherwise(up))), lambda x: F.concat(
            places.cast("string"), F.lit(" "), F.lpad(x.cast("string"), F.greatest(places + 1, F.char_length(x.cast("string"))), F.lit("0"))))

    keys = F.concat(F.array(F.concat(F.lit("= "), "nin"), F.concat(F.lit("- "), F.substring("nin", 2, 10))),
                    F.flatten(F.transform(F.sequence(F.lit(0), F.lit(10)), rounded)))
    # Only keys that some damaged value has are counted; their number of records tells the join which are frequent.
    fits = (damaged.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
            .join(held.select("nin", F.explode(keys).alias("key")), "key", "left")
            .groupBy("key").agg(F.first("records").alias("records"), F.count("nin").alias("candidates"), F.min("nin").alias("only")))
    return (split_hot_join(damaged, fits, ["key"], "records")
            .select("entity", "customer_id", "raw_value", "fault", "candidates",
                    F.when(F.col("fault") == "float_suffix", F.substring("value", 1, 11))
                    .when(F.col("candidates") == 1, F.col("only")).alias("repaired")))


def multi_id_overlap_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """For every ID type in the registry: shared-ID counts of every combination of its
    report entities, zeros kept."""
    registry = load_registry(spark, folder)
    types = sorted({s.id_type for s in registry})
    names = {t: sorted({s.report_entity for s in registry if s.id_type == t}) for t in types}
    records = typed_records(spark, folder, types, registry)
    present = (records.filter(~is_missing_id("raw"))
               .select("id_type", F.col("report_entity").alias("entity"), normalize_id("raw").alias("id_value")))
    bits = F.create_map(*[x for t, ns in names.items() for i, n in enumerate(check_one_word(ns))
                          for x in (F.lit(f"{t}\u0000{n}"), F.lit(1 << i).cast("bigint"))])
    masks = present.groupBy("id_type", "id_value").agg(
        F.bit_or(bits[F.concat_ws("\u0000", "id_type", "entity")]).alias("mask"))
    counts = masks.groupBy("id_type", "mask").agg(F.count(F.lit(1)).alias("ids"))
    width = max(len(ns) for ns in names.values())
    sup = (explode_submasks(counts, "mask", width)
           .groupBy("id_type", "combo_mask").agg(F.sum("ids").cast("bigint").alias("ids")))
    combos = None
    for t, ns in names.items():
        c = (spark.range(1, 1 << len(ns)).select(F.lit(t).alias("id_type"), F.col("id").alias("combo_mask")))
        combos = c if combos is None else combos.unionByName(c)
    return (combos.join(sup, ["id_type", "combo_mask"], "left")
            .select("id_type", _label(names, "combo_mask").alias("entities"),
                    mask_size("combo_mask").alias("quantity"),
                    F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("intersections")))


# -- reference SQL (DuckDB) over the registry as shipped --------------------------------

_NUMBERED_IDS_SQL = """
with src as (
  select 'NIN' as id_type, 'asset-management' as entity, 1 as entity_rank, cust_aid as customer_id,
         id_number as raw, line_no from asset_customers
  union all select 'NIN', 'securities', 5, cust_aid, id_number, line_no from securities_customers
  union all select 'NIN', 'insurance', 6, customer_id, nin, line_no from insurance_individual
  union all select 'PASSPORT', 'insurance', 6, customer_id, passport_number, line_no from insurance_individual
  union all select 'DRIVERS_LICENSE', 'insurance', 6, customer_id, driver_licence, line_no from insurance_individual
),
docs as (
  select platformuserid, identification_type, identification_number,
         row_number() over (partition by platformuserid, identification_type order by line_no) as rn
  from trustees_digital
  where identification_type in ('NIN', 'Passport', 'Driver License') and identification_number is not null
),
trustees as (
  select case identification_type when 'NIN' then 'NIN' when 'Passport' then 'PASSPORT' else 'DRIVERS_LICENSE' end,
         'trustees', 2, platformuserid, identification_number, null::bigint
  from docs where rn = 1
),
records as (select * from src union all select * from trustees),
norm as (select *, regexp_replace(replace(trim(raw), ' ', ''), '\\.0$', '') as id_value from records),
present as (select * from norm where raw is not null and id_value not in ('', '-')),
numbered as (
  select *, row_number() over (partition by id_type order by entity_rank, line_no nulls first, customer_id) as serial_no
  from present
),
per_id as (
  select id_type, id_value, count(*) as occurrences, min(serial_no) as first_serial,
         count(distinct entity) as entity_count, array_to_string(list_sort(list(distinct entity)), ', ') as entities
  from numbered group by id_type, id_value
)
"""

MULTI_ID_DETAIL_SQL = _NUMBERED_IDS_SQL + """
select n.id_type, n.serial_no, n.customer_id, n.entity, p.occurrences > 1 as duplicated,
       case when p.occurrences > 1 then p.first_serial end as duplicated_serial_no,
       case when n.serial_no = p.first_serial then p.entity_count end as entity_count,
       case when n.serial_no = p.first_serial then p.entities end as entities
from numbered n join per_id p using (id_type, id_value)
"""

MULTI_ID_CROSS_ENTITY_SUMMARY_SQL = _NUMBERED_IDS_SQL + """
select id_type, first_serial as serial_no, entity_count, entities from per_id
"""

MULTI_ID_ENTITY_COMBINATIONS_SQL = _NUMBERED_IDS_SQL + """,
holders as (select id_type, id_value, min(serial_no) as serial_no, list_sort(list(distinct entity)) as names
            from numbered group by id_type, id_value),
places as (select *, unnest(range(1, (1 << len(names))::bigint)) as mask from holders),
chosen as (
  select id_type, serial_no, list_filter(names, lambda name, i: (mask >> (i - 1)) & 1 = 1) as names from places
)
select id_type, array_to_string(names, ', ') as combination, len(names)::int as size, serial_no
from chosen where len(names) > 1
"""

MULTI_ID_QUALITY_CHECKS_SQL = _NUMBERED_IDS_SQL + """
select id_type, coalesce(entity, 'all') as entity, count(*) as records, count(distinct id_value) as distinct_ids,
       count(*) - count(distinct id_value) as duplicate_records
from numbered group by grouping sets ((id_type, entity), (id_type))
"""

MULTI_ID_OVERLAP_ALL_TYPES_SQL = """
with records as (
  select 'BVN' as id_type, 'asset-management' as entity, customer_bvn as raw from asset_customers
  union all select 'BVN', 'trustees', bvn from trustees_digital
  union all select 'BVN', 'trustees', customer_bvn from trustees_traditional
  union all select 'BVN', 'registrars', bvn from registrar_holders
  union all select 'BVN', 'securities', customer_bvn from securities_customers
  union all select 'NIN', 'asset-management', id_number from asset_customers
  union all select 'NIN', 'securities', id_number from securities_customers
  union all select 'NIN', 'insurance', nin from insurance_individual
  union all select 'PASSPORT', 'insurance', passport_number from insurance_individual
  union all select 'DRIVERS_LICENSE', 'insurance', driver_licence from insurance_individual
),
present as (
  select distinct id_type, entity, regexp_replace(replace(trim(raw), ' ', ''), '\\.0$', '') as id_value
  from records where raw is not null
),
kept as (select * from present where id_value not in ('', '-')),
ranked as (
  select id_type, entity as name, row_number() over (partition by id_type order by entity) - 1 as bit
  from (select distinct id_type, entity from records)
),
sizes as (select id_type, count(*) as n from ranked group by id_type),
combos as (select id_type, unnest(range(1, (1 << n::int)::bigint)) as combo_mask from sizes),
id_mask as (
  select k.id_type, k.id_value, bit_or(1::bigint << r.bit) as mask
  from kept k join ranked r on r.id_type = k.id_type and r.name = k.entity group by k.id_type, k.id_value
)
select c.id_type,
       (select string_agg(name, ', ' order by name) from ranked r
         where r.id_type = c.id_type and (c.combo_mask >> r.bit) & 1 = 1) as entities,
       (select count(*) from ranked r where r.id_type = c.id_type and (c.combo_mask >> r.bit) & 1 = 1)::int as quantity,
       (select count(*) from id_mask i where i.id_type = c.id_type and i.mask & c.combo_mask = c.combo_mask) as intersections
from combos c
"""

ID_FORMAT_ISSUES_SQL = """
with records as (
  select 'BVN' as id_type, 'asset-management' as entity, customer_bvn as raw from asset_customers
  union all select 'BVN', 'trustees-digital', bvn from trustees_digital
  union all select 'BVN', 'trustees-traditional', customer_bvn from trustees_traditional
  union all select 'BVN', 'registrars', bvn from registrar_holders
  union all select 'BVN', 'securities', customer_bvn from securities_customers
  union all select 'NIN', 'asset-management', id_number from asset_customers
  union all select 'NIN', 'securities', id_number from securities_customers
  union all select 'NIN', 'insurance', nin from insurance_individual
  union all select 'PASSPORT', 'insurance', passport_number from insurance_individual
  union all select 'DRIVERS_LICENSE', 'insurance', driver_licence from insurance_individual
),
cleaned as (
  select *, regexp_replace(replace(trim(raw), ' ', ''), '\\.0$', '') as id_value,
         upper(replace(trim(coalesce(raw, '')), ' ', '')) as c1 from records
)
select id_type, entity, case
    when raw is null or id_value in ('', '-') then 'missing'
    when regexp_matches(raw, '[0-9][eE][+-]?[0-9]+') then 'scientific'
    when regexp_matches(raw, '\\.0\\s*$') then 'float_suffix'
    when contains(raw, ' ') then 'spaced'
    when contains(raw, '-') then 'dashed'
    when regexp_matches(raw, '[a-z]') then 'lower_case'
    when id_type = 'BVN' and regexp_full_match(c1, '22\\d{9}(\\.0)?') then 'valid'
    when id_type = 'NIN' and regexp_full_match(c1, '\\d{11}(\\.0)?') then 'valid'
    when id_type = 'PASSPORT' and regexp_full_match(regexp_replace(c1, '[^A-Z0-9]', '', 'g'), '[A-Z]\\d{8}')
      then 'valid'
    when id_type = 'DRIVERS_LICENSE'
      and regexp_full_match(regexp_replace(c1, '[^A-Z0-9]', '', 'g'), '[A-Z]{3}\\d{5}[A-Z]{2}\\d{1,2}') then 'valid'
    else 'invalid' end as shape, count(*) as records
from cleaned group by 1, 2, 3
"""

MISFILED_IDS_SQL = """
with records as (
  select 'BVN' as id_type, 'asset-management' as entity, customer_bvn as raw from asset_customers
  union all select 'BVN', 'trustees-digital', bvn from trustees_digital
  union all select 'BVN', 'trustees-traditional', customer_bvn from trustees_traditional
  union all select 'BVN', 'registrars', bvn from registrar_holders
  union all select 'BVN', 'securities', customer_bvn from securities_customers
  union all select 'NIN', 'asset-management', id_number from asset_customers
  union all select 'NIN', 'securities', id_number from securities_customers
  union all select 'NIN', 'insurance', nin from insurance_individual
  union all select 'PASSPORT', 'insurance', passport_number from insurance_individual
  union all select 'DRIVERS_LICENSE', 'insurance', driver_licence from insurance_individual
),
checked as (
  select id_type, entity,
         regexp_full_match(upper(replace(trim(raw), ' ', '')), '\\d{11}(\\.0)?') as nin,
         regexp_full_match(upper(replace(trim(raw), ' ', '')), '22\\d{9}(\\.0)?') as bvn,
         regexp_full_match(regexp_replace(upper(replace(trim(raw), ' ', '')), '[^A-Z0-9]', '', 'g'),
                           '[A-Z]\\d{8}') as passport,
         regexp_full_match(regexp_replace(upper(replace(trim(raw), ' ', '')), '[^A-Z0-9]', '', 'g'),
                           '[A-Z]{3}\\d{5}[A-Z]{2}\\d{1,2}') as driverslicense
  from records
  where raw is not null and regexp_replace(replace(trim(raw), ' ', ''), '\\.0$', '') not in ('', '-')
),
bad as (
  select *, case
      when id_type <> 'NIN' and nin then 'nin'
      when id_type <> 'BVN' and bvn then 'bvn'
      when id_type <> 'PASSPORT' and passport then 'passport'
      when id_type <> 'DRIVERS_LICENSE' and driverslicense then 'driverslicense' end as valid_as
  from checked
  where not case id_type when 'NIN' then nin when 'BVN' then bvn when 'PASSPORT' then passport
                         else driverslicense end
)
select id_type, entity, valid_as, count(*) as records from bad where valid_as is not null group by 1, 2, 3
"""
