"""Customers as people: who is the same person across entities.

A customer is an entity together with a customer id.  Its IDs come from every
ID column of its table, cleaned and checked, so that placeholders and damaged
values never tie two customers together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.ids import sha512_hex, strip_ws
from idaudit.operators.components import connected_components
from idaudit.operators.skew import split_hot_join
from idaudit.session import reliable_checkpoint
from idaudit.sources.registry import load_registry
from idaudit.sources.tables import read_table, tolerant_union

BVN_COLUMNS = ("customer_bvn", "bvn")
DOCUMENT_COLUMNS = ("id_number", "identification_number", "nin", "passport_number", "driver_licence")
# Whole values; one digit repeated throughout is a placeholder.
REAL_BVN = r"\A(?!(.)\1*\z)22[0-9]{9}\z"
REAL_DOCUMENT = r"\A(?!(.)\1*\z)([0-9]{11}|[A-Z][0-9]{8}|[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2})\z"


def plain_id(column: str) -> Column:
    """The value without spaces, hyphens and a trailing '.0', in upper case."""
    return F.regexp_replace(F.upper(F.regexp_replace(F.col(column).cast("string"), "[ -]", "")), r"\.0\z", "")


def real_id(column: str, pattern: str) -> Column:
    """``plain_id``, or null unless it fits ``pattern``."""
    return F.when(plain_id(column).rlike(pattern), plain_id(column))


def customer_records(spark: SparkSession, folder: str, id_type: str | None = None) -> DataFrame:
    """Every row of the mapped tables as ``entity, customer_id, bvns, documents`` (arrays of usable IDs).

    Rows without a customer id are left out.  With ``id_type`` only the tables mapped for it are read.
    """
    sources = sorted({(s.entity, s.source_table, s.customer_id_column) for s in load_registry(spark, folder)
                      if id_type in (None, s.id_type)})

    def build(entity: str, table: str, customer: str):
        def make():
            df = read_table(spark, folder, table, infer_types=False)

            def found(columns: tuple[str, ...], pattern: str) -> Column:
                return F.array_compact(F.array(*[real_id(c, pattern) for c in columns if c in df.columns])).cast("array<string>")
            return df.select(F.lit(entity).alias("entity"), F.col(customer).cast("string").alias("customer_id"),
                             found(BVN_COLUMNS, REAL_BVN).alias("bvns"),
                             found(DOCUMENT_COLUMNS, REAL_DOCUMENT).alias("documents")).filter("customer_id is not null")
        return make

    return tolerant_union((f"{entity}/{table}", build(entity, table, customer)) for entity, table, customer in sources)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Single customer view: every customer with the person it belongs to.

    Customers that share a BVN or a document are one person, also through any
    chain of others.  ``person`` is the smallest ``entity:customer_id`` of the group.

    Each ID ties its customers to the smallest of them instead of to each
    other, so the links grow with the IDs however many customers share one.
    """
    # The kind stands before the value, so that a BVN never equals a document.
    records = reliable_checkpoint(customer_records(spark, folder).select("entity", "customer_id", F.concat(
        F.transform("bvns", lambda x: F.concat(F.lit("b"), x)),
        F.transform("documents", lambda x: F.concat(F.lit("d"), x))).alias("ids")))
    records = records.withColumn("customer", F.concat_ws(":", "entity", "customer_id"))
    held = records.select("customer", F.explode("ids").alias("id"))
    first = held.groupBy("id").agg(F.min("customer").alias("first"), F.count(F.lit(1)).alias("records")).filter("records > 1")
    links = split_hot_join(held, first, ["id"], "records").select(F.col("customer").alias("a"), F.col("first").alias("b"))
    people = connected_components(links).toDF("customer", "person")
    # Dealt by customer at once, which serves the join too.
    return (records.select("entity", "customer_id", "customer").repartition("customer").distinct().join(people, "customer", "left")
            .select("entity", "customer_id", F.coalesce("person", "customer").alias("person")))


def missing_bvn_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """BVNs for customers without one, found through a document that some record holds together with a BVN.

    Returns ``entity, customer_id, candidates`` (different BVNs that fit) and
    ``bvn``, the only candidate, or null if there are several.
    """
    records = customer_records(spark, folder)
    without = (records.groupBy("entity", "customer_id").agg(F.max(F.size("bvns")).alias("known")).filter("known = 0")
               .select("entity", "customer_id"))
    sought = (records.filter("size(bvns) = 0").select("entity", "customer_id", F.explode("documents").alias("document"))
              .distinct().join(without, ["entity", "customer_id"], "left_semi"))
    known = (records.filter("size(bvns) > 0").select(F.explode("documents").alias("document"), "bvns")
             .select("document", F.explode("bvns").alias("bvn")).distinct())
    return (sought.join(known, "document").groupBy("entity", "customer_id")
            .agg(F.count_distinct("bvn").alias("candidates"), F.min("bvn").alias("only"))
            .select("entity", "customer_id", "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("bvn")))


def flagged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whom any record marks as deceased or politically exposed, by customer or by shared BVN.

    Returns ``entity, customer_id, flag`` and ``own_record``, which tells
    whether one of the customer's own rows carries the flag.
    """
    flags = {"registrar_holders": ("deceased", "deceased"), "trustees_digital": ("is_pep", "pep")}
    sources = {(s.source_table, s.entity, s.customer_id_column, s.id_value_column)
               for s in load_registry(spark, folder) if s.id_type == "BVN"}
    rows = None
    for table, entity, customer, bvn in sorted(sources):
        df = read_table(spark, folder, table, infer_types=False)
        column, flag = flags.get(table, (None, None))
        carried = F.when(F.col(column).cast("boolean"), F.lit(flag)) if column else F.lit(None).cast("string")
        part = df.select(F.lit(entity).alias("entity"), F.col(customer).cast("string").alias("customer_id"),
                         real_id(bvn, REAL_BVN).alias("bvn"), carried.alias("flag"))
        rows = part if rows is None else rows.unionByName(part)
    own = rows.filter("flag is not null").select("entity", "customer_id", "flag", F.lit(True).alias("own_record"))
    marked = rows.filter("flag is not null and bvn is not null").select("bvn", "flag").distinct()
    shared = (rows.filter("bvn is not null").select("entity", "customer_id", "bvn").distinct().join(marked, "bvn")
              .select("entity", "customer_id", "flag", F.lit(False).alias("own_record")))
    return own.unionByName(shared).groupBy("entity", "customer_id", "flag").agg(F.max("own_record").alias("own_record"))


def customers_shared_with_parties(spark: SparkSession, folder: str, table: str = "asset_customers",
                                  own_party: str = "asset-management") -> DataFrame:
    """After a hashed exchange: which of a party's own customers each other party also holds.

    BVNs are hashed before they are compared, and only hashes are shuffled.
    Returns ``customer_id, party``; customers that nobody shares are absent.
    """
    bvn = F.regexp_replace(F.replace("customer_bvn", F.lit(" "), F.lit("")), r"\.0\z", "")
    own = (read_table(spark, folder, table, infer_types=False).filter(bvn.rlike(r"\A(?!(.)\1*\z)[0-9]{11}\z"))
           .select(F.col("cust_aid").cast("string").alias("customer_id"), sha512_hex(bvn).alias("hash")).distinct())
    party = F.substring_index("file_name", ".", 1)
    delivered = (read_table(spark, folder, "hashed_id_files").filter(party != own_party)
                 .select(party.alias("party"), F.lower(strip_ws("line")).alias("hash")).distinct())
    return own.join(delivered, "hash").select("customer_id", "party").distinct()


# -- reference SQL (DuckDB) over the registry as shipped --------------------------------

MISSING_BVN_RECOVERY_SQL = r"""
with src as (
  select 'asset-management' as entity, cust_aid as customer_id, customer_bvn as b, [id_number] as d from asset_customers
  union all select 'securities', cust_aid, customer_bvn, [id_number] from securities_customers
  union all select 'trustees-traditional', cust_aid, customer_bvn, [id_number] from trustees_traditional
  union all select 'trustees-digital', platformuserid, bvn, [identification_number] from trustees_digital
  union all select 'insurance', customer_id, null, [nin, passport_number, driver_licence] from insurance_individual
),
plain as (
  select entity, customer_id, regexp_replace(upper(regexp_replace(b, '[ -]', '', 'g')), '\.0$', '') as b,
         list_transform(d, lambda x: regexp_replace(upper(regexp_replace(x, '[ -]', '', 'g')), '\.0$', '')) as d from src
),
usable as (
  select entity, customer_id,
         case when regexp_full_match(b, '22[0-9]{9}') and b <> repeat('2', 11) then b end as bvn,
         list_filter(d, lambda x: regexp_full_match(x, '[0-9]{11}|[A-Z][0-9]{8}|[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2}')
                             and x <> repeat(x[1], 11)) as d from plain
),
documents as (select entity, customer_id, bvn, unnest(d) as document from usable),
sought as (
  select distinct entity, customer_id, document from documents
  where (entity, customer_id) not in (select (entity, customer_id) from usable where bvn is not null)
)
select s.entity, s.customer_id, count(distinct k.bvn) as candidates,
       case when count(distinct k.bvn) = 1 then min(k.bvn) end as bvn
from sought s join (select distinct document, bvn from documents where bvn is not null) k using (document)
group by s.entity, s.customer_id
"""

FLAGGED_CUSTOMERS_SQL = r"""
with src as (
  select 'asset-management' as entity, cust_aid as customer_id, customer_bvn as b, null as flag from asset_customers
  union all select 'securities', cust_aid, customer_bvn, null from securities_customers
  union all select 'trustees-traditional', cust_aid, customer_bvn, null from trustees_traditional
  union all select 'trustees-digital', platformuserid, bvn, case when is_pep then 'pep' end from trustees_digital
  union all select 'registrars', acctno, bvn, case when deceased then 'deceased' end from registrar_holders
),
plain as (select *, regexp_replace(regexp_replace(b, '[ -]', '', 'g'), '\.0$', '') as p from src),
usable as (select *, case when regexp_full_match(p, '22[0-9]{9}') and p <> repeat('2', 11) then p end as bvn from plain),
found as (
  select entity, customer_id, flag, true as own from usable where flag is not null
  union all
  select u.entity, u.customer_id, f.flag, false
  from usable u join (select distinct bvn, flag from usable where flag is not null and bvn is not null) f using (bvn)
)
select entity, customer_id, flag, bool_or(own) as own_record from found group by entity, customer_id, flag
"""
