"""Per-table ID checks: column matching, cleaning, validity, duplicates, hashing, pivots.

The entity tables are the source tables named in the ``entity_sources``
registry.  Column choices depend on names only; values are checked with
built-in expressions in one projection and one aggregation per table.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions import ids
from idaudit.functions.schema_match import (SENSITIVE_DESCRIPTION, match_id_columns, pick_column,
                                            sensitive_columns)
from idaudit.operators import quality, reshape
from idaudit.operators.duplicates import within_table_duplicates
from idaudit.sinks.writers import write_csv, write_sorted, write_table
from idaudit.sources.registry import load_registry
from idaudit.sources.tables import read_table

log = logging.getLogger(__name__)

# Exact type texts of digital trustees' documents and their pivot columns.
IDENTIFICATION_TYPES = {"NIN": "nin", "Passport": "passport", "Driver License": "driver_license"}


def entity_tables(spark: SparkSession, folder: str) -> list[str]:
    """Source tables of the registry, in registry order, each once."""
    seen = []
    for s in sorted(load_registry(spark, folder), key=lambda s: (s.entity_rank, s.id_type)):
        if s.source_table not in seen:
            seen.append(s.source_table)
    return seen


def _union_all(frames: list[DataFrame], empty_schema: str, spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- column matching -------------------------------------------------------------

def id_column_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each entity table hold which ID type (names only)."""
    rows = []
    for table in entity_tables(spark, folder):
        for col, id_type in match_id_columns(read_table(spark, folder, table).columns):
            rows.append((table, col, id_type))
    return spark.createDataFrame(rows, "table_name string, column_name string, id_type string")


# -- cleaning and validity --------------------------------------------------------

INSURANCE_ID_COLUMNS = {"nin": "nin", "passport_number": "passport", "driver_licence": "driverslicense"}
CLEAN_OUTPUT = {"nin": "nin_clean", "passport_number": "passport_clean", "driver_licence": "driver_licence_clean"}


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical text of the insurance customers' NIN, passport and licence numbers."""
    df = read_table(spark, folder, "insurance_individual", infer_types=False)
    return df.select("customer_id", F.col("line_no").cast("long").alias("line_no"),
                     *[ids.clean_id(c, INSURANCE_ID_COLUMNS[c]).alias(out) for c, out in CLEAN_OUTPUT.items()])


def id_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per insurance row: is each of its NIN, passport and licence well formed."""
    df = read_table(spark, folder, "insurance_individual", infer_types=False)
    return df.select("customer_id", F.col("line_no").cast("long").alias("line_no"),
                     *[ids.is_valid_id(c, t).alias(f"{c}_valid") for c, t in INSURANCE_ID_COLUMNS.items()])


def add_validity_flags(df: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Add ``<column>_valid`` for every ID-like column; return the table and the matches."""
    matches = match_id_columns(df.columns)
    return df.withColumns({f"{c}_valid": ids.is_valid_id(c, t) for c, t in matches}), matches


def validity_summary(df: DataFrame, file_label: str) -> DataFrame:
    """Per ID-like column: valid and invalid entries and the validity percentage.

    One aggregation computes every column's count; the result is stacked to
    one row per column.
    """
    flagged, matches = add_validity_flags(df)
    spark = df.sparkSession
    if not matches:
        return spark.createDataFrame([], "file string, column string, valid_entries bigint, "
                                         "invalid_entries bigint, validity_percent double")
    wide = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(f"{c}_valid")).alias(f"_v{i}") for i, (c, _) in enumerate(matches)])
    rows = F.col("_rows")
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(file_label).alias("file"), F.lit(c).alias("column"),
                 F.col(f"_v{i}").cast("bigint").alias("valid_entries"),
                 (rows - F.col(f"_v{i}")).cast("bigint").alias("invalid_entries"),
                 F.when(rows > 0, F.bround(F.col(f"_v{i}") * 100.0 / rows, 2)).cast("double").alias("validity_percent"))
        for i, (c, _) in enumerate(matches)])).alias("_s")).select("_s.*")


def national_id_validity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validity counts for every ID-like column of every entity table."""
    frames = [validity_summary(read_table(spark, folder, t, infer_types=False), t) for t in entity_tables(spark, folder)]
    return _union_all(frames, "file string, column string, valid_entries bigint, invalid_entries bigint, "
                              "validity_percent double", spark)


def write_validity_report(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Check one table file: write it with ``<column>_valid`` flags and its validity table."""
    folder, name = os.path.split(path)
    label = name.split(".")[0]
    df = read_table(spark, folder, name, infer_types=False)
    flagged, _ = add_validity_flags(df)
    write_table(flagged, os.path.join(out_dir, f"{label}_validated"))
    summary = validity_summary(df, label)
    write_csv(summary, os.path.join(out_dir, f"{label}_validity_summary.csv"))
    return summary


# -- duplicates inside one table ------------------------------------------------------

def within_table_bvn_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """BVNs on more than one row of the same table, per (BVN, customer) pair."""
    frames = []
    for table in entity_tables(spark, folder):
        df = read_table(spark, folder, table, infer_types=False)
        cust, bvn = pick_column(df.columns, "cust"), pick_column(df.columns, "bvn")
        if cust is None or bvn is None:
            log.warning("skipping %s: no customer or BVN column", table)
            continue
        frames.append(within_table_duplicates(df, table, bvn, cust))
    return _union_all(frames, "table_name string, bvn string, customer_id string, count bigint", spark)


def write_within_table_duplicates(spark: SparkSession, folder: str, out_dir: str) -> list[str]:
    """One result table per entity table."""
    result = within_table_bvn_duplicates(spark, folder)
    written = []
    for table in entity_tables(spark, folder):
        path = os.path.join(out_dir, f"{table}_duplicate_bvns.csv")
        write_csv(result.filter(F.col("table_name") == table).drop("table_name"), path)
        written.append(path)
    return written


# -- table-wide checks --------------------------------------------------------------

def quality_null_counts(spark: SparkSession, folder: str, table: str = "registrar_holders") -> DataFrame:
    return quality.null_counts(read_table(spark, folder, table))


def hash_sensitive(df: DataFrame, include=(), exclude=()) -> DataFrame:
    """Replace each sensitive column by the SHA-256 hex of its text; nulls stay null.

    The hashed columns carry the description 'Sensitive Data (Hashed)' in
    their schema metadata, so profiles and catalogues can show it.
    """
    chosen = set(sensitive_columns(df.columns, include, exclude))
    return df.select(*[
        ids.sha256_hex(F.col(f"`{c}`")).alias(c, metadata={"description": SENSITIVE_DESCRIPTION})
        if c in chosen else F.col(f"`{c}`") for c in df.columns])


def hash_sensitive_columns(spark: SparkSession, folder: str, table: str = "registrar_holders") -> DataFrame:
    return hash_sensitive(read_table(spark, folder, table))


def registrar_holder_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Registrar holdings per holder type with the type's description.

    Holdings are aggregated first; the small code list is joined to the
    aggregate, not to the holdings.
    """
    holders = read_table(spark, folder, "registrar_holders")
    types = read_table(spark, folder, "holder_types")
    agg = holders.groupBy("holder_type").agg(F.count(F.lit(1)).alias("holders"),
                                             F.sum("units_held").cast("bigint").alias("units"))
    return (agg.join(types.select(F.col("hold_type").alias("holder_type"), "description"), "holder_type", "left")
            .select("holder_type", "description", "holders", "units"))


# -- digital trustees pivot ------------------------------------------------------------

def pivot_identification(spark: SparkSession, folder: str) -> DataFrame:
    """One row per digital-trustees user with the first NIN, passport and licence numbers."""
    df = read_table(spark, folder, "trustees_digital")
    return reshape.first_value_pivot(df, "platformuserid", "identification_type", "identification_number",
                                     "line_no", IDENTIFICATION_TYPES)


def identification_pivot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the users that have a value, with the pivoted numbers added."""
    df = read_table(spark, folder, "trustees_digital")
    pivoted = reshape.first_value_pivot(df, "platformuserid", "identification_type", "identification_number",
                                        "line_no", IDENTIFICATION_TYPES, with_rows=True)
    return (reshape.merge_back(df, pivoted, "platformuserid", "_rows")
            .select(*df.columns, *IDENTIFICATION_TYPES.values()))


def write_identification_pivot_merge(spark: SparkSession, folder: str, out_path: str) -> str:
    return write_sorted(identification_pivot_merge(spark, folder), out_path, ["platformuserid", "line_no"])


# -- reference SQL (DuckDB) over the tables as shipped ----------------------------------

CLEAN_IDS_SQL = """
select customer_id, line_no,
  upper(replace(trim(coalesce(nin, '')), ' ', '')) as nin_clean,
  regexp_replace(upper(replace(trim(coalesce(passport_number, '')), ' ', '')), '[^A-Z0-9]', '', 'g') as passport_clean,
  regexp_replace(upper(replace(trim(coalesce(driver_licence, '')), ' ', '')), '[^A-Z0-9]', '', 'g') as driver_licence_clean
from insurance_individual
"""

ID_VALIDITY_FLAGS_SQL = """
select customer_id, line_no,
  regexp_full_match(upper(replace(trim(coalesce(nin, '')), ' ', '')), '\\d{11}(\\.0)?') as nin_valid,
  regexp_full_match(regexp_replace(upper(replace(trim(coalesce(passport_number, '')), ' ', '')), '[^A-Z0-9]', '', 'g'),
                    '[A-Z]\\d{8}') as passport_number_valid,
  regexp_full_match(regexp_replace(upper(replace(trim(coalesce(driver_licence, '')), ' ', '')), '[^A-Z0-9]', '', 'g'),
                    '[A-Z]{3}\\d{5}[A-Z]{2}\\d{1,2}') as driver_licence_valid
from insurance_individual
"""

NATIONAL_ID_VALIDITY_REPORT_SQL = """
with checks as (
  select 'asset_customers' as file, 'customer_bvn' as "column",
         regexp_full_match(upper(replace(trim(coalesce(customer_bvn, '')), ' ', '')), '22\\d{9}(\\.0)?') as ok
  from asset_customers
  union all select 'trustees_digital', 'bvn',
         regexp_full_match(upper(replace(trim(coalesce(bvn, '')), ' ', '')), '22\\d{9}(\\.0)?') from trustees_digital
  union all select 'trustees_traditional', 'customer_bvn',
         regexp_full_match(upper(replace(trim(coalesce(customer_bvn, '')), ' ', '')), '22\\d{9}(\\.0)?') from trustees_traditional
  union all select 'registrar_holders', 'bvn',
         regexp_full_match(upper(replace(trim(coalesce(bvn, '')), ' ', '')), '22\\d{9}(\\.0)?') from registrar_holders
  union all select 'securities_customers', 'customer_bvn',
         regexp_full_match(upper(replace(trim(coalesce(customer_bvn, '')), ' ', '')), '22\\d{9}(\\.0)?') from securities_customers
  union all select 'insurance_individual', 'nin',
         regexp_full_match(upper(replace(trim(coalesce(nin, '')), ' ', '')), '\\d{11}(\\.0)?') from insurance_individual
  union all select 'insurance_individual', 'passport_number',
         regexp_full_match(regexp_replace(upper(replace(trim(coalesce(passport_number, '')), ' ', '')), '[^A-Z0-9]', '', 'g'),
                           '[A-Z]\\d{8}') from insurance_individual
  union all select 'insurance_individual', 'driver_licence',
         regexp_full_match(regexp_replace(upper(replace(trim(coalesce(driver_licence, '')), ' ', '')), '[^A-Z0-9]', '', 'g'),
                           '[A-Z]{3}\\d{5}[A-Z]{2}\\d{1,2}') from insurance_individual
)
select file, "column", count(*) filter (where ok) as valid_entries, count(*) filter (where not ok) as invalid_entries,
       round_even(100.0 * count(*) filter (where ok) / count(*), 2)::double as validity_percent
from checks group by file, "column"
"""

WITHIN_TABLE_BVN_DUPLICATES_SQL = """
with pairs as (
  select 'asset_customers' as table_name, customer_bvn as bvn, cust_aid as customer_id from asset_customers
  union all select 'securities_customers', customer_bvn, cust_aid from securities_customers
  union all select 'trustees_traditional', customer_bvn, cust_aid from trustees_traditional
  union all select 'trustees_digital', bvn, customer_id from trustees_digital
),
kept as (select * from pairs where bvn is not null),
repeated as (select table_name, bvn from kept group by table_name, bvn having count(*) > 1)
select table_name, bvn, customer_id, count(*) as count
from kept join repeated using (table_name, bvn) group by table_name, bvn, customer_id
"""

QUALITY_NULL_COUNTS_SQL = """
with wide as (select * from registrar_holders),
long as (unpivot (select count(*) - count(acctno) as acctno, count(*) - count(regcode) as regcode,
  count(*) - count(title) as title, count(*) - count(sex) as sex, count(*) - count(dob) as dob,
  count(*) - count(phone) as phone, count(*) - count(chn) as chn, count(*) - count(bvn) as bvn,
  count(*) - count(status) as status, count(*) - count(deceased) as deceased,
  count(*) - count(email_verif) as email_verif, count(*) - count(holder_type) as holder_type,
  count(*) - count(units_held) as units_held, count(*) - count(holding_value) as holding_value,
  count(*) - count(spec_tax_rate) as spec_tax_rate, count(*) - count(curr_code) as curr_code,
  count(*) - count(next_of_kin) as next_of_kin, count(*) - count(narration) as narration,
  count(*) - count(updated_at) as updated_at, count(*) - count(line_no) as line_no from wide)
  on columns(*) into name "column" value null_count)
select "column", null_count::bigint as null_count from long where null_count > 0
"""

HASH_SENSITIVE_COLUMNS_SQL = """
select acctno, regcode, title, sex, dob, phone, sha256(chn) as chn, sha256(bvn) as bvn, status, deceased,
       email_verif, holder_type, units_held, holding_value, spec_tax_rate, curr_code, next_of_kin, narration,
       updated_at, line_no
from registrar_holders
"""

REGISTRAR_HOLDER_TYPE_BREAKDOWN_SQL = """
select r.holder_type, t.description, count(*) as holders, sum(r.units_held)::bigint as units
from registrar_holders r left join holder_types t on t.hold_type = r.holder_type
group by r.holder_type, t.description
"""

PIVOT_IDENTIFICATION_SQL = """
with docs as (
  select platformuserid, identification_type, identification_number,
         row_number() over (partition by platformuserid, identification_type order by line_no) as rn
  from trustees_digital
  where identification_type in ('NIN', 'Passport', 'Driver License') and identification_number is not null
)
select platformuserid,
       max(identification_number) filter (where identification_type = 'NIN') as nin,
       max(identification_number) filter (where identification_type = 'Passport') as passport,
       max(identification_number) filter (where identification_type = 'Driver License') as driver_license
from docs where rn = 1 group by platformuserid
"""

IDENTIFICATION_PIVOT_MERGE_SQL = """
with docs as (
  select platformuserid, identification_type, identification_number,
         row_number() over (partition by platformuserid, identification_type order by line_no) as rn
  from trustees_digital
  where identification_type in ('NIN', 'Passport', 'Driver License') and identification_number is not null
),
pivoted as (
  select platformuserid,
         max(identification_number) filter (where identification_type = 'NIN') as nin,
         max(identification_number) filter (where identification_type = 'Passport') as passport,
         max(identification_number) filter (where identification_type = 'Driver License') as driver_license
  from docs where rn = 1 group by platformuserid
)
select t.*, p.nin, p.passport, p.driver_license from trustees_digital t join pivoted p using (platformuserid)
"""

ID_COLUMN_MATCHING_SQL = """
select table_name, column_name, id_type from (values
  ('asset_customers', 'customer_bvn', 'bvn'),
  ('trustees_digital', 'bvn', 'bvn'),
  ('trustees_traditional', 'customer_bvn', 'bvn'),
  ('registrar_holders', 'bvn', 'bvn'),
  ('securities_customers', 'customer_bvn', 'bvn'),
  ('insurance_individual', 'nin', 'nin'),
  ('insurance_individual', 'passport_number', 'passport'),
  ('insurance_individual', 'driver_licence', 'driverslicense')) t(table_name, column_name, id_type)
"""


# Columns that hold a person's BVN and NIN side by side.
PAIRED_IDS = {"asset_customers": ("customer_bvn", "id_number"), "securities_customers": ("customer_bvn", "id_number"),
              "trustees_traditional": ("customer_bvn", "id_number"),
              "trustees_digital": ("bvn", "identification_number")}


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """BVNs recorded with several NINs, and NINs recorded with several BVNs.

    Only well-formed pairs count; a digit repeated throughout is a
    placeholder.  Returns ``bvn, nin, nins_of_bvn, bvns_of_nin, records``.
    """
    def plain(column: str) -> Column:
        return F.regexp_replace(F.regexp_replace(F.col(column).cast("string"), "[ -]", ""), r"\.0\z", "")

    found = None
    for table, (bvn, nin) in PAIRED_IDS.items():
        rows = read_table(spark, folder, table, infer_types=False).select(plain(bvn).alias("bvn"), plain(nin).alias("nin"))
        found = rows if found is None else found.unionByName(rows)
    pairs = (found.filter(F.col("bvn").rlike(r"\A(?!(.)\1*\z)22[0-9]{9}\z")
                          & F.col("nin").rlike(r"\A(?!(.)\1*\z)[0-9]{11}\z"))
             .groupBy("bvn", "nin").agg(F.count(F.lit(1)).alias("records")))
    of_bvn = pairs.groupBy("bvn").agg(F.count(F.lit(1)).alias("nins_of_bvn"))
    of_nin = pairs.groupBy("nin").agg(F.count(F.lit(1)).alias("bvns_of_nin"))
    return (pairs.join(of_bvn, "bvn").join(of_nin, "nin").filter("nins_of_bvn > 1 or bvns_of_nin > 1")
            .select("bvn", "nin", "nins_of_bvn", "bvns_of_nin", "records"))


IDENTITY_CONFLICTS_SQL = """
with found as (
  select customer_bvn as b, id_number as n from asset_customers
  union all select customer_bvn, id_number from securities_customers
  union all select customer_bvn, id_number from trustees_traditional
  union all select bvn, identification_number from trustees_digital
),
plain as (
  select regexp_replace(replace(replace(b, ' ', ''), '-', ''), '\\.0$', '') as bvn,
         regexp_replace(replace(replace(n, ' ', ''), '-', ''), '\\.0$', '') as nin from found
),
pairs as (
  select bvn, nin, count(*) as records from plain
  where regexp_full_match(bvn, '22[0-9]{9}') and regexp_full_match(nin, '[0-9]{11}')
    and bvn <> repeat(bvn[1], 11) and nin <> repeat(nin[1], 11)
  group by bvn, nin
),
counted as (
  select bvn, nin, count(*) over (partition by bvn) as nins_of_bvn, count(*) over (partition by nin) as bvns_of_nin,
         records from pairs
)
select * from counted where nins_of_bvn > 1 or bvns_of_nin > 1
"""
