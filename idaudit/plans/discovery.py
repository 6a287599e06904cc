"""What an exchange of tables would reveal, and how tables and columns depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.schema_match import sensitive_columns
from idaudit.operators import discovery
from idaudit.operators.profile.base import STRING, columns_of
from idaudit.sources.tables import POSITION_COL, read_table

CUSTOMER_TABLES = ("asset_customers", "securities_customers", "trustees_traditional", "trustees_digital",
                   "insurance_individual", "registrar_holders")
# What is left of a customer once its IDs are removed.
SHARED_ATTRIBUTES = ("gender", "country_of_birth", "country", "occupation", "marital_status", "postal_code")


def column_dependencies(spark: SparkSession, folder: str, table: str = "trustees_digital") -> DataFrame:
    """Which columns of a table determine others, and how many rows break the rule (see ``dependencies``)."""
    df = read_table(spark, folder, table)
    return discovery.dependencies(df, [c for c in df.columns if c != POSITION_COL])


def column_inclusions(spark: SparkSession, folder: str, tables: tuple[str, ...] = (*CUSTOMER_TABLES, "holder_types")) -> DataFrame:
    """How the tables join: the share of each text column's values that columns of other tables hold."""
    return discovery.inclusions({t: read_table(spark, folder, t) for t in tables})


def unhashed_id_columns(spark: SparkSession, folder: str, tables: tuple[str, ...] = CUSTOMER_TABLES) -> DataFrame:
    """Columns that stay readable when columns are hashed by name, although their values contain national IDs.

    Returns ``table_name, column_name, id_type, records, distinct_ids`` and no ID.
    """
    found = None
    for table in tables:
        df = read_table(spark, folder, table)
        readable = [c for c in columns_of(df, STRING) if c not in sensitive_columns(df.columns)]
        if readable:
            part = discovery.id_tokens_by_column(df, readable).select(F.lit(table).alias("table_name"), "*")
            found = part if found is None else found.unionByName(part)
    if found is None:
        raise ValueError("no table has a readable text column")
    return found


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many insured people each set of attributes still singles out once the IDs are removed."""
    return discovery.reidentification(read_table(spark, folder, "insurance_individual", infer_types=False),
                                      "customer_id", SHARED_ATTRIBUTES)


# -- reference SQL (DuckDB) ----------------------------------------------------------------

COLUMN_DEPENDENCIES_SQL = """
with numbered as (select row_number() over () as r, * exclude (line_no) from trustees_digital),
long as (
  select r, name, nullif(value, chr(0)) as value
  from (unpivot (select r, coalesce(columns(* exclude (r))::varchar, chr(0)) from numbered) on * exclude (r) into name name value value)
),
cells as (
  select a.name as determinant, b.name as dependent, a.value as x, b.value as y, count(*) as n
  from long a join long b on a.r = b.r and a.name <> b.name where a.value is not null group by all
),
held as (select determinant, dependent, x, sum(n) as records, max(n) as most from cells group by all)
select determinant, dependent, sum(records)::bigint as records, count(*) as distinct_values,
       sum(records - most)::bigint as violations
from held group by all
"""

COLUMN_INCLUSIONS_SQL = """
with long as (
  select 'asset_customers' as t, unnest(['cust_aid', 'customer_bvn', 'id_number', 'gender', 'occupation', 'account_officer']) as c,
         unnest([cust_aid, customer_bvn, id_number, gender, occupation, account_officer]) as v from asset_customers
  union all select 'trustees_traditional', unnest(['cust_aid', 'customer_bvn', 'id_number', 'gender', 'occupation', 'account_officer']),
         unnest([cust_aid, customer_bvn, id_number, gender, occupation, account_officer]) from trustees_traditional
  union all select 'securities_customers', unnest(['cust_aid', 'customer_bvn', 'id_number', 'marital_stat', 'occupation', 'account_officer']),
         unnest([cust_aid, customer_bvn, id_number, marital_stat, occupation, account_officer]) from securities_customers
  union all select 'trustees_digital',
         unnest(['platformuserid', 'bvn', 'identification_type', 'identification_number', 'gender', 'rmid', 'customer_id']),
         unnest([platformuserid, bvn, identification_type, identification_number, gender, rmid, customer_id]) from trustees_digital
  union all select 'insurance_individual',
         unnest(['customer_id', 'country_of_birth', 'gender', 'nin', 'passport_number', 'country', 'occupation', 'driver_licence',
                 'marital_status', 'postal_code']),
         unnest([customer_id, country_of_birth, gender, nin, passport_number, country, occupation, driver_licence,
                 marital_status, postal_code]) from insurance_individual
  union all select 'registrar_holders',
         unnest(['acctno', 'regcode', 'title', 'sex', 'phone', 'chn', 'bvn', 'status', 'holder_type', 'curr_code', 'next_of_kin', 'narration']),
         unnest([acctno, regcode, title, sex, phone, chn, bvn, status, holder_type, curr_code, next_of_kin, narration]) from registrar_holders
  union all select 'holder_types', unnest(['hold_type', 'description']), unnest([hold_type, description]) from holder_types
),
held as (select distinct t, c, v from long where regexp_matches(v, '[^ \\t\\n\\r\\f\\v]')),
sizes as (select t, c, count(*) as n from held group by all)
select a.t as table_name, a.c as column_name, b.t as other_table, b.c as other_column, s.n as distinct_values,
       count(*) as common_values, count(*) / any_value(s.n) as inclusion
from held a join held b on a.v = b.v and a.t <> b.t join sizes s on s.t = a.t and s.c = a.c
group by all
"""

UNHASHED_ID_COLUMNS_SQL = """
with long as (
  select 'asset_customers' as t, unnest(['cust_aid', 'id_number', 'gender', 'occupation', 'account_officer']) as c,
         unnest([cust_aid, id_number, gender, occupation, account_officer]) as v from asset_customers
  union all select 'trustees_traditional', unnest(['cust_aid', 'id_number', 'gender', 'occupation', 'account_officer']),
         unnest([cust_aid, id_number, gender, occupation, account_officer]) from trustees_traditional
  union all select 'securities_customers', unnest(['cust_aid', 'id_number', 'marital_stat', 'occupation', 'account_officer']),
         unnest([cust_aid, id_number, marital_stat, occupation, account_officer]) from securities_customers
  union all select 'trustees_digital',
         unnest(['platformuserid', 'identification_type', 'identification_number', 'gender', 'rmid', 'customer_id']),
         unnest([platformuserid, identification_type, identification_number, gender, rmid, customer_id]) from trustees_digital
  union all select 'insurance_individual',
         unnest(['customer_id', 'country_of_birth', 'gender', 'country', 'occupation', 'marital_status', 'postal_code']),
         unnest([customer_id, country_of_birth, gender, country, occupation, marital_status, postal_code]) from insurance_individual
  union all select 'registrar_holders',
         unnest(['acctno', 'regcode', 'title', 'sex', 'phone', 'status', 'holder_type', 'curr_code', 'next_of_kin', 'narration']),
         unnest([acctno, regcode, title, sex, phone, status, holder_type, curr_code, next_of_kin, narration]) from registrar_holders
),
numbered as (select row_number() over () as r, * from long where v is not null),
tokens as (select r, t, c, upper(unnest(regexp_extract_all(v, '[A-Za-z0-9]+'))) as id from numbered),
typed as (
  select *, case when regexp_full_match(id, '22[0-9]{9}') then 'bvn'
                 when regexp_full_match(id, '[0-9]{11}') then 'nin'
                 when regexp_full_match(id, '[A-Z][0-9]{8}') then 'passport'
                 when regexp_full_match(id, '[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2}') then 'driverslicense' end as id_type
  from tokens
)
select t as table_name, c as column_name, id_type, count(distinct r) as records, count(distinct id) as distinct_ids
from typed where id_type is not null group by all
"""

REIDENTIFICATION_RISK_SQL = """
with plain as (
  select customer_id, * from (
    select customer_id, lower(trim(regexp_replace(coalesce(columns(['gender', 'country_of_birth', 'country', 'occupation',
                                                                    'marital_status', 'postal_code']), ''), '\\s+', ' ', 'g')))
    from insurance_individual)
),
groups as (
  select concat_ws(', ', case when grouping(gender) = 0 then 'gender' end,
                   case when grouping(country_of_birth) = 0 then 'country_of_birth' end,
                   case when grouping(country) = 0 then 'country' end,
                   case when grouping(occupation) = 0 then 'occupation' end,
                   case when grouping(marital_status) = 0 then 'marital_status' end,
                   case when grouping(postal_code) = 0 then 'postal_code' end) as attributes,
         count(distinct customer_id) as people
  from plain group by cube (gender, country_of_birth, country, occupation, marital_status, postal_code)
)
select attributes, len(string_split(attributes, ', '))::int as size, count(*) as groups,
       count(*) filter (where people = 1) as singled_out, min(people) as smallest_group
from groups where attributes <> '' group by attributes
"""
