"""Data-inventory explorer jobs: filters, statistics, relationship graph, exports.

Each job reads the ``data_inventory`` catalogue from a folder.  The filter
jobs carry the parameters of a typical session as defaults; every one of
them accepts others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.operators import graph, inventory
from idaudit.sinks.writers import write_csv, write_report_bundle
from idaudit.sources.tables import read_table

TABLE = "data_inventory"

TEXT_FILTER = {"company": "trust", "domain": "", "table_name": "customer|account",
               "field_name": "^(customer|account)_", "data_type": "", "nullable": "yes"}
SELECT_FILTER = {"picks": {"company": ["Trustees", "Registrars, Nominees"], "domain": ["Customer", "Transaction"],
                           "table_name": [], "data_type": ["String", "Integer"]},
                 "field_pattern": "number|id", "nullable": "No", "relationships": "none"}
EXPORT_FILTER = {"picks": {"company": ["Trustees", "Securities"]}, "field_pattern": "id", "relationships": "has"}


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def inventory_filter_text(spark: SparkSession, folder: str, patterns: dict | None = None) -> DataFrame:
    return inventory.filter_text(catalogue(spark, folder), patterns or TEXT_FILTER)


def inventory_filter_select(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    return inventory.filter_select(catalogue(spark, folder), **(params or SELECT_FILTER))


def inventory_filtered_export(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    return inventory.filter_select(catalogue(spark, folder), **(params or EXPORT_FILTER))


def write_filtered_export(spark: SparkSession, folder: str, out_path: str, params: dict | None = None) -> str:
    """Export the kept rows as CSV with a header line."""
    return write_csv(inventory_filtered_export(spark, folder, params), out_path)


def inventory_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.metrics(catalogue(spark, folder))


def data_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.counts_by(catalogue(spark, folder), "data_type")


def domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.counts_by(catalogue(spark, folder), "domain")


def relationship_presence(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.relationship_presence(catalogue(spark, folder))


def inventory_stats_company_domain(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stats_company_domain(catalogue(spark, folder))


def structure_by_entity_domain(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.structure_by_entity_domain(catalogue(spark, folder))


def datatype_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.datatype_crosstab(catalogue(spark, folder))


def relationship_density(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.relationship_density(catalogue(spark, folder))


def nullable_melt(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.nullable_melt(catalogue(spark, folder))


def fields_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.fields_by_company(catalogue(spark, folder))


def tables_by_company_domain(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.tables_by_company_domain(catalogue(spark, folder))


def types_by_company_domain(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.types_by_company_domain(catalogue(spark, folder))


def inventory_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Field names that the catalogue defines with different data types."""
    return inventory.type_conflicts(catalogue(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.filter_options(catalogue(spark, folder))


def relationship_edges_simple(spark: SparkSession, folder: str) -> DataFrame:
    return graph.relationship_edges_simple(catalogue(spark, folder))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_nodes(catalogue(spark, folder))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_edges(catalogue(spark, folder))


def graph_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_metrics(catalogue(spark, folder))


def relationship_details(spark: SparkSession, folder: str) -> DataFrame:
    return graph.relationship_details(catalogue(spark, folder))


def target_field_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return graph.target_field_lookup(catalogue(spark, folder))


def explorer_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Every table of an explorer session over an (optionally filtered) catalogue."""
    return {
        "metrics": inventory.metrics(df),
        "data_type_counts": inventory.counts_by(df, "data_type"),
        "domain_counts": inventory.counts_by(df, "domain"),
        "relationship_presence": inventory.relationship_presence(df),
        "graph_nodes": graph.graph_nodes(df),
        "graph_edges": graph.graph_edges(df),
        "graph_metrics": graph.graph_metrics(df),
        "relationship_details": graph.relationship_details(df),
        "structure_by_entity_domain": inventory.structure_by_entity_domain(df),
        "datatype_crosstab": inventory.datatype_crosstab(df),
        "relationship_density": inventory.relationship_density(df),
    }


def inventory_explorer_report(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """One long table summarising an explorer session: ``section``, ``item``, ``value``.

    Sections: headline metrics, rows per data type and per domain,
    relationship presence, graph size, and fields per company.  The
    catalogue is filtered first when ``params`` (as for
    ``inventory_filter_select``) are given.
    """
    df = catalogue(spark, folder)
    if params:
        df = inventory.filter_select(df, **params)

    def long(frame: DataFrame, section: str, item_col, value_cols) -> DataFrame:
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"),
                     (F.lit(v) if item_col is None else F.coalesce(F.col(item_col).cast("string"), F.lit("(null)")))
                     .alias("item"), F.col(v).cast("bigint").alias("value"))
            for v in value_cols])).alias("_r")).select("_r.*")

    parts = [
        long(inventory.metrics(df), "metrics", None,
             ["tables", "total_fields", "data_types", "related_fields", "field_names"]),
        long(inventory.counts_by(df, "data_type"), "data_type", "data_type", ["fields"]),
        long(inventory.counts_by(df, "domain"), "domain", "domain", ["fields"]),
        long(inventory.relationship_presence(df), "has_relationship", "has_relationship", ["fields"]),
        long(graph.graph_metrics(df), "graph", None, ["nodes", "connections", "tables", "fields"]),
        long(inventory.fields_by_company(df), "fields_by_company", "company", ["total_fields"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_explorer_session(spark: SparkSession, folder: str, out_dir: str, params: dict | None = None) -> list[dict]:
    """Write every explorer table of a (filtered) catalogue as one bundle."""
    df = catalogue(spark, folder)
    if params:
        df = inventory.filter_select(df, **params)
    return write_report_bundle(spark, explorer_tables(df), os.path.join(out_dir, "explorer"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

INVENTORY_FILTER_TEXT_SQL = """
select * from data_inventory
where coalesce(regexp_matches(company, 'trust', 'i'), false)
  and coalesce(regexp_matches(table_name, 'customer|account', 'i'), false)
  and coalesce(regexp_matches(field_name, '^(customer|account)_', 'i'), false)
  and coalesce(regexp_matches(nullable, 'yes', 'i'), false)
"""

INVENTORY_FILTER_SELECT_SQL = """
select * from data_inventory
where company in ('Trustees', 'Registrars, Nominees') and domain in ('Customer', 'Transaction')
  and data_type in ('String', 'Integer') and coalesce(regexp_matches(field_name, 'number|id', 'i'), false)
  and nullable = 'No' and relationship_mapping is null
"""

INVENTORY_FILTERED_EXPORT_SQL = """
select * from data_inventory
where company in ('Trustees', 'Securities') and coalesce(regexp_matches(field_name, 'id', 'i'), false)
  and relationship_mapping is not null
"""

INVENTORY_METRICS_SQL = """
select count(distinct table_name) as tables, count(*) as total_fields, count(distinct data_type) as data_types,
       count(relationship_mapping) as related_fields, count(distinct field_name) as field_names
from data_inventory
"""

DATA_TYPE_COUNTS_SQL = "select data_type, count(*) as fields from data_inventory group by data_type"

DOMAIN_COUNTS_SQL = "select domain, count(*) as fields from data_inventory group by domain"

RELATIONSHIP_PRESENCE_SQL = """
select relationship_mapping is not null as has_relationship, count(*) as fields from data_inventory group by 1
"""

INVENTORY_STATS_COMPANY_DOMAIN_SQL = """
select company, domain, count(distinct table_name) as tables, count(field_name) as total_fields,
       count(distinct data_type) as data_types, count(*) filter (where nullable = 'Yes') as nullable_fields,
       count(*) filter (where nullable = 'No') as non_nullable_fields,
       count(relationship_mapping) as related_fields
from data_inventory group by company, domain
"""

STRUCTURE_BY_ENTITY_DOMAIN_SQL = """
select company, domain, count(distinct table_name) as unique_tables, count(field_name) as total_fields,
       count(distinct data_type) as distinct_data_types, count(relationship_mapping) as related_fields
from data_inventory group by company, domain
"""

DATATYPE_CROSSTAB_SQL = """
with c as (select distinct company from data_inventory where company is not null),
t as (select distinct data_type from data_inventory where data_type is not null)
select c.company, t.data_type,
       (select count(*) from data_inventory d where d.company = c.company and d.data_type = t.data_type) as fields
from c, t
"""

RELATIONSHIP_DENSITY_SQL = """
select company, count(field_name) as fields, count(relationship_mapping) as related_fields,
       case when count(field_name) > 0
            then round_even(100.0 * count(relationship_mapping) / count(field_name), 2)::double end as density
from data_inventory where company is not null group by company
"""

NULLABLE_MELT_SQL = """
select company, domain, 'Nullable_Fields' as field_type, count(*) filter (where nullable = 'Yes') as count
from data_inventory group by company, domain
union all
select company, domain, 'Non_Nullable_Fields', count(*) filter (where nullable = 'No')
from data_inventory group by company, domain
"""

FIELDS_BY_COMPANY_SQL = "select company, count(field_name) as total_fields from data_inventory group by company"

TABLES_BY_COMPANY_DOMAIN_SQL = """
select company, domain, count(distinct table_name) as tables from data_inventory group by company, domain
"""

TYPES_BY_COMPANY_DOMAIN_SQL = """
select company, domain, count(distinct data_type) as data_types from data_inventory group by company, domain
"""

INVENTORY_TYPE_CONFLICTS_SQL = """
with typed as (
  select field_name, lower(trim(data_type)) as data_type, company, table_name from data_inventory
  where field_name is not null and data_type is not null
)
select field_name, data_type, count(*) as fields, count(distinct company) as companies,
       count(distinct {'c': company, 't': table_name}) as tables
from typed where field_name in (select field_name from typed group by 1 having count(distinct data_type) > 1)
group by field_name, data_type
"""

FILTER_OPTIONS_SQL = """
select distinct 'company' as column_name, company as value from data_inventory where company is not null
union select distinct 'domain', domain from data_inventory where domain is not null
union select distinct 'table_name', table_name from data_inventory where table_name is not null
union select distinct 'data_type', data_type from data_inventory where data_type is not null
"""

_GRAPH_SQL = """
with pieces as (
  select d.*, unnest(generate_series(0, len(string_split(relationship_mapping, ',')) - 1)) as k
  from data_inventory d where relationship_mapping is not null
),
related as (
  select p.*, trim(string_split(relationship_mapping, ',')[k + 1]) as related_name from pieces p
),
targets as (
  select field_name as related_name, arg_min(company, line_no) as t_company,
         arg_min(table_name, line_no) as t_table_name, arg_min(domain, line_no) as t_domain,
         arg_min(data_type, line_no) as t_data_type, arg_min(nullable, line_no) as t_nullable,
         min(line_no) as t_line_no
  from data_inventory group by field_name
),
links as (select r.*, t.* exclude (related_name) from related r join targets t using (related_name)),
mapped as (select * from data_inventory where relationship_mapping is not null),
edges as (
  select distinct least(a, b) as node_a, greatest(a, b) as node_b from (
    select concat_ws('.', company, table_name, field_name) as a, concat_ws('.', company, table_name) as b from mapped
    union all
    select concat_ws('.', company, table_name, field_name), concat_ws('.', t_company, t_table_name, related_name)
    from links)
),
writes as (
  select concat_ws('.', company, table_name, field_name) as node_id, line_no, 0 as step, 'field' as node_type,
         field_name as field, table_name, company as entity, domain, data_type, nullable from mapped
  union all
  select concat_ws('.', company, table_name), line_no, 1, 'table', null, table_name, company, domain, null, null
  from mapped
  union all
  select concat_ws('.', t_company, t_table_name, related_name), line_no, k + 2, 'field', related_name,
         t_table_name, t_company, t_domain, t_data_type, t_nullable from links
),
nodes as (
  select node_id, arg_max(node_type, (line_no, step)) as node_type, arg_max(field, (line_no, step)) as field,
         arg_max(table_name, (line_no, step)) as table_name, arg_max(entity, (line_no, step)) as entity,
         arg_max(domain, (line_no, step)) as domain, arg_max(data_type, (line_no, step)) as data_type,
         arg_max(nullable, (line_no, step)) as nullable
  from writes group by node_id
)
"""

RELATIONSHIP_EDGES_SIMPLE_SQL = _GRAPH_SQL + """
select distinct least(field_name, related_name) as node_a, greatest(field_name, related_name) as node_b from related
"""

GRAPH_EDGES_SQL = _GRAPH_SQL + "select * from edges"

GRAPH_NODES_SQL = _GRAPH_SQL + "select * from nodes"

GRAPH_METRICS_SQL = _GRAPH_SQL + """
select (select count(*) from nodes) as nodes, (select count(*) from edges) as connections,
       (select count(*) from nodes where node_type = 'table') as tables,
       (select count(*) from nodes where node_type = 'field') as fields
"""

TARGET_FIELD_LOOKUP_SQL = _GRAPH_SQL + """
select n.related_name, t.t_company as company, t.t_table_name as table_name, t.t_domain as domain,
       t.t_data_type as data_type, t.t_nullable as nullable, t.t_line_no as line_no
from (select distinct related_name from related) n left join targets t using (related_name)
"""

RELATIONSHIP_DETAILS_SQL = _GRAPH_SQL + """,
ff as (
  select distinct
    case when s_id <= t_id then s_e else t_e end as a_e, case when s_id <= t_id then s_t else t_t end as a_t,
    case when s_id <= t_id then s_f else t_f end as a_f, case when s_id <= t_id then t_e else s_e end as b_e,
    case when s_id <= t_id then t_t else s_t end as b_t, case when s_id <= t_id then t_f else s_f end as b_f,
    s_id = t_id as self_edge
  from (select concat_ws('.', company, table_name, field_name) as s_id, company as s_e, table_name as s_t,
               field_name as s_f, concat_ws('.', t_company, t_table_name, related_name) as t_id, t_company as t_e,
               t_table_name as t_t, related_name as t_f from links)
)
select a_e as source_entity, a_t as source_table, a_f as source_field, b_e as target_entity, b_t as target_table,
       b_f as target_field from ff
union all
select b_e, b_t, b_f, a_e, a_t, a_f from ff where not self_edge
"""
