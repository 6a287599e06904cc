"""Table profile jobs: per-column statistics, quality alerts, the variables table.

Each job profiles one table of a folder (the registrar holdings by
default).  Before profiling a table for sharing, its sensitive columns are
replaced by their SHA-256 hex (``table_profile_report``).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.schema_match import sensitive_columns
from idaudit.operators.profile import assemble, correlation, numeric, table, text
from idaudit.operators.profile.base import BOOLEAN, DATETIME, NUMERIC, STRING, columns_of
from idaudit.plans.identity import entity_tables, hash_sensitive
from idaudit.sinks.writers import write_csv, write_table
from idaudit.sources.tables import read_table, scan_directory_tables

log = logging.getLogger(__name__)

DEFAULT_TABLE = "registrar_holders"
DUPLICATES_TABLE = "securities_customers"
ORDER_COLUMN = "line_no"


def _t(spark: SparkSession, folder: str, name: str = DEFAULT_TABLE) -> DataFrame:
    return read_table(spark, folder, name)


def profile_overview(spark, folder, name=DEFAULT_TABLE):
    """Rows, columns, missing cells and duplicate rows of the table, with shares."""
    return table.overview(_t(spark, folder, name))


def profile_variable_types(spark, folder, name=DEFAULT_TABLE):
    """Each column as numeric, boolean, datetime, categorical, text or constant."""
    return assemble.variable_types(_t(spark, folder, name))


def profile_missing(spark, folder, name=DEFAULT_TABLE):
    """Per column: rows, nulls and the null share."""
    return table.missing(_t(spark, folder, name))


def profile_distinct(spark, folder, name=DEFAULT_TABLE):
    """Per column: distinct and once-only values with shares, and whether all values are unique."""
    return table.distinct(_t(spark, folder, name))


def profile_distinct_approx(spark, folder, name=DEFAULT_TABLE):
    """Per column: a HyperLogLog estimate of distinct non-null values."""
    return table.distinct_approx(_t(spark, folder, name))


def profile_value_counts(spark, folder, name=DEFAULT_TABLE):
    """The ten most frequent values of each string column with counts and shares."""
    df = _t(spark, folder, name)
    return table.top_values(df, columns_of(df, STRING))


def profile_numeric(spark, folder, name=DEFAULT_TABLE):
    """Per numeric column: extremes, sum, mean, spread, shape, zeros, negatives, infinities."""
    df = _t(spark, folder, name)
    return numeric.numeric_stats(df, columns_of(df, NUMERIC))


def profile_quantiles(spark, folder, name=DEFAULT_TABLE):
    """Per numeric column: exact 5/25/50/75/95 % quantiles and the interquartile range."""
    df = _t(spark, folder, name)
    return numeric.quantiles(df, columns_of(df, NUMERIC))


def profile_quantiles_approx(spark, folder, name=DEFAULT_TABLE):
    """Per numeric column: approximate quantiles in one aggregation."""
    df = _t(spark, folder, name)
    return numeric.quantiles_approx(df, columns_of(df, NUMERIC))


def profile_mad(spark, folder, name=DEFAULT_TABLE):
    """Per numeric column: exact median and median absolute deviation."""
    df = _t(spark, folder, name)
    return numeric.mad(df, columns_of(df, NUMERIC))


def profile_histogram(spark, folder, name=DEFAULT_TABLE):
    """Per numeric column: counts in ten equal-width bins, empty bins kept."""
    df = _t(spark, folder, name)
    return numeric.histogram(df, columns_of(df, NUMERIC))


def profile_interactions(spark, folder, name=DEFAULT_TABLE):
    """Per pair of numeric columns: occupied cells of a 10 x 10 bin grid."""
    df = _t(spark, folder, name)
    return numeric.interactions(df, columns_of(df, NUMERIC))


def profile_monotonic(spark, folder, name=DEFAULT_TABLE, order_col=ORDER_COLUMN):
    """Per numeric or date-time column: whether values rise or fall in row order."""
    df = _t(spark, folder, name)
    return table.monotonic(df, columns_of(df, NUMERIC) + columns_of(df, DATETIME), order_col)


def profile_text(spark, folder, name=DEFAULT_TABLE):
    """Per string column: length statistics and character-class counts."""
    df = _t(spark, folder, name)
    return text.text_stats(df, columns_of(df, STRING))


def profile_words(spark, folder, name=DEFAULT_TABLE):
    """Per string column: occurrences of each lower-cased word."""
    df = _t(spark, folder, name)
    return text.word_counts(df, columns_of(df, STRING))


def profile_datetime(spark, folder, name=DEFAULT_TABLE):
    """Per date or timestamp column: count, earliest, latest and span in seconds."""
    df = _t(spark, folder, name)
    return table.datetime_stats(df, columns_of(df, DATETIME))


def profile_boolean(spark, folder, name=DEFAULT_TABLE):
    """Per boolean column: true, false and null counts."""
    df = _t(spark, folder, name)
    return table.boolean_counts(df, columns_of(df, BOOLEAN))


def profile_correlation_pearson(spark, folder, name=DEFAULT_TABLE):
    """Pearson correlation of every pair of numeric columns over rows where both are finite."""
    df = _t(spark, folder, name)
    return correlation.pearson(df, columns_of(df, NUMERIC))


def profile_correlation_spearman(spark, folder, name=DEFAULT_TABLE):
    """Spearman correlation (average ranks) of every pair of numeric columns."""
    df = _t(spark, folder, name)
    return correlation.spearman(df, columns_of(df, NUMERIC))


def profile_cramers_v(spark, folder, name=DEFAULT_TABLE):
    """Bias-corrected Cramér's V of every pair of categorical string columns."""
    df = _t(spark, folder, name)
    return correlation.cramers_v(df, assemble.categorical_columns(df))


def profile_missing_patterns(spark, folder, name=DEFAULT_TABLE):
    """Rows per pattern of null columns."""
    return table.missing_patterns(_t(spark, folder, name))


def profile_nullity_correlation(spark, folder, name=DEFAULT_TABLE):
    """Correlation of the null indicators of every pair of partly-null columns."""
    return table.nullity_correlation(_t(spark, folder, name))


def profile_duplicate_rows(spark, folder, name=DUPLICATES_TABLE):
    """Rows occurring more than once, with their counts."""
    return table.duplicate_rows(_t(spark, folder, name))


def profile_sample(spark, folder, name=DEFAULT_TABLE, order_col=ORDER_COLUMN):
    """The first and last ten rows in row order."""
    return table.sample(_t(spark, folder, name), order_col)


def profile_alerts(spark, folder, name=DEFAULT_TABLE):
    """Data-quality alerts per column and for the table."""
    return assemble.alerts(_t(spark, folder, name))


def table_profile_comparison(spark: SparkSession, folder: str, first: str = "asset_customers",
                             second: str = "trustees_traditional") -> DataFrame:
    """Where the content of two exports of the same layout differs, column by column."""
    return table.compare(*(read_table(spark, folder, name, infer_types=False) for name in (first, second)))


def profile_variables(spark, folder, name=DEFAULT_TABLE):
    """One row per variable joining every per-column statistic."""
    return assemble.variables(_t(spark, folder, name))


def table_profile_report(spark: SparkSession, folder: str, name: str = DEFAULT_TABLE) -> DataFrame:
    """Hash the sensitive columns, then profile: one row per variable.

    Hashed columns are described as 'Sensitive Data (Hashed)'.
    """
    df = _t(spark, folder, name)
    hashed = sensitive_columns(df.columns)
    return assemble.with_sensitive_descriptions(assemble.variables(hash_sensitive(df)), hashed)


def write_table_profile(spark: SparkSession, path: str, out_dir: str) -> str:
    """Profile one table file and write its variables table as CSV."""
    folder, name = os.path.split(path)
    label = name.split(".")[0]
    target = os.path.join(out_dir, f"{label}_profile_variables.csv")
    write_csv(table_profile_report(spark, folder, name), target)
    return target


def batch_profile_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Profile every entity table in one run: the variables tables stacked with ``table_name``.

    Columns that some tables lack are null there.
    """
    names = tables or entity_tables(spark, folder)
    out = None
    for t in names:
        v = table_profile_report(spark, folder, t).select(F.lit(t).alias("table_name"), "*")
        v = v.select([F.col(c).cast("string").alias(c) if c not in ("table_name", "column") else F.col(c)
                      for c in v.columns])
        out = v if out is None else out.unionByName(v, allowMissingColumns=True)
    return out


def write_batch_profiles(spark: SparkSession, folder: str, out_dir: str) -> list[str]:
    """One variables table per Parquet or CSV table found under ``folder`` (recursively).

    A table that cannot be profiled is logged and skipped; the others go on.
    """
    written = []
    for path in scan_directory_tables(spark, folder):
        label = os.path.basename(path.rstrip("/")).split(".")[0]
        target = os.path.join(out_dir, f"{label}_profile_variables")
        try:
            parent, name = os.path.split(path.rstrip("/"))
            write_table(table_profile_report(spark, parent, name), target)
            written.append(target)
        except Exception as exc:
            log.error("profiling %s failed: %s", path, exc)
    return written


# -- reference SQL (DuckDB) over registrar_holders ------------------------------------------
# Built from the table's column lists, one block per column or pair.

REGISTRAR_COLUMNS = ["acctno", "regcode", "title", "sex", "dob", "phone", "chn", "bvn", "status", "deceased",
                     "email_verif", "holder_type", "units_held", "holding_value", "spec_tax_rate", "curr_code",
                     "next_of_kin", "narration", "updated_at", "line_no"]
REGISTRAR_NUMERIC = ["units_held", "holding_value", "spec_tax_rate", "line_no"]
REGISTRAR_STRING = ["acctno", "regcode", "title", "sex", "phone", "chn", "bvn", "status", "holder_type",
                    "curr_code", "next_of_kin", "narration"]
REGISTRAR_BOOLEAN = ["deceased", "email_verif"]
REGISTRAR_DATETIME = ["dob", "updated_at"]


def _each(template: str, items) -> str:
    return "\nunion all\n".join(template.format(c=c) if isinstance(c, str) else template.format(a=c[0], b=c[1])
                                for c in items)


def _pairs(cols):
    s = sorted(cols)
    return [(a, b) for i, a in enumerate(s) for b in s[i + 1:]]


_FINITE = "{c} is not null and isfinite({c}::double)"

PROFILE_MISSING_SQL = _each(
    """select '{c}' as "column", count(*) as n, count(*) - count({c}) as missing,
       case when count(*) > 0 then 100.0 * (count(*) - count({c})) / count(*) end as missing_percent
       from registrar_holders""", REGISTRAR_COLUMNS)

PROFILE_DISTINCT_SQL = _each(
    """select '{c}' as "column", coalesce(sum(k), 0)::bigint as count, count(v) as "distinct",
       100.0 * count(v) / sum(k) as distinct_percent, count(v) filter (where k = 1) as "unique",
       100.0 * count(v) filter (where k = 1) / sum(k) as unique_percent,
       coalesce(sum(k) > 0 and count(v) = sum(k), false) as is_unique
       from (select {c} as v, count(*) as k from registrar_holders where {c} is not null group by 1)""",
    REGISTRAR_COLUMNS)

PROFILE_NUMERIC_SQL = _each(
    """select '{c}' as "column", count(x) as count, min(x) as min, max(x) as max, max(x) - min(x) as range,
       sum(x) as sum, avg(x) as mean, stddev_samp(x) as std, var_samp(x) as variance,
       case when avg(x) <> 0 then stddev_samp(x) / avg(x) end as cv,
       case when var_samp(x) > 0 then skewness(x) end as skewness,
       case when var_samp(x) > 0 then kurtosis(x) end as kurtosis,
       (select count(*) from registrar_holders where {c} = 0) as zeros,
       (select count(*) from registrar_holders where {c} < 0) as negatives,
       (select count(*) from registrar_holders where isinf({c}::double)) as infinites
       from (select {c}::double as x from registrar_holders where """ + _FINITE + ")", REGISTRAR_NUMERIC)

PROFILE_QUANTILES_SQL = _each(
    """select '{c}' as "column", quantile_cont(x, 0.05) as q05, quantile_cont(x, 0.25) as q25,
       quantile_cont(x, 0.5) as q50, quantile_cont(x, 0.75) as q75, quantile_cont(x, 0.95) as q95,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) as iqr
       from (select {c}::double as x from registrar_holders where """ + _FINITE + ")", REGISTRAR_NUMERIC)

PROFILE_MAD_SQL = _each(
    """select '{c}' as "column", m.med as median, quantile_cont(abs(x - m.med), 0.5) as mad
       from (select {c}::double as x from registrar_holders where """ + _FINITE + """) v,
            (select quantile_cont({c}::double, 0.5) as med from registrar_holders where """ + _FINITE + """) m
       group by m.med""", REGISTRAR_NUMERIC)

PROFILE_HISTOGRAM_SQL = _each(
    """select '{c}' as "column", b.bin::int as bin, s.lo + b.bin * s.w as lower, s.lo + (b.bin + 1) * s.w as upper,
       (select count(*) from registrar_holders where """ + _FINITE + """
          and case when s.w = 0 then 0 else least(floor(({c}::double - s.lo) / s.w), 9) end = b.bin) as count
       from (select min({c}::double) as lo, (max({c}::double) - min({c}::double)) / 10 as w
             from registrar_holders where """ + _FINITE + """) s, range(10) b(bin)
       where s.lo is not null""", REGISTRAR_NUMERIC)

_BIN = "case when {w} = 0 then 0 else least(floor(({x}::double - {lo}) / {w}), 9) end"

PROFILE_INTERACTIONS_SQL = _each(
    """select '{a}' as column_a, '{b}' as column_b,
       (case when sa.w = 0 then 0 else least(floor(({a}::double - sa.lo) / sa.w), 9) end)::int as bin_a,
       (case when sb.w = 0 then 0 else least(floor(({b}::double - sb.lo) / sb.w), 9) end)::int as bin_b,
       count(*) as count
       from registrar_holders,
         (select min({a}::double) as lo, (max({a}::double) - min({a}::double)) / 10 as w from registrar_holders
          where {a} is not null and isfinite({a}::double)) sa,
         (select min({b}::double) as lo, (max({b}::double) - min({b}::double)) / 10 as w from registrar_holders
          where {b} is not null and isfinite({b}::double)) sb
       where {a} is not null and isfinite({a}::double) and {b} is not null and isfinite({b}::double)
       group by 1, 2, 3, 4""", _pairs(REGISTRAR_NUMERIC))

PROFILE_MONOTONIC_SQL = _each(
    """select '{c}' as "column", coalesce(bool_and(prev <= x), true) as increasing,
       coalesce(bool_and(prev < x), true) as strictly_increasing, coalesce(bool_and(prev >= x), true) as decreasing,
       coalesce(bool_and(prev > x), true) as strictly_decreasing
       from (select x, lag(x) over (order by line_no) as prev from
             (select epoch_us({c}::timestamp)::double as x, line_no from registrar_holders where {c} is not null))
       where prev is not null""", REGISTRAR_DATETIME) + "\nunion all\n" + _each(
    """select '{c}' as "column", coalesce(bool_and(prev <= x), true), coalesce(bool_and(prev < x), true),
       coalesce(bool_and(prev >= x), true), coalesce(bool_and(prev > x), true)
       from (select x, lag(x) over (order by line_no) as prev from
             (select {c}::double as x, line_no from registrar_holders where {c} is not null and not isnan({c}::double)))
       where prev is not null""", REGISTRAR_NUMERIC)

PROFILE_TEXT_SQL = _each(
    """select '{c}' as "column", min(length(v))::bigint as min_length, max(length(v))::bigint as max_length,
       avg(length(v)) as mean_length, quantile_cont(length(v), 0.5) as median_length,
       sum(length(v))::bigint as total_chars,
       (select count(distinct ch) from (select unnest(string_split({c}, '')) as ch from registrar_holders
          where {c} is not null and {c} <> '')) as distinct_chars,
       sum(length(regexp_replace(v, '[^\\p{{Lu}}]', '', 'g')))::bigint as upper_chars,
       sum(length(regexp_replace(v, '[^\\p{{Ll}}]', '', 'g')))::bigint as lower_chars,
       sum(length(regexp_replace(v, '[^\\p{{Nd}}]', '', 'g')))::bigint as digit_chars,
       sum(length(regexp_replace(v, '[^ \\t\\n\\r\\f\\x0b]', '', 'g')))::bigint as space_chars
       from (select {c} as v from registrar_holders where {c} is not null)""", REGISTRAR_STRING)

PROFILE_WORDS_SQL = """
select "column", word, count(*) as count from (
""" + _each("""select '{c}' as "column", unnest(regexp_extract_all(lower({c}), '[\\p{{L}}\\p{{Nd}}_]+')) as word
       from registrar_holders where {c} is not null""", REGISTRAR_STRING) + """
) group by 1, 2
"""

PROFILE_VALUE_COUNTS_SQL = """
select "column", rank::int as rank, value, count, percent from (
  select "column", value, count, 100.0 * count / sum(count) over (partition by "column") as percent,
         row_number() over (partition by "column" order by count desc, value) as rank
  from (""" + _each("""select '{c}' as "column", {c} as value, count(*) as count from registrar_holders
         where {c} is not null group by 2""", REGISTRAR_STRING) + """)
) where rank <= 10
"""

PROFILE_DATETIME_SQL = _each(
    """select '{c}' as "column", count({c}) as count, min({c}::timestamp) as min_value, max({c}::timestamp) as max_value,
       (epoch_us(max({c}::timestamp)) - epoch_us(min({c}::timestamp))) // 1000000 as range_seconds
       from registrar_holders""", REGISTRAR_DATETIME)

PROFILE_BOOLEAN_SQL = _each(
    """select '{c}' as "column", count(*) filter (where {c}) as true_count,
       count(*) filter (where not {c}) as false_count, count(*) - count({c}) as null_count
       from registrar_holders""", REGISTRAR_BOOLEAN)

PROFILE_CORRELATION_PEARSON_SQL = _each(
    """select '{a}' as column_a, '{b}' as column_b, count(*) as n,
       case when count(*) >= 2 and var_samp(x) > 0 and var_samp(y) > 0 then corr(x, y) end as pearson
       from (select {a}::double as x, {b}::double as y from registrar_holders
             where {a} is not null and isfinite({a}::double) and {b} is not null and isfinite({b}::double))""",
    _pairs(REGISTRAR_NUMERIC))

PROFILE_CORRELATION_SPEARMAN_SQL = _each(
    """select '{a}' as column_a, '{b}' as column_b, count(*) as n,
       case when count(*) >= 2 and var_samp(rx) > 0 and var_samp(ry) > 0 then corr(rx, ry) end as spearman
       from (select rank() over (order by x) + (count(*) over (partition by x) - 1) / 2.0 as rx,
                    rank() over (order by y) + (count(*) over (partition by y) - 1) / 2.0 as ry
             from (select {a}::double as x, {b}::double as y from registrar_holders
                   where {a} is not null and isfinite({a}::double) and {b} is not null and isfinite({b}::double)))""",
    _pairs(REGISTRAR_NUMERIC))

PROFILE_MISSING_PATTERNS_SQL = """
select concat(""" + ", ".join(f"case when {c} is null then '1' else '0' end" for c in REGISTRAR_COLUMNS) + """)
       as pattern, count(*) as rows
from registrar_holders group by 1
"""

PROFILE_NULLITY_CORRELATION_SQL = """
with counts as (
  select count(*) as n, """ + ", ".join(f"count({c}) as {c}" for c in REGISTRAR_COLUMNS) + """ from registrar_holders
),
pairs as (""" + _each(
    """select '{a}' as column_a, '{b}' as column_b,
       corr(({a} is null)::int::double, ({b} is null)::int::double) as correlation,
       (select {a} > 0 and {a} < n and {b} > 0 and {b} < n from counts) as usable
       from registrar_holders""", _pairs(REGISTRAR_COLUMNS)) + """)
select column_a, column_b, correlation from pairs where usable
"""

PROFILE_DUPLICATE_ROWS_SQL = """
select *, count(*) as count from securities_customers group by all having count(*) > 1
"""

PROFILE_OVERVIEW_SQL = """
select count(*) as rows, 20::bigint as columns,
       sum(""" + " + ".join(f"({c} is null)::int" for c in REGISTRAR_COLUMNS) + """)::bigint as missing_cells,
       100.0 * sum(""" + " + ".join(f"({c} is null)::int" for c in REGISTRAR_COLUMNS) + """) / (count(*) * 20)
         as missing_percent,
       count(*) - (select count(*) from (select distinct * from registrar_holders)) as duplicate_rows,
       100.0 * (count(*) - (select count(*) from (select distinct * from registrar_holders))) / count(*)
         as duplicate_percent
from registrar_holders
"""

PROFILE_SAMPLE_SQL = """
select 'head' as position, (row_number() over (order by line_no))::int as rank, *
from registrar_holders qualify rank <= 10
union all
select 'tail', (row_number() over (order by line_no desc))::int, *
from registrar_holders qualify row_number() over (order by line_no desc) <= 10
"""

PROFILE_VARIABLE_TYPES_SQL = _each(
    """select '{c}' as "column", case when count(distinct {c}) <= 1 then 'constant'
       when '{c}' in ('units_held', 'holding_value', 'spec_tax_rate', 'line_no') then 'numeric'
       when '{c}' in ('deceased', 'email_verif') then 'boolean'
       when '{c}' in ('dob', 'updated_at') then 'datetime'
       when count(distinct {c}) <= 50 then 'categorical' else 'text' end as variable_type
       from registrar_holders""", REGISTRAR_COLUMNS)

PROFILE_CRAMERS_V_SQL = """
with dcount as (select """ + ", ".join(f"count(distinct {c}) as {c}" for c in REGISTRAR_STRING) + """
                from registrar_holders),
pairs as (""" + _each(
    """select '{a}' as column_a, '{b}' as column_b,
       (select {a} between 2 and 50 and {b} between 2 and 50 from dcount) as usable,
       (select sum(o) from (select count(*) as o from registrar_holders where {a} is not null and {b} is not null
                            group by {a}, {b})) as n,
       (select count(distinct {a}) from registrar_holders where {a} is not null and {b} is not null) as r,
       (select count(distinct {b}) from registrar_holders where {a} is not null and {b} is not null) as k,
       (with cells as (select {a} as x, {b} as y, count(*) as o from registrar_holders
                       where {a} is not null and {b} is not null group by 1, 2),
             rt as (select x, sum(o) as rs from cells group by x),
             ct as (select y, sum(o) as cs from cells group by y),
             tot as (select sum(o) as n from cells)
        select sum(power(coalesce(c.o, 0) - rt.rs * ct.cs / tot.n, 2) / (rt.rs * ct.cs / tot.n))
        from rt cross join ct cross join tot left join cells c on c.x = rt.x and c.y = ct.y) as chi2""",
    _pairs(REGISTRAR_STRING)) + """)
select column_a, column_b, coalesce(n, 0)::bigint as n,
       case when n >= 2 and least(k - power(k - 1, 2) / (n - 1), r - power(r - 1, 2) / (n - 1)) - 1 > 0
            then sqrt(greatest(0, chi2 / n - (k - 1) * (r - 1) / (n - 1))
                      / (least(k - power(k - 1, 2) / (n - 1), r - power(r - 1, 2) / (n - 1)) - 1)) end as v
from pairs where usable
"""


_COMPARED = ("cust_aid", "customer_bvn", "id_number", "gender", "occupation", "account_officer")

TABLE_PROFILE_COMPARISON_SQL = "with sizes as (select (select count(*) from asset_customers) as n1, " \
    "(select count(*) from trustees_traditional) as n2)," + """
counts as (
  select "column", value, count(*) filter (where side = 1) as a, count(*) filter (where side = 2) as b from (
""" + " union all ".join(f"select '{c}' as \"column\", {c} as value, {side} as side from {table}"
                         for c in _COMPARED for side, table in ((1, "asset_customers"), (2, "trustees_traditional"))) + """
  ) group by "column", value
)
select "column", coalesce(sum(a / n1) filter (where value is null), 0) as first_missing,
       coalesce(sum(b / n2) filter (where value is null), 0) as second_missing,
       count(*) filter (where value is not null and a > 0) as first_distinct,
       count(*) filter (where value is not null and b > 0) as second_distinct,
       count(*) filter (where value is not null and a > 0 and b > 0) as common_values,
       sum(abs(a / n1 - b / n2)) / 2 as distance
from counts, sizes group by "column"
"""
