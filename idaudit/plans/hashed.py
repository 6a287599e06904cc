"""Hashed IDs exchanged between parties, and their overlaps.

Parties keep raw ID text files; each extracts the standalone 11-digit
tokens and shares only their SHA-512 hex (``extract_and_hash``).  The
delivered hash files are then compared: per combination of files, how many
members they all share.  Every file is a set; its members are folded into
one bit mask per member by a single aggregation, so any number of
combinations costs one shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.functions.combos import check_names
from idaudit.functions.ids import id_tokens, sha512_hex, strip_ws
from idaudit.operators import duplicates as dup
from idaudit.operators import overlap
from idaudit.session import scratch_tables
from idaudit.sinks.writers import write_report_bundle, write_table
from idaudit.sources.tables import read_table

# The fixed list of four hashed files compared by ``hashed_overlap_up_to_four``, in report order.
FOUR_FILES = ["asset-management.cleaned.hashed", "registrars.cleaned.hashed",
              "securities.cleaned.hashed", "trustees.cleaned.hashed"]
# The named combination of ``ids_in_all_of_combination``.
NAMED_COMBINATION = ["asset-management.cleaned.hashed", "securities.cleaned.hashed", "trustees.cleaned.hashed"]
HASHED_SUFFIX = "cleaned.hashed"


def set_names(members: DataFrame, set_col: str = "file_name") -> list[str]:
    """Distinct set names, ascending."""
    return sorted(r[0] for r in members.select(set_col).distinct().collect())


def set_overlaps(spark: SparkSession, members: DataFrame, names: list[str] | None = None,
                 set_col: str = "file_name", value_col: str = "line", max_size: int | None = None) -> DataFrame:
    """Every combination of sets with the count of values in all of them, zeros kept.

    Columns: ``entities`` (names in the order given, joined by ', '),
    ``quantity``, ``intersections``.
    """
    names = set_names(members, set_col) if names is None else check_names(names)
    kept = members.filter(F.col(set_col).isin(*names)).select(F.col(set_col).alias("entity"),
                                                              F.col(value_col).alias("id_value"))
    return overlap.overlap_all_combinations(spark, overlap.id_masks(kept, names), names, max_size=max_size)


# -- raw ID text lines -------------------------------------------------------------------

def extract_and_hash(lines: DataFrame, line_col: str = "line", keep=("file_name", "line_no"),
                     secret: str | None = None) -> DataFrame:
    """One row per standalone 11-digit token of each line with its SHA-512 hex.

    The generator runs in its own projection, the hash in the next (a
    generator cannot sit inside another expression).  An unkeyed hash of an
    11-digit number can be reversed by trying all 10^11 numbers; parties that
    agree on a ``secret`` hash ``secret + token`` instead, and only their
    hashes compare with each other.
    """
    tokens = lines.select(*keep, F.explode(id_tokens(line_col)).alias("_token"))
    value = F.col("_token") if secret is None else F.concat(F.lit(secret), F.col("_token"))
    return tokens.select(*keep, sha512_hex(value).alias("hash"))


def extract_and_hash_id_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extract_and_hash(read_table(spark, folder, "id_text_lines"))


# Tasks among which the hashes of one input file are dealt.
WRITERS_PER_FILE = 64


def write_hashed_files(hashed: DataFrame, out_dir: str) -> str:
    """One hashed output per input file: a folder per ``file_name`` holding its hashes.

    Up to ``WRITERS_PER_FILE`` tasks share the hashes of one file.
    """
    writer = F.pmod(F.xxhash64("hash"), F.lit(WRITERS_PER_FILE))
    (hashed.select("file_name", "hash").repartition("file_name", writer).write.mode("overwrite")
     .partitionBy("file_name").parquet(out_dir))
    return out_dir


def extract_and_hash_files(spark: SparkSession, paths: str | list[str], out_dir: str,
                           secret: str | None = None) -> DataFrame:
    """Hash the IDs of raw ID text files (one party's files, given as paths or a glob).

    Writes one hashed output per input file and returns the written hashes
    (``file_name``, ``hash``).
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"),
                                          F.col("value").alias("line"))
    target = write_hashed_files(extract_and_hash(lines, keep=("file_name",), secret=secret), out_dir)
    return spark.read.parquet(target)


def hashed_overlap_from_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of the parties' hashed tokens for every combination of files, zeros kept."""
    hashed = extract_and_hash_id_lines(spark, folder)
    names = set_names(read_table(spark, folder, "id_text_lines"))
    return set_overlaps(spark, hashed, names, value_col="hash")


def write_hashed_overlap_from_raw_lines(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write each party's hashed file, then compute the overlap from the written hashes."""
    target = write_hashed_files(extract_and_hash_id_lines(spark, folder), os.path.join(out_dir, "hashed"))
    written = spark.read.parquet(target)
    result = set_overlaps(spark, written, set_names(written), value_col="hash")
    write_table(result, os.path.join(out_dir, "overlap"), "csv")
    return result


# -- delivered hash files ---------------------------------------------------------------

def hashed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hashed_id_files")


def hashed_overlap_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of the delivered ``*cleaned.hashed`` files, zeros kept."""
    files = hashed_files(spark, folder).filter(F.col("file_name").endswith(HASHED_SUFFIX))
    return set_overlaps(spark, files)


def hashed_overlap_up_to_four(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of the fixed four files, labelled in list order."""
    return set_overlaps(spark, hashed_files(spark, folder), FOUR_FILES)


def write_hashed_overlaps(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the overlap of every discovered hashed file, and of the fixed four, as CSV tables."""
    write_table(hashed_overlap_analysis(spark, folder).orderBy("quantity", "entities"),
                os.path.join(out_dir, "overlap_analysis.csv"), "csv")
    write_table(hashed_overlap_up_to_four(spark, folder).orderBy("quantity", "entities"),
                os.path.join(out_dir, "overlap_up_to_four.csv"), "csv")


def ids_in_all_of_combination(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """Members present in every file of one named combination."""
    return overlap.ids_in_all(hashed_files(spark, folder), "file_name", files or NAMED_COMBINATION, "line")


# A delivered line is a well-formed hash when, trimmed, it is 128 hex digits.
HASH_PATTERN = r"^[0-9A-Fa-f]{128}$"


def hashed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered hash file: lines, blank lines, malformed lines, upper-case hashes,
    lines with surrounding white space, and hashes repeated inside the file."""
    df = hashed_files(spark, folder)
    trimmed = strip_ws("line")
    per_line = df.select("file_name", "line", trimmed.alias("t"))
    counts = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("t") == "").cast("bigint").alias("blank_lines"),
        F.count_if((F.col("t") != "") & ~F.col("t").rlike(HASH_PATTERN)).cast("bigint").alias("malformed_lines"),
        F.count_if(F.col("t").rlike("[A-F]")).cast("bigint").alias("upper_case_lines"),
        F.count_if((F.col("t") != F.col("line")) & (F.col("t") != "")).cast("bigint").alias("padded_lines"))
    repeats = (per_line.filter(F.col("t") != "").groupBy("file_name", F.lower("t").alias("h"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("file_name").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_lines")))
    return (counts.join(repeats, "file_name", "left")
            .withColumn("repeated_lines", F.coalesce("repeated_lines", F.lit(0)).cast("bigint")))


def hashed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines as ID records: entity = file name before the first '.',
    ``id_value`` = line without surrounding white space; empty lines dropped."""
    df = hashed_files(spark, folder)
    return (df.select(F.substring_index("file_name", ".", 1).alias("entity"), "line_no",
                      strip_ws("line").alias("id_value"))
            .filter(F.col("id_value") != ""))


def hashed_cross_entity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison table of the hashed files: serial, hash, entity, duplicate flags."""
    return (dup.flag_duplicates(dup.numbered_records(hashed_records(spark, folder), ("entity", "line_no")))
            .select("serial_no", "id_value", "entity", "duplicated", "duplicated_serial_no"))


def write_hashed_cross_entity_report(spark: SparkSession, folder: str, out_dir: str,
                                     max_size: int | None = None) -> list[dict]:
    """Write the comparison table and the report over all delivered files.

    With many parties, ``max_size`` keeps the combination tables to
    combinations of that many, since a hash that n of them hold is in 2^n.
    """
    with scratch_tables(spark):
        records = hashed_records(spark, folder)
        names = set_names(records, "entity")
        expanded = dup.flag_duplicates(dup.numbered_records(records, ("entity", "line_no")), names)
        write_table(expanded.select("serial_no", "id_value", "entity", "duplicated", "duplicated_serial_no"),
                    os.path.join(out_dir, "comparison"))
        empty_missing = spark.createDataFrame([], "id_value string, entity string, reason string")
        write_table(empty_missing, os.path.join(out_dir, "missing"))
        masks = overlap.id_masks(records, names)
        tables = {
            "unique_ids_per_entity": overlap.unique_ids_per_entity(records),
            "cross_entity_summary": overlap.cross_entity_summary(masks, names),
            "entity_combinations": overlap.combination_counts(masks, names, 2, max_size),
            "entity_combination_members": overlap.combination_member_rows(masks, names, 2, max_size),
            "detail_by_id": expanded.select("id_value", "entity", "serial_no", "duplicated", "duplicated_serial_no",
                                            *dup.entity_columns(names)),
        }
        return write_report_bundle(spark, tables, os.path.join(out_dir, "report"), large_tables=("detail_by_id",))


# -- reference SQL (DuckDB) ---------------------------------------------------------------
# DuckDB has no SHA-512, and overlaps are unchanged by an injective hash, so the
# raw-line check compares tokens; the token rule doubles every separator so
# that neighbouring tokens keep a boundary each.

_TOKENS_SQL = """
with spaced as (
  select file_name, line_no, regexp_replace(line, '([^0-9A-Za-z_])', '\\1\\1', 'g') as s from id_text_lines
),
tokens as (
  select file_name, line_no,
         unnest(regexp_extract_all(' ' || s || ' ', '[^0-9A-Za-z_]([0-9]{11})[^0-9A-Za-z_]', 1)) as token
  from spaced
)
"""

HASHED_OVERLAP_FROM_RAW_LINES_SQL = _TOKENS_SQL + """,
names as (select distinct file_name as name from id_text_lines),
ranked as (select name, row_number() over (order by name) - 1 as bit from names),
combos as (select unnest(range(1, (1 << (select count(*) from names)::int)::bigint)) as m),
id_mask as (
  select t.token, bit_or(1::bigint << r.bit) as mask from (select distinct file_name, token from tokens) t
  join ranked r on r.name = t.file_name group by t.token
)
select (select string_agg(name, ', ' order by name) from ranked where (m >> bit) & 1 = 1) as entities,
       (select count(*) from ranked where (m >> bit) & 1 = 1)::int as quantity,
       (select count(*) from id_mask where mask & m = m) as intersections
from combos
"""

EXTRACTED_TOKEN_COUNTS_SQL = _TOKENS_SQL + """
select file_name, line_no, count(*) as tokens from tokens group by file_name, line_no
"""

_SET_OVERLAP_SQL = """
ranked as (select name, row_number() over (order by name) - 1 as bit from names),
combos as (select unnest(range(1, (1 << (select count(*) from names)::int)::bigint)) as m),
id_mask as (
  select h.line, bit_or(1::bigint << r.bit) as mask
  from (select distinct file_name, line from hashed_id_files) h join ranked r on r.name = h.file_name
  group by h.line
)
select (select string_agg(name, ', ' order by name) from ranked where (m >> bit) & 1 = 1) as entities,
       (select count(*) from ranked where (m >> bit) & 1 = 1)::int as quantity,
       (select count(*) from id_mask where mask & m = m) as intersections
from combos
"""

HASHED_OVERLAP_ANALYSIS_SQL = """
with names as (select distinct file_name as name from hashed_id_files where file_name like '%cleaned.hashed'),
""" + _SET_OVERLAP_SQL

HASHED_OVERLAP_UP_TO_FOUR_SQL = """
with names as (select unnest(['asset-management.cleaned.hashed', 'registrars.cleaned.hashed',
                              'securities.cleaned.hashed', 'trustees.cleaned.hashed']) as name),
""" + _SET_OVERLAP_SQL

HASHED_FILE_QUALITY_SQL = """
with l as (select file_name, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as t from hashed_id_files),
counts as (
  select file_name, count(*) as lines, count(*) filter (where t = '') as blank_lines,
         count(*) filter (where t <> '' and not regexp_full_match(t, '[0-9A-Fa-f]{128}')) as malformed_lines,
         count(*) filter (where regexp_matches(t, '[A-F]')) as upper_case_lines,
         count(*) filter (where t <> line and t <> '') as padded_lines
  from l group by file_name
),
reps as (
  select file_name, sum(n - 1)::bigint as repeated_lines
  from (select file_name, lower(t) as h, count(*) as n from l where t <> '' group by 1, 2) group by file_name
)
select c.*, coalesce(r.repeated_lines, 0)::bigint as repeated_lines from counts c left join reps r using (file_name)
"""

IDS_IN_ALL_OF_COMBINATION_SQL = """
select line as id_value from hashed_id_files where file_name = 'asset-management.cleaned.hashed'
intersect
select line from hashed_id_files where file_name = 'securities.cleaned.hashed'
intersect
select line from hashed_id_files where file_name = 'trustees.cleaned.hashed'
"""

HASHED_CROSS_ENTITY_REPORT_SQL = """
with kept as (
  select split_part(file_name, '.', 1) as entity, line_no,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') as id_value
  from hashed_id_files
),
numbered as (
  select *, row_number() over (order by entity, line_no) as serial_no from kept where id_value <> ''
),
per_id as (select id_value, count(*) as n, min(serial_no) as first_serial from numbered group by id_value)
select serial_no, id_value, entity, n > 1 as duplicated, case when n > 1 then first_serial end as duplicated_serial_no
from numbered join per_id using (id_value)
"""
