"""Screen identification documents as they arrive, against the customer tables of other entities.

Documents are read as a stream of Parquet files.  The state store remembers
the line numbers seen, so a line delivered again is screened once.  The stream's
checkpoint and the log of its output folder make every document appear exactly
once, also after a stop in the middle of a batch.

The customer tables are first reduced to one row per document number, which is
written once per run, so that no micro-batch reads the tables again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idaudit.plans.customers import DOCUMENT_COLUMNS, REAL_BVN, plain_id, real_id
from idaudit.session import reliable_checkpoint, scratch_folder
from idaudit.sources.tables import read_table

DOCUMENTS_TABLE = "trustees_digital"
CUSTOMER_TABLES = ("asset_customers", "securities_customers", "trustees_traditional", "insurance_individual")
DOCUMENT_PATTERNS = {"NIN": "[0-9]{11}", "Passport": "[A-Z][0-9]{8}", "Driver License": "[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2}"}


def is_well_formed(document_type: Column, number: Column) -> Column:
    """True if the whole number fits the pattern of its type; false for nulls and unknown types."""
    fits = [F.when(document_type == t, number.rlike(rf"\A{p}\z")) for t, p in DOCUMENT_PATTERNS.items()]
    return F.coalesce(*fits, F.lit(False))


def known_documents(spark: SparkSession, folder: str, tables: tuple[str, ...] = CUSTOMER_TABLES) -> DataFrame:
    """Every document number of the customer tables: ``number, held_in, least_bvn, greatest_bvn``.

    The two BVNs differ from a given one exactly if any BVN of the number's
    rows does.  Placeholder and damaged BVNs don't count.
    """
    rows = None
    for table in tables:
        df = read_table(spark, folder, table, infer_types=False)
        numbers = F.array(*[plain_id(c) for c in DOCUMENT_COLUMNS if c in df.columns])
        bvn = real_id("customer_bvn", REAL_BVN) if "customer_bvn" in df.columns else F.lit(None).cast("string")
        part = df.select(F.explode(F.array_compact(numbers)).alias("number"), bvn.alias("bvn"), F.lit(table).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    fits_any = "|".join(DOCUMENT_PATTERNS.values())
    return (rows.filter(F.col("number").rlike(rf"\A(?:{fits_any})\z")).groupBy("number")
            .agg(F.array_join(F.array_sort(F.collect_set("table")), ", ").alias("held_in"),
                 F.min("bvn").alias("least_bvn"), F.max("bvn").alias("greatest_bvn")))


def screened(documents: DataFrame, known: DataFrame) -> DataFrame:
    """One row per ``line_no``: ``line_no, platformuserid, well_formed, held_in, other_bvn``.

    ``held_in`` names the tables that hold the number, or is null; ``other_bvn``
    tells whether one of their rows has another BVN than the document.
    """
    number = plain_id("identification_number")
    checked = (documents.dropDuplicates(["line_no"])
               .select("line_no", "platformuserid", real_id("bvn", REAL_BVN).alias("bvn"),
                       is_well_formed(F.col("identification_type"), number).alias("well_formed"), number.alias("plain"))
               .withColumn("number", F.when(F.col("well_formed"), F.col("plain"))))
    differs = (F.col("least_bvn") != F.col("bvn")) | (F.col("greatest_bvn") != F.col("bvn"))
    return (checked.join(known, "number", "left")
            .select("line_no", "platformuserid", "well_formed", "held_in", F.coalesce(differs, F.lit(False)).alias("other_bvn")))


def run_screening(spark: SparkSession, source: str, known: DataFrame, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Screen every document file that ``source`` (a folder or glob) has to offer, then stop.

    Start it again with the same folders to take in files delivered since.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (screened(reader.parquet(source), known).writeStream.format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def streaming_document_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Screen all documents delivered so far (``trustees_digital*.parquet``) and return the written results."""
    base = scratch_folder(spark)
    out = os.path.join(base, "screened")
    run_screening(spark, os.path.join(folder, f"{DOCUMENTS_TABLE}*.parquet"), reliable_checkpoint(known_documents(spark, folder)),
                  out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out)


# -- reference SQL (DuckDB) ----------------------------------------------------------------

STREAMING_DOCUMENT_SCREENING_SQL = r"""
with held as (
  select 'asset_customers' as t, id_number as d, customer_bvn as b from asset_customers
  union all select 'securities_customers', id_number, customer_bvn from securities_customers
  union all select 'trustees_traditional', id_number, customer_bvn from trustees_traditional
  union all select 'insurance_individual', unnest([nin, passport_number, driver_licence]), null from insurance_individual
),
plain as (
  select t, regexp_replace(upper(regexp_replace(d, '[ -]', '', 'g')), '\.0$', '') as d,
         regexp_replace(upper(regexp_replace(b, '[ -]', '', 'g')), '\.0$', '') as b from held
),
known as (
  select d, string_agg(distinct t, ', ' order by t) as held_in,
         list(distinct b) filter (where regexp_full_match(b, '22[0-9]{9}') and b <> repeat('2', 11)) as bvns
  from plain group by d
),
documents as (
  select distinct on (line_no) line_no, platformuserid, identification_type as k,
         regexp_replace(upper(regexp_replace(identification_number, '[ -]', '', 'g')), '\.0$', '') as d,
         regexp_replace(upper(regexp_replace(bvn, '[ -]', '', 'g')), '\.0$', '') as b
  from trustees_digital
),
checked as (
  select *, coalesce((k = 'NIN' and regexp_full_match(d, '[0-9]{11}')) or (k = 'Passport' and regexp_full_match(d, '[A-Z][0-9]{8}'))
              or (k = 'Driver License' and regexp_full_match(d, '[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2}')), false) as well_formed
  from documents
)
select line_no, platformuserid, well_formed, held_in,
       coalesce(regexp_full_match(b, '22[0-9]{9}') and b <> repeat('2', 11) and len(list_filter(bvns, lambda x: x <> b)) > 0, false) as other_bvn
from checked c left join known n on n.d = c.d and c.well_formed
"""
