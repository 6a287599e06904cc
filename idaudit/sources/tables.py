"""Table sources: Parquet or CSV tables addressed by name inside a folder."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from idaudit.functions.schema_match import match_id_columns, sensitive_columns

log = logging.getLogger(__name__)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(folder: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` in ``folder``.

    A name with a suffix or a slash is used as given; otherwise
    ``<name>.parquet``, or ``<name>.csv`` when only that exists.
    """
    if name.endswith((".parquet", ".csv")) or "/" in name:
        return name if "/" in name else os.path.join(folder, name)
    parquet = os.path.join(folder, f"{name}.parquet")
    if spark is not None and not _exists(spark, parquet) and _exists(spark, os.path.join(folder, f"{name}.csv")):
        return os.path.join(folder, f"{name}.csv")
    return parquet


def read_table(spark: SparkSession, folder: str, name: str, infer_types: bool = True) -> DataFrame:
    """Read one table lazily.

    CSV files are read with a header; empty fields are null.  Columns named
    like a national ID stay text, since inference would turn '02212345678'
    into a number without its first zero; with ``infer_types=False`` every CSV
    column does.
    """
    path = table_path(folder, name, spark)
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, inferSchema=infer_types, nullValue="")
        ids = {*sensitive_columns(df.columns), *(c for c, _ in match_id_columns(df.columns))} if infer_types else ()
        if not ids:
            return df
        as_text = StructType([StructField(f.name, StringType() if f.name in ids else f.dataType) for f in df.schema.fields])
        return spark.read.csv(path, header=True, schema=as_text, nullValue="")
    return spark.read.parquet(path)


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


POSITION_COL = "line_no"


def with_file_position(df: DataFrame, position_col: str = POSITION_COL) -> DataFrame:
    """Add the 1-based position of each row in file order (for exports without line numbers).

    File order is: file path, then the split's start offset, then the row's
    place inside its split.  Those three are numbered with the distributed
    numbering, so no task holds the whole table.
    """
    from idaudit.operators.numbering import number_rows

    placed = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_seq"))
    return number_rows(placed, ["_file", "_block", "_seq"], position_col).drop("_file", "_block", "_seq")


def scan_entity_columns(spark: SparkSession, folder: str, table: str, id_col: str,
                        value_col: str, entity: str, extra: Sequence[str] = (POSITION_COL,)) -> DataFrame:
    """Read only the mapped customer and ID columns of one entity table.

    The result has ``customer_id``, ``raw`` (the ID as stored), the literal
    ``entity`` and any ``extra`` columns.  The schema check happens here, at
    analysis time, so a bad mapping fails before any job runs.  An export
    without ``line_no`` gets its file-order position instead.
    """
    df = read_table(spark, folder, table, infer_types=False)
    if POSITION_COL in extra and POSITION_COL not in df.columns:
        df = with_file_position(df.select(id_col, value_col))
    require_columns(df, [id_col, value_col, *extra], f"table {table}")
    return df.select(
        F.lit(entity).alias("entity"),
        F.col(id_col).cast("string").alias("customer_id"),
        F.col(value_col).cast("string").alias("raw"),
        *[F.col(c).cast("bigint") if c == "line_no" else F.col(c) for c in extra],
    )


def tolerant_union(frames: Iterable[tuple[str, callable]]) -> DataFrame:
    """Union the sources that resolve; skip the others with a logged error.

    ``frames`` yields ``(label, thunk)`` pairs where the thunk builds the
    DataFrame.  Raises ``ValueError`` when no source is left.
    """
    kept = []
    for label, build in frames:
        try:
            df = build()
            df.schema  # resolve now: missing files or columns fail here
            kept.append(df)
        except (AnalysisException, ValueError, OSError) as exc:
            log.error("skipping source %s: %s", label, exc)
    if not kept:
        raise ValueError("no readable source is left")
    out = kept[0]
    for df in kept[1:]:
        out = out.unionByName(df)
    return out


def scan_text_lines(spark: SparkSession, path: str, entity: str | None = None) -> DataFrame:
    """Lines of text files as ``(file_name, line)``; ``entity`` overrides the file name."""
    df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    if entity is not None:
        df = df.withColumn("file_name", F.lit(entity))
    return df


def scan_id_lines(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One-column ID text file as ``(entity, id_value)``: lines trimmed, empty lines dropped."""
    return (spark.read.text(path)
            .select(F.lit(entity).alias("entity"), F.regexp_replace("value", r"^\s+|\s+$", "").alias("id_value"))
            .filter(F.col("id_value") != ""))


def scan_id_sets(spark: SparkSession, pattern: str) -> DataFrame:
    """Every text file matching ``pattern`` as one set: ``(file_name, line)``.

    Lines are kept exactly as stored (an empty line is a member); the file
    name is the set name.  Repeats collapse when the sets are compared.
    """
    return spark.read.text(pattern).select(F.col("_metadata.file_name").alias("file_name"),
                                           F.col("value").alias("line"))


def scan_directory_tables(spark: SparkSession, folder: str, suffixes: tuple[str, ...] = (".parquet", ".csv"),
                          recursive: bool = True) -> list[str]:
    """Paths of the tables (files or Parquet folders ending in a suffix) under ``folder``.

    Only the directory listing happens on the driver; each table is then read
    lazily.  Hidden and underscore-prefixed entries are skipped; a Parquet
    folder is one table and is not descended into.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []

    def walk(path):
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if name.endswith(suffixes):
                found.append(status.getPath().toString())
            elif status.isDirectory() and recursive:
                walk(status.getPath())

    walk(jvm.org.apache.hadoop.fs.Path(folder))
    return sorted(found)
