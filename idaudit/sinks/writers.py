"""Result sinks: single tables, CSV exports and report bundles."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Tables above this many rows are also exported as their own CSV file,
# because spreadsheet tools cannot open them as a sheet.
SHEET_ROW_LIMIT = 1_000_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write one table; CSV output carries a header line."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    return write_table(df, path, "csv", mode)


def write_sorted(df: DataFrame, path: str, order_cols, fmt: str = "parquet", partitions: int | None = None) -> str:
    """Write a table globally ordered by ``order_cols`` (range-partitioned, sorted per file).

    A row id ends the range key, so a large group of rows equal in every
    sort column (exact copies) is spread over partitions instead of landing
    in one.  The id only decides where equal rows go, not what is written.
    ``partitions`` fixes the number of files (else adaptive execution sizes them).
    """
    cols = list(order_cols)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (keyed.repartitionByRange(partitions, *cols, F.col("_tie")) if partitions
              else keyed.repartitionByRange(*cols, F.col("_tie")))
    return write_table(ranged.sortWithinPartitions(*cols, F.col("_tie")).drop("_tie"), path, fmt)


def write_report_bundle(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                        prefix: str = "", sheet_row_limit: int = SHEET_ROW_LIMIT,
                        large_tables: tuple[str, ...] | None = None,
                        order_by: Mapping[str, Sequence] | None = None) -> list[dict]:
    """Write named result tables as one bundle folder with a manifest.

    Every table is written as Parquet under ``root/<prefix><name>``.  A table
    named in ``large_tables`` (all tables when ``None``) whose row count
    exceeds ``sheet_row_limit`` is also exported, from the written copy, as
    CSV under ``root/files/<prefix><name>.csv``.  Row counts come from the
    written files, so no table is computed twice.  ``manifest.json`` lists
    ``table, rows, route`` for each table.  Tables named in ``order_by`` are
    written in that order (range-partitioned, sorted within each file).
    """
    manifest = []
    order_by = order_by or {}
    for name, df in tables.items():
        target = os.path.join(root, f"{prefix}{name}")
        if name in order_by:
            write_sorted(df, target, order_by[name])
        else:
            write_table(df, target)
        written = spark.read.parquet(target)
        rows = written.count()
        route = "sheet"
        if (large_tables is None or name in large_tables) and rows > sheet_row_limit:
            write_csv(written, os.path.join(root, "files", f"{prefix}{name}.csv"))
            route = "csv"
        manifest.append({"table": f"{prefix}{name}", "rows": rows, "route": route})
        log.info("bundle table %s%s: %d rows (%s)", prefix, name, rows, route)
    manifest_path = os.path.join(root, f"{prefix}manifest.json")
    _write_text(spark, manifest_path, json.dumps(manifest, indent=2))
    return manifest


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_manifest(spark: SparkSession, root: str, prefix: str = "") -> list[dict]:
    path = os.path.join(root, f"{prefix}manifest.json")
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return json.loads(text)
