"""Keep the all-combinations overlap of hashed ID files current as lines arrive.

Delivered lines ``(file_name, line_no, line, delivered_at)`` land as Parquet
files in a source folder and are read as a stream.  Two stateful steps keep
every micro-batch's work proportional to the batch, not to the history:

1. Built-in aggregation keyed by line keeps, in the state store, the files
   each line has been seen in.  Files that a line is already known to be in are
   dropped before, so a batch emits one change ``(old_set, new_set)`` only
   for lines whose set grows; repeated or late lines count once.
2. ``foreachBatch`` folds the changes into a table of lines per exact file
   set (at most 2^n rows for n files), written as a new version under the
   batch id, and rewrites the overlap table from it.  A replayed batch
   recomputes its version from the previous one, so a restart neither loses
   nor double counts lines.

The stream's checkpoint stores the source progress and the state store, so
a stopped job resumes where it left off.  For large states set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idaudit.functions.combos import combinations_frame, mask_of_array
from idaudit.operators.overlap import superset_counts
from idaudit.sinks.writers import write_table

log = logging.getLogger(__name__)

DELIVERY_SCHEMA = "file_name string, line_no bigint, line string, delivered_at timestamp"
CHANGE_SCHEMA = "old_set string, new_set string"
REGIONS = "regions"
OVERLAP = "overlap"
# Separates file names inside a set value (file names never contain it).
SET_SEP = "\u0000"


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids that have a written regions version."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(state_dir, REGIONS))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _regions_path(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, REGIONS, f"batch_id={batch_id}")


def regions_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Lines per exact file set as of the last version written before ``batch_id``."""
    earlier = [v for v in _versions(spark, state_dir) if v < batch_id]
    if not earlier:
        return spark.createDataFrame([], "file_set string, lines bigint")
    return spark.read.parquet(_regions_path(state_dir, earlier[-1]))


def fold_changes(changes: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """Apply one batch of set changes to the regions table; write and return the new version."""
    spark = changes.sparkSession
    deltas = (changes.select(F.explode(F.array(
        F.struct(F.col("old_set").alias("file_set"), F.lit(-1).cast("bigint").alias("d")),
        F.struct(F.col("new_set").alias("file_set"), F.lit(1).cast("bigint").alias("d")))).alias("c"))
        .select("c.*").filter(F.col("file_set").isNotNull())
        .groupBy("file_set").agg(F.sum("d").alias("lines")))
    current = (regions_before(spark, state_dir, batch_id).unionByName(deltas)
               .groupBy("file_set").agg(F.sum("lines").cast("bigint").alias("lines"))
               .filter(F.col("lines") > 0))
    target = _regions_path(state_dir, batch_id)
    write_table(current.coalesce(1), target)
    return spark.read.parquet(target)


def overlap_from_regions(regions: DataFrame, max_size: int | None = None) -> DataFrame:
    """Every combination of up to ``max_size`` files seen so far with the lines all of them hold."""
    spark = regions.sparkSession
    names = sorted(r.n for r in regions.select(F.explode(F.split("file_set", SET_SEP)).alias("n"))
                   .distinct().collect())
    if not names:
        return spark.createDataFrame([], "entities string, quantity int, intersections bigint")
    masks = regions.select(mask_of_array(F.split("file_set", SET_SEP), names).alias("mask"), F.col("lines").alias("ids"))
    sup = superset_counts(masks, len(names), max_size)
    return (combinations_frame(spark, names, max_size=max_size).join(sup, "combo_mask", "left")
            .select(F.col("label").alias("entities"), F.col("size").alias("quantity"),
                    F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("intersections")))


def process_changes(changes: DataFrame, batch_id: int, state_dir: str, max_size: int | None = None) -> None:
    """foreachBatch body: fold the batch's changes, then rewrite the overlap table."""
    regions = fold_changes(changes, batch_id, state_dir)
    write_table(overlap_from_regions(regions, max_size).coalesce(1), os.path.join(state_dir, OVERLAP))
    log.info("batch %d: overlap table rewritten", batch_id)


def file_set_changes(stream: DataFrame) -> DataFrame:
    """The stateful steps: per line, changes of the set of files holding it.

    Lines are kept as digests, whatever their length.  Each file of a line
    carries the time of the micro-batch that brought it, which is one value for
    the whole batch and the same when it is replayed, and tells new files from old.
    """
    arrived = (stream.select(F.unhex(F.sha2("line", 256)).alias("line"), "file_name").filter("file_name is not null")
               .dropDuplicates(["line", "file_name"]).withColumn("since", F.current_timestamp()))
    held = arrived.groupBy("line").agg(F.collect_list(F.struct("file_name", "since")).alias("files"))
    files = F.array_sort("files")
    earlier = F.filter(files, lambda f: f["since"] != F.current_timestamp())
    return held.select(F.when(F.size(earlier) > 0, F.array_join(earlier["file_name"], SET_SEP)).alias("old_set"),
                       F.array_join(files["file_name"], SET_SEP).alias("new_set"))


def run_overlap_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, schema: str = DELIVERY_SCHEMA,
                       max_size: int | None = None) -> StreamingQuery:
    """Process every file available in ``source_dir`` in micro-batches, then stop.

    Runs with the available-now trigger: start it again later with the same
    folders to take in newly delivered files.  Returns the finished query.
    With many parties, ``max_size`` keeps the table to combinations of that many.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = file_set_changes(reader.parquet(source_dir))
    query = (changes.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: process_changes(df, batch_id, state_dir, max_size))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def current_overlap(spark: SparkSession, state_dir: str) -> DataFrame:
    """The overlap table as last written by the stream."""
    return spark.read.parquet(os.path.join(state_dir, OVERLAP))
