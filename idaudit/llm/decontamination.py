"""Finding benchmark items in training documents by winnowing.

The words of an item are cut into windows.  Each window keeps one
fingerprint, the smallest hash of the shorter word sequences inside it, so a
document that holds the window has the same fingerprint at the same place.
Fingerprints of documents and items are joined together with a hash of the
whole window, so that a fingerprint which many items share isn't paired with
each of them.  Neighbouring windows that match extend a hit to the full
length of the shared passage.  Every shared stretch of ``WINDOW_WORDS`` words
is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.llm.textarrays import shingle_hashes, shingle_hashes_at, text_slices, word_hashes
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

WINDOW_WORDS = 10
# Documents drop the fingerprints that no item can have by a table of this many bits (8 MB), whatever the number of items.
FILTER_BITS = 26

# Words are made of ASCII letters and digits and of all other characters beyond ASCII.
_BETWEEN_WORDS = np.ones(256, dtype=bool)
_BETWEEN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_WINDOW = "length int, print long, code long"


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of the sequences of half as many words in it."""
    size = (length + 1) // 2
    grams = shingle_hashes(words, size)
    least = grams[:max(len(words) - length + 1, 0)].copy()
    for i in range(1, length - size + 1):
        np.minimum(least, grams[i:i + len(least)], out=least)
    return least


def _item_windows(window_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words, first = word_hashes(data, offsets, _BETWEEN_WORDS)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    if b == a:
                        continue
                    length = min(int(b - a), window_words)
                    prints = fingerprints(words[a:b], length)
                    yield pa.RecordBatch.from_pydict({
                        "item": batch.column("item").take(pa.array(np.full(len(prints), row + i))),
                        "length": pa.array(np.full(len(prints), length, np.int32)),
                        "print": pa.array(prints.view(np.int64)),
                        "code": pa.array(shingle_hashes(words[a:b], length).view(np.int64))})
    return windows


def _document_windows(lengths: Sequence[int], known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of documents whose fingerprint is in the table of bits ``known`` (a broadcast array)."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words, first = word_hashes(data, offsets, _BETWEEN_WORDS)
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                found = []
                for length in lengths:
                    prints = fingerprints(words, length)
                    # Neighbouring windows mostly share their fingerprint, so each stretch of equal ones is looked up once.
                    edges = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
                    place = prints[edges] >> np.uint64(64 - FILTER_BITS)
                    hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(np.repeat(hit, np.diff(edges, append=len(prints))))
                    at = at[text_of[at] == text_of[at + length - 1]]
                    found.append((at, np.full(len(at), length, np.int32), prints[at], shingle_hashes_at(words, at, length)))
                at, length, prints, codes = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at = at[order]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(first) - 1),
                    "n_words": pa.array(np.diff(first)),
                    "windows": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(at, first).astype(np.int32)),
                        pa.StructArray.from_arrays(
                            [pa.array((at - first[text_of[at]]).astype(np.int32)), pa.array(length[order]),
                             pa.array(prints[order].view(np.int64)), pa.array(codes[order].view(np.int64))],
                            ["at", "length", "print", "code"]))})
    return windows


def fingerprint_bits(windows: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits in which those of all fingerprints are set, as bytes."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    rows = (windows.groupBy(F.shiftright(place, 3).alias("byte"))
            .agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 7 as int))")).alias("bits"))
            .toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"]
    return bits


def benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       item_text_col: str = "text", item_col: str = "item_id",
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """The passages that each document shares with benchmark items.

    Words are compared without regard to the case of A-Z, and whatever stands
    between them doesn't matter.  A passage is any place where a document has
    ``window_words`` words in a row of an item, or all words of an item that
    has fewer.

    Returns one row per row of ``docs``: ``id_col, n_words, passages``
    (``first_word, n_words``, in order and without overlap) and ``items``, the
    ids of all items with a passage in the document, in order.  Both lists are
    empty for a clean document.  Null texts have no words, and an item without
    words is never found.  Passages of an item without an id count, but the
    item can't be listed.  Rows that repeat an id are judged one by one.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_col].dataType.simpleString()
    id_type = docs.schema[id_col].dataType.simpleString()
    # One row for each different window with the set of its items; sets have a hash so that documents needn't carry them.
    windows = reliable_checkpoint(
        items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
        .mapInArrow(_item_windows(window_words), f"item {item_type}, {_WINDOW}")
        .groupBy("length", "print", "code").agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("group", F.xxhash64("items")))
    lengths = [r.length for r in windows.select("length").distinct().collect()] or [window_words]
    known = spark.sparkContext.broadcast(fingerprint_bits(windows))
    read = reliable_checkpoint(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_document_windows(lengths, known),
                    f"id {id_type}, n_words long, windows array<struct<at int, {_WINDOW}>>")
        .withColumn("row", F.monotonically_increasing_id()))
    hits = (read.filter("size(windows) > 0").select("row", F.inline("windows"))
            .join(windows.select("length", "print", "code", "group"), ["length", "print", "code"])
            .select("row", "at", (F.col("at") + F.col("length")).alias("end"), "group"))

    # Windows that touch or overlap make one passage.
    order = Window.partitionBy("row").orderBy("at", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = reliable_checkpoint(
        hits.withColumn("begins", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("begins").over(order))
        .groupBy("row", "passage").agg(F.min("at").alias("first_word"), (F.max("end") - F.min("at")).alias("n_words"),
                                       F.collect_set("group").alias("groups"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("passages"),
                            F.sort_array(F.array_distinct(F.flatten(F.collect_list("groups")))).alias("groups")))
    # Documents with the same passages have the same items, which are put together once.
    listed = (found.select("groups").distinct().select("groups", F.explode("groups").alias("group"))
              .join(windows.select("group", "items").dropDuplicates(["group"]), "group")
              .groupBy("groups").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (read.select("row", "id", "n_words").join(found.join(listed, "groups").drop("groups"), "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("passages", F.array()).alias("passages"),
                    F.coalesce("items", F.array()).alias("items")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it stands in benchmark items, and in which.

    ``n_hit`` counts the words in shared passages; ``items_sha256`` is the hash
    of the ids of the ``n_items`` items found, as text in order with commas between them.
    """
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["n_words"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
