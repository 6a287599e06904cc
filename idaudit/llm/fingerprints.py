"""Document fingerprints from closed syncmers.

A stretch of ``K`` bytes is a closed syncmer if its smallest inner stretch
of ``S`` bytes, by hash, lies at one of its two edges.  That depends on the
stretch alone, not on what surrounds it, so two texts that share a passage
select the same anchors inside it.  A fingerprint holds the ``ANCHORS``
anchors with the smallest hashes, in text order; two fingerprints are
compared by the anchors that match in the same order.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.llm.textarrays import mix64, text_slices
from idaudit.sources.tables import read_table

K = 20
S = 8
ANCHORS = 64
# Neighbouring documents are brought together in groups of about this many.
NEIGHBOURS = 2000
MAX_GROUPS = 100_000


def closed_syncmers(data: np.ndarray, kind: type = np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of a byte array of at least ``K`` bytes.

    The hashes have 64 bits, or their upper 32 if ``kind`` is that short.
    """
    wide = data.astype(np.uint64)
    for step in (1, 2, 4):  # afterwards each element holds S = 8 bytes
        wide = wide[:-step] | (wide[step:] << np.uint64(8 * step))
    order = mix64(wide)
    span = K - S + 1
    least = order
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:len(least) - (span - 8)], least[span - 8:])
    at = np.flatnonzero((order[:len(least)] == least) | (order[span - 1:] == least))
    code = mix64(order[at] + order[at + S] * np.uint64(3) + order[at + K - S] * np.uint64(5))
    return at, code if kind is np.uint64 else (code >> np.uint64(32)).astype(kind)


def anchors(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """All anchors of every text with their places, to find passages that texts have in common.

    Returns ``id_col, at`` (the byte where the anchor begins in the UTF-8
    text) and ``code`` (64 bits), one row per anchor.  Texts that share ``K``
    or more bytes select the same anchors inside them.  Null texts and texts of
    fewer than ``K`` bytes have none; rows that repeat an id are all listed.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                found = [closed_syncmers(data[a:b], np.uint64) if b - a >= K else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                         for a, b in zip(offsets[:-1], offsets[1:])]
                rows = np.repeat(np.arange(row, row + len(found)), [len(at) for at, _ in found])
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array(rows, pa.int64())),
                    "at": pa.array(np.concatenate([at for at, _ in found]).astype(np.int64)),
                    "code": pa.array(np.concatenate([code for _, code in found]).view(np.int64))})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(find, f"id {id_type}, at long, code long").withColumnRenamed("id", id_col))


def fingerprint(data: np.ndarray) -> str:
    """Hex fingerprint of one text's bytes; a text without an anchor has one made of all its bytes, an empty text none."""
    if not len(data):
        return ""
    if len(data) >= K:
        _, codes = closed_syncmers(data)
        distinct, first = np.unique(codes, return_index=True)
        if len(distinct):
            return codes[np.sort(first[:ANCHORS])].astype(">u4").tobytes().hex()
    return f"{zlib.crc32(data.tobytes()):08x}"


def fingerprints(column: pa.Array) -> list[str]:
    """Fingerprints of a text column."""
    out = []
    for _, data, offsets in text_slices(column):
        out += [fingerprint(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return out


def likeness(a: str, b: str) -> float:
    """Share of the two texts' anchors that match in the same order, from 0 to 1.

    Both sides are cut at the same hash, so the share is an even sample of
    all anchors even where a long text has more than the fingerprint holds.
    """
    if a == b:
        return 1.0
    left, right = ([int(x[i:i + 8], 16) for i in range(0, len(x), 8)] for x in (a, b))
    reach = min((max(x) for x in (left, right) if len(x) == ANCHORS), default=2**32)
    left, right = [x for x in left if x <= reach], [x for x in right if x <= reach]
    place = {x: i for i, x in enumerate(right)}
    tails: list[int] = []  # longest rising run of matched places
    for i in (place[x] for x in left if x in place):
        at = bisect_left(tails, i)
        tails[at:at + 1] = [i]
    return 2 * len(tails) / max(1, len(left) + len(right))


def with_next_text(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every document with the text of the next one by id; the first follows the last.

    Returns ``id, text, next_text``.  Ids alone are sorted to find where
    groups of neighbours begin; then texts are shuffled once, by group, and
    the first document of a group also goes to the group before it.  Null
    texts are empty.  Null ids come first, and rows that repeat an id follow
    each other in the order of their texts.
    """
    spark = docs.sparkSession
    lowest = -(2**63)
    ids = docs.select(F.coalesce(F.col(id_col), F.lit(lowest)).cast("long").alias("id"))
    groups = min(MAX_GROUPS, ids.count() // NEIGHBOURS + 1)
    # One id per group at most, so the list is bounded by MAX_GROUPS.
    starts = np.array(sorted(r[0] for r in ids.repartitionByRange(groups, "id")
                             .groupBy(F.spark_partition_id().alias("part")).agg(F.min("id")).select("min(id)").collect())
                      or [0], np.int64)

    @F.pandas_udf("array<int>")
    def meets(at: pd.Series) -> pd.Series:
        group = np.maximum(np.searchsorted(starts, at.to_numpy(), "right") - 1, 0)
        first = starts[group] == at.to_numpy()
        return pd.Series([[g, (g - 1) % len(starts)] if f else [g] for g, f in zip(group.tolist(), first.tolist())])

    placed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         meets(F.coalesce(F.col(id_col), F.lit(lowest)).cast("long")).alias("groups"))
    placed = placed.select("id", "text", F.posexplode("groups").alias("guest", "group"))
    order = Window.partitionBy("group").orderBy("guest", F.col("id").asc_nulls_first(), "text")
    return (placed.withColumn("next_text", F.lead("text").over(order))
            .filter("guest = 0").drop("guest", "group"))


def compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited text and the next text, and compare them."""
    for batch in batches:
        own, edited, following = (fingerprints(batch.column(c)) for c in ("text", "edited", "next_text"))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "n_chars": batch.column("n_chars"), "edited_sha256": batch.column("edited_sha256"),
            "fingerprint": pa.array(own, pa.string()), "edited_fingerprint": pa.array(edited, pa.string()),
            "near_edited": pa.array(map(likeness, own, edited), pa.float64()),
            "near_next": pa.array(map(likeness, own, following), pa.float64())})


def edited_fingerprints(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Fingerprint every text and a version whose last quarter comes from the next document.

    The edit replaces the last quarter of the code points (rounded down) by
    as many from the start of the next text, or all of it.  ``near_edited``
    and ``near_next`` compare the fingerprint with that of the edited text
    and of the next document.  Ties, nulls and repeats are ordered as in
    ``with_next_text``.
    """
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    pairs = (with_next_text(docs, text_col, id_col)
             .withColumn("n_chars", F.char_length("text").cast("long"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved),
                                            F.substring("next_text", F.lit(1), moved)))
             .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (pairs.mapInArrow(compare_edits, f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
