"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each text is the set of its five-word shingles.  Minima under
``HASHES`` hash functions are used twice: bands of them bring similar texts
into common buckets, and their lowest bits, packed into a few numbers, give
a quick estimate of the similarity of two texts of a bucket.  Only pairs
that may be similar enough are compared on their full sets.

Texts of a bucket are not all paired.  What counts is which texts hang
together, so each is first compared with the bucket's most central text, and
only those that this leaves apart are compared with the others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.operators.components import connected_components
from idaudit.llm.textarrays import shingle_sets
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

SIMILARITY = 85  # in hundredths
HASHES = 128
LOW_BITS = 4
# Share of the pairs at the least similarity that may have no band in common.
MISSED = 1e-6
# Bits of the parity sketch, which tells texts of up to a few thousand words apart.
PARITY_BITS = 1024
# Documents for each file of the tables written on the way.
ROWS_PER_FILE = 250_000

_rng = np.random.default_rng(97)
_FACTORS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set of shingles that isn't empty."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for first in range(0, len(shingles), 2048):
        values = shingles[first:first + 2048, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, values.min(axis=0))
    return least


def band_shape(similarity: int) -> tuple[int, int]:
    """Number of bands and minima in each: the longest bands that miss no more than ``MISSED`` of the pairs."""
    for rows in range(HASHES, 0, -1):
        hit = (similarity / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-hit)) if 0 < hit < 1 else 1
        if bands * rows <= HASHES:
            return bands, rows
    raise ValueError(f"{HASHES} minima are too few to find texts with a similarity of {similarity} hundredths")


def _signatures(bands_of: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    per_number = 64 // LOW_BITS
    places = np.arange(per_number, dtype=np.uint64) * np.uint64(LOW_BITS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bits, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if not len(shingles):
                    bits.append(None)
                    bands.append(None)
                    continue
                least = minima(shingles)
                low = (least & np.uint64(2**LOW_BITS - 1)).reshape(-1, per_number)
                bits.append((low << places).sum(axis=1, dtype=np.uint64).view(np.int64))
                rows = least[:bands_of * band_rows].reshape(bands_of, band_rows)
                bands.append((rows * _FACTORS[:band_rows]).sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "bits": pa.array(bits, pa.list_(pa.int64())), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return sign


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITY_BITS`` classes of shingles: whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_pydict({
            "digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
            "shingles": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
            "parity": pa.array([parity(x) for x in sets], pa.list_(pa.int64()))})


def may_link(a: str, b: str, similarity: int) -> Column:
    """Whether two texts (``size, common, parity, bits``) may reach ``similarity``.

    They share no more than the shingles that each has in ``common`` with any
    other text, and differ in no fewer than their parities do.  Both bounds
    are exact and leave apart most texts with several changes.
    Equal low bits are counted by number operations.  Of minima that
    differ, one in 2^LOW_BITS has equal low bits, which the estimate allows for.
    Estimates more than five standard errors under the limit are discarded.
    """
    ones = sum(1 << i for i in range(0, 64, LOW_BITS))
    ones = ones - 2**64 if ones >= 2**63 else ones
    different = " + ".join(
        f"bit_count((x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2) | shiftrightunsigned(x, 3)) & {ones}L)"
        .replace("x", f"({a}.bits[{i}] ^ {b}.bits[{i}])") for i in range(HASHES * LOW_BITS // 64))
    apart = " + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(PARITY_BITS // 64))
    chance = 2.0**-LOW_BITS
    margin = math.ceil(5 * math.sqrt(similarity * (100 - similarity) / HASHES))
    return F.expr(f"least({a}.common, {b}.common) * {100 + similarity} >= ({a}.size + {b}.size) * {similarity}"
                  f" and ({apart}) * {100 + similarity} <= ({a}.size + {b}.size) * {100 - similarity}"
                  f" and (1 - ({different}) / {HASHES}D - {chance}) / {1 - chance} * 100 >= {similarity - margin}")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
            .filter(F.expr(f"100L * common >= {similarity}L * (size(of_a) + size(of_b) - common)"))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two texts are linked if their sets of five-word shingles share at least
    ``similarity`` hundredths of their union.  Words lie between ASCII white
    space, and A-Z count as a-z.  A text of one to four words is one shingle;
    empty and null texts are linked with nothing.  Returns ``id_col,
    n_shingles, component_id`` (the smallest id of the group) and ``kept``
    (whether that is this one).  Null ids are larger than all others, and
    rows that repeat an id are marked alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = reliable_checkpoint(
        texts.mapInArrow(_signatures(*band_shape(similarity)), f"id {id_type}, size long, digest binary, bits array<long>, bands array<long>")
        .withColumn("node", F.monotonically_increasing_id()))
    files = signed.count() // ROWS_PER_FILE + 8
    # Equal sets are one node, whatever the number of copies.
    classes = reliable_checkpoint(signed.filter("size > 0").groupBy("digest")
                                  .agg(F.min("node").alias("node"), F.min("id").alias("least_id")), files)
    placed = (signed.filter("size > 0").join(classes.select("node"), "node", "left_semi")
              .select("node", F.posexplode("bands").alias("band", "key"))
              .select("node", F.xxhash64("band", "key").alias("bucket")))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = reliable_checkpoint(placed.join(shared, "bucket"), files)

    near = signed.join(members.select("node").distinct(), "node", "left_semi")
    wanted = near.select(F.col("id").alias("_id")).distinct()
    sets = (texts.join(wanted.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
            .select("text").mapInArrow(_full_sets, "digest binary, shingles array<long>, parity array<long>")
            .join(near.select("digest", "node", "size", "bits"), "digest").dropDuplicates(["node"]).drop("digest"))
    sets = reliable_checkpoint(sets, 4 * files)
    # Shingles that no other text has count against every link of their text.
    lonely = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).filter("n = 1")
              .groupBy("node").agg(F.count(F.lit(1)).alias("lonely")))
    able = (sets.select("node", "size", "parity", "bits").join(lonely, "node", "left")
            .withColumn("lonely", F.coalesce("lonely", F.lit(0)))
            .filter(F.expr(f"100 * (size - lonely) >= {similarity} * size"))
            .select("node", F.struct(F.expr("lonely / size").alias("apart"), "node", "size",
                                     F.expr("size - lonely").alias("common"), "parity", "bits").alias("it")))
    members = reliable_checkpoint(members.join(able, "node").select("bucket", "it"), files)

    centres = members.groupBy("bucket").agg(F.min("it").alias("centre"))
    central = (members.join(centres, "bucket").filter("it.node <> centre.node").filter(may_link("it", "centre", similarity))
               .select(F.col("it.node").alias("a"), F.col("centre.node").alias("b")).distinct())
    links = reliable_checkpoint(confirmed(central, sets, similarity), files)
    roots = connected_components(links, files)
    rooted = (members.join(roots.select(F.col("node").alias("_node"), "root"), F.col("it.node") == F.col("_node"), "left")
              .select("bucket", "it", F.coalesce("root", "it.node").alias("root")))
    main = rooted.groupBy("bucket").agg(F.min(F.struct("it", "root"))["root"].alias("main"))
    rooted = reliable_checkpoint(rooted.join(main, "bucket").withColumn("outside", F.expr("root <> main")), files)
    outside = rooted.filter("outside").select("bucket", F.col("it").alias("other"), F.col("root").alias("other_root"))
    rest = (rooted.join(outside, "bucket")
            .filter("root <> other_root and (not outside or it.node < other.node)").filter(may_link("it", "other", similarity))
            .select(F.col("it.node").alias("a"), F.col("other.node").alias("b")).distinct())
    more = reliable_checkpoint(confirmed(rest, sets, similarity), files)
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more), files)

    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = grouped.join(least, "root").select("digest", "component_id", F.lit(True).alias("found"))
    return (signed.select("id", "size", "digest").join(found, "digest", "left")
            .withColumn("component_id", F.when(F.col("found"), F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), similarity=85)
