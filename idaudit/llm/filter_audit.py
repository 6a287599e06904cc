"""How quality filters interact: what each removes alone, after others, and on average.

Word statistics come from a sparse matrix of documents and words.  Every word
of the corpus has a number in one dictionary.  Documents are read in shards;
a shard numbers its own words first, then takes over the numbers of the
dictionary, so that each word travels once per shard and not once per
document.  The row sums of the matrix are the documents' lengths, and its
nonzero counts are their numbers of different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from idaudit.llm.textarrays import span_hashes, text_slices, word_spans
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

# Filters by letter; a document fails one if its condition is true.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_different < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbol",
    "E": "repeated",
}
SYMBOLS = "[#$%&*|]"
# Text in a shard of the matrix.
SHARD_BYTES = 1 << 24
# A row of the matrix begins a new block after so many cells.
BLOCK_CELLS = 1 << 10
# The dictionary numbers its words in so many parts, each on its own.
PARTS = 1 << 12


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the matrix with their own word numbers, in blocks, and their words, joined for each part."""
    shard = TaskContext.get().partitionId() << 33
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text"), SHARD_BYTES):
            begins, ends = word_spans(data, offsets)
            ends_packed = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
            in_word = np.zeros(len(data) + 1, np.int8)
            in_word[begins] += 1
            in_word[ends] -= 1
            packed = data[np.cumsum(in_word[:-1], dtype=np.int8) > 0]
            words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends_packed), pa.py_buffer(packed)])
            encoded = words.dictionary_encode()
            parts, order = _parts(encoded.dictionary)
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(begins, offsets)))
            width = max(len(encoded.dictionary), 1)
            cells, counts = np.unique(text_of * width + number[encoded.indices.to_numpy()], return_counts=True)
            starts = np.searchsorted(cells, np.arange(len(offsets)) * width)
            # Documents that begin in the same stretch of cells share a block.
            firsts = np.append(np.unique(starts[:-1] // BLOCK_CELLS, return_index=True)[1], len(starts) - 1)
            # Each block has the end of its last document too.
            sizes = np.diff(firsts) + 1
            edges = np.concatenate([[0], np.cumsum(sizes)])
            block = np.repeat(np.arange(len(sizes)), sizes)
            yield _rows(len(sizes), shard=np.full(len(sizes), shard),
                        rows=_lists(firsts, batch.column("row").slice(row, len(offsets) - 1)),
                        starts=_lists(edges, (starts[np.arange(len(block)) - block] - starts[firsts[block]]).astype(np.int32)),
                        columns=_lists(starts[firsts], (cells % width).astype(np.int32)),
                        counts=_lists(starts[firsts], counts.astype(np.int32)))
            part, at = np.unique(parts[order], return_index=True)
            joined = pc.binary_join(_lists(np.append(at, len(order)), encoded.dictionary.take(pa.array(order))), b" ")
            yield _rows(len(at), shard=np.full(len(at), shard), part=part.astype(np.int32), at=at.astype(np.int32),
                        words=joined, rows=pa.nulls(len(at), pa.list_(batch.column("row").type)))
            shard += 1


def _parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The part of the dictionary that each word belongs to, and the order of the words by part."""
    ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8) if len(words) else np.zeros(0, np.uint8)
    parts = (span_hashes(data, np.append(0, ends)[:-1], ends) % np.uint64(PARTS)).astype(np.int64)
    return parts, np.argsort(parts, kind="stable")


def _lists(edges: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` cut at ``edges``."""
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _rows(n: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """A batch of blocks or of words; what it doesn't have is null."""
    kinds = {"starts": pa.list_(pa.int32()), "columns": pa.list_(pa.int32()), "counts": pa.list_(pa.int32()),
             "part": pa.int32(), "at": pa.int32(), "words": pa.binary()}
    names = ("shard", "rows", *kinds)
    return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(n, kinds[c]) for c in names], names)


def _widths(starts: pa.ListArray) -> np.ndarray:
    """Numbers of different words of all documents in some blocks."""
    widths = np.diff(starts.flatten().to_numpy())
    return np.delete(widths, np.cumsum(starts.value_lengths().to_numpy())[:-1] - 1)


def _rank_words(joined: pa.Table) -> pa.Table:
    """Ranks of the words within a part of the dictionary, in the order in which they are joined."""
    words = pc.split_pattern(joined.column("words").combine_chunks(), b" ")
    encoded = words.flatten().dictionary_encode()
    # Ranks follow from the words alone, so they can be worked out again after a failure.
    ranks = pc.rank(encoded.dictionary, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    edges = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    return pa.table({"shard": joined.column("shard"), "part": joined.column("part"), "at": joined.column("at"),
                     "words": words, "ranks": _lists(edges, ranks[encoded.indices.to_numpy()])})


def _number_columns(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """Put the numbers of the dictionary in place of those of the shard."""
    starts, columns, counts = (blocks.column(c).combine_chunks() for c in ("starts", "columns", "counts"))
    words = words.sort_by("at")
    ranks = words.column("ranks").combine_chunks()
    parts = np.repeat(words.column("part").to_numpy().astype(np.int64), ranks.value_lengths().to_numpy())
    numbers = parts + PARTS * ranks.flatten().to_numpy()
    numbered = numbers[columns.flatten().to_numpy()]
    widths = _widths(starts)
    order = np.lexsort((numbered, np.repeat(np.arange(len(widths)), widths)))
    edges = np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())])
    return pa.table({"rows": blocks.column("rows"), "starts": starts, "columns": _lists(edges, numbered[order]),
                     "counts": _lists(edges, counts.flatten().to_numpy()[order])})


def document_term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sparse matrix of ``docs`` (``row, text``) and its dictionary.

    Words stand between ASCII white space, and case matters.  The matrix has
    one row per block of a few documents in compressed sparse row form:
    ``rows`` (the ``row`` values of its documents, in order), ``starts`` (where
    each document begins in the next two lists, and their end), ``columns``
    (numbers of the words) and ``counts``.  The dictionary has ``word`` (UTF-8)
    and ``number``, which is the same for the same words.  Null texts have no
    words.

    Spark reads and sends thousands of rows at once, so no row holds much more
    than one document.
    """
    rows = StructField("rows", ArrayType(docs.schema["row"].dataType))
    starts, columns, counts = (StructField(c, ArrayType(IntegerType())) for c in ("starts", "columns", "counts"))
    shards = reliable_checkpoint(docs.select("row", "text").mapInArrow(_count_words, StructType([
        StructField("shard", LongType()), rows, starts, columns, counts, StructField("part", IntegerType()),
        StructField("at", IntegerType()), StructField("words", BinaryType())])))
    # Words travel joined, and their ranks in lists: a row for each would take several times the space.
    ranked = shards.filter("at is not null").select("shard", "part", "at", "words").groupBy("part").applyInArrow(
        _rank_words, StructType([*(shards.schema[c] for c in ("shard", "part", "at")),
                                 StructField("words", ArrayType(BinaryType())), StructField("ranks", ArrayType(IntegerType()))]))
    matrix = (shards.filter("at is null").select("shard", "rows", "starts", "columns", "counts").groupBy("shard")
              .cogroup(ranked.select("shard", "part", "at", "ranks").groupBy("shard"))
              .applyInArrow(_number_columns, StructType([
                  shards.schema["rows"], starts, StructField("columns", ArrayType(LongType())), counts])))
    dictionary = (ranked.select("part", F.explode(F.arrays_zip("words", "ranks")).alias("entry"))
                  .select(F.col("entry.words").alias("word"),
                          (F.col("part") + PARTS * F.col("entry.ranks").cast("long")).alias("number")))
    return matrix, dictionary.distinct()


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = _widths(batch.column("starts"))
        upto = np.concatenate([[0], np.cumsum(batch.column("counts").flatten().to_numpy(), dtype=np.int64)])
        yield pa.RecordBatch.from_pydict({
            "row": batch.column("rows").flatten(), "n_words": pa.array(np.diff(upto[np.concatenate([[0], np.cumsum(widths)])])),
            "n_different": pa.array(widths.astype(np.int64))})


def word_totals(matrix: DataFrame) -> DataFrame:
    """Row sums and nonzero counts of a matrix: ``row, n_words, n_different``."""
    row = matrix.schema["rows"].dataType.elementType
    return matrix.select("rows", "starts", "counts").mapInArrow(
        _sum_rows, StructType([StructField("row", row)]).add("n_words", "long").add("n_different", "long"))


def failed_filters(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", part_col: str = "lang") -> DataFrame:
    """The filters that each document fails: ``id_col, part`` and ``failed``, a number with one bit per filter.

    A is the lowest bit.  A document repeats another if that has the same text
    and a smaller id; rows without an id neither repeat others nor are
    repeated.  Null texts are empty, and a null part is an empty string.
    """
    text = F.coalesce(text_col, F.lit(""))
    measured = docs.select(
        text.alias("text"),
        F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                 F.char_length(text).alias("n_chars"),
                 F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"),
                 text.rlike(SYMBOLS).alias("has_symbol"),
                 F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")).alias("row"))
    matrix, _ = document_term_matrix(measured)
    counted = reliable_checkpoint(word_totals(matrix).select("row.*", "n_words", "n_different"))
    # Written out so that the join can split a text that very many documents have.
    first = reliable_checkpoint(counted.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times"))
                                .filter("times > 1").drop("times"))
    judged = (counted.join(first, "digest", "left")
              .withColumn("repeated", F.coalesce(F.col("id") > F.col("first"), F.lit(False))))
    failed = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(CONDITIONS.values())), F.lit(0))
    return judged.select(F.col("id").alias(id_col), "part", failed.alias("failed"))


def filter_interactions(judged: DataFrame) -> DataFrame:
    """What every filter does at every place of every order.

    ``judged`` has one row per document: ``part, failed`` (see
    ``failed_filters``), ``good`` and ``toxic``.  Returns for each part, order
    of the filters and step: the documents ``kept`` after the step and
    ``removed`` in it; ``redundant``, which fail its filter but went earlier;
    ``unique_fails``, which fail only this filter; ``good_lost`` and
    ``toxic_lost``, the good and toxic ones among the removed; and ``shapley``,
    what the filter removes in all orders together.
    """
    # A few combinations of failed filters per part, whatever the number of documents.
    kinds = judged.groupBy("part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("docs"))
    names = "".join(CONDITIONS)
    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    bits = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(1 << i))])
    steps = (kinds.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("bit", bits[F.col("filter")])
             .withColumn("before", F.aggregate(F.sequence(F.lit(1), F.lit(len(names))), F.lit(0), lambda total, i: total + F.when(
                 i < F.col("step"), bits[F.substring("filter_order", i, F.lit(1))]).otherwise(0))))
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("docs")).otherwise(0))

    counts = steps.groupBy("part", "filter_order", "step", "filter").agg(
        docs(~fails & ~gone).alias("kept"), docs(fails & ~gone).alias("removed"), docs(fails & gone).alias("redundant"),
        docs(F.col("failed") == F.col("bit")).alias("unique_fails"), docs(fails & ~gone & F.col("good")).alias("good_lost"),
        docs(fails & ~gone & F.col("toxic")).alias("toxic_lost"))
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the filters on ``documents`` per language, with the losses among labelled ones."""
    labels = (read_table(spark, folder, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    judged = failed_filters(read_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_interactions(judged.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}))
