"""Language identification with a string kernel.

Two texts are alike if they contain the same stretches of one to four bytes:
the blended-spectrum presence kernel, scaled by the number of stretches of
each text.  Texts are described by their kernel values with a set of
landmark texts (Nyström's approximation), on which one ridge regression per
language is fitted.  The kernel is a product of presence vectors, so
landmarks and regressions fold into one weight matrix, and a batch of texts
is scored by a single matrix product.  The sums that the regressions need are
added up in Spark tasks, so that only one system as large as the number of
landmarks is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.llm.textarrays import text_slices
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

LONGEST = 4
DIMENSIONS = 1 << 14
# Bounds of what the model is fitted on: texts and landmarks per language, and in all.  Many languages share the latter,
# and each has at least one text.
TEXTS_PER_LANGUAGE = 400
MAX_TEXTS = 80_000
LANDMARKS_PER_LANGUAGE = 100
MAX_LANDMARKS = 2000
# Tasks that add up the sums; each sends a square matrix of the landmarks' size.
FIT_TASKS = 8
RIDGE = 0.01
UNDETERMINED = "und"
_ROWS = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    """Learned languages and their weights, one column each."""

    languages: list[str]
    weights: np.ndarray


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Presence vectors of a text column, in blocks of rows: 1 where a text has a stretch of that hash."""
    shift = np.uint64(64 - DIMENSIONS.bit_length() + 1)
    for _, data, offsets in text_slices(column):
        for first in range(0, len(offsets) - 1, _ROWS):
            at = offsets[first:first + _ROWS + 1]
            part = data[at[0]:at[-1]].astype(np.uint64)
            at = at - at[0]
            left = np.repeat(at[1:], np.diff(at)) - np.arange(len(part))
            cell = np.repeat(np.arange(len(at) - 1) * DIMENSIONS, np.diff(at))
            out = np.zeros((len(at) - 1) * DIMENSIONS, np.uint8)
            code = part
            for n in range(1, LONGEST + 1):
                if n > 1:
                    code = (code[:-1] << np.uint64(8)) | part[n - 1:]
                inside = left[:len(code)] >= n
                place = ((code + np.uint64(n << 40)) * _MIX) >> shift
                out[(cell[:len(code)] + place.astype(np.int64))[inside]] = 1
                if len(code) < 2:
                    break
            yield out.reshape(-1, DIMENSIONS)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that their products are kernel values."""
    return vectors / np.sqrt(np.maximum(vectors.sum(axis=1, keepdims=True, dtype=np.float32), 1))


def unpacked(bits: list[bytes]) -> np.ndarray:
    """Scaled presence vectors from rows that hold eight places to a byte."""
    return scaled(np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32))


def kernel_sums(rows: DataFrame, landmarks: list[bytes], languages: list[str]) -> np.ndarray:
    """Sums over all texts (``lang, bits``) of what each landmark's kernel value makes with those of the others and with the languages."""
    width = len(landmarks) + len(languages)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, number = unpacked(landmarks).T, {x: i for i, x in enumerate(languages)}
        sums = np.zeros((len(landmarks), width))
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                kernel = (unpacked(part.column("bits").to_pylist()) @ marks).astype(np.float64)
                wanted = np.eye(len(languages))[[number[x] for x in part.column("lang").to_pylist()]]
                sums += kernel.T @ np.hstack([kernel, wanted])
        yield from (pa.RecordBatch.from_pydict({"mark": pa.array([i], pa.int32()), "sums": pa.array([row.tobytes()], pa.binary())})
                    for i, row in enumerate(sums))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for mark, row in zip(batch.column("mark").to_pylist(), batch.column("sums")):
                merged[mark] = merged.get(mark, 0) + np.frombuffer(row.as_buffer())
        for mark, row in merged.items():
            yield pa.RecordBatch.from_pydict({"mark": pa.array([mark], pa.int32()), "sums": pa.array([row.tobytes()], pa.binary())})

    sums = np.zeros((len(landmarks), width))
    for row in (rows.select("lang", "bits").repartition(FIT_TASKS).mapInArrow(add_up, "mark int, sums binary")
                .repartition("mark").mapInArrow(merge, "mark int, sums binary").toLocalIterator()):
        sums[row.mark] = np.frombuffer(row.sums)
    return sums


def fit_weights(rows: DataFrame) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on the first landmarks of each language.

    ``rows`` holds ``place, lang`` and ``bits``: presence vectors, eight places to a byte.
    """
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    each = max(1, min(LANDMARKS_PER_LANGUAGE, MAX_LANDMARKS // len(languages)))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "bits"))
    marks = [bytes(r.bits) for r in rows.withColumn("first", first).filter(F.col("first") <= each)
             .orderBy("lang", "first").select("bits").collect()]
    sums = kernel_sums(rows, marks, languages)
    blocks = [marks[i:i + _ROWS] for i in range(0, len(marks), _ROWS)]
    # Widened block by block, so that the landmarks are never all held as numbers here.
    kernel = np.block([[unpacked(a) @ unpacked(b).T for b in blocks] for a in blocks]).astype(np.float64)
    values, axes = np.linalg.eigh(kernel)
    solid = values > 1e-6 * values.max()
    root = axes[:, solid] / np.sqrt(values[solid])
    squares = root.T @ sums[:, :len(marks)] @ root
    fitted = root @ np.linalg.solve(squares + RIDGE * np.eye(len(squares)), root.T @ sums[:, len(marks):])
    weights = sum(unpacked(b).T @ fitted[i * _ROWS:(i + 1) * _ROWS].astype(np.float32) for i, b in enumerate(blocks))
    return LanguageModel(languages, weights)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn the languages of ``labelled``.

    Uses at most ``TEXTS_PER_LANGUAGE`` whole texts of each language and
    about ``MAX_TEXTS`` in all, picked by a hash of ``id_col``.  Rows without
    a language or without a letter are not used.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    counts = reliable_checkpoint(usable.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_texts")))
    share = min(TEXTS_PER_LANGUAGE, max(1, MAX_TEXTS // max(1, counts.count())))
    place = F.xxhash64("_id")
    # A hash lets about four times as many pass as are needed, so that no task sorts a whole language.
    picked = (usable.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).join(counts, "_lang")
              .filter(place / 2.0**64 + 0.5 <= 4.0 * share / F.col("_texts"))
              .withColumn("_place", F.row_number().over(Window.partitionBy("_lang").orderBy(place, "_id")))
              .filter(F.col("_place") <= share))
    # At most MAX_TEXTS rows, or one per language.
    chosen = usable.join(F.broadcast(picked.select(F.col("_id").alias(id_col), F.col("_lang").alias(lang_col))),
                         [id_col, lang_col], "left_semi")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [row.tobytes() for block in presence(batch.column("text")) for row in np.packbits(block, axis=1)]
            yield pa.RecordBatch.from_pydict({"place": batch.column("place"), "lang": batch.column("lang"),
                                              "bits": pa.array(bits, pa.binary())})

    rows = reliable_checkpoint(
        chosen.select(F.xxhash64(id_col).alias("place"), F.lower(text_col).alias("text"),
                      F.col(lang_col).cast("string").alias("lang"))
        .mapInArrow(pack, "place long, lang string, bits binary"))
    return fit_weights(rows)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """``struct<lang_pred string, score double>`` of a whole text.

    ``und`` with score 0 for null, for a text without a letter, and if
    no language was learned.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array(model.languages)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for block in presence(texts):
            values = scaled(block.astype(np.float32)) @ model.weights
            best.append(values.argmax(axis=1))
            scores.append(np.clip(values.max(axis=1), 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)].astype(object), pa.string()),
                                           pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    known = predict(F.lower(text))
    return F.when(has_letter(text), known).otherwise(
        F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))


def held_out(id_column: Column) -> Column:
    """A third of all documents, by a hash of the id, that the model never learns from."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def predict_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      id_col: str = "doc_id") -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict the language of all.

    Returns ``id_col, held_out, lang_pred, score``.
    """
    model = fit(docs.filter(~held_out(F.col(id_col))), text_col, lang_col, id_col)
    return (docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"),
                        predicted_language(model, F.col(text_col)).alias("found"))
            .select(id_col, "held_out", "found.lang_pred", "found.score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return predict_languages(read_table(spark, folder, "documents"))
