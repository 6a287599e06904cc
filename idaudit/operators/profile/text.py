"""String column statistics: lengths, character classes, distinct characters, words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.operators.profile.base import long_form, q

# Character classes counted per string column (Java regular expression classes).
CHAR_CLASSES = {
    "upper_chars": r"\p{Lu}",
    "lower_chars": r"\p{Ll}",
    "digit_chars": r"\p{Nd}",
    "space_chars": r"\p{IsWhite_Space}",
}
# A word is a maximal run of letters, digits or underscore.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each column of a batch has each character."""
    for batch in batches:
        for i, column in enumerate(batch.columns):
            text = "".join(column.drop_null().to_pylist())
            codes, counts = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.full(len(codes), i, np.int32)),
                                              "ch": pa.array([chr(c) for c in codes], pa.string()), "n": pa.array(counts)})


def text_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per string column: length statistics and character-class totals.

    Lengths count code points.  Values are reduced to how often each length
    and each character occurs, and there are few of both however many values
    there are.  The statistics follow from these counts.
    """
    lengths = (long_form(df, names, lambda n: F.length(q(n))).filter(F.col("value").isNotNull())
               .groupBy("column", F.col("value").alias("len")).agg(F.count(F.lit(1)).alias("n")))
    total = F.sum(F.col("len") * F.col("n"))
    stats = lengths.groupBy("column").agg(
        F.min("len").cast("bigint").alias("min_length"), F.max("len").cast("bigint").alias("max_length"),
        (total / F.sum("n")).alias("mean_length"), F.percentile("len", 0.5, F.col("n")).alias("median_length"),
        total.cast("bigint").alias("total_chars"))
    characters = (df.select(*[q(n).cast("string").alias(f"v{i}") for i, n in enumerate(names)])
                  .mapInArrow(_count_characters, "i int, ch string, n long").groupBy("i", "ch").agg(F.sum("n").alias("n")))
    classes = characters.groupBy("i").agg(
        F.count(F.lit(1)).alias("distinct_chars"),
        *[F.sum(F.when(F.col("ch").rlike(cls), F.col("n")).otherwise(0)).alias(k) for k, cls in CHAR_CLASSES.items()])
    base = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column string")
    # A column of empty texts has a length and no character.
    known = F.when(F.col("total_chars").isNotNull(), F.lit(0))
    return (base.join(stats, "column", "left").join(classes, "i", "left")
            .select("column", "min_length", "max_length", "mean_length", "median_length", "total_chars",
                    *[F.coalesce(c, known).cast("bigint").alias(c) for c in ("distinct_chars", *CHAR_CLASSES)]))


def word_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Occurrences of each lower-cased word per string column."""
    long = long_form(df, names, lambda n: F.lower(q(n))).filter(F.col("value").isNotNull())
    words = long.select("column", F.explode(F.regexp_extract_all("value", F.lit(WORD_PATTERN), 0)).alias("word"))
    return words.groupBy("column", "word").agg(F.count(F.lit(1)).alias("count"))
