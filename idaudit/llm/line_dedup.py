"""Removing lines that repeat an earlier run of lines, by winnowing.

A window is as many whole lines in a row as it takes to reach
``WINDOW_CHARS`` characters: a long line is a window of its own, and short
lines count only together.  One window begins at each line and one ends at
each, so that any longer stretch of lines is covered by the windows inside it.

The smallest line hash of a window is its fingerprint.  Windows that are equal
have equal fingerprints, so only those whose fingerprint stands at several
places of the corpus go on.  From there the match is extended both ways to the
whole window, and the lines of every later occurrence are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table

WINDOW_CHARS = 20


def text_lines(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Lines that aren't blank, as hashes: ``id, version, at`` (place in the text), ``code, chars``.

    ``version`` is a hash of the whole text, which tells rows with the same id apart.
    """
    lines = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                         F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
             .withColumn("line", F.trim("line")).filter("line <> ''")
             .select("id", "version", "at", F.struct(F.xxhash64("line").alias("high"), F.hash("line").alias("low")).alias("code"),
                     F.char_length("line").alias("chars")))
    # Rows that repeat both id and text are one text, so each place counts once.
    previous = F.lag("at").over(Window.partitionBy("id", "version").orderBy("at"))
    return lines.withColumn("previous", previous).filter("not (at <=> previous)").drop("previous")


def runs(lines: DataFrame, window_chars: int) -> DataFrame:
    """The shortest runs of ``window_chars`` characters from each line on and up to each line.

    Returns ``id, version, places`` (of the run's lines), ``code`` (a hash of all
    of them) and ``print`` (``code, at``: the smallest line hash of the run and its place).
    """
    text = Window.partitionBy("id", "version")
    placed = (lines.withColumn("end", F.sum("chars").over(text.orderBy("at")))
              .withColumn("begin", F.col("end") - F.col("chars")))
    from_here = text.orderBy("begin").rangeBetween(0, window_chars - 1)
    up_to_here = text.orderBy("end").rangeBetween(1 - window_chars, 0)
    line = F.struct("at", "code")
    # A run up to a line that would be too short without it also begins somewhere as the shortest, and counts there.
    found = (placed.withColumns({"after": F.collect_list(line).over(from_here), "size": F.sum("chars").over(from_here)})
             .withColumns({"before": F.collect_list(line).over(up_to_here), "size_before": F.sum("chars").over(up_to_here)})
             .select("id", "version", F.explode(F.array(
                 F.when(F.col("size") >= window_chars, F.col("after")),
                 F.when(F.col("size_before") - F.col("chars") >= window_chars, F.col("before")))).alias("run"))
             .filter("run is not null"))
    return found.select("id", "version", F.col("run.at").alias("places"),
                        F.struct(F.xxhash64("run.code").alias("high"), F.hash("run.code").alias("low")).alias("code"),
                        F.array_min(F.transform("run", lambda line: F.struct(line["code"], line["at"]))).alias("print"))


def repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   window_chars: int = WINDOW_CHARS) -> DataFrame:
    """Places of the lines that repeat an earlier run: ``id, version, gone``, one row per text that has any."""
    windows = runs(text_lines(docs, text_col, id_col), window_chars)
    # Tables are written out before joins so that these can split a line that very many texts have.
    place = F.struct("id", "version", "print.at")
    shared = reliable_checkpoint(
        windows.groupBy("print.code").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("not (first <=> last)").select(F.col("code").alias("shared")))
    found = reliable_checkpoint(windows.join(shared, F.col("print.code") == F.col("shared"), "left_semi").drop("print"))
    first = reliable_checkpoint(
        found.groupBy("code").agg(F.min(F.struct("id", "version", "places")).alias("first"),
                                  F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times"))
    # A run that overlaps its first occurrence, as in a line repeated over and over, is no repeat yet.
    later = (found.join(first, "code")
             .filter("not (id <=> first.id and version = first.version and places[0] <= element_at(first.places, -1))"))
    return (later.groupBy("id", "version")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("gone")))


def without_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                           window_chars: int = WINDOW_CHARS) -> DataFrame:
    """``docs`` with later repeats of lines deleted from ``text_col``, and their number in ``lines_removed``.

    That column takes the place of one of the same name.

    The first occurrence, by id and then by place in the text, stays; so a
    text that is an exact copy of an earlier one becomes empty.  Lines are
    compared without spaces at their ends; blank lines are never compared and
    stay.  A run of fewer than ``window_chars`` characters is left alone.
    Null texts stay null.  A null id comes first, and rows that repeat both id
    and text are one text.
    """
    gone = repeated_lines(docs, text_col, id_col, window_chars)
    # One flag per line up to the last deleted one, so that each line is looked up by its place.
    flags = F.expr("""flatten(transform(gone, (at, i) ->
        concat(array_repeat(false, at - if(i = 0, 0, gone[i - 1] + 1)), array(true))))""")
    gone = gone.select("id", "version", flags.alias("flags"), F.size("gone").alias("removed"))
    # The row travels as one column, so that its column names can't clash.
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("text_version"))
    text = F.col("doc")[text_col]
    others = [c for c in docs.columns if c != "lines_removed"]
    kept = F.array_join(F.filter(F.split(text, "\n"),
                                 lambda line, i: ~F.coalesce(F.get(F.col("flags"), i), F.lit(False))), "\n")
    return (whole.join(gone, F.col("doc")[id_col].eqNullSafe(F.col("id")) & (F.col("text_version") == F.col("version")), "left")
            .select(*[F.when(F.col("flags").isNull(), text).otherwise(kept).alias(c) if c == text_col
                      else F.col("doc")[c].alias(c) for c in others],
                    F.coalesce("removed", F.lit(0)).alias("lines_removed")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
