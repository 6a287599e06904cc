"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the ``docs`` of the next.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idaudit.llm import language_id, line_dedup, mixing, near_dedup, packing
from idaudit.session import reliable_checkpoint
from idaudit.sources.tables import read_table


# Texts that score less are in none of the learned languages.  Of 17,188 labelled documents that were held out from
# the model, none scored under 0.33; random letters and unknown scripts reached 0.11.
MIN_LANGUAGE_SCORE = 0.15


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in a language that labelled ones have; those without any letter, or with a null text, go.

    If no language can be learned, all documents with a letter stay.  Rows that repeat an id are judged one by one.
    """
    model = language_id.fit(docs.filter(~language_id.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.filter(language_id.has_letter(F.col("text")))
    found = docs.withColumn("_found", language_id.predicted_language(model, F.col("text")))
    return (found.filter((F.col("_found.lang_pred") != language_id.UNDETERMINED)
                         & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that repeat earlier ones, and documents that have nothing else.

    Null and empty texts stay as they are.  Rows that repeat both id and text are one text, so their lines stay in each.
    """
    return (line_dedup.without_repeated_lines(docs).filter("lines_removed = 0 or trim(text) <> ''")
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which are linked by a similarity of 0.8 or more.

    A document goes by its id: rows without one stay, and rows that repeat an id go or stay together.  Null and empty
    texts are like no other and stay.
    """
    dropped = near_dedup.near_duplicates(docs, similarity=80).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight in the mix asks for.

    Null sources are one source.  Texts without words, null ones among them, add nothing to a source and come along
    with the documents beside them.
    """
    return mixing.mixed_rows(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences: the pieces of documents with their token ids.

    Null texts are empty and take one token, the end of the document.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each", one_of_each),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
