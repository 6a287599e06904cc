import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import known_language, mixed, new_lines, one_of_each, packed

# The last column has a name that an operator uses itself.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lines_removed string"


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(10**6)) for _ in range(n))


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, None, "ab"[n % 2] if n % 5 else None, len(t or ""), "kept")
                                  for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))], SCHEMA)


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "42 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in known_language(spark, docs, "").collect()] == [1]


def test_only_texts_in_no_learned_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: random letters, and a script that no labelled document has.
    strange = spark.createDataFrame([(-1, "qzxv kjqw zzxq vvkw", None), (-2, "Привет, как дела сегодня?", None)], docs.schema)
    kept = known_language(spark, docs.unionByName(strange), "")
    assert kept.filter("doc_id < 0").isEmpty()
    assert kept.count() == docs.filter(F.col("text").rlike(r"\p{L}")).count()


def test_new_lines_drops_what_has_no_line_of_its_own(spark):
    line = "a line that many documents have in common"
    docs = documents(spark, [f"{line}\nfirst", f"{line}\nsecond", line, None, "", f"{line}\nsecond"], [0, 1, 2, 3, 4, 1])
    got = new_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in got.collect() if r.text) == [
        (0, f"{line}\nfirst", 47), (1, "second", 6), (1, "second", 6)]
    assert got.filter("text is null or text = ''").count() == 2


def test_one_of_each_keeps_a_document_of_every_group(spark):
    near = text(1).split()
    texts = [text(1), " ".join(near[:-2] + ["x", "y"]), text(2), None, "", None, text(1)]
    got = one_of_each(spark, documents(spark, texts, [5, 6, 7, 8, 9, None, None]), "")
    assert sorted(str(r.doc_id) for r in got.collect()) == ["5", "7", "8", "9", "None", "None"]


def test_mixed_repeats_whole_rows(spark):
    docs = documents(spark, [text(i, 20) for i in range(40)] + [None, ""])
    got = mixed(spark, docs, "")
    assert got.columns == docs.columns and got.subtract(docs).count() == 0
    assert got.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


@pytest.mark.parametrize("rows", [0, 30])
def test_whole_run(spark, scratch, rows):
    line = "a line that many documents have in common"
    texts = [f"{text(i, 40)}\n{line}" for i in range(rows)] + ([text(3, 40), None, "", "42"] if rows else [])
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    got = corpus_pipeline.run(spark, scratch)
    if not rows:
        assert got.count() == 0
        return
    ids = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    # Document 30 is a near copy of document 3; the last three have no letter.
    assert len(ids & {3, 30}) <= 1 and not ids & {31, 32, 33} and len(ids) > 15
    packed_again = packed(spark, documents(spark, [None, "one two"]), "")
    assert packed_again.count() >= 2 and packed_again.columns == got.columns
