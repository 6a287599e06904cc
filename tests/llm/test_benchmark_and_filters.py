import random
import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from idaudit.llm.decontamination import benchmark_passages
from idaudit.llm.filter_audit import document_term_matrix, failed_filters, filter_interactions

# Extra columns take names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, row int, passages int, n_words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, ["en", None, "fr"][n % 3], 0, 0, 0)
                                  for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))], SCHEMA)


def _flag(condition):
    return F.coalesce(F.expr(condition), F.lit(False))


def spans(places):
    """Neighbouring places as first place and length."""
    out = []
    for p in sorted(places):
        if out and sum(out[-1]) == p:
            out[-1] = (out[-1][0], out[-1][1] + 1)
        else:
            out.append((p, 1))
    return out


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(5)
    few = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(few, k=rng.randrange(10, 40))) for _ in range(30)]
    # Made-up items: copies, one with a frequent phrase, short ones, and some without words or id.
    items += [items[0], "Solo", "two WORDS", "é-ü", None, " ,. ", "no id here"]
    texts = [" ".join(rng.choices(few, k=rng.randrange(60))) for _ in range(60)]
    texts += [f"x {t} y" for t in items[:12] if t] + ["SOLO. solo", "a two--words b", "É-ü é ü", None, "", "No ID here!", "two"]
    texts += [" ".join(rng.choices(few, k=30_000))]
    rows = [(None if t == "no id here" else i, t, 1) for i, t in enumerate(items)]
    got = benchmark_passages(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string, length int"))

    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    windows = defaultdict(set)
    for i, text, _ in rows:
        found = words(text)
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[k:k + size])].add(i)
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found, hit, inside = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    inside |= windows[tuple(found[k:k + size])]
        assert got[i].n_words == len(found) and got[i]["items"] == sorted(inside - {None})
        touching = [(p.first_word, p.n_words) for p in got[i].passages]
        assert spans(p for first, n in touching for p in range(first, first + n)) == spans(hit), text


def test_benchmark_passages_of_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, ["a b c"] * 3, [1, 1, None])
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [r["items"] for r in benchmark_passages(docs, items).collect()] == [[1]] * 3
    assert [r["items"] for r in benchmark_passages(docs, items.limit(0)).collect()] == [[]] * 3
    assert benchmark_passages(docs.limit(0), items).count() == 0


ODD = ["", None, "a", "A A a", "é " * 200, " ".join(f"W{i}" for i in range(150)), "x" * 200_000, "  b\tb\x0bc  ", "% " * 120]


def test_matrix_holds_every_word_of_every_document(spark):
    texts = ODD + [" ".join(random.Random(i).choices("abcdefgh", k=i)) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row int, text string").repartition(5)
    matrix, dictionary = document_term_matrix(docs)
    rows = dictionary.collect()
    word = {r.number: bytes(r.word).decode() for r in rows}
    assert len(word) == len(set(word.values())) == len(rows)
    got = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard.rows):
            a, b = shard.starts[i:i + 2]
            assert shard.columns[a:b] == sorted(shard.columns[a:b])
            got[row] = {word[c]: n for c, n in zip(shard.columns[a:b], shard.counts[a:b])}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert got[i] == {w: found.count(w) for w in set(found)}


def test_no_row_of_the_matrix_holds_many_documents(spark):
    docs = spark.range(3000).selectExpr("id as row", "concat_ws(' ', transform(sequence(1, 50), i -> id * i)) as text").coalesce(1)
    matrix, _ = document_term_matrix(docs)
    sizes = [r.n for r in matrix.select(F.size("columns").alias("n")).collect()]
    assert max(sizes) <= 1100 and sum(sizes) > 100_000


def _shuffled_bytes(node) -> int:
    """Bytes that the shuffles of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_bytes(node.plan())
    own = node.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


def test_matrix_shuffles_less_than_twice_its_text(spark):
    """Words that hardly repeat are the most that can travel."""
    text = F.expr("concat_ws(' ', transform(sequence(1, 200), i -> substr(md5(concat(id, ':', i % 150)), 1, 6)))")
    docs = spark.range(2000).select(F.col("id").alias("row"), text.alias("text")).coalesce(1)
    matrix, _ = document_term_matrix(docs)
    matrix.collect()
    shuffled = _shuffled_bytes(matrix._jdf.queryExecution().executedPlan())
    assert 0 < shuffled < 2 * docs.agg(F.sum(F.length("text"))).first()[0]


@pytest.mark.parametrize("repeat_ids", [False, True])
def test_filter_interactions_match_brute_force(spark, repeat_ids):
    texts = ODD * 3 + ["Zebra " * 150, "SHOUT " + "word " * 99]
    ids = [random.Random(1).sample(range(1000), len(texts))[i] for i in range(len(texts))]
    if repeat_ids:
        ids[3], ids[8], ids[9] = ids[4], None, None
    judged = failed_filters(documents(spark, texts, ids))
    assert judged.count() == len(texts)
    marked = judged.withColumns({"good": _flag("doc_id % 2 = 0"), "toxic": _flag("doc_id % 3 = 0")})
    got = {(r.part, r.filter_order, r.step): r for r in filter_interactions(marked).collect()}
    want, shapley = defaultdict(lambda: [0] * 6), defaultdict(int)
    for n, (i, text) in enumerate(zip(ids, texts)):
        text, part = text or "", ["en", "", "fr"][n % 3]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t in zip(ids, texts))
        fails = {c for c, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text), earlier]) if failed}
        for order in permutations("ABCDE"):
            gone = False
            for step, c in enumerate(order, 1):
                row = want[part, "".join(order), step]
                if c in fails and not gone:
                    gone = True
                    shapley[part, c] += 1
                    row[1] += 1
                    row[4] += i is not None and i % 2 == 0
                    row[5] += i is not None and i % 3 == 0
                elif c in fails:
                    row[2] += 1
                row[0] += not gone
                row[3] += fails == {c}
    assert set(got) == set(want)
    for (part, order, step), row in want.items():
        r = got[part, order, step]
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == row
        assert r.shapley == shapley[part, order[step - 1]]


def test_filter_interactions_of_an_empty_table(spark):
    judged = failed_filters(documents(spark, ["a"]).limit(0))
    assert judged.count() == 0
    assert filter_interactions(judged.withColumns({"good": _flag("true"), "toxic": _flag("true")})).count() == 0
