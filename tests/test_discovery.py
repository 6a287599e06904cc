"""Dependencies, inclusions, hidden IDs and re-identification against plain Python on small invented tables."""

import itertools
import os
import random
from collections import Counter, defaultdict

from idaudit.operators import discovery
from idaudit.operators.discovery import dependencies, id_tokens_by_column, inclusions, reidentification
from idaudit.plans.customers import plain_id
from idaudit.streaming.document_screening import known_documents, run_screening


def test_dependencies(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "X", " x", None]), rnd.choice([1, 2, None]), rnd.choice(["", "y", None])) for _ in range(80)]
    rows += [("x", 1, "y")] * 40
    df = spark.createDataFrame(rows, "a string, b int, c string")
    want = {}
    for (i, x), (j, y) in itertools.permutations(enumerate("abc"), 2):
        seen = defaultdict(Counter)
        for row in rows:
            if row[i] is not None:
                seen[row[i]][row[j]] += 1
        n = sum(c.total() for c in seen.values())
        want[x, y] = (n, len(seen), n - sum(max(c.values()) for c in seen.values()))
    assert {(r[0], r[1]): tuple(r)[2:] for r in dependencies(df, df.columns).collect()} == want
    assert dependencies(df.limit(0), df.columns).count() == dependencies(df, ["a"]).count() == 0


def test_dependencies_deal_more_rows_to_more_tasks(spark, monkeypatch):
    # A key without repeats, a column of nulls, a frequent value and rows that occur twice.
    rows = [(f"k{i}", None, "hot" if i % 5 else f"g{i}", str(i % 7)) for i in range(200)]
    rows += rows[:40] + [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, "key string, empty string, kind string, day string")
    want = sorted(dependencies(df, df.columns).collect())
    found = {(r.determinant, r.dependent): (r.records, r.distinct_values, r.violations) for r in want}
    assert len(found) == 9 and found["key", "day"] == found["key", "empty"] == (240, 200, 0)
    assert found["kind", "empty"] == (240, 41, 0) and found["kind", "key"] == (240, 41, 190)
    monkeypatch.setattr(discovery, "TASK_CELLS", 100)
    got = dependencies(df, df.columns)
    assert sorted(got.collect()) == want
    assert got._jdf.queryExecution().executedPlan().toString().count(", 25), REPARTITION_BY_NUM") >= 2


def test_inclusions(spark):
    one = spark.createDataFrame([("k1", "K1", 1), ("k2", " ", 2), ("k2", None, 3), ("", "k3", 4)], "a string, b string, n int")
    two = spark.createDataFrame([("k1",), ("k2",), ("k3",), ("k4",), (" ",)], "key string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in inclusions({"one": one, "two": two}).collect()}
    assert got == {("one", "a", "two", "key"): (2, 2, 1.0), ("two", "key", "one", "a"): (4, 2, 0.5),
                   ("one", "b", "two", "key"): (2, 1, 0.5), ("two", "key", "one", "b"): (4, 1, 0.25)}


def test_ids_in_free_text(spark):
    # Made-up texts: two BVNs in one, a lower-case passport, a run that is too long, and letters that only become ASCII in upper case.
    texts = ["call 22000000001/22000000002", "22000000001 again", "pass a12345678", "123456789012", "ı12345678", "08012345678, a12345678", None, ""]
    df = spark.createDataFrame([(t, "no id") for t in texts], "note string, other string")
    assert {tuple(r) for r in id_tokens_by_column(df, ["note", "other"]).collect()} == {
        ("note", "bvn", 2, 2), ("note", "passport", 2, 1), ("note", "nin", 1, 1)}


def test_reidentification(spark):
    rnd = random.Random(8)
    rows = [(f"p{rnd.randint(0, 25)}", rnd.choice(["M", "m ", "F", None, ""]), rnd.choice(["New  York", "new york", "Lagos"]),
             rnd.choice("abcdef")) for _ in range(60)]
    rows += rows[:9] + [("hot", "M", "Lagos", x) for x in "abcdef"] * 20
    names = ["sex", "city", "job"]
    df = spark.createDataFrame(rows, "person string, sex string, city string, job string")
    plain = [(r[0], *[" ".join((v or "").lower().split()) for v in r[1:]]) for r in rows]
    want = {}
    for size in (1, 2, 3):
        for chosen in itertools.combinations(range(3), size):
            groups = defaultdict(set)
            for r in plain:
                groups[tuple(r[i + 1] for i in chosen)].add(r[0])
            people = [len(g) for g in groups.values()]
            want[", ".join(names[i] for i in chosen)] = (size, len(people), people.count(1), min(people))
    assert {r[0]: tuple(r)[1:] for r in reidentification(df, "person", names).collect()} == want
    assert reidentification(df.limit(0), "person", names).count() == 0


def test_reidentification_deals_more_rows_to_more_tasks(spark, monkeypatch):
    df = spark.range(300).selectExpr("cast(id % 200 as string) as person", "cast(id % 2 as string) as sex", "cast(id % 7 as string) as city")
    want = sorted(reidentification(df, "person", ["sex", "city"]).collect())
    monkeypatch.setattr(discovery, "TASK_ROWS", 10)
    got = reidentification(df, "person", ["sex", "city"])
    assert sorted(got.collect()) == want
    assert got._jdf.queryExecution().executedPlan().toString().count(", 31), REPARTITION_BY_NUM") >= 3


def test_screening_goes_on_after_a_stop(spark, scratch):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, name))

    # Invented customers and documents.
    save("asset_customers.parquet", [("220 0000 0001", "123-4567 8901.0"), ("2" * 11, "A12345678")], "customer_bvn string, id_number string")
    save("insurance_individual.parquet", [("12345678901", "a12345678", None)], "nin string, passport_number string, driver_licence string")
    known = known_documents(spark, scratch, ("asset_customers", "insurance_individual"))
    schema = "line_no long, platformuserid string, bvn string, identification_type string, identification_number string"
    first = [(1, "u1", "22000000002", "NIN", "12345678901"), (2, "u2", "22000000001", "NIN", "12345678901.0"),
             (3, "u3", "22000000003", "Passport", "a1234 5678"), (4, "u4", None, "nin", "12345678901"), (1, "u1", "22000000002", "NIN", "12345678901")]
    later = [(2, "u2", "22000000001", "NIN", "12345678901.0"), (5, "u5", None, "NIN", "12345678901"), (6, "u6", "22000000003", None, None)]
    folders = os.path.join(scratch, "out"), os.path.join(scratch, "progress")
    want = [(1, "u1", True, "asset_customers, insurance_individual", True), (2, "u2", True, "asset_customers, insurance_individual", False),
            (3, "u3", True, "asset_customers, insurance_individual", False), (4, "u4", False, None, False)]
    save("documents-1.parquet", first, schema)
    source = os.path.join(scratch, "documents-*.parquet")
    run_screening(spark, source, known, *folders)
    assert sorted(tuple(r) for r in spark.read.parquet(folders[0]).collect()) == want
    save("documents-2.parquet", later, schema)
    for _ in range(2):
        run_screening(spark, source, known, *folders, files_per_batch=1)
        assert sorted(tuple(r) for r in spark.read.parquet(folders[0]).collect()) == want + [
            (5, "u5", True, "asset_customers, insurance_individual", False), (6, "u6", False, None, False)]


def test_plain_id(spark):
    df = spark.createDataFrame([(" a-1 2.0",), (None,), ("1.0.0",)], "v string")
    assert [r[0] for r in df.select(plain_id("v")).collect()] == ["A12", None, "1.0"]
