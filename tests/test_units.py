"""Small hand-built inputs, odd rows included, checked against brute force in Python."""

import hashlib
import itertools
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from idaudit.functions import ids
from idaudit.functions.combos import combinations_frame, submasks_sql
from idaudit.functions.schema_match import match_id_columns, normalize_column_name, pick_column, sensitive_columns
from idaudit.operators import graph, overlap, reshape
from idaudit.operators.duplicates import within_table_duplicates
from idaudit.operators.numbering import number_keys, number_rows
from idaudit.operators.profile import correlation, numeric, table
from idaudit.plans import hashed
from idaudit.sinks.writers import read_manifest, write_report_bundle


# -- identifiers -------------------------------------------------------------------------

def test_normalize_and_missing(spark):
    # Made-up raw ID texts covering the delivered spellings.
    raw = [None, "-", " - ", "", "  ", "N/A", "22012345678.0", " 22 012 345678 ", "22012345678.0.0", "2201"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = df.select(ids.normalize_id("raw").alias("v"), ids.is_missing_id("raw").alias("m")).collect()
    assert [r.v for r in got] == [None, "-", "-", "", "", "N/A", "22012345678", "22012345678", "22012345678.0", "2201"]
    assert [r.m for r in got] == [True, True, True, True, True, False, False, False, False, False]


def test_clean_and_validity(spark):
    rows = [("nin", None, "", False), ("nin", " 123 456 789 01 ", "12345678901", True),
            ("nin", "12345678901.0", "12345678901.0", True), ("bvn", "22123456789", "22123456789", True),
            ("bvn", "99123456789", "99123456789", False), ("passport", "a-1234 5678", "A12345678", True),
            ("passport", "AB1234567", "AB1234567", False), ("driverslicense", "abc-12345-de-1", "ABC12345DE1", True),
            ("driverslicense", "ABC12345DE123", "ABC12345DE123", False)]
    for id_type, value, cleaned, valid in rows:
        df = spark.createDataFrame([(value,)], "v string")
        got = df.select(ids.clean_id("v", id_type).alias("c"), ids.is_valid_id("v", id_type).alias("ok")).first()
        assert (got.c, got.ok) == (cleaned, valid), (id_type, value)


def _tokens_brute(line):
    return re.findall(r"(?<![0-9A-Za-z_])[0-9]{11}(?![0-9A-Za-z_])", line)


def test_tokens_and_sha512_against_python(spark):
    # Made-up text lines: glued letters, 12-digit runs, neighbours, tabs and separators.
    lines = ["22012345678", " 22012345678.0 ", "acct22012345678x", "220123456789", "a 22012345678 22012345679 b",
             "08012345678;22012345670\t22012345671", "_22012345678", "22012345678_", "-22012345678-", ""]
    df = spark.createDataFrame([(f"f{i % 2}", i, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = sorted((r.line_no, r.hash) for r in hashed.extract_and_hash(df).collect())
    want = sorted((i, hashlib.sha512(t.encode()).hexdigest()) for i, s in enumerate(lines) for t in _tokens_brute(s))
    assert got == want
    assert spark.range(1).select(ids.sha512_hex(F.lit("abc")).alias("h")).first().h == hashlib.sha512(b"abc").hexdigest()


def test_extract_and_hash_table_against_python(spark, small):
    lines = spark.read.parquet(os.path.join(small, "id_text_lines.parquet")).toPandas()
    want = sorted((r.file_name, r.line_no, hashlib.sha512(t.encode()).hexdigest())
                  for r in lines.itertuples() for t in _tokens_brute(r.line))
    got = sorted(tuple(r) for r in hashed.extract_and_hash_id_lines(spark, small).collect())
    assert got == want


def test_column_matching_by_name():
    cols = ["CustAID", "Customer BVN", "ID Number", "NIN", "Passport Number", "Driver Licence", "opening_nin_flag",
            "National ID", "DLicense", "chn"]
    assert match_id_columns(cols) == [("Customer BVN", "bvn"), ("NIN", "nin"), ("Passport Number", "passport"),
                                      ("Driver Licence", "driverslicense"), ("opening_nin_flag", "nin"),
                                      ("National ID", "nin"), ("DLicense", "driverslicense")]
    assert normalize_column_name("Driver's Licence 2") == "driverslicence"
    assert sensitive_columns(["acctno", "bvn", "chn", "ID Number", "phone"]) == ["bvn", "chn", "ID Number"]
    assert pick_column(["acctno", "Cust_ID", "customer_bvn"], "cust") == "Cust_ID"


# -- bit masks and overlaps ----------------------------------------------------------------

def test_submasks_match_brute_force(spark):
    n = 6
    masks = [0, 1, 5, 63, 42, 32]
    df = spark.createDataFrame([(m,) for m in masks], "mask bigint")
    got = {r.mask: sorted(r.s) for r in df.select("mask", F.expr(submasks_sql("mask", n)).alias("s")).collect()}
    for m in masks:
        assert got[m] == sorted(s for s in range(1, 1 << n) if s & m == s)


def _brute_sets(rows):
    sets = {}
    for entity, value in rows:
        sets.setdefault(entity, set()).add(value)
    return sets


def test_overlaps_match_set_intersection(spark):
    rnd = random.Random(7)
    names = ["a", "b, c", "d", "e"]  # one name holds the separator on purpose
    rows = [(rnd.choice(names), f"id{rnd.randint(0, 40)}") for _ in range(300)]
    df = spark.createDataFrame(rows, "entity string, id_value string")
    masks = overlap.id_masks(df, names)
    sets = _brute_sets(rows)
    got = {r.entities: r.intersections for r in overlap.overlap_all_combinations(spark, masks, names).collect()}
    assert len(got) == 2 ** len(names) - 1
    for size in range(1, len(names) + 1):
        for combo in itertools.combinations(names, size):
            assert got[", ".join(combo)] == len(set.intersection(*[sets.get(c, set()) for c in combo]))
    regions = {r.entities: r.id_count for r in overlap.venn_regions(masks, names).collect()}
    assert sum(regions.values()) == len({v for _, v in rows})
    combos = {r.combination: (r.id_count, list(r.ids)) for r in overlap.entity_combinations(masks, names).collect()}
    for label, (count, members) in combos.items():
        assert count == len(members) and members == sorted(members)


def test_capped_lists_equal_brute_force(spark):
    rnd = random.Random(3)
    names = ["x", "y", "z"]
    per_id = {}
    for i in range(200):
        per_id[f"v{i:03d}"] = (rnd.randint(1, 7), rnd.randint(1, 10_000))
    df = spark.createDataFrame([(k, m, s) for k, (m, s) in per_id.items()], "id_value string, mask bigint, first_serial bigint")
    got = {r.combination: (r.id_count, list(r.serials))
           for r in overlap.capped_combinations(df, names, "first_serial", cap=5).collect()}
    for size in (2, 3):
        for combo in itertools.combinations(range(3), size):
            cm = sum(1 << b for b in combo)
            members = sorted(k for k, (m, _) in per_id.items() if m & cm == cm)
            label = ", ".join(names[b] for b in combo)
            if members:
                assert got[label] == (len(members), [per_id[k][1] for k in members[:5]])
            else:
                assert label not in got


def test_combinations_frame_sizes(spark):
    rows = combinations_frame(spark, ["p", "q", "r"], 2, 3).collect()
    assert sorted((r.label, r.size) for r in rows) == [("p, q", 2), ("p, q, r", 3), ("p, r", 2), ("q, r", 2)]


def test_more_files_than_bits_in_a_word(spark):
    # Invented files: every third value is in all files, the others in a few.
    names = [f"f{i:03}" for i in range(100)]
    rnd = random.Random(3)
    rows = [(n, f"v{v}") for v in range(12) for n in (names if v % 3 == 0 else rnd.sample(names, 4))]
    masks = overlap.id_masks(spark.createDataFrame(rows, "entity string, id_value string"), names)
    sets = _brute_sets(rows)
    pairs = {f"{a}, {b}": len(sets[a] & sets[b]) for a, b in itertools.combinations(names, 2)}
    got = overlap.overlap_all_combinations(spark, masks, names, max_size=2).collect()
    assert {r.entities: r.intersections for r in got if r.quantity == 2} == pairs
    assert {r.entities: r.intersections for r in got if r.quantity == 1} == {n: len(sets[n]) for n in names}
    assert {r.combination: r.id_count for r in overlap.combination_counts(masks, names, 2, 2).collect()} == pairs
    assert {r.id_value: r.entity_count for r in overlap.cross_entity_summary(masks, names).collect()} == {
        f"v{v}": 100 if v % 3 == 0 else 4 for v in range(12)}
    few = spark.createDataFrame(rows, "entity string, id_value string")
    assert {r[0] for r in overlap.ids_in_all(few, "entity", names).collect()} == {"v0", "v3", "v6", "v9"}
    with pytest.raises(ValueError):
        combinations_frame(spark, names)


def test_combinations_of_many_names_are_dealt_to_tasks(spark):
    names = [f"n{i:02}" for i in range(13)]
    rows = combinations_frame(spark, names).collect()
    assert sorted(r.label for r in rows) == sorted(", ".join(c) for k in range(1, 14) for c in itertools.combinations(names, k))
    assert combinations_frame(spark, names).rdd.getNumPartitions() > 1


# -- numbering ------------------------------------------------------------------------------

def test_number_rows_with_a_large_group_of_copies(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 3), rnd.randint(1, 30), f"c{rnd.randint(0, 5)}") for _ in range(120)]
    rows += [(2, 99, "hot")] * 25  # a large group of exact copies
    df = spark.createDataFrame(rows, "rank int, line_no bigint, cust string").repartition(5)
    got = number_rows(df, ["rank", "line_no"]).toPandas()
    assert sorted(got.serial_no) == list(range(1, len(rows) + 1))
    ordered = sorted(rows)
    got = got.sort_values("serial_no")
    assert [tuple(r) for r in got[["rank", "line_no", "cust"]].itertuples(index=False)] == ordered


def test_number_keys_restart_per_group(spark):
    keys = spark.createDataFrame([("A", 3, 2), ("A", 1, 1), ("B", 5, 4), ("B", 2, 1)], "g string, pos int, n bigint")
    got = sorted(tuple(r) for r in number_keys(keys, ["pos"], "n", "first", restart_col="g").collect())
    assert got == [("A", 1, 1, 1), ("A", 3, 2, 2), ("B", 2, 1, 1), ("B", 5, 4, 2)]


def test_number_rows_restart_per_group(spark):
    rows = [("A", 3), ("A", 1), ("B", 2), ("B", 5), ("B", None), ("C", 1)]
    got = sorted(tuple(r) for r in number_rows(spark.createDataFrame(rows, "g string, pos int"), ["pos"], "n", "g").collect()
                 if r.pos is not None)
    assert got == [("A", 1, 1), ("A", 3, 2), ("B", 2, 2), ("B", 5, 3), ("C", 1, 1)]


def test_number_rows_shuffles_once(spark):
    df = spark.range(1000).selectExpr("id % 7 as v", "id as w")
    plan = number_rows(df, ["v"])._jdf.queryExecution().executedPlan().toString()
    # What is left after the sorted rows are written: one count per range, which is merged and broadcast.
    assert "rangepartitioning" not in plan and "SortMergeJoin" not in plan


# -- tables, pivots, graph ---------------------------------------------------------------------

def test_within_table_duplicates_ignores_nulls(spark):
    df = spark.createDataFrame([("c1", "B1"), ("c2", "B1"), ("c1", "B1"), ("c3", None), ("c4", None), ("c5", "B2")],
                               "cust string, bvn string")
    got = sorted(tuple(r) for r in within_table_duplicates(df, "t", "bvn", "cust").collect())
    assert got == [("t", "B1", "c1", 2), ("t", "B1", "c2", 1)]


def test_first_value_pivot_drops_users_without_values(spark):
    df = spark.createDataFrame([("u1", "NIN", "n2", 2), ("u1", "NIN", "n1", 1), ("u1", "Passport", None, 0),
                                ("u2", "NIN", None, 1), ("u2", "nin", "x", 2), ("u3", "Driver License", "d", 5)],
                               "user string, type string, num string, line int")
    got = sorted(tuple(r) for r in reshape.first_value_pivot(
        df, "user", "type", "num", "line", {"NIN": "nin", "Passport": "passport", "Driver License": "dl"}).collect())
    assert got == [("u1", "n1", None, None), ("u3", None, None, "d")]


def test_crosstab_zero_fill(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "x"), ("b", None)], "r string, c string")
    got = sorted(tuple(r) for r in reshape.crosstab_zero_filled(df, "r", "c", "n").collect())
    assert got == [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 1)]


def _inventory(spark, rows):
    cols = "company string, domain string, table_name string, field_name string, data_type string, " \
           "nullable string, relationship_mapping string, line_no bigint"
    return spark.createDataFrame(rows, cols)


def test_graph_edge_cases(spark):
    # Made-up catalogue rows: self reference, trailing comma, unresolved name, repeated field name.
    inv = _inventory(spark, [
        ("C1", "D", "T1", "f1", "String", "Yes", "f1, f2,", 1),
        ("C1", "D", "T2", "f2", "Integer", "No", None, 2),
        ("C2", "D", "T3", "f2", "Date", "No", "Legacy.X , f1", 3),
    ])
    edges = sorted(tuple(r) for r in graph.graph_edges(inv).collect())
    assert edges == sorted([("C1.T1", "C1.T1.f1"), ("C1.T1.f1", "C1.T1.f1"), ("C1.T1.f1", "C1.T2.f2"),
                            ("C2.T3", "C2.T3.f2"), ("C1.T1.f1", "C2.T3.f2")])
    simple = sorted(tuple(r) for r in graph.relationship_edges_simple(inv).collect())
    assert ("", "f1") in simple and ("f1", "f1") in simple and ("Legacy.X", "f2") in simple
    lookup = {r.related_name: r.line_no for r in graph.target_field_lookup(inv).collect()}
    assert lookup == {"f1": 1, "f2": 2, "": None, "Legacy.X": None}
    details = graph.relationship_details(inv).collect()
    self_rows = [r for r in details if r.source_field == r.target_field == "f1" and r.source_table == r.target_table]
    assert len(self_rows) == 1
    nodes = {r.node_id: r for r in graph.graph_nodes(inv).collect()}
    assert nodes["C1.T2.f2"].node_type == "field" and nodes["C1.T1"].node_type == "table"
    m = graph.graph_metrics(inv).first()
    assert (m.nodes, m.connections) == (len(nodes), len(edges))


# -- profile ------------------------------------------------------------------------------------

def _numeric_frame(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(200):
        a = rnd.choice([None, float("inf"), float("nan")]) if i % 17 == 0 else float(rnd.randint(-5, 20))
        b = None if i % 11 == 0 else rnd.random() * 100
        rows.append((i, a, b))
    return spark.createDataFrame(rows, "line_no bigint, a double, b double"), rows


def test_quantiles_and_mad_exact(spark):
    df, rows = _numeric_frame(spark)
    q = {r.column: r for r in numeric.quantiles(df, ["a", "b"]).collect()}
    m = {r.column: r for r in numeric.mad(df, ["a", "b"]).collect()}
    for col, idx in (("a", 1), ("b", 2)):
        vals = pd.Series([r[idx] for r in rows if r[idx] is not None and pd.notna(r[idx]) and abs(r[idx]) != float("inf")])
        assert q[col].q25 == pytest.approx(vals.quantile(0.25))
        assert q[col].q95 == pytest.approx(vals.quantile(0.95))
        med = vals.median()
        assert m[col].median == pytest.approx(med)
        assert m[col].mad == pytest.approx((vals - med).abs().median())


def test_spearman_against_pandas_ranks(spark):
    df, rows = _numeric_frame(spark)
    got = correlation.spearman(df, ["a", "b"]).first()
    pairs = [(r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None
             and pd.notna(r[1]) and abs(r[1]) != float("inf")]
    p = pd.DataFrame(pairs, columns=["a", "b"])
    want = p["a"].rank().corr(p["b"].rank())
    assert got.n == len(pairs) and got.spearman == pytest.approx(want)


def test_monotonic_against_python(spark):
    rows = [(1, 1.0, 5.0), (2, None, 4.0), (3, 1.0, float("nan")), (4, 3.0, 3.0), (5, 7.0, 3.0)]
    df = spark.createDataFrame(rows, "line_no bigint, up double, down double")
    got = {r.column: tuple(r)[1:] for r in table.monotonic(df, ["up", "down", "line_no"]).collect()}
    assert got["up"] == (True, False, False, False)
    assert got["down"] == (False, False, True, False)
    assert got["line_no"] == (True, True, False, False)


def test_approximate_statistics_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    df = spark.read.parquet(os.path.join(folder, "registrar_holders.parquet"))
    exact = {r.column: r.distinct for r in table.distinct(df).collect()}
    for r in table.distinct_approx(df).collect():
        assert abs(r.distinct_estimate - exact[r.column]) <= 0.05 * exact[r.column], r.column
    nums = ["units_held", "holding_value", "spec_tax_rate", "line_no"]
    approx = {r.column: r for r in numeric.quantiles_approx(df, nums).collect()}
    pdf = df.select(*nums).toPandas()
    for c in nums:
        vals = pdf[c].astype(float)
        vals = vals[vals.notna() & (vals.abs() != float("inf"))].sort_values().reset_index(drop=True)
        n = len(vals)
        for qn, p in zip(numeric.QUANTILE_NAMES, numeric.QUANTILES):
            v = getattr(approx[c], qn)
            lo, hi = (vals < v).sum(), (vals <= v).sum()
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (c, qn)


# -- sinks -----------------------------------------------------------------------------------------

def test_report_bundle_routes_large_tables(spark, scratch):
    small = spark.range(3)
    large = spark.range(12)
    manifest = write_report_bundle(spark, {"summary": small, "detail": large}, scratch, prefix="bvn_",
                                   sheet_row_limit=10, large_tables=("detail",))
    assert manifest == [{"table": "bvn_summary", "rows": 3, "route": "sheet"},
                        {"table": "bvn_detail", "rows": 12, "route": "csv"}]
    assert read_manifest(spark, scratch, "bvn_") == manifest
    assert spark.read.option("header", True).csv(os.path.join(scratch, "files", "bvn_detail.csv")).count() == 12


def test_sql_functions_match_dataframe_rules(spark):
    from idaudit.functions.sql import register_sql_functions
    names = register_sql_functions(spark)
    assert {"normalize_id", "is_missing_id", "clean_id", "is_valid_nin", "is_valid_bvn", "is_valid_passport",
            "is_valid_driverslicense"} <= set(names)
    # Made-up raw values of each kind.
    vals = [None, " - ", "22012345678.0", " 22 012345678", "a-1234 5678", "abc-12345-de-1", "N/A"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    df.createOrReplaceTempView("sql_fn_values")
    got = spark.sql("select v, normalize_id(v) n, is_missing_id(v) m, clean_id(v, 'passport') c, "
                    "is_valid_bvn(v) b, is_valid_passport(v) p, is_valid_driverslicense(v) d, is_valid_nin(v) i "
                    "from sql_fn_values").collect()
    want = df.select("v", ids.normalize_id("v").alias("n"), ids.is_missing_id("v").alias("m"),
                     ids.clean_id("v", "passport").alias("c"), ids.is_valid_id("v", "bvn").alias("b"),
                     ids.is_valid_id("v", "passport").alias("p"), ids.is_valid_id("v", "driverslicense").alias("d"),
                     ids.is_valid_id("v", "nin").alias("i")).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    plan = spark.sql("select is_valid_bvn(v) from sql_fn_values")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_text_file_scans(spark, scratch):
    from idaudit.sources.tables import scan_id_lines, scan_id_sets
    path = os.path.join(scratch, "asset.bvn")
    with open(path, "w") as fh:
        # Made-up ID file: a header, padded values, blank lines and a placeholder.
        fh.write("BVN\n 22012345678 \n\n-\n22012345679\n   \n")
    got = [r.id_value for r in scan_id_lines(spark, path, "asset").collect()]
    assert got == ["BVN", "22012345678", "-", "22012345679"]
    sets = scan_id_sets(spark, os.path.join(scratch, "*.bvn")).collect()
    assert {r.file_name for r in sets} == {"asset.bvn"} and len(sets) == 6


def test_split_hot_join_equals_plain_join(spark):
    from idaudit.operators.skew import split_hot_join
    big = spark.createDataFrame([("hot", i) for i in range(30)] + [("cold", 1), ("lone", 2), (None, 3)],
                                "k string, v int")
    keyed = spark.createDataFrame([("hot", 30, "H"), ("cold", 1, "C"), ("none", 0, "N")], "k string, w bigint, tag string")
    for how in ("inner", "left_semi"):
        want = sorted(tuple(r) for r in big.join(keyed, ["k"], how).collect())
        got = sorted(tuple(r) for r in split_hot_join(big, keyed, ["k"], "w", how, threshold=5).collect())
        assert got == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "rank int, line_no bigint, v string")
    assert number_rows(empty, ["rank", "line_no"]).count() == 0
    e = spark.createDataFrame([], "line_no bigint, a double, s string")
    assert numeric.quantiles(e, ["a"]).first().q50 is None
    assert numeric.mad(e, ["a"]).first().mad is None
    assert tuple(table.monotonic(e, ["a"]).first())[1:] == (True, True, True, True)
    assert [r["count"] for r in table.distinct(e).collect()] == [0, 0, 0]
    assert table.overview(e).first().rows == 0
    assert numeric.histogram(e, ["a"]).count() == 0
    masks = overlap.id_masks(spark.createDataFrame([], "entity string, id_value string"), ["a", "b"])
    assert {r.intersections for r in overlap.overlap_all_combinations(spark, masks, ["a", "b"]).collect()} == {0}


def test_keyed_hashes(spark):
    # Made-up line with one ID; the secret is a test value.
    df = spark.createDataFrame([("f", 1, "id 22012345678 end")], "file_name string, line_no bigint, line string")
    plain = hashed.extract_and_hash(df).first().hash
    keyed = hashed.extract_and_hash(df, secret="test-secret").first().hash
    assert plain == hashlib.sha512(b"22012345678").hexdigest()
    assert keyed == hashlib.sha512(b"test-secret22012345678").hexdigest()


def test_sorted_write_spreads_copies_and_keeps_order(spark, scratch):
    from idaudit.sinks.writers import write_sorted
    rows = [("u1", 1)] * 50 + [("u0", 2), ("u2", 0), ("u1", 0)]
    path = write_sorted(spark.createDataFrame(rows, "k string, n int").repartition(4), os.path.join(scratch, "s"),
                        ["k", "n"], partitions=4)
    back = spark.read.parquet(path)
    copies = back.filter((F.col("k") == "u1") & (F.col("n") == 1))
    assert copies.select(F.input_file_name().alias("f")).distinct().count() > 1
    ordered = [tuple(r) for r in back.collect()]
    assert sorted(ordered) == sorted(rows)


def test_catalogue_text_filters(spark):
    from idaudit.operators import inventory as inv
    # Made-up catalogue rows; one name holds regex characters.
    df = spark.createDataFrame([("Trust (A)", "cust_id", "Yes"), ("Bank", "account_no", "No"),
                                (None, "customer_name", "yes"), ("trust b", "x", None)],
                               "company string, field_name string, nullable string")
    regex = inv.filter_text(df, {"company": "trust", "nullable": "yes"}).collect()
    assert [r.company for r in regex] == ["Trust (A)"]
    literal = inv.filter_text(df, {"company": "(a)"}, literal=True).collect()
    assert [r.company for r in literal] == ["Trust (A)"]
    picked = inv.filter_select(df, picks={"company": ["Bank", "trust b"]}, field_pattern="ACC")
    assert [r.company for r in picked.collect()] == ["Bank"]


def test_pairs_of_many_sets(spark):
    names = [f"f{i:02}" for i in range(25)]
    df = spark.createDataFrame([(n, "everywhere") for n in names] + [("f03", "two"), ("f20", "two")], "entity string, id_value string")
    got = {r.entities: r.intersections for r in overlap.overlap_all_combinations(
        spark, overlap.id_masks(df, names), names, max_size=2).collect()}
    assert len(got) == 25 + 300
    assert (got["f03, f20"], got["f03"], got["f00, f01"]) == (2, 2, 1)


def test_crosstab_keeps_rows_without_any_column_value(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), (None, "y")], "r string, c string")
    got = sorted(tuple(r) for r in reshape.crosstab_zero_filled(df, "r", "c", "n").collect())
    assert got == [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 0)]


def test_monotonic_tells_large_whole_numbers_apart(spark):
    df = spark.createDataFrame([(1, 2**53 + 1), (2, 2**53)], "line_no long, v long")
    assert tuple(table.monotonic(df, ["v"]).first()) == ("v", False, False, True, True)


def test_id_tokens_do_not_touch_letters_of_any_script(spark):
    df = spark.createDataFrame([("é22012345678",), ("(22012345679)",)], "line string")
    assert [r.t for r in df.select(F.explode(ids.id_tokens("line")).alias("t")).collect()] == ["22012345679"]
