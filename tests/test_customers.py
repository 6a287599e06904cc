"""Customers across entities, damaged NINs and table comparison on small invented tables."""

import hashlib
import os
import random

import pytest

from idaudit.plans.customers import (customer_identity_groups, customers_shared_with_parties, flagged_customers,
                                     missing_bvn_recovery)
from idaudit.plans.multi_id import nin_repair_candidates
from idaudit.operators.profile.table import compare

REGISTRY = [("asset", 1, "asset_customers", "BVN", "cust_aid", "customer_bvn", "asset"),
            ("asset", 1, "asset_customers", "NIN", "cust_aid", "id_number", "asset"),
            ("registrars", 2, "registrar_holders", "BVN", "acctno", "bvn", "registrars"),
            ("insurance", 3, "insurance_individual", "NIN", "customer_id", "nin", "insurance")]


def bvn(n):
    return f"22{n:09d}"


def nin(n):
    return f"{n:011d}"


@pytest.fixture()
def folder(spark, scratch):
    """Invented customers: a long chain of shared IDs, placeholders, damaged values and repeated rows."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    save("entity_sources", REGISTRY, "entity string, entity_rank int, source_table string, id_type string, "
                                     "customer_id_column string, id_value_column string, report_entity string")
    chain = [(f"c{i:03d}", bvn(i // 2), nin(900 + (i + 1) // 2), i) for i in range(60)]
    asset = chain + chain[:5] + [("p1", "2" * 11, "1" * 11, 90), ("p2", "22222222222", None, 91), ("p3", None, " 220-0000 9999.0", 92),
                                 ("p4", "22000099999", None, 93), ("p5", None, nin(7000), 94), ("p6", bvn(800), nin(7000), 95),
                                 ("p7", None, nin(7001), 96), ("p8", bvn(801), nin(7001), 97), ("p9", bvn(802), nin(7001), 98)]
    save("asset_customers", asset, "cust_aid string, customer_bvn string, id_number string, line_no long")
    save("registrar_holders", [("r1", bvn(3) + ".0", True, 1), ("r2", bvn(800), None, 2), ("r3", None, True, 3), ("r4", bvn(3), False, 4)],
         "acctno string, bvn string, deceased boolean, line_no long")
    save("insurance_individual", [("i1", nin(900 + 30), "A12345678", 1), ("i2", None, "a 12345678", 2), ("i3", "x", None, 3)],
         "customer_id string, nin string, passport_number string, line_no long")
    save("trustees_digital", [("t1", "NIN", "23456789012", 1), ("t2", "nin", "3E10", 2)],
         "platformuserid string, identification_type string, identification_number string, line_no long")
    return scratch


def test_people_are_found_through_chains(spark, folder):
    got = {(r.entity, r.customer_id): r.person for r in customer_identity_groups(spark, folder).collect()}
    assert len(got) == 60 + 9 + 4 + 3
    assert {got["asset", f"c{i:03d}"] for i in range(60)} == {"asset:c000"}
    assert got["registrars", "r1"] == got["registrars", "r4"] == "asset:c000"
    # A passport written in two ways ties the second insurance customer to the first, whose NIN is in the chain.
    assert got["insurance", "i1"] == got["insurance", "i2"] == "asset:c000" and got["insurance", "i3"] == "insurance:i3"
    # Placeholders tie nobody, and a document with the digits of a BVN isn't that BVN.
    assert [got["asset", f"p{i}"] for i in range(1, 5)] == [f"asset:p{i}" for i in range(1, 5)]
    assert got["asset", "p5"] == got["registrars", "r2"] == "asset:p5"


def test_missing_bvns_are_recovered(spark, folder):
    got = sorted((r.entity, r.customer_id, r.candidates, r.bvn) for r in missing_bvn_recovery(spark, folder).collect())
    assert got == [("asset", "p5", 1, bvn(800)), ("asset", "p7", 2, None), ("insurance", "i1", 1, bvn(29))]


def test_flags_follow_the_bvn(spark, folder):
    got = sorted(tuple(r) for r in flagged_customers(spark, folder).collect())
    assert got == [("asset", "c006", "deceased", False), ("asset", "c007", "deceased", False), ("registrars", "r1", "deceased", True),
                   ("registrars", "r3", "deceased", True), ("registrars", "r4", "deceased", False)]


def test_customers_shared_with_parties(spark, folder):
    def line(value):
        return hashlib.sha512(value.encode()).hexdigest()

    # Invented deliveries: an upper-case hash, one with white space, a placeholder's, a blank line and the party's own file.
    rows = [("b.cleaned.hashed", line(bvn(800)).upper()), ("b.cleaned.hashed", line(bvn(800))), ("c.hashed", f" {line(bvn(800))}\r"),
            ("c.hashed", line("2" * 11)), ("c.hashed", ""), ("asset-management.hashed", line(bvn(801))), ("b.x", line("22000099999"))]
    spark.createDataFrame(rows, "file_name string, line string").write.parquet(os.path.join(folder, "hashed_id_files.parquet"))
    got = sorted(tuple(r) for r in customers_shared_with_parties(spark, folder).collect())
    assert got == [("p4", "b"), ("p6", "b"), ("p6", "c")]


def test_nin_repairs_match_brute_force(spark, scratch):
    rng = random.Random(4)
    held = sorted({nin(rng.randrange(10**11)) for _ in range(200)} | {"12345678905", "12345678915", "12345678910", "09999999999",
                                                                        "01234567890", "20000000000", "25000000000", "24999999999"})
    damaged = [f"{held[3]}.0", "99999999999.0", held[5][1:], f"{held[6][1:]}.0", "1.234567891E10", "1.23456789E+10", "2E10", "2.5e10",
               "1E+10", "0E10", "1.2345678905E10", "1.234567890500E10", "1.23456789051E10", "2.50000000000000E10", "1.2e 10", "3.1E11"]
    damaged += [f"{int(h) / 1e10:.{p}f}E10" for h in held[:60] for p in range(1, 8) if not h.startswith("9999")]
    rows = [(f"c{i}", None, v, i) for i, v in enumerate([*held, *damaged, None, "12", held[0]])]
    registry = [r for r in REGISTRY if r[3] == "NIN" and r[0] == "asset"]
    spark.createDataFrame(registry, "entity string, entity_rank int, source_table string, id_type string, customer_id_column string, "
                                    "id_value_column string, report_entity string").write.parquet(f"{scratch}/entity_sources.parquet")
    spark.createDataFrame(rows, "cust_aid string, customer_bvn string, id_number string, line_no long").write.parquet(
        f"{scratch}/asset_customers.parquet")
    spark.createDataFrame([("t1", "NIN", "5E10", 1), ("t2", "nin", "5E10", 2)],
                          "platformuserid string, identification_type string, identification_number string, line_no long").write.parquet(
        f"{scratch}/trustees_digital.parquet")
    got = {(r.entity, r.customer_id): (r.raw_value, r.fault, r.candidates, r.repaired) for r in nin_repair_candidates(spark, scratch).collect()}
    want = {}
    for entity, customer, raw in [("asset", r[0], r[2]) for r in rows] + [("trustees-digital", "t1", "5E10")]:
        value = (raw or "").replace(" ", "")
        if value.endswith(".0") and len(value) == 13:
            fits, fault = [h for h in held if h == value[:11]], "float_suffix"
        elif len(value.removesuffix(".0")) == 10 and value.removesuffix(".0").isdigit():
            fits, fault = [h for h in held if h[1:] == value[:10]], "lost_digit"
        elif value.upper().endswith(("E10", "E+10")):
            # Compared in whole numbers, scaled so that half a unit of the last digit is one.
            digits = value.upper().split("E")[0].partition(".")[2]
            places = len(digits)
            at = int(value[0] + digits) * 2 * 10 ** max(10 - places, 0)
            fits = [h for h in held if abs(int(h) * 2 * 10 ** max(places - 10, 0) - at) <= 10 ** max(10 - places, 0)]
            fault = "scientific"
        else:
            continue
        want[entity, customer] = (raw, fault, len(fits), value[:11] if fault == "float_suffix" else fits[0] if len(fits) == 1 else None)
    assert got == want


def test_compare_is_symmetric_and_counts_nulls(spark):
    first = spark.createDataFrame([("a", 1, None, 0)] * 3 + [(None, 2, None, 0)], "x string, y int, z string, line_no int")
    second = spark.createDataFrame([(1, "a", "", 0, 9), (3, "A", None, 0, 9)], "y int, x string, z string, line_no int, other int")
    got = {r.column: tuple(r)[1:] for r in compare(first, second).collect()}
    assert got == {"x": (0.25, 0.0, 1, 2, 1, 0.5), "y": (0.0, 0.0, 2, 2, 1, 0.5), "z": (1.0, 0.5, 0, 1, 0, 0.5)}
    for r in compare(second, first).collect():
        assert (r.common_values, r.distance) == got[r.column][4:]
    assert {tuple(r)[1:] for r in compare(first.select("x"), second.limit(0)).collect()} == {(0.25, None, 1, 0, 0, None)}
    assert {tuple(r)[1:] for r in compare(first.limit(0), second.limit(0)).collect()} == {(None, None, 0, 0, 0, None)}
