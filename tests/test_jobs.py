"""Full runs write every table they promise, and private reports never carry the raw ID."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from idaudit.operators import numbering
from idaudit.plans import cross_entity, hashed, identity, inventory, multi_id, profile
from idaudit.session import reliable_checkpoint
from idaudit.sinks.writers import read_manifest, write_table


def test_cross_entity_report_bundle(spark, small, scratch):
    manifest = cross_entity.write_cross_entity_report(spark, small, scratch)
    assert [m["table"] for m in manifest] == ["unique_ids_per_entity", "cross_entity_summary",
                                             "entity_combinations", "entity_combination_members", "detail_by_id"]
    counts = spark.read.parquet(os.path.join(scratch, "report", "entity_combinations"))
    members = spark.read.parquet(os.path.join(scratch, "report", "entity_combination_members"))
    assert counts.agg(F.sum("id_count")).first()[0] == members.count()
    comparison = spark.read.parquet(os.path.join(scratch, "bvn_comparison"))
    missing = spark.read.parquet(os.path.join(scratch, "missing_bvns"))
    records = cross_entity.IdTables(spark, small).records
    assert comparison.count() + missing.count() == records.count()
    assert missing.select("reason").distinct().collect()[0].reason == "Missing BVN"


def test_private_report_has_no_raw_ids(spark, small, scratch):
    manifest = cross_entity.write_private_report(spark, small, scratch, "BVN")
    raw = {r.raw for r in cross_entity.IdTables(spark, small).records.select("raw").distinct().collect()
           if r.raw and len(r.raw) > 5}
    for m in manifest:
        df = spark.read.parquet(os.path.join(scratch, m["table"]))
        assert "id_value" not in df.columns and "raw" not in df.columns
        for c, t in df.dtypes:
            if t == "string":
                assert not {r[0] for r in df.select(c).distinct().collect()} & raw, (m["table"], c)
    capped = spark.read.parquet(os.path.join(scratch, "entity_combinations"))
    assert capped.select(F.max(F.size("serials"))).first()[0] <= 1000


def test_private_jobs_keep_raw_ids_out_of_intermediate_tables(spark, small, monkeypatch):
    """Every table that these jobs write on the way is read again and searched for IDs."""
    written = []

    def watched(df, *args):
        written.append(reliable_checkpoint(df, *args))
        return written[-1]

    monkeypatch.setattr(numbering, "reliable_checkpoint", watched)
    raw = set()
    for id_type in ("BVN", "NIN"):
        raw |= {r.id_value for r in cross_entity.IdTables(spark, small, id_type).present.select("id_value").distinct().collect()
                if len(r.id_value) > 5}
    for job in (cross_entity.pii_bvn_detail, cross_entity.pii_nin_detail, cross_entity.pii_cross_entity_summary, multi_id.multi_id_detail):
        assert job(spark, small).count() > 0
    assert len(written) >= 5
    for df in written:
        for c, t in df.dtypes:
            found = {r[0] for r in df.select(F.col(c).cast("string")).distinct().collect()}
            assert not found & raw, c


def test_multi_id_bundle_per_type(spark, small, scratch):
    manifest = multi_id.write_multi_id_report(spark, small, scratch)
    tables = [m["table"] for m in manifest]
    for t in ("nin", "passport", "drivers_license"):
        assert tables[:6] == [f"nin_{name}" for name in ("comparison", "missing", "cross_entity_summary", "entity_combinations",
                                                         "quality_checks", "unique_ids_per_entity")]
        assert f"{t}_comparison" in tables and f"{t}_missing" in tables
    assert read_manifest(spark, scratch, "nin_")
    combos = {r.combination: r for r in spark.read.parquet(os.path.join(scratch, "nin_entity_combinations")).collect()}
    serials = defaultdict(list)
    for r in multi_id.multi_id_entity_combinations(spark, small).filter("id_type = 'NIN'").collect():
        serials[r.combination].append(r.serial_no)
    assert {c: (r.id_count, r.serials) for c, r in combos.items()} == {c: (len(s), sorted(s)[:1000]) for c, s in serials.items()}


def test_validity_entry_point_flags_columns(spark, small, scratch):
    summary = identity.write_validity_report(spark, os.path.join(small, "insurance_individual.parquet"), scratch)
    flagged = spark.read.parquet(os.path.join(scratch, "insurance_individual_validated"))
    assert {"nin_valid", "passport_number_valid", "driver_licence_valid"} <= set(flagged.columns)
    assert {r.column for r in summary.collect()} == {"nin", "passport_number", "driver_licence"}


def test_within_table_duplicates_one_table_each(spark, small, scratch):
    written = identity.write_within_table_duplicates(spark, small, scratch)
    assert len(written) == len(identity.entity_tables(spark, small))


def test_hashed_jobs_write_outputs(spark, small, scratch):
    result = hashed.write_hashed_overlap_from_raw_lines(spark, small, scratch)
    per_file = spark.read.parquet(os.path.join(scratch, "hashed"))
    assert per_file.select("file_name").distinct().count() == 5
    assert result.count() == 31
    out = os.path.join(scratch, "hashed_report")
    hashed.write_hashed_cross_entity_report(spark, small, out)
    assert spark.read.parquet(os.path.join(out, "missing")).count() == 0


def test_inventory_export_and_explorer(spark, small, scratch):
    path = inventory.write_filtered_export(spark, small, os.path.join(scratch, "export.csv"))
    exported = spark.read.option("header", True).csv(path)
    assert exported.count() == inventory.inventory_filtered_export(spark, small).count()
    manifest = inventory.write_explorer_session(spark, small, scratch)
    assert {m["table"] for m in manifest} >= {"graph_nodes", "graph_edges", "metrics"}
    report = inventory.inventory_explorer_report(spark, small)
    assert report.filter(F.col("section") == "graph").count() == 4


def test_profile_report_hashes_sensitive_columns(spark, small, scratch):
    target = profile.write_table_profile(spark, os.path.join(small, "registrar_holders.parquet"), scratch)
    prof = spark.read.option("header", True).csv(target)
    described = {r.column: r.description for r in prof.select("column", "description").collect()}
    assert described["bvn"] == "Sensitive Data (Hashed)" and described["chn"] == "Sensitive Data (Hashed)"
    assert described["acctno"] is None
    batch = profile.batch_profile_tables(spark, small)
    assert batch.select("table_name").distinct().count() == len(identity.entity_tables(spark, small))


def test_csv_sources_keep_ids_as_text(spark, small, scratch):
    """The same registry and entity tables delivered as CSV give the same report."""
    import pandas as pd
    import pyarrow.parquet as pq
    for name in ("entity_sources", "asset_customers", "trustees_digital", "trustees_traditional",
                 "registrar_holders", "securities_customers"):
        pq.read_table(os.path.join(small, f"{name}.parquet")).to_pandas().to_csv(
            os.path.join(scratch, f"{name}.csv"), index=False)
    from_csv = sorted(tuple(r) for r in cross_entity.comparison_table(spark, scratch).collect())
    from_parquet = sorted(tuple(r) for r in cross_entity.comparison_table(spark, small).collect())
    assert from_csv == from_parquet


def test_hash_raw_id_files_and_overlap_writers(spark, small, scratch):
    import hashlib
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    # Made-up raw ID files of two parties.
    with open(os.path.join(src, "a.bvn"), "w") as fh:
        fh.write("BVN\n22012345678\nref 22012345679 and 22012345678.0\n-\n")
    with open(os.path.join(src, "b.bvn"), "w") as fh:
        fh.write("22012345678\nacct22012345670x\n")
    got = sorted(tuple(r) for r in hashed.extract_and_hash_files(spark, os.path.join(src, "*.bvn"),
                                                                  os.path.join(scratch, "out")).collect())
    h = lambda t: hashlib.sha512(t.encode()).hexdigest()
    assert got == sorted([(h("22012345678"), "a.bvn"), (h("22012345679"), "a.bvn"), (h("22012345678"), "a.bvn"),
                          (h("22012345678"), "b.bvn")])
    hashed.write_hashed_overlaps(spark, small, os.path.join(scratch, "overlaps"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "overlaps", "overlap_up_to_four.csv")).count() == 15
    path = cross_entity.write_venn_region_report(spark, small, os.path.join(scratch, "venn.csv"))
    assert spark.read.option("header", True).csv(path).count() == cross_entity.venn_region_report(spark, small).count()


def test_batch_profile_walks_folders(spark, small, scratch):
    import pyarrow.parquet as pq
    nested = os.path.join(scratch, "exports", "2024")
    os.makedirs(nested)
    pq.read_table(os.path.join(small, "holder_types.parquet")).to_pandas().to_csv(
        os.path.join(nested, "holder_types.csv"), index=False)
    pq.write_table(pq.read_table(os.path.join(small, "region.parquet")), os.path.join(scratch, "exports", "region.parquet"))
    written = profile.write_batch_profiles(spark, os.path.join(scratch, "exports"), os.path.join(scratch, "out"))
    assert sorted(os.path.basename(w) for w in written) == ["holder_types_profile_variables", "region_profile_variables"]
    assert spark.read.parquet(written[0]).count() == 2


def test_exports_without_line_numbers_use_file_order(spark, small, scratch):
    """CSV exports without line_no are numbered in file order."""
    import pyarrow.parquet as pq
    for name in ("entity_sources", "asset_customers", "trustees_digital", "trustees_traditional",
                 "registrar_holders", "securities_customers"):
        pdf = pq.read_table(os.path.join(small, f"{name}.parquet")).to_pandas()
        if "line_no" in pdf.columns:
            pdf = pdf.sort_values("line_no", kind="stable").drop(columns=["line_no"])
        pdf.to_csv(os.path.join(scratch, f"{name}.csv"), index=False)
    cols = ["customer_id", "id_value", "entity", "serial_no", "duplicated", "duplicated_serial_no"]
    from_csv = sorted(tuple(r) for r in cross_entity.comparison_table(spark, scratch).select(*cols).collect())
    from_parquet = sorted(tuple(r) for r in cross_entity.comparison_table(spark, small).select(*cols).collect())
    assert from_csv == from_parquet


def test_unreadable_sources_are_skipped(spark, small, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest
    from idaudit.sources.registry import id_records
    reg = pq.read_table(os.path.join(small, "entity_sources.parquet")).to_pandas()
    bvn = reg[reg.id_type == "BVN"].copy()
    # One source points at a table that is not there, one at a column that is not there.
    bvn.loc[bvn.entity == "registrars", "source_table"] = "no_such_table"
    bvn.loc[bvn.entity == "securities", "id_value_column"] = "no_such_column"
    for name in ("asset_customers", "trustees_digital", "trustees_traditional", "securities_customers"):
        pq.write_table(pq.read_table(os.path.join(small, f"{name}.parquet")), os.path.join(scratch, f"{name}.parquet"))
    pq.write_table(pa.Table.from_pandas(bvn, preserve_index=False), os.path.join(scratch, "entity_sources.parquet"))
    entities = {r.entity for r in id_records(spark, scratch, "BVN").select("entity").distinct().collect()}
    assert entities == {"asset-management", "trustees-digital", "trustees-traditional"}
    only_bad = bvn[bvn.entity.isin(["registrars", "securities"])]
    other = os.path.join(scratch, "bad")
    os.makedirs(other)
    pq.write_table(pa.Table.from_pandas(only_bad, preserve_index=False), os.path.join(other, "entity_sources.parquet"))
    with pytest.raises(ValueError):
        id_records(spark, other, "BVN")


def test_csv_and_parquet_give_the_same_ids(spark, scratch):
    """Invented customers with leading zeros and empty cells."""
    rows = [("01234567890", "02212345678", "A12345678", None, 1), ("00000000007", None, None, "abc12345de1", 2),
            ("12345678901", "12345678901.0", "a 12345678", "-", 3)]
    df = spark.createDataFrame(rows, "customer_id string, nin string, passport_number string, driver_licence string, line_no long")
    registry = spark.createDataFrame(
        [("insurance", 6, "insurance_individual", "NIN", "customer_id", "nin", "insurance")],
        "entity string, entity_rank int, source_table string, id_type string, customer_id_column string, id_value_column string, report_entity string")
    for kind in ("csv", "parquet"):
        for name, table in (("insurance_individual", df), ("entity_sources", registry)):
            write_table(table.coalesce(1), f"{scratch}/{kind}/{name}.{kind}", kind)
    jobs = [identity.clean_ids, identity.id_validity_flags, identity.national_id_validity_report,
            lambda s, folder: identity.hash_sensitive_columns(s, folder, "insurance_individual").drop("customer_id")]
    for job in jobs:
        found = [sorted(map(str, job(spark, f"{scratch}/{kind}").collect())) for kind in ("csv", "parquet")]
        assert found[0] == found[1] and found[0]
