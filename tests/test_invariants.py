"""Laws the ID reports must satisfy on real tables, and plan properties that matter at scale."""

import itertools

import pytest
from pyspark.sql import functions as F

from idaudit.plans import cross_entity, hashed, identity, inventory, multi_id, profile


def test_bvn_report_laws(spark, small):
    t = cross_entity.IdTables(spark, small)
    records = t.records.count()
    present = t.present.count()
    missing = cross_entity.missing_ids(spark, small).count()
    assert present + missing == records

    comparison = cross_entity.comparison_table(spark, small)
    serials = [r.serial_no for r in comparison.select("serial_no").orderBy("serial_no").collect()]
    assert serials == list(range(1, present + 1))

    distinct_ids = t.present.select("id_value").distinct().count()
    regions = {r.entities: r.id_count for r in cross_entity.venn_regions(spark, small).collect()}
    assert sum(regions.values()) == distinct_ids

    overlaps = {r.entities: r.intersections for r in cross_entity.overlap_all_combinations(spark, small).collect()}
    unique = {r.entity: r.unique_ids for r in cross_entity.unique_ids_per_entity(spark, small).collect()}
    for name, n in unique.items():
        assert overlaps[name] == n
    for label, n in overlaps.items():
        parts = label.split(", ")
        for sub in itertools.combinations(parts, len(parts) - 1):
            if sub:
                assert overlaps[", ".join(sub)] >= n

    summary = cross_entity.cross_entity_summary(spark, small)
    assert summary.filter(F.size(F.split("entities", ", ")) != F.col("entity_count")).count() == 0

    audit = {r.stage: r for r in cross_entity.merge_trustees_audit(spark, small).collect()}
    assert audit["before"].records == audit["after"].records == present
    assert audit["before"].distinct_ids == audit["after"].distinct_ids == distinct_ids


def test_private_detail_first_records_only(spark, small):
    detail = cross_entity.pii_bvn_detail(spark, small)
    assert "id_value" not in detail.columns
    firsts = detail.filter(F.col("entity_count").isNotNull()).count()
    assert firsts == cross_entity.IdTables(spark, small).present.select("id_value").distinct().count()


@pytest.mark.parametrize("job", [
    cross_entity.comparison_table, cross_entity.entity_combinations_capped, cross_entity.venn_region_report,
    multi_id.multi_id_detail, multi_id.multi_id_overlap_all_types, identity.identification_pivot_merge,
    identity.within_table_bvn_duplicates, hashed.hashed_overlap_from_raw_lines, hashed.hashed_cross_entity_report,
    inventory.graph_nodes, inventory.relationship_details, profile.profile_correlation_spearman,
    profile.profile_quantiles, profile.profile_monotonic, profile.profile_variables,
], ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_pair_explosions(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("job", [cross_entity.comparison_table, cross_entity.pii_nin_detail, multi_id.multi_id_detail,
                                 hashed.hashed_cross_entity_report, profile.profile_quantiles,
                                 profile.profile_monotonic], ids=lambda j: j.__name__)
def test_numbering_moves_only_one_row_per_partition_to_a_single_task(spark, small, job):
    """A single-partition exchange may only carry per-partition sums or a global aggregate's partials."""
    lines = job(spark, small)._jdf.queryExecution().executedPlan().toString().split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate(keys=[_pid" in child or "HashAggregate(keys=[]" in child, child
