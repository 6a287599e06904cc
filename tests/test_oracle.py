"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from idaudit.plans import cross_entity, customers, discovery, hashed, identity, inventory, multi_id, profile
from idaudit.streaming import document_screening
from oracle import assert_same

PAIRS = [
    (cross_entity.comparison_table, cross_entity.COMPARISON_TABLE_SQL),
    (cross_entity.pii_bvn_detail, cross_entity.PII_BVN_DETAIL_SQL),
    (cross_entity.pii_nin_detail, cross_entity.PII_NIN_DETAIL_SQL),
    (cross_entity.present_ids, cross_entity.PRESENT_IDS_SQL),
    (cross_entity.missing_ids, cross_entity.MISSING_IDS_SQL),
    (cross_entity.merge_trustees_audit, cross_entity.MERGE_TRUSTEES_AUDIT_SQL),
    (cross_entity.unique_ids_per_entity, cross_entity.UNIQUE_IDS_PER_ENTITY_SQL),
    (cross_entity.cross_entity_summary, cross_entity.CROSS_ENTITY_SUMMARY_SQL),
    (cross_entity.entity_combinations, cross_entity.ENTITY_COMBINATIONS_SQL),
    (cross_entity.entity_combination_members, cross_entity.ENTITY_COMBINATION_MEMBERS_SQL),
    (cross_entity.entity_combinations_capped, cross_entity.ENTITY_COMBINATIONS_CAPPED_SQL),
    (cross_entity.overlap_all_combinations, cross_entity.OVERLAP_ALL_COMBINATIONS_SQL),
    (cross_entity.venn_regions, cross_entity.VENN_REGIONS_SQL),
    (cross_entity.venn_region_report, cross_entity.VENN_REGION_REPORT_SQL),
    (cross_entity.venn_regions_merged, cross_entity.VENN_REGIONS_MERGED_SQL),
    (cross_entity.missing_ids_per_entity, cross_entity.MISSING_IDS_PER_ENTITY_SQL),
    (cross_entity.bvn_format_issues, cross_entity.BVN_FORMAT_ISSUES_SQL),
    (cross_entity.bvn_repair_candidates, cross_entity.BVN_REPAIR_CANDIDATES_SQL),
    (customers.missing_bvn_recovery, customers.MISSING_BVN_RECOVERY_SQL),
    (customers.flagged_customers, customers.FLAGGED_CUSTOMERS_SQL),
    (discovery.column_dependencies, discovery.COLUMN_DEPENDENCIES_SQL),
    (discovery.column_inclusions, discovery.COLUMN_INCLUSIONS_SQL),
    (discovery.unhashed_id_columns, discovery.UNHASHED_ID_COLUMNS_SQL),
    (discovery.reidentification_risk, discovery.REIDENTIFICATION_RISK_SQL),
    (document_screening.streaming_document_screening, document_screening.STREAMING_DOCUMENT_SCREENING_SQL),
    (hashed.hashed_file_quality, hashed.HASHED_FILE_QUALITY_SQL),
    (cross_entity.detail_by_id, cross_entity.DETAIL_BY_ID_SQL),
    (cross_entity.quality_duplicates_in_entity, cross_entity.QUALITY_DUPLICATES_IN_ENTITY_SQL),
    (cross_entity.quality_records_per_entity, cross_entity.QUALITY_RECORDS_PER_ENTITY_SQL),
    (cross_entity.quality_totals, cross_entity.QUALITY_TOTALS_SQL),
    (multi_id.multi_id_detail, multi_id.MULTI_ID_DETAIL_SQL),
    (cross_entity.pii_cross_entity_summary, cross_entity.PII_CROSS_ENTITY_SUMMARY_SQL),
    (multi_id.multi_id_cross_entity_summary, multi_id.MULTI_ID_CROSS_ENTITY_SUMMARY_SQL),
    (multi_id.multi_id_entity_combinations, multi_id.MULTI_ID_ENTITY_COMBINATIONS_SQL),
    (multi_id.multi_id_quality_checks, multi_id.MULTI_ID_QUALITY_CHECKS_SQL),
    (multi_id.multi_id_overlap_all_types, multi_id.MULTI_ID_OVERLAP_ALL_TYPES_SQL),
    (multi_id.id_format_issues, multi_id.ID_FORMAT_ISSUES_SQL),
    (multi_id.misfiled_ids, multi_id.MISFILED_IDS_SQL),
    (identity.clean_ids, identity.CLEAN_IDS_SQL),
    (identity.id_validity_flags, identity.ID_VALIDITY_FLAGS_SQL),
    (identity.national_id_validity_report, identity.NATIONAL_ID_VALIDITY_REPORT_SQL),
    (identity.id_column_matching, identity.ID_COLUMN_MATCHING_SQL),
    (identity.within_table_bvn_duplicates, identity.WITHIN_TABLE_BVN_DUPLICATES_SQL),
    (identity.identity_conflicts, identity.IDENTITY_CONFLICTS_SQL),
    (identity.quality_null_counts, identity.QUALITY_NULL_COUNTS_SQL),
    (identity.hash_sensitive_columns, identity.HASH_SENSITIVE_COLUMNS_SQL),
    (identity.registrar_holder_type_breakdown, identity.REGISTRAR_HOLDER_TYPE_BREAKDOWN_SQL),
    (identity.pivot_identification, identity.PIVOT_IDENTIFICATION_SQL),
    (identity.identification_pivot_merge, identity.IDENTIFICATION_PIVOT_MERGE_SQL),
    (hashed.hashed_overlap_from_raw_lines, hashed.HASHED_OVERLAP_FROM_RAW_LINES_SQL),
    (hashed.hashed_overlap_analysis, hashed.HASHED_OVERLAP_ANALYSIS_SQL),
    (hashed.hashed_overlap_up_to_four, hashed.HASHED_OVERLAP_UP_TO_FOUR_SQL),
    (hashed.ids_in_all_of_combination, hashed.IDS_IN_ALL_OF_COMBINATION_SQL),
    (hashed.hashed_cross_entity_report, hashed.HASHED_CROSS_ENTITY_REPORT_SQL),
] + [
    (getattr(inventory, n), getattr(inventory, n.upper() + "_SQL")) for n in [
        "inventory_filter_text", "inventory_filter_select", "inventory_filtered_export", "inventory_metrics",
        "data_type_counts", "domain_counts", "relationship_presence", "inventory_stats_company_domain",
        "structure_by_entity_domain", "datatype_crosstab", "relationship_density", "nullable_melt",
        "fields_by_company", "filter_options", "relationship_edges_simple", "graph_nodes", "graph_edges",
        "graph_metrics", "relationship_details", "target_field_lookup", "tables_by_company_domain",
        "types_by_company_domain", "inventory_type_conflicts"]
] + [
    (getattr(profile, n), getattr(profile, n.upper() + "_SQL")) for n in [
        "profile_overview", "profile_variable_types", "profile_missing", "profile_distinct",
        "profile_value_counts", "profile_numeric", "profile_quantiles", "profile_mad", "profile_histogram",
        "profile_interactions", "profile_monotonic", "profile_text", "profile_words", "profile_datetime",
        "profile_boolean", "profile_correlation_pearson", "profile_correlation_spearman", "profile_cramers_v",
        "profile_missing_patterns", "profile_nullity_correlation", "profile_duplicate_rows", "profile_sample",
        "table_profile_comparison"]
]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in PAIRS])
def test_matches_reference_sql(spark, data_root, job, sql):
    for folder in _folders(data_root):
        assert_same(job(spark, folder), folder, sql)
