"""SQL functions for analysts: the same ID rules as the DataFrame API.

``register_sql_functions(spark)`` creates temporary SQL functions whose
bodies are plain SQL expressions (no Python runs per row):

    SELECT is_valid_bvn(customer_bvn), normalize_id(customer_bvn) FROM asset_customers
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from idaudit.functions.ids import VALID_ID_PATTERNS

_CLEAN_BASE = "upper(replace(regexp_replace(coalesce(value, ''), '^\\\\s+|\\\\s+$', ''), ' ', ''))"


def _clean(id_type: str) -> str:
    if id_type in ("passport", "driverslicense"):
        return f"regexp_replace({_CLEAN_BASE}, '[^A-Z0-9]', '')"
    return _CLEAN_BASE


def sql_function_definitions() -> dict[str, str]:
    """Name -> ``CREATE TEMPORARY FUNCTION`` statement."""
    defs = {
        "normalize_id": "CREATE OR REPLACE TEMPORARY FUNCTION normalize_id(value STRING) RETURNS STRING RETURN "
                        "regexp_replace(replace(regexp_replace(value, '^\\\\s+|\\\\s+$', ''), ' ', ''), '\\\\.0$', '')",
        "is_missing_id": "CREATE OR REPLACE TEMPORARY FUNCTION is_missing_id(value STRING) RETURNS BOOLEAN RETURN "
                         "value IS NULL OR regexp_replace(replace(regexp_replace(value, '^\\\\s+|\\\\s+$', ''), ' ', ''),"
                         " '\\\\.0$', '') IN ('', '-')",
        "clean_id": "CREATE OR REPLACE TEMPORARY FUNCTION clean_id(value STRING, id_type STRING) RETURNS STRING RETURN "
                    f"CASE WHEN lower(id_type) IN ('passport', 'driverslicense') THEN {_clean('passport')} "
                    f"ELSE {_clean('nin')} END",
    }
    for id_type, pattern in VALID_ID_PATTERNS.items():
        escaped = pattern.replace("\\", "\\\\")
        defs[f"is_valid_{id_type}"] = (
            f"CREATE OR REPLACE TEMPORARY FUNCTION is_valid_{id_type}(value STRING) RETURNS BOOLEAN RETURN "
            f"coalesce({_clean(id_type)} RLIKE '^(?:{escaped})$', false)")
    return defs


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create every SQL function in the current session; return their names."""
    defs = sql_function_definitions()
    for statement in defs.values():
        spark.sql(statement)
    return list(defs)
