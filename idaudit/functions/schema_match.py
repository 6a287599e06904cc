"""Schema-level matching: which columns hold IDs or sensitive data.

These functions look at column names only (driver-side metadata), never at
values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

# Name aliases of each ID type, tried in this order; a column takes the first
# type having an alias contained in its normalised name.
ID_TYPE_ALIASES = {
    "nin": ["nin", "nationalid", "nationalidentification"],
    "bvn": ["bvn", "bankverification", "bankverificationnumber", "customerbvn"],
    "passport": ["passport", "passportnumber", "internationalpassport"],
    "driverslicense": ["driverslicense", "driverlicence", "driverslicence", "driverlicense", "dlicense"],
}

# Substrings of lower-cased column names that mark a column as sensitive.
SENSITIVE_NAME_PARTS = ["bvn", "id number", "nin", "passport", "driver", "identificationnumber", "chn"]

SENSITIVE_DESCRIPTION = "Sensitive Data (Hashed)"


def normalize_column_name(name: str) -> str:
    """Lower-case and keep only the letters a-z."""
    return re.sub(r"[^a-z]", "", name.lower())


def id_type_of(name: str) -> str | None:
    norm = normalize_column_name(name)
    for id_type, aliases in ID_TYPE_ALIASES.items():
        if any(a in norm for a in aliases):
            return id_type
    return None


def match_id_columns(columns: Sequence[str]) -> list[tuple[str, str]]:
    """``(column, id_type)`` for every column whose name matches an ID alias."""
    out = []
    for c in columns:
        t = id_type_of(c)
        if t is not None:
            out.append((c, t))
    return out


def sensitive_columns(columns: Sequence[str], include: Sequence[str] = (),
                      exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose lower-cased name contains a sensitive part, plus ``include``, minus ``exclude``."""
    hits = [c for c in columns if any(p in c.lower() for p in SENSITIVE_NAME_PARTS) or c in include]
    return [c for c in hits if c not in set(exclude)]


def pick_column(columns: Sequence[str], part: str) -> str | None:
    """First column, in table order, whose lower-cased name contains ``part``."""
    for c in columns:
        if part in c.lower():
            return c
    return None
