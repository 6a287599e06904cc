"""Column expressions for national identifiers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and is pushed wherever Catalyst can push it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that stand for "no ID" after normalisation.
MISSING_MARKERS = ("", "-")

# Full-match patterns of well-formed cleaned IDs, by ID type.
VALID_ID_PATTERNS = {
    "nin": r"\d{11}(\.0)?",
    "bvn": r"22\d{9}(\.0)?",
    "passport": r"[A-Z]\d{8}",
    "driverslicense": r"[A-Z]{3}\d{5}[A-Z]{2}\d{1,2}",
}

# Whole tokens that are IDs, wherever they stand; a token has the first type that fits.
ID_TYPES_OF_TOKENS = {
    "bvn": "22[0-9]{9}",
    "nin": "[0-9]{11}",
    "passport": "[A-Z][0-9]{8}",
    "driverslicense": "[A-Z]{3}[0-9]{5}[A-Z]{2}[0-9]{1,2}",
}

# ID types whose cleaning also drops every character outside A-Z and 0-9.
ALPHANUMERIC_ID_TYPES = ("passport", "driverslicense")

# A standalone 11-digit token: no word character directly before or after.
ID_TOKEN_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{11}(?![\p{L}\p{N}_])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_id(c) -> Column:
    """Comparable form of a raw ID: trimmed, blanks removed, one '.0' dropped.

    Case is kept.  A null stays null.
    """
    return F.regexp_replace(F.replace(strip_ws(c), F.lit(" "), F.lit("")), r"\.0$", "")


def is_missing_id(raw) -> Column:
    """True when a raw ID is null, empty or '-' after normalisation."""
    raw = _col(raw)
    return raw.isNull() | normalize_id(raw).isin(*MISSING_MARKERS)


def clean_id(c, id_type: str) -> Column:
    """Canonical text for validity checks: never null, upper case, no blanks.

    For passport and driver licence numbers every character outside A-Z and
    0-9 is removed as well.
    """
    v = F.upper(F.replace(strip_ws(F.coalesce(_col(c), F.lit(""))), F.lit(" "), F.lit("")))
    if id_type in ALPHANUMERIC_ID_TYPES:
        v = F.regexp_replace(v, "[^A-Z0-9]", "")
    return v


def is_valid_id(c, id_type: str) -> Column:
    """True when the cleaned value fully matches the pattern of its type."""
    pattern = VALID_ID_PATTERNS[id_type]
    return F.coalesce(clean_id(c, id_type).rlike(f"^(?:{pattern})$"), F.lit(False))


def id_tokens(c) -> Column:
    """Array of every standalone 11-digit token of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(ID_TOKEN_PATTERN), 0)


def sha256_hex(c) -> Column:
    return F.sha2(_col(c).cast("string"), 256)


def sha512_hex(c) -> Column:
    return F.sha2(_col(c).cast("string"), 512)


def keyed_hash(c, key: str) -> Column:
    """A value that is equal for equal IDs but can't be traced back to them without ``key``."""
    return F.unhex(F.sha2(F.concat(F.lit(key), _col(c)).cast("binary"), 256))
