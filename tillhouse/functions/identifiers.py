"""UUIDs and row fingerprints."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.functions.sql import quoted
from tillhouse.functions.text import matches

# A version-4 UUID in canonical form.
UUID4_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

_HEX_32 = "-*+(?:[0-9a-f]-*+){32}"
_ANY_UUID = rf"(?:{_HEX_32}|\{{{_HEX_32}\}})"
_PADDING = r"\p{IsWhite_Space}*+"


def is_canonical_uuid4(text: str) -> str:
    return matches(text, UUID4_PATTERN)


def is_uuid(text: str) -> str:
    """Check for a UUID of any version: 32 hex digits, ignoring case, hyphens and enclosing braces. Null is valid."""
    return f"({text} IS NULL OR {is_canonical_uuid4(text)} OR {matches(text, rf'(?i){_ANY_UUID}\z')})"


def normalize_uuid(text: str) -> str:
    """Normalize a UUID of any version to canonical form, or null if it is invalid.

    Surrounding whitespace, case, a ``urn:uuid:`` prefix, enclosing braces and hyphens are ignored.
    """
    is_parseable = matches(
        text, rf"(?i){_PADDING}(?:urn:uuid:)?{_ANY_UUID}{_PADDING}\z"
    )
    hex_digits = f"regexp_replace(lower({text}), 'urn:uuid:|[^0-9a-f]', '')"
    hyphenated = f"regexp_replace({hex_digits}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})', '$1-$2-$3-$4-$5')"
    return f"if({is_parseable}, {hyphenated}, NULL)"


def to_uuid4(text: str) -> str:
    """Normalize a version-4 UUID, or return null. Ids already in canonical form need only one regex match."""
    normalized = (
        f"get(regexp_extract_all({normalize_uuid(text)}, r'{UUID4_PATTERN}', 0), 0)"
    )
    return f"if({is_canonical_uuid4(text)}, {text}, {normalized})"


def to_uuid(text: str, version: int | None) -> str:
    """Normalize a UUID of the given version, or return null. Without a version, any 32 hex digits are accepted."""
    if version == 4:
        return to_uuid4(text)
    if not version:
        return f"if({is_canonical_uuid4(text)}, {text}, {normalize_uuid(text)})"
    return f"get(regexp_extract_all({normalize_uuid(text)}, r'.{{14}}{version:x}.{{4}}[89ab].*', 0), 0)"


def fingerprint(columns: Iterable[str]) -> str:
    """Return the MD5 hash of the column values joined by ``|`` in order, treating nulls as empty strings."""
    string_exprs = ", ".join(
        f"coalesce(string({quoted(column)}), '')" for column in columns
    )
    return f"md5(concat_ws('|', {string_exprs}))"


def audit_id(*key_exprs: str) -> str:
    """Hash an audit row's key into a deterministic, non-negative id that is stable across retries."""
    return f"shiftrightunsigned(xxhash64({', '.join(key_exprs)}), 1)"
