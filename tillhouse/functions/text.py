"""SQL expressions for trimming, case conversion, regex matching, boolean parsing and strict JSON parsing."""

from __future__ import annotations

from collections.abc import Sequence

from tillhouse.functions.sql import any_of, case_when, literal, is_in

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted values for boolean fields (case-insensitive).
TRUE_WORDS = ("true", "1", "yes", "t", "y")
FALSE_WORDS = ("false", "0", "no", "f", "n")

_ONE_CAPITALISED_WORD = r"[A-Z][a-z]*+\z"


def _starts_with_printable_ascii(text: str) -> str:
    """Check whether the text starts with printable ASCII. Detects the common case with two byte comparisons."""
    return f"({text} >= '!' AND {text} < '~')"


def _has_printable_ascii_ends(text: str) -> str:
    return f"({_starts_with_printable_ascii(text)} AND {_starts_with_printable_ascii(f'substr({text}, -1)')})"


def _strip(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim(text: str) -> str:
    """Remove leading and trailing Unicode whitespace; Spark's built-in ``trim`` removes only spaces."""
    return f"if({_has_printable_ascii_ends(text)}, {text}, {_strip(text)})"


def is_blank(text: str, null_tokens: Sequence[str] = ()) -> str:
    """Check whether the text is null or, after trimming, is empty or one of ``null_tokens``."""
    prefilter = any_of(
        [
            f"NOT {_starts_with_printable_ascii(text)}",
            *(f"startswith({text}, {literal(token)})" for token in null_tokens),
        ]
    )
    return f"({text} IS NULL OR ({prefilter} AND {is_in(_strip(text), ['', *null_tokens])}))"


def lowercase(text: str) -> str:
    return f"lower({text})"


def uppercase(text: str) -> str:
    return f"upper({text})"


def title_case(text: str) -> str:
    """Capitalise every run of letters, so that ``o'brien-SMITH`` becomes ``O'Brien-Smith``.

    ``initcap`` starts words only at spaces, so each run borrows a space for the call.
    """
    spaced = rf"regexp_replace({text}, r'\p{{L}}+', ' $0')"
    capitalised = rf"regexp_replace(initcap({spaced}), r' (?=\p{{L}})', '')"
    return f"if({matches(text, _ONE_CAPITALISED_WORD)}, {text}, {capitalised})"


def matches(text: str, pattern: str) -> str:
    """Match a regex anchored at the start of the text. Only a line feed counts as a line terminator."""
    return f"({text} RLIKE {literal(rf'(?d)\A(?:{pattern})')})"


def trimmed_match(text: str, pattern: str) -> str:
    """Return the trimmed text if it fully matches the pattern, else null."""
    anchored = rf"(?:{pattern})\z"
    is_padded_match = (
        f"NOT {_has_printable_ascii_ends(text)} AND {matches(_strip(text), anchored)}"
    )
    return f"CASE WHEN {matches(text, anchored)} THEN {text} WHEN {is_padded_match} THEN {_strip(text)} END"


def to_boolean(text: str) -> str:
    normalised = lowercase(trim(text))
    return case_when(
        [(is_in(normalised, TRUE_WORDS), True), (is_in(normalised, FALSE_WORDS), False)]
    )


def parse_json_object(text: str, fields_ddl: str) -> str:
    """Parse the fields in ``fields_ddl`` from a well-formed JSON object; null for any other input.

    ``from_json`` alone accepts trailing characters and returns partial results for truncated documents.
    Wrapping the text in an envelope detects both, because the parser never reaches the envelope's last field.
    """
    envelope = f"""concat('{{"body":[', {text}, '],"closed":true}}')"""
    schema = literal(f"body array<struct<{fields_ddl}>>, closed boolean")
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = f"array(from_json({envelope}, {schema}, {strict_options}))"
    return f"transform({parsed}, e -> if(e.closed AND size(e.body) = 1, e.body[0], NULL))[0]"
