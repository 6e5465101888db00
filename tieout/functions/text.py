"""String cleaning, normalization and comparison helpers."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    expr,
    lit,
    regexp_replace,
    replace,
    translate,
    upper,
)

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Characters whose canonical decomposition (NFD) is an ASCII letter plus combining marks. The
# Angstrom sign is the highest such code point.
_BASE_LETTERS = {
    character: base
    for character in map(chr, range(0xC0, ord("\N{ANGSTROM SIGN}") + 1))
    if (base := unicodedata.normalize("NFD", character)[0]).isascii() and base.isalpha()
}


def sql_text(value: str) -> str:
    """Quote a string as a Spark SQL literal, escaping braces to prevent `${...}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format Python strings as comma-separated Spark SQL literals."""
    return ", ".join(map(sql_text, values))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal from Python strings."""
    return expr(f"CAST(array({to_sql_literals(values)}) AS array<string>)")


def strip_text(column: Column | str) -> Column:
    """Trim all Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return btrim(column, lit(WHITESPACE))


def clean_identifier(column: Column | str, separator: str) -> Column:
    """Remove every occurrence of `separator` from an identifier."""
    return replace(column, lit(separator))


def is_ssn(column: Column) -> Column:
    """Return whether a cleaned identifier is exactly nine ASCII digits."""
    return column.rlike(r"\A[0-9]{9}\z")


def contains_text(column: Column | str, substring: str) -> Column:
    """Check for a case-sensitive substring, returning false for null input."""
    return coalesce(contains(column, lit(substring)), lit(False))


def strip_accents(column: Column | str) -> Column:
    """Convert accented Latin letters, composed or decomposed, to their ASCII base letters."""
    translated = translate(
        column, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(translated, r"\p{M}", "")


def normalize_name(column: Column | str) -> Column:
    """Normalize a name to uppercase ASCII letters so matching ignores accents and punctuation."""
    return upper(regexp_replace(strip_accents(column), "[^A-Za-z]", ""))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
