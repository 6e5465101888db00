"""Parse, round, compare and format monetary amounts. Amounts are decimals, never floats."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    expr,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from tieout.functions.text import strip_text
from tieout.schemas import MONEY_TYPE

# An optional sign, up to 15 digits and an optional fractional part.
_NUMBER_PATTERN = r"\A[+-]?[0-9]{1,15}(\.[0-9]+)?\z"


def is_number(text: Column) -> Column:
    """Return whether the entire string is a plain decimal number."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column, scale: int = 2, precision: int = 18) -> Column:
    """Parse a decimal, rounding half-even to `scale` places (at most 6). Return null if invalid."""
    decimal_type = f"decimal({precision},{scale})"
    dot_position = instr(text, ".")
    # Collapse any nonzero digits after the seventh decimal place into one sticky digit. This
    # prevents double rounding, where the cast would round a long fraction to an exact tie.
    truncated = regexp_replace(text, r"(\.[0-9]{7})0*[1-9][0-9]*", "$11")
    rounded = bround(truncated.try_cast("decimal(23,8)"), scale).try_cast(decimal_type)
    fits_scale = (dot_position == 0) | (length(text) - dot_position <= scale)
    return when(
        is_number(text),
        when(fits_scale, text.try_cast(decimal_type)).otherwise(rounded),
    )


def strip_money_formatting(text: Column | str) -> Column:
    """Remove dollar signs, thousands separators and surrounding whitespace from an amount."""
    return strip_text(replace(replace(text, lit("$")), lit(",")))


def parse_money(text: Column | str) -> Column:
    """Parse a currency string such as `$1,200.00` or `-$7.10`. Return null if invalid."""
    return parse_number(strip_money_formatting(text))


def round_money(amount: Column | str) -> Column:
    """Round half-even to cents; a plain cast would round half up."""
    return bround(amount, 2).cast(MONEY_TYPE)


def override_amounts(amount: str, overrides: Mapping[Decimal, Decimal]) -> Column:
    """Replace amounts that exactly match a key in `overrides`, leaving others unchanged."""
    cases = " ".join(f"WHEN {old:f} THEN {new:f}" for old, new in overrides.items())
    return expr(f"CAST(CASE {amount} {cases} ELSE {amount} END AS {MONEY_TYPE})")


def variance(billed_col: str, deducted_col: str) -> Column:
    """Return billed minus deducted; positive when the carrier bills more than payroll deducted."""
    return col(billed_col) - col(deducted_col)


def format_money(prefix: str, amount: Column) -> Column:
    """Format an amount with `prefix`, two decimal places and no thousands separators."""
    return concat(lit(prefix), amount.cast("string"))


def format_difference(difference: Column) -> Column:
    """Format a difference with the fewest decimal places, but at least one: 5.0, 5.1, -2.96."""
    return regexp_replace(difference.cast("string"), "0$", "")
