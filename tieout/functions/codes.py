"""Exact-match lookups from carrier and payroll codes to canonical values."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_element_at

from tieout.functions.text import to_sql_literals
from tieout.profiles import CoverageProfile, TieredProfile


def map_codes(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a code, returning null if unmapped. Matching is case- and whitespace-sensitive."""
    lookup = expr(f"map({to_sql_literals(chain(*mapping.items()))})").cast(
        "map<string, string>"
    )
    return try_element_at(lookup, code)


def map_tier(code: Column | str, profile: TieredProfile) -> Column:
    """Map a carrier's contract type to its canonical tier."""
    return map_codes(code, profile.tier_codes)


def map_coverage(code: Column | str, profile: CoverageProfile) -> Column:
    """Map a payroll deduction code to its coverage."""
    return map_codes(code, profile.coverage_codes)
