"""Joins that match invoice lines to the employer's records. All rows are weighted by `copies`.

Join keys need not be unique: every combination of matches is kept, and null keys never match.
Tiered benefits join on `member_key`, the identifier used by the benefit's carrier. If either side
can have many distinct rows per member, pass the result of `skew.find_skewed_keys` as `skewed_keys`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from tieout.operators.copies import join_counted, sum_copies
from tieout.schemas import INVOICE_KEYS, NAME, SCOPE_KEYS

# The most selective key comes first, so most comparisons in a join's sort short-circuit on it.
MEMBER = ("member_key", *INVOICE_KEYS)
MEMBER_COVERAGE_KEYS = ("ssn", *SCOPE_KEYS, "coverage", "employee_number")


def crosswalk_join_keys(crosswalk: DataFrame) -> list[str]:
    """Return the join keys. A crosswalk delivered with a month's files applies to that month."""
    return [*NAME, "bill_month"] if "bill_month" in crosswalk.columns else list(NAME)


def resolve_by_name(
    lines: DataFrame, crosswalk: DataFrame, first_only_col: str | None = None
) -> DataFrame:
    """Add the `employee_number` of every crosswalk entry with exactly the subscriber's name.

    If a name maps to several numbers, `first_only_col` is set to null for all but the first.
    """
    keys = crosswalk_join_keys(crosswalk)
    entries = crosswalk.groupBy(*keys, "employee_number").agg(
        expr("count(*) AS copies")
    )
    if first_only_col is None:
        return join_counted(lines, entries, keys, "left")
    match_rank = row_number().over(Window.partitionBy(*keys).orderBy("employee_number"))
    resolved = join_counted(lines, entries.withColumn("nth", match_rank), keys, "left")
    return resolved.withColumn(
        first_only_col, expr(f"IF(nth > 1, NULL, {first_only_col})")
    ).drop("nth")


def resolve_by_ssn(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Join lines to the employee master on SSN, dropping lines with an unknown SSN."""
    distinct_employees = sum_copies(employees, *employees.drop("copies").columns)
    return join_counted(lines, distinct_employees, ("ssn", *SCOPE_KEYS))


def match_payroll(
    lines: DataFrame, payroll: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add deductions to the current lines. A retro line belongs to another month's payroll."""
    return join_counted(lines, payroll, MEMBER, "left", "NOT is_retro", skewed_keys)


def match_enrollment(
    lines: DataFrame, census: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add the enrolled plan and tier to the current lines."""
    return join_counted(lines, census, MEMBER, "left", "NOT is_retro", skewed_keys)


def attach_employee(
    df: DataFrame, employees: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add the employee master's columns to every row, including retro lines."""
    return join_counted(df, employees, MEMBER, "left", crowded=skewed_keys)


def match_lines(
    lines: DataFrame,
    payroll: DataFrame,
    census: DataFrame,
    employees: DataFrame,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Join payroll, census and employees. The joins share keys, so the lines are shuffled once."""
    with_payroll = match_payroll(lines, payroll, skewed_keys)
    return attach_employee(
        match_enrollment(with_payroll, census, skewed_keys), employees, skewed_keys
    )


def match_census_to_bill(
    census: DataFrame,
    current_lines: DataFrame,
    employees: DataFrame,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Match in reverse: left join enrolled members to their invoice lines and master rows."""
    return attach_employee(
        join_counted(census, current_lines, MEMBER, "left"), employees, skewed_keys
    )


def match_coverages(
    long_bill: DataFrame, payroll: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Full outer join billed and deducted coverages, keeping unmatched rows from both sides."""
    return join_counted(
        long_bill, payroll, MEMBER_COVERAGE_KEYS, "full", crowded=skewed_keys
    )
