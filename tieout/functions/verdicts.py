"""Audit rules. Each verdict has a machine-readable code and a human-readable message."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, replace, when

from tieout.functions.codes import map_codes
from tieout.functions.dates import format_termination_month
from tieout.functions.money import format_difference, variance

# Message template for each verdict. `%s` is replaced by the termination month or the difference.
VERDICT_MESSAGES = {
    "retro": "Retro - Okay",
    "cobra": "COBRA - Emp Termed in %s",
    "termed": "Termed in %s",
    "good": "Good",
    "overbilled": "Issue - Billed $%s MORE than Payroll",
    "underbilled": "Issue - Bill $%s LESS than Payroll",
    "unmatched": "Issue - No Payroll Deduction",
}
ISSUE_CODES = ("overbilled", "underbilled", "unmatched")
TIER_MISMATCH_MESSAGE = "Issue - Bill Option does not match Core"
COMMENT_PROMPT = "Replace this text with Comments on issue"


def has_left() -> Column:
    """Return whether the employee master marks an employee as terminated; never null."""
    return expr("employment_status <=> 'Terminated'")


def classify_difference(difference: Column, tolerance: Column | Decimal) -> Column:
    """Return the verdict code for billed minus deducted. A null on either side is `unmatched`."""
    return (
        when(difference.isNull(), "unmatched")
        .when(difference > tolerance, "overbilled")
        .when(difference < -tolerance, "underbilled")
        .otherwise("good")
    )


def classify_line(tolerance: Column | Decimal) -> Column:
    """Classify a matched line. Retro, COBRA and terminated lines skip the payroll comparison."""
    return (
        when(col("is_retro"), "retro")
        .when(col("is_cobra"), "cobra")
        .when(has_left(), "termed")
        .otherwise(classify_difference(variance("cost", "payroll_total"), tolerance))
    )


def audit_line(tolerance: Column | Decimal) -> Column:
    """Return the verdict message for a matched medical or vision line."""
    detail = when(
        col("is_cobra") | has_left(), format_termination_month("termination_date")
    )
    difference = format_difference(variance("cost", "payroll_total"))
    return _format_verdict(classify_line(tolerance), detail.otherwise(difference))


def audit_amounts(billed_col: str, tolerance: Decimal) -> Column:
    """Return the verdict message from only `billed_col` and `payroll_total`, as in life audits."""
    difference = variance(billed_col, "payroll_total")
    return _format_verdict(
        classify_difference(difference, tolerance), format_difference(difference)
    )


def audit_enrollment() -> Column:
    """Return the verdict message for billed versus enrolled tier. A null tier is an issue."""
    return when(expr("benefit_option = tier"), VERDICT_MESSAGES["good"]).otherwise(
        TIER_MISMATCH_MESSAGE
    )


def is_issue() -> Column:
    """Return whether the verdict in `audit` requires manual review."""
    return col("audit").startswith("Issue")


def review_comment() -> Column:
    """Return the reviewer comment placeholder for issues, or an empty string otherwise."""
    return when(is_issue(), COMMENT_PROMPT).otherwise("")


def _format_verdict(code: Column, detail: Column) -> Column:
    return replace(
        map_codes(code, VERDICT_MESSAGES), lit("%s"), coalesce(detail, lit(""))
    )
