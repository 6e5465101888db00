"""Split premiums into employee (EE) and employer (ER) shares and assign general ledger codes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, min_by, row_number, struct, when

from tieout.profiles import TieredProfile
from tieout.schemas import INVOICE_KEYS, MONEY_TYPE

_BENEFIT_SETTING_COLUMNS = ("carrier", "gl_ee", "gl_er", "gl_cobra")
_RATE_AMOUNT_COLUMNS = ("premium", "ee_cost", "er_cost")


def split_premiums(
    lines: DataFrame, employers: DataFrame, rates: DataFrame, profile: TieredProfile
) -> DataFrame:
    """Split invoice lines by the rate card and assign GL codes using the benefit's COBRA rules.

    The medical carrier bills former employees on a separate account; the vision carrier
    only marks them with an end date.
    """
    benefit_rates = rates.filter(col("benefit") == profile.benefit)
    allocated = lookup_rate(
        join_employer_settings(lines, employers, profile), benefit_rates
    )
    allocated = allocated.withColumns(
        {"ee_cost": employee_share(), "er_cost": employer_share()}
    )
    if profile.has_cobra_account:
        return route_by_account(apply_cobra_share(allocated))
    return route_by_cobra_date(allocated)


def join_employer_settings(
    lines: DataFrame, employers: DataFrame, profile: TieredProfile
) -> DataFrame:
    """Add the employer's name, carrier and GL codes, dropping lines with an unknown employer."""
    benefit_exprs = (
        f"{profile.benefit}_{name} AS {name}" for name in _BENEFIT_SETTING_COLUMNS
    )
    settings = employers.selectExpr(
        "employer_id", "employer_name", "gl_payable", *benefit_exprs
    )
    return lines.join(settings, "employer_id")


def get_first_rate_per_tier(rates: DataFrame) -> DataFrame:
    """Return one `rate` struct per rate card and tier, choosing the lowest `tier_no`."""
    first_rate = min_by(struct(*_RATE_AMOUNT_COLUMNS), "tier_no")
    return _prevent_broadcast(
        rates.groupBy(*INVOICE_KEYS, "tier").agg(first_rate.alias("rate"))
    )


def expand_signed_rates(rates: DataFrame) -> DataFrame:
    """Expand each rate into a charge and a refund, so a single equi-join can match both."""
    return rates.selectExpr("*", "explode(array(false, true)) AS is_refund").selectExpr(
        *INVOICE_KEYS,
        "tier_no",
        "is_refund",
        *(f"IF(is_refund, -{name}, {name}) AS {name}" for name in _RATE_AMOUNT_COLUMNS),
    )


def get_first_rate_per_premium(rates: DataFrame) -> DataFrame:
    """Deduplicate signed rates by card and premium, preferring charges, then lowest `tier_no`."""
    window = Window.partitionBy(*INVOICE_KEYS, "premium").orderBy(
        "is_refund", "tier_no"
    )
    return (
        rates.withColumn("choice", row_number().over(window))
        .filter("choice = 1")
        .drop("choice")
    )


def lookup_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add EE and ER shares by matching the billed amount to a premium, ignoring the billed tier."""
    shares = get_first_rate_per_premium(expand_signed_rates(rates)).selectExpr(
        *INVOICE_KEYS, "premium AS cost", "ee_cost", "er_cost"
    )
    return lines.join(_prevent_broadcast(shares), [*INVOICE_KEYS, "cost"], "left")


def employee_share() -> Column:
    """Return the employee share, defaulting to zero when no rate matched."""
    return expr(f"coalesce(ee_cost, CAST(0 AS {MONEY_TYPE}))")


def employer_share() -> Column:
    """Return the employer share, defaulting to the full cost when no rate matched."""
    return expr("coalesce(er_cost, cost)")


def is_employer_account() -> Column:
    """Check whether the billed account exactly matches the employer's name (null-safe)."""
    return expr("account_name_detail <=> employer_name")


def is_cobra_account() -> Column:
    """Check whether the billed account exactly matches the employer's COBRA account (null-safe)."""
    return expr("account_name_detail <=> employer_name || ' COBRA'")


def apply_cobra_share(lines: DataFrame) -> DataFrame:
    """Allocate the full premium to the former employee for lines on the COBRA account."""
    is_cobra = is_cobra_account()
    return lines.withColumns(
        {
            "ee_cost": when(is_cobra, col("cost")).otherwise(col("ee_cost")),
            "er_cost": when(is_cobra, lit(0).cast(MONEY_TYPE)).otherwise(
                col("er_cost")
            ),
        }
    )


def route_by_account(lines: DataFrame) -> DataFrame:
    """Assign the COBRA GL code to both shares, unless the line is on the employer's own account."""
    is_employer = is_employer_account()
    cobra_code = col("gl_cobra")
    return lines.withColumns(
        {
            name: when(is_employer, col(name)).otherwise(cobra_code)
            for name in ("gl_ee", "gl_er")
        }
    )


def route_by_cobra_date(lines: DataFrame) -> DataFrame:
    """Assign the COBRA GL code to the employer share when the line has a COBRA end date."""
    return lines.withColumn("gl_er", expr("IF(is_cobra, gl_cobra, gl_er)"))


def _prevent_broadcast(rates: DataFrame) -> DataFrame:
    """Hint a sort-merge join: rates compress so well that Spark would broadcast millions."""
    return rates.hint("merge")
