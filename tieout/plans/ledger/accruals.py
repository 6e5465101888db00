"""Accrue premiums estimated from enrollment when an invoice is missing at month end."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from tieout.functions.totals import sum_money
from tieout.operators.allocation import join_employer_settings
from tieout.operators.columns import drop_null_rows, union_by_name
from tieout.operators.posting import debit_credit, latest_org_codes, build_posting_legs
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_census, clean_employees
from tieout.profiles import DEFAULT_PROFILES, Profiles, TieredProfile
from tieout.schemas import INVOICE_KEYS, LANDING_TABLES, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import new_temp_path, materialize

_NEXT_MONTH = "add_months(bill_month, 1)"


def missing_invoice_accrual(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Accrue premiums for medical and vision invoices not received by month end.

    Each enrolled employee is priced once, using their first matching tier on the rate card.
    Entries are written to `accruals`, reversing entries for the first day of the next month to
    `reversals`, and employees without a rate to `unpriced_employees`. Journals are not modified.
    """
    tables, output_dir = open_tables(spark, data), output_dir or new_temp_path(
        spark, "accruals"
    )
    enrolled = materialize(
        union_by_name(
            *(
                _price_unbilled_enrollments(tables, profile)
                for profile in profiles.tiered
            )
        )
    )
    org_codes = latest_org_codes(
        clean_employees(tables["employee_master"]), "employee_number"
    )
    lines = (
        enrolled.filter("rate IS NOT NULL")
        .selectExpr(
            "*", "rate.ee_cost", "rate.er_cost", "rate.ee_cost + rate.er_cost AS cost"
        )
        .join(org_codes, [*SCOPE_KEYS, "employee_number"], "left")
    )
    net_amount = sum_money("IF(entry_type = 'D', amount, -amount)").alias("net")
    account_totals = (
        build_posting_legs(lines).groupBy(*INVOICE_KEYS, "account").agg(net_amount)
    )
    net_totals = materialize(account_totals.filter("net != 0"))

    def write_table(table_name: str, df: DataFrame) -> None:
        table = VersionedTable(spark, f"{output_dir}/{table_name}", SCOPE_KEYS)
        table.replace(df, cleared=tables["benefit_census"])

    unpriced = enrolled.filter("rate IS NULL").select(*INVOICE_KEYS, "employee_number")
    run_concurrently(
        spark,
        partial(write_table, "accruals", _build_accrual_entries(net_totals, 1)),
        partial(write_table, "reversals", _build_accrual_entries(net_totals, -1)),
        partial(write_table, "unpriced_employees", unpriced),
    )
    return _build_accrual_entries(net_totals, 1)


def _price_unbilled_enrollments(tables: Tables, profile: TieredProfile) -> DataFrame:
    """Return enrolled employees in scopes with no on-time invoice, with their `rate` or null."""
    on_time = tables[LANDING_TABLES[profile.benefit]].filter(
        f"received_at < {_NEXT_MONTH}"
    )
    census = drop_null_rows(
        clean_census(tables["benefit_census"], profile), "employee_number"
    )
    elections = census.selectExpr(
        *INVOICE_KEYS, "employee_number", "benefit_option AS tier"
    )
    employees = (
        join_aggregate(
            elections, on_time.select(*SCOPE_KEYS).distinct(), SCOPE_KEYS, "anti"
        )
        .join(tables["rate_cards"], [*INVOICE_KEYS, "tier"], "left")
        .groupBy(*INVOICE_KEYS, "employee_number")
        .agg(min_by(struct("ee_cost", "er_cost"), "tier_no").alias("rate"))
    )
    return join_employer_settings(employees, tables["employers"], profile)


def _build_accrual_entries(net_totals: DataFrame, sign: int) -> DataFrame:
    return net_totals.select(
        *INVOICE_KEYS,
        "account",
        debit_credit(col("net") * sign).alias("entry_type"),
        F.abs("net").alias("amount"),
        expr(f"{_NEXT_MONTH} AS reverses_on"),
    )
