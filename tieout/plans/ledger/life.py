"""Post life and disability premiums, which are allocated by coverage rather than by rate card."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tieout.functions.totals import weighted_sum
from tieout.operators.columns import add_constant_columns
from tieout.operators.copies import merge_extracts, sum_copies
from tieout.operators.posting import build_journal, latest_org_codes
from tieout.operators.skew import join_aggregate
from tieout.plans.ledger.journals import DEFAULT_RUN_DATE, save_journal
from tieout.plans.loads.extracts import clean_employees
from tieout.plans.loads.life import clean_life_members, unpivot_life_premiums
from tieout.profiles import COVERAGES, EMPLOYER_PAID_COVERAGES, LIFE
from tieout.schemas import ORG_CODES, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import new_temp_path


def life_journal(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    month_label: str | None = None,
) -> DataFrame:
    """Build and write a journal of life premiums and adjustments for each employer and month.

    Every billed amount is posted once. Employer-paid coverages post to the member's org codes, and
    voluntary coverages to a single company-wide account. Zero-amount rows are dropped. Scopes
    whose employer has no life ledger codes are listed in the `unposted_scopes` table.
    """
    tables, output_dir = open_tables(spark, data), output_dir or new_temp_path(
        spark, "journals"
    )
    scopes = tables["life_sheets"].select(*SCOPE_KEYS).distinct()
    invoices = add_constant_columns(scopes, benefit=LIFE.benefit)
    journal = post_life_premiums(tables, run_date, month_label)
    unposted_table = VersionedTable(spark, f"{output_dir}/unposted_scopes", SCOPE_KEYS)
    saved_journal, _ = run_concurrently(
        spark,
        lambda: save_journal(journal, invoices, output_dir, month_label),
        lambda: unposted_table.replace(unposted_scopes(tables), cleared=invoices),
    )
    return saved_journal


def post_life_premiums(
    tables: Tables, run_date: dt.date, month_label: str | None
) -> DataFrame:
    """Build the journal for every life report whose employer has ledger codes."""
    org_codes = latest_org_codes(clean_employees(tables["employee_master"]), "ssn")
    members = join_aggregate(
        _merge_members(tables["life_sheets"]), org_codes, [*SCOPE_KEYS, "ssn"], "left"
    )
    premiums = sum_copies(
        unpivot_life_premiums(members), *SCOPE_KEYS, *ORG_CODES, "coverage", "amount"
    )
    is_employer_paid = col("coverage").isin(*EMPLOYER_PAID_COVERAGES)
    amount = col("amount")
    cost_shares = {
        "ee_cost": when(~is_employer_paid, amount),
        "er_cost": when(is_employer_paid, amount),
    }
    lines = premiums.join(_ledger_settings(tables), "employer_id").withColumns(
        cost_shares
    )
    lines = add_constant_columns(
        lines.withColumnRenamed("amount", "cost"), benefit=LIFE.benefit
    )
    return build_journal(lines, (), run_date, month_label)


def unposted_scopes(tables: Tables) -> DataFrame:
    """Return the `billed` premium total for scopes missing employer settings or ledger codes."""
    reports = tables["life_sheets"].join(
        _ledger_settings(tables), "employer_id", "anti"
    )
    premiums = unpivot_life_premiums(_merge_members(reports))
    return premiums.groupBy(*SCOPE_KEYS).agg(weighted_sum("amount").alias("billed"))


def _merge_members(reports: DataFrame) -> DataFrame:
    return merge_extracts(clean_life_members(reports), "ssn", *COVERAGES)


def _ledger_settings(tables: Tables) -> DataFrame:
    settings = tables["employers"].join(tables["life_ledger_codes"], "employer_id")
    life_columns = (f"life_{name} AS {name}" for name in ("carrier", "gl_ee", "gl_er"))
    return settings.selectExpr("employer_id", "gl_payable", *life_columns)
