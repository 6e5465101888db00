"""Build double-entry journals and control totals from matched, split invoice lines.

The lines are weighted by `copies`.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tieout.functions.dates import format_period, format_posting_date
from tieout.functions.money import format_money
from tieout.functions.text import to_sql_literals
from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.columns import (
    drop_zero_amounts,
    fill_defaults,
    union_by_name,
    add_constant_columns,
)
from tieout.profiles import TieredProfile
from tieout.schemas import INVOICE_KEYS, ORG_CODES, SCOPE_KEYS

JOURNAL_COLUMNS = (
    "account",
    "posting_date",
    "entry_type",
    "amount",
    "journal",
    "reference",
)

# Account segments: the company code, and the org codes for company-wide accounts and unknown staff.
COMPANY = "01"
COMPANY_WIDE = "01"
UNKNOWN_ORG = "0"


def ledger_account(code_col: str, *org_cols: str) -> Column:
    """Build `01-<code>-<division>-<place>`, company-wide unless org code columns are given."""
    return concat_ws(
        "-", lit(COMPANY), code_col, *(org_cols or [lit(COMPANY_WIDE)] * 2)
    )


def debit_credit(amount: Column) -> Column:
    """Return `D` for a positive amount and `C` otherwise, including for zero."""
    return when(amount > 0, "D").otherwise("C")


def fill_org_codes(lines: DataFrame) -> DataFrame:
    """Default org codes missing from the employee master to `UNKNOWN_ORG`."""
    return fill_defaults(
        lines, org_level_1_code=UNKNOWN_ORG, org_level_2_code=UNKNOWN_ORG
    )


def latest_org_codes(employees: DataFrame, key: str) -> DataFrame:
    """Return the latest hire's org codes per scope and `key`, breaking ties by smallest codes."""
    sort_exprs = ("-unix_date(last_hire_date)", *ORG_CODES)
    sort_key = F.expr(
        f"struct({', '.join(f'{expr} IS NULL, {expr}' for expr in sort_exprs)})"
    )
    latest = employees.groupBy(*SCOPE_KEYS, key).agg(
        min_by(struct(*ORG_CODES), sort_key).alias("org")
    )
    return latest.select(*SCOPE_KEYS, key, "org.*")


def build_posting_legs(lines: DataFrame) -> DataFrame:
    """Explode each line into three postings: employee share, employer share and offsetting payable.

    A share's sign determines its entry type. The payable is always a credit, and keeps its sign.
    """

    def build_leg(
        name: str, account: Column, entry_type: Column, amount: Column
    ) -> Column:
        return struct(
            lit(name).alias("leg"),
            account.alias("account"),
            entry_type.alias("entry_type"),
            amount.alias("amount"),
        )

    def build_share_leg(name: str, account: Column, amount: Column) -> Column:
        return build_leg(name, account, debit_credit(amount), F.abs(amount))

    cost_centre = ledger_account("gl_er", "org_level_1_code", "org_level_2_code")
    legs = array(
        build_share_leg("employee", ledger_account("gl_ee"), col("ee_cost")),
        build_share_leg("employer", cost_centre, col("er_cost")),
        build_leg("payable", ledger_account("gl_payable"), lit("C"), col("cost")),
    )
    filled = fill_defaults(fill_org_codes(lines), cost=0, ee_cost=0, er_cost=0)
    return filled.select("*", inline(legs))


def sum_postings(legs: DataFrame) -> DataFrame:
    """Sum postings by invoice, account and entry type. Debits and credits are not netted."""
    is_payable = F.expr("leg = 'payable'").alias("is_payable")
    return legs.groupBy(
        *INVOICE_KEYS, "carrier", is_payable, "account", "entry_type"
    ).agg(weighted_sum("amount").alias("amount"))


def order_journal(postings: DataFrame) -> DataFrame:
    """Number each journal's rows by account and entry type, with the payable last.

    A journal has at most two rows per account, regardless of the invoice's member count.
    """
    window = Window.partitionBy(*INVOICE_KEYS).orderBy(
        "is_payable", "account", "entry_type"
    )
    return postings.withColumn("line_no", row_number().over(window).cast("bigint"))


def build_journal(
    lines: DataFrame,
    profiles: Sequence[TieredProfile],
    run_date: dt.date,
    month_label: str | None = None,
) -> DataFrame:
    """Build the journal for each invoice, including `carrier` and `line_no`."""
    keep_zero_benefits = to_sql_literals(
        p.benefit for p in profiles if p.keep_zero_postings
    )
    postings = drop_zero_amounts(
        sum_postings(build_posting_legs(lines)),
        "amount",
        unless=f"benefit IN ({keep_zero_benefits})" if keep_zero_benefits else "false",
    )
    dated_postings = add_constant_columns(
        postings, posting_date=format_posting_date(run_date), journal="JE"
    )
    return (
        order_journal(dated_postings)
        .withColumn("reference", concat_ws(" ", "carrier", format_period(month_label)))
        .selectExpr(*INVOICE_KEYS, "carrier", "line_no", *JOURNAL_COLUMNS)
    )


def control_totals(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute each invoice's row count, billed and split totals, and whether the totals balance."""
    totals = lines.groupBy(*INVOICE_KEYS, "carrier").agg(
        weighted_count().alias("audit_rows"),
        weighted_sum("cost").alias("bill_total"),
        weighted_sum("coalesce(ee_cost, 0) + coalesce(er_cost, 0)").alias(
            "split_total"
        ),
        *extra_aggregates,
    )
    difference = F.expr("bill_total - split_total")
    balanced_message = when(
        difference == 0, format_money("In Balance, Bill = $", col("bill_total"))
    )
    return totals.withColumn(
        "message",
        balanced_message.otherwise(format_money("Out of balance by $", difference)),
    )


def append_footer(audit: DataFrame, totals: DataFrame) -> DataFrame:
    """Append a control totals footer row to each invoice's numbered bill audit."""
    footer = totals.select(
        *INVOICE_KEYS,
        F.expr("audit_rows + 1 AS line_no"),
        F.expr("1L AS copies"),
        format_money("Cost(Bill) Total = $", col("bill_total")).alias("audit"),
        format_money("GL Total = $", col("split_total")).alias("comments"),
    )
    return union_by_name(audit, footer)
