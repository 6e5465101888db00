"""Tiered invoice reconciliation: split premiums, join to HR data, classify lines, build journals.

Medical and vision differ only in line parsing, ledger routing and member key. After that they are
unioned with a `benefit` column, so a job over both merges and joins the HR extracts once.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from tieout.functions.text import string_array_literal
from tieout.functions.totals import sum_money
from tieout.functions.verdicts import (
    audit_enrollment,
    audit_line,
    classify_line,
    review_comment,
)
from tieout.operators.allocation import split_premiums
from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.operators.copies import merge_extracts, sum_copies
from tieout.operators.matching import (
    MEMBER,
    match_census_to_bill,
    match_lines,
    resolve_by_name,
)
from tieout.operators.posting import build_journal, control_totals
from tieout.operators.skew import (
    Repartitioner,
    find_skewed_keys,
    filter_to_skewed_keys,
    make_repartitioner,
    left_in_place,
)
from tieout.plans.loads.extracts import (
    clean_census,
    clean_crosswalk,
    clean_employees,
    clean_payroll,
)
from tieout.plans.loads.medical import clean_medical_lines
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import (
    EMPLOYEE_DETAIL_COLUMNS,
    MEDICAL,
    PAYROLL_DETAIL_COLUMNS,
    VISION,
    TieredProfile,
)
from tieout.schemas import INVOICE_KEYS, LANDING_TABLES, ORG_CODES, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sources.tables import Tables
from tieout.workspace import materialize

_LINE_CLEANERS = {
    MEDICAL.benefit: clean_medical_lines,
    VISION.benefit: clean_vision_lines,
}
_IDENTIFIERS = ("employee_number", "ssn")
_PRICING_COLUMNS = ("account_name_detail", "is_cobra", "cost")
_POSTING_COLUMNS = (
    "carrier",
    "gl_ee",
    "gl_er",
    "gl_payable",
    "cost",
    "ee_cost",
    "er_cost",
)


def reconcile_medical(
    tables: Tables, profile: TieredProfile = MEDICAL
) -> "Reconciliation":
    """Reconcile medical invoices by SSN, with a default tolerance of one cent."""
    return Reconciliation(tables, profile)


def reconcile_vision(
    tables: Tables, profile: TieredProfile = VISION
) -> "Reconciliation":
    """Reconcile vision invoices through the name crosswalk, with zero tolerance by default."""
    return Reconciliation(tables, profile)


class Reconciliation:
    """Reconciliation results for one or more tiered benefits, as rows weighted by `copies`.

    Each result merges and shuffles only the columns it outputs. An HR extract is repartitioned
    by member once, then merged and joined without another shuffle.
    """

    def __init__(self, tables: Tables, *profiles: TieredProfile):
        self.tables = tables
        self.profiles = profiles
        self._benefits = [profile.benefit for profile in profiles]

    def split_lines(self, *output_cols: str) -> DataFrame:
        """Return invoice lines with their cost shares and ledger codes, before member matching."""
        return union_by_name(*self._split(output_cols, left_in_place))

    def member_lines(self, *output_cols: str) -> DataFrame:
        """Return one row per invoice line and `member_key` that the line resolves to."""
        return self._member_lines(output_cols, left_in_place)

    def bill_audit(self) -> DataFrame:
        """Join each line to its payroll, enrollment and employee rows and add the audit result."""
        output_cols = [
            name for profile in self.profiles for name in profile.bill_columns
        ]
        matched = match_lines(
            self._identified(self._split(output_cols)).drop(*_IDENTIFIERS),
            self._merged(self._payroll, *PAYROLL_DETAIL_COLUMNS),
            self._merged(self._census, "deduction_benefit_long", "benefit_option"),
            self._merged(self._employees, *_IDENTIFIERS, *EMPLOYEE_DETAIL_COLUMNS),
            self._crowded,
        )
        id_cols = {name: self._reported(name) for name in _IDENTIFIERS}
        audited = matched.withColumns(
            id_cols | {"audit": audit_line(self._tolerance())}
        )
        return audited.drop("member_key").withColumn("comments", review_comment())

    def enrollment_audit(self) -> DataFrame:
        """Return each enrolled member with their billed tier and audit result."""
        output_cols = dict.fromkeys(
            name for p in self.profiles for name in p.enrollment_columns
        )
        election_cols = ("employee_number", "deduction_benefit_long", "benefit_option")
        current_lines = self._member_lines(list(output_cols), self._gather).filter(
            "NOT is_retro"
        )
        matched = match_census_to_bill(
            self._merged(self._census, *election_cols),
            sum_copies(self._by_member(current_lines), *MEMBER, *output_cols),
            self._merged(self._employees, "employee_name"),
            self._crowded,
        )
        audited = matched.drop("member_key").withColumn("audit", audit_enrollment())
        return audited.withColumn("comments", review_comment())

    def stored_audits(self) -> list[DataFrame]:
        """Materialize the bill and enrollment audits concurrently to shared storage."""
        spark = self.tables.spark
        bill_df = self.bill_audit()
        enrollment_df = self.enrollment_audit()
        return run_concurrently(
            spark, lambda: materialize(bill_df), lambda: materialize(enrollment_df)
        )

    def verdicts(self) -> DataFrame:
        """Count the bill audit's rows by invoice and `verdict` code."""
        lines = self._member_lines(["is_cobra", "cost"], self._gather)
        matched = self._match_totals(lines, ["payroll_total"], ["employment_status"])
        counts = sum_copies(
            matched, *INVOICE_KEYS, classify_line(self._tolerance()).alias("verdict")
        )
        return counts.join(self.tables["employers"], "employer_id", "semi")

    def costs(self, *employee_cols: str) -> DataFrame:
        """Return the bill audit's amounts, ledger codes and org codes for posting."""
        lines = self._identified(self._split(())).select(
            *MEMBER, "is_retro", *_POSTING_COLUMNS, "copies"
        )
        return self._match_totals(lines, [], [*ORG_CODES, *employee_cols])

    def totals(self) -> DataFrame:
        """Return each invoice's control totals and its pre-join `invoice_total`."""
        value_cols = ("carrier", "billed", "cost", "ee_cost", "er_cost")
        invoices = [
            lines.selectExpr("*", "cost * copies AS billed")
            for lines in self._split(())
        ]
        lines = self._identified(invoices, "billed").select(
            *MEMBER, "is_retro", *value_cols, "copies"
        )
        # Aggregate each extract to one row per member so the joins do not fan out invoice lines.
        extracts = (self._payroll, self._census, self._employees)
        member_counts = (
            sum_copies(self._merged(extract), *MEMBER) for extract in extracts
        )
        matched = match_lines(lines, *member_counts)
        return control_totals(matched, sum_money("billed").alias("invoice_total"))

    def invoices(self) -> DataFrame:
        """Return each scope and benefit with a delivered invoice, even if it has no lines."""
        scopes = {
            name: self.tables[LANDING_TABLES[name]].select(*SCOPE_KEYS)
            for name in self._benefits
        }
        delivered = (
            add_constant_columns(df, benefit=name) for name, df in scopes.items()
        )
        return union_by_name(*delivered).distinct()

    def has_large_groups(self) -> bool:
        """Check if a member's HR rows or an invoice row's duplicates are too many for one task."""
        invoices = (self.tables[LANDING_TABLES[name]] for name in self._benefits)
        contents = (df.drop("source_file", "received_at", "row_no") for df in invoices)
        skew_flags = (find_skewed_keys(df.columns, df) is not None for df in contents)
        return self._crowded is not None or any(skew_flags)

    def extracts(self) -> list[DataFrame]:
        """Return every cleaned input, before its source files are merged."""
        return [*self._invoices, self._payroll, self._census, self._employees]

    def journal(self, run_date: dt.date, month_label: str | None = None) -> DataFrame:
        """Build each invoice's journal as unweighted rows."""
        return build_journal(self.costs(), self.profiles, run_date, month_label)

    @cached_property
    def _invoices(self) -> list[DataFrame]:
        return [
            _LINE_CLEANERS[profile.benefit](
                self.tables[LANDING_TABLES[profile.benefit]], profile
            )
            for profile in self.profiles
        ]

    @cached_property
    def _payroll(self) -> DataFrame:
        return clean_payroll(self.tables["payroll_deductions"], *self.profiles)

    @cached_property
    def _census(self) -> DataFrame:
        return clean_census(self.tables["benefit_census"], *self.profiles)

    @cached_property
    def _employees(self) -> DataFrame:
        return clean_employees(self.tables["employee_master"])

    @cached_property
    def _crowded(self) -> DataFrame | None:
        extracts = (self._payroll, self._census, self._employees)
        return find_skewed_keys(MEMBER, *map(self._keyed, extracts))

    @cached_property
    def _gather(self) -> Repartitioner:
        """Repartitioner that applies only when no member key, including null, is skewed."""
        table_names = [LANDING_TABLES[name] for name in self._benefits]
        skewed_tables = self.tables.narrowed(
            table_names, lambda df: filter_to_skewed_keys(df, SCOPE_KEYS)
        )
        invoices = Reconciliation(skewed_tables, *self.profiles)._invoices
        lines = self._identified(
            [add_constant_columns(df, copies=1) for df in invoices]
        )
        is_skewed = (
            self._crowded is not None or find_skewed_keys(MEMBER, lines) is not None
        )
        extracts = map(self._keyed, (self._payroll, self._census, self._employees))
        return make_repartitioner(
            *extracts, *(self.tables[name] for name in table_names), crowded=is_skewed
        )

    def _by_member(self, df: DataFrame) -> DataFrame:
        # With a single benefit the column is a literal, which Spark drops from group and join keys.
        is_multi_benefit = len(self.profiles) > 1
        return self._gather(
            df, [key for key in MEMBER if is_multi_benefit or key != "benefit"]
        )

    def _lines(
        self, columns: Iterable[str], repartition: Repartitioner
    ) -> list[DataFrame]:
        """Return each benefit's merged lines, with the requested columns that its invoice has."""
        selected_cols = {"benefit", "ssn", "subscriber_name", "is_retro", *columns}
        partitioned = (
            repartition(lines, [*SCOPE_KEYS, "fingerprint"]) for lines in self._invoices
        )
        return [self._merge(lines, (), selected_cols) for lines in partitioned]

    def _member_lines(
        self, output_cols: Sequence[str], repartition: Repartitioner
    ) -> DataFrame:
        lines = self._identified(self._lines(output_cols, repartition))
        return lines.select(*MEMBER, "is_retro", *output_cols, "copies")

    def _split(
        self, output_cols: Iterable[str], repartition: Repartitioner | None = None
    ) -> list[DataFrame]:
        employers = self.tables["employers"]
        rates = self.tables["rate_cards"]
        invoices = zip(
            self._lines([*_PRICING_COLUMNS, *output_cols], repartition or self._gather),
            self.profiles,
        )
        return [
            split_premiums(lines, employers, rates, profile)
            for lines, profile in invoices
        ]

    def _identified(
        self, invoices: Sequence[DataFrame], count_once_col: str | None = None
    ) -> DataFrame:
        """Union the benefits' lines, looking up employee numbers for those that only have names."""
        resolved = []
        for lines, profile in zip(invoices, self.profiles):
            if profile.member_key not in lines.columns:
                crosswalk = clean_crosswalk(self.tables["subscriber_crosswalk"])
                lines = resolve_by_name(lines, crosswalk, count_once_col)
            resolved.append(lines)
        return self._keyed(union_by_name(*resolved))

    def _merged(self, extract: DataFrame, *columns: str) -> DataFrame:
        merged = self._merge(
            self._by_member(self._keyed(extract)), MEMBER, set(columns)
        )
        return merged.select(*MEMBER, *columns, "copies")

    def _merge(
        self, df: DataFrame, keys: Sequence[str], selected_cols: set[str]
    ) -> DataFrame:
        return merge_extracts(
            df, *keys, *(name for name in df.columns if name in selected_cols)
        )

    def _match_totals(
        self,
        lines: DataFrame,
        payroll_cols: Sequence[str],
        employee_cols: Sequence[str],
    ) -> DataFrame:
        """Run the audit's joins with each input pre-aggregated to the columns it needs.

        The `copies` totals are unchanged, but duplicate join keys do not fan out into extra rows.
        """
        join_inputs = (
            self._by_member(lines),
            self._merged(self._payroll, *payroll_cols),
            self._merged(self._census),
            self._merged(self._employees, *employee_cols),
        )
        return match_lines(
            *(sum_copies(df, *df.drop("copies").columns) for df in join_inputs)
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add `member_key`. Employee master rows have no benefit, so they are repeated for each."""
        if "benefit" not in df.columns:
            first, *others = self._benefits
            benefit_col = (
                explode(string_array_literal(self._benefits)) if others else lit(first)
            )
            df = df.withColumn("benefit", benefit_col)
        return df.withColumn(
            "member_key", self._by_benefit(lambda profile: profile.member_key)
        )

    def _reported(self, id_col: str) -> Column:
        """Take an identifier from the line if it is the member key, else from the employee master."""
        return self._by_benefit(
            lambda p: "member_key" if p.member_key == id_col else id_col
        )

    def _tolerance(self) -> Column:
        return self._by_benefit(lambda profile: profile.tolerance)

    def _by_benefit(self, to_sql: Callable[[TieredProfile], object]) -> Column:
        cases = (
            f"WHEN '{profile.benefit}' THEN {to_sql(profile)}"
            for profile in self.profiles
        )
        return expr(f"CASE benefit {' '.join(cases)} END")
