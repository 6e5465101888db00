"""Shared logic for the carrier runs: per-scope workbook validation and run status reporting."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_except, col, collect_set, expr

from tieout.functions.text import string_array_literal
from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.operators.copies import find_unmergeable_scopes
from tieout.plans.audits.life import life_extracts
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.intake.landing import land_table
from tieout.plans.intake.validation import validate_workbooks
from tieout.profiles import CoverageProfile, Profile
from tieout.schemas import LANDING_TABLES, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import Tables
from tieout.sources.workbooks import worksheet_rows
from tieout.workspace import materialize

_log = logging.getLogger(__name__)


def required_kinds(profile: Profile) -> tuple[str, ...]:
    """Return the workbook kinds required to reconcile a benefit."""
    enrollment_kinds = () if isinstance(profile, CoverageProfile) else ("census",)
    return profile.benefit, "employee", *enrollment_kinds, "payroll"


def records_folder(output_dir: str, profile: Profile) -> str:
    """Return the directory that stores a benefit's run status and findings."""
    return f"{output_dir}/runs/{profile.benefit}"


class Delivery:
    """One benefit's invoices and supporting workbooks, loaded from a materialized scan.

    A scope is `rejected` if one of its workbooks fails validation, or if its rows are duplicated
    across too many files to be counted. It is `incomplete` if a workbook kind is missing. All other
    scopes are `done`, and only those appear in `tables`.
    """

    def __init__(
        self,
        settings: Tables,
        profile: Profile,
        scanned: DataFrame,
        output_dir: str,
        extra_kinds: Sequence[str] = (),
    ):
        self.profile = profile
        self.output_dir = output_dir
        self._spark = settings.spark
        self._records_dir = records_folder(output_dir, profile)
        landing_kinds = required_kinds(profile)
        file_kinds = (*landing_kinds, *extra_kinds)
        table_names = list(map(LANDING_TABLES.get, landing_kinds))
        scanned = scanned.filter(col("file_kind").isin(*file_kinds))
        self._files = materialize(validate_workbooks(scanned))
        self._scopes = materialize(
            _scope_statuses(self._files, profile.benefit, file_kinds)
        )

        sheet_rows = self.if_done(worksheet_rows(scanned))
        landing_tasks = (
            partial(materialize, land_table(sheet_rows, kind)) for kind in landing_kinds
        )
        self.tables = settings.replacing(
            **dict(zip(table_names, run_concurrently(self._spark, *landing_tasks)))
        )
        if not (unmergeable := find_unmergeable_scopes(*self._extracts())).isEmpty():
            self._reject(unmergeable, "too_many_copies")
            self.tables = self.tables.narrowed(table_names, self.if_done)

    @property
    def done(self) -> DataFrame:
        """The keys of the scopes with status `done`."""
        return self._scopes.filter("status = 'done'").select(*SCOPE_KEYS)

    @property
    def invoices(self) -> DataFrame:
        """The scope and benefit of every invoice, regardless of status."""
        return add_constant_columns(
            self._scopes.select(*SCOPE_KEYS), benefit=self.profile.benefit
        )

    def if_done(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the scopes with status `done`."""
        return df.join(self.done, list(SCOPE_KEYS), "semi")

    def finish(
        self, metrics: Sequence[DataFrame], findings: dict[str, DataFrame]
    ) -> DataFrame:
        """Write and return each scope's status and metrics. Metrics are null unless it is `done`.

        The status, rejected files and `findings` are written as tables in `runs/<benefit>`,
        overwriting earlier runs' rows for these scopes. The status and rejected files tables
        contain no cell values.
        """
        findings["rejected_files"] = self._files.filter("status != 'ok'").join(
            self._scopes, list(SCOPE_KEYS), "semi"
        )
        report, *_ = run_concurrently(
            self._spark,
            lambda: materialize(self._with_figures(metrics)),
            *(partial(self._record, name, df) for name, df in findings.items()),
        )
        self._record("status", report)
        _log.info("The run's status and findings are in %s", self._records_dir)
        return report.drop("absent_kinds", "reason")

    def _extracts(self) -> list[DataFrame]:
        if isinstance(self.profile, CoverageProfile):
            return life_extracts(self.tables, self.profile)
        return Reconciliation(self.tables, self.profile).extracts()

    def _reject(self, scopes: DataFrame, reason: str) -> None:
        matched, unmatched = (
            self._scopes.join(scopes, list(SCOPE_KEYS), how) for how in ("semi", "anti")
        )
        rejected = add_constant_columns(matched, status="rejected", reason=reason)
        self._scopes = materialize(unmatched.unionByName(rejected))

    def _with_figures(self, metrics: Sequence[DataFrame]) -> DataFrame:
        combined = union_by_name(*metrics)
        dtypes = dict(combined.drop(*SCOPE_KEYS).dtypes)
        scope_metrics = combined.groupBy(*SCOPE_KEYS).agg(
            *(F.max(name).alias(name) for name in dtypes)
        )
        zero_if_done = {
            name: expr(
                f"coalesce({name}, IF(status = 'done', CAST(0 AS {dtype}), NULL))"
            )
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
        return self._scopes.join(scope_metrics, list(SCOPE_KEYS), "left").withColumns(
            zero_if_done
        )

    def _record(self, table_name: str, df: DataFrame) -> None:
        table = VersionedTable(
            self._spark, f"{self._records_dir}/{table_name}", SCOPE_KEYS
        )
        table.replace(df, cleared=self._scopes)


def _scope_statuses(
    files: DataFrame, benefit: str, file_kinds: Sequence[str]
) -> DataFrame:
    scopes = files.groupBy(*SCOPE_KEYS).agg(
        expr("any(status != 'ok') AS has_failure"),
        array_except(string_array_literal(file_kinds), collect_set("file_kind")).alias(
            "absent_kinds"
        ),
    )
    status_expr = """CASE WHEN has_failure THEN 'rejected'
                     WHEN size(absent_kinds) > 0 THEN 'incomplete'
                     ELSE 'done' END AS status"""
    invoiced_scopes = scopes.filter(~array_contains("absent_kinds", benefit))
    reason_expr = "IF(has_failure, 'invalid_file', NULL) AS reason"
    return invoiced_scopes.selectExpr(
        *SCOPE_KEYS, status_expr, "absent_kinds", reason_expr
    )
