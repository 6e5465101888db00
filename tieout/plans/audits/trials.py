"""Impact analysis for changes to profile codes and overrides before they are adopted."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tieout.functions.codes import map_tier
from tieout.functions.totals import count_rows_and_issues
from tieout.operators.columns import filter_benefit, union_by_name, add_constant_columns
from tieout.operators.copies import merge_extracts
from tieout.plans.audits.life import reconcile_life_under
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.loads.extracts import corrected_amounts
from tieout.profiles import (
    DEFAULT_PROFILES,
    TIERS,
    CoverageProfile,
    Profile,
    Profiles,
    TieredProfile,
)
from tieout.schemas import SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

# Also accepts the most common misspelled codes in `unmapped_code_report`, with no amount overrides.
LENIENT_PROFILES = DEFAULT_PROFILES.changed(
    medical={
        "deduction_codes": ("MED02", "med02"),
        "tier_codes": {"EE Plus Children": TIERS[1], "FAMILY": TIERS[3]},
        "amount_overrides": None,
    },
    vision={
        "deduction_codes": ("VIS01", "vis01"),
        "tier_codes": {"S+DEPS": TIERS[1], "fam": TIERS[3]},
    },
    life={"coverage_codes": {"ADDl3": "AD+D", "ADDl4": "AD+D"}},
)


def profile_change_impact(
    spark: SparkSession, data: Data, profiles: Profiles = LENIENT_PROFILES
) -> DataFrame:
    """Count the rows and issues of all five audits under the default and trial profiles.

    Unless `profiles` is given, the trial accepts common misspelled codes and overrides no amounts.
    """
    tables = open_tables(spark, data)
    sides = ("default", "trial")
    profile_pairs = zip(DEFAULT_PROFILES.all, profiles.all)
    jobs = [
        partial(_count_audits, tables, dict(zip(sides, pair))) for pair in profile_pairs
    ]
    metric_cols = [
        f"{side}_{metric}" for side in sides for metric in ("rows", "issues")
    ]
    reports = union_by_name(*run_concurrently(spark, *jobs)).groupBy(
        *SCOPE_KEYS, "report"
    )
    return reports.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_cols))


def _count_audits(tables: Tables, sides: dict[str, Profile]) -> DataFrame:
    """Count a benefit's audit rows and issues per profile, in one query to reuse input shuffles."""
    profiles = list(sides.values())
    if isinstance(profiles[0], CoverageProfile):
        life_recons = reconcile_life_under(tables, profiles)
        results = [{"coverage": recon.coverage_audit} for recon in life_recons]
    else:
        tiered_recons = (
            _MultiProfileReconciliation(tables, profile, profiles)
            for profile in profiles
        )
        results = [
            {"bill": recon.bill_audit(), "enrollment": recon.enrollment_audit()}
            for recon in tiered_recons
        ]
    counts = [
        add_constant_columns(
            df.groupBy(*SCOPE_KEYS).agg(*count_rows_and_issues(side)),
            report=f"{sides[side].benefit}_{name}_audit",
        )
        for side, audits in zip(sides, results)
        for name, df in audits.items()
    ]
    return materialize(union_by_name(*counts))


class _MultiProfileReconciliation(Reconciliation):
    """Merges the unmodified rows accepted by any of `all_profiles`, then applies its own profile.

    The plan up to the merge is the same for each profile, so a combined query shuffles them once.
    """

    def __init__(
        self,
        tables: Tables,
        profile: TieredProfile,
        all_profiles: Sequence[TieredProfile],
    ):
        codes = tuple(
            dict.fromkeys(code for p in all_profiles for code in p.deduction_codes)
        )
        tiers = {code: code for p in all_profiles for code in p.tier_codes}
        combined_profile = replace(
            profile, deduction_codes=codes, tier_codes=tiers, amount_overrides={}
        )
        super().__init__(tables, combined_profile)
        self._own = profile

    def _merge(
        self, df: DataFrame, keys: Sequence[str], selected_cols: set[str]
    ) -> DataFrame:
        required_cols = {"deduction_benefit_code", *selected_cols} - {"benefit"}
        passthrough_cols = [name for name in df.columns if name in required_cols]
        merged = merge_extracts(
            df, *dict.fromkeys([*keys, "benefit"]), carried=passthrough_cols
        )
        if "deduction_benefit_code" in passthrough_cols:
            merged = filter_benefit(merged, *self._own.deduction_codes)
        if "payroll_total" in passthrough_cols:
            merged = merged.withColumns(corrected_amounts(self._own))
        if "tier" in passthrough_cols:
            merged = merged.withColumn("tier", map_tier("tier", self._own))
        return merged
