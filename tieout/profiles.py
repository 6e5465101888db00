"""Per-benefit configuration: codes, member key, tolerance and report layout."""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from pathlib import Path

# Coverage tiers, as named in the benefit census.
TIERS = (
    "Employee Only",
    "Employee + Child(ren)",
    "Employee + Spouse/DP",
    "Employee + Family",
)

# The premium columns of the life report, in report order. The first three are salary-based.
COVERAGES = ("LIFE", "AD+D", "LTD", "V LIFE", "V AD+D", "VS LIFE", "VS AD+D", "VC LIFE")
SALARY_COVERAGES = COVERAGES[:3]
# The remaining coverages are voluntary and employee-paid.
EMPLOYER_PAID_COVERAGES = COVERAGES[:3]

ONE_CENT = Decimal("0.01")

# Columns included in every bill audit, after the invoice-specific columns.
PAYROLL_DETAIL_COLUMNS = ("employee_amount", "employer_amount", "payroll_total")
EMPLOYEE_DETAIL_COLUMNS = (
    "employment_status",
    "employee_type",
    "salary_or_hourly",
    "full_part_time",
    "deduction_benefit_group",
    "scheduled_work_hours",
    "job_code",
    "job_title",
    "pay_group",
    "org_level_1_code",
    "org_level_1",
    "org_level_2_code",
    "org_level_2",
    "last_hire_date",
    "termination_date",
)
AUDIT_RESULT_COLUMNS = ("audit", "comments")


@dataclass(frozen=True)
class TieredProfile:
    """Configuration for a benefit priced by tier, split by a rate card and posted to the ledger."""

    benefit: str
    deduction_codes: tuple[str, ...]
    member_key: str
    tier_codes: Mapping[str, str]
    tolerance: Decimal
    has_cobra_account: bool
    keep_zero_postings: bool
    bill_columns: tuple[str, ...]
    enrollment_columns: tuple[str, ...]
    amount_overrides: Mapping[str, Mapping[Decimal, Decimal]] = field(
        default_factory=dict
    )

    @property
    def bill_audit_layout(self) -> tuple[str, ...]:
        share_cols = ("ee_cost", "er_cost")
        return (
            *self.bill_columns,
            *PAYROLL_DETAIL_COLUMNS,
            *EMPLOYEE_DETAIL_COLUMNS,
            *share_cols,
            *AUDIT_RESULT_COLUMNS,
        )

    @property
    def enrollment_audit_layout(self) -> tuple[str, ...]:
        enrollee_cols = (
            "employee_number",
            "employee_name",
            "deduction_benefit_long",
            "benefit_option",
        )
        return (*enrollee_cols, *self.enrollment_columns, *AUDIT_RESULT_COLUMNS)


@dataclass(frozen=True)
class CoverageProfile:
    """Configuration for a benefit billed and reconciled against payroll per coverage."""

    benefit: str
    coverage_codes: Mapping[str, str]
    tolerance: Decimal

    @property
    def deduction_codes(self) -> tuple[str, ...]:
        return tuple(self.coverage_codes)


Profile = TieredProfile | CoverageProfile

MEDICAL = TieredProfile(
    benefit="medical",
    deduction_codes=("MED02",),
    member_key="ssn",
    tier_codes=dict(
        zip(("EE Only", "EE Plus Child", "EE Plus Spouse", "Family"), TIERS)
    ),
    tolerance=ONE_CENT,
    has_cobra_account=True,
    keep_zero_postings=False,
    bill_columns=(
        "coverage_month",
        "employee_number",
        "ssn",
        "subscriber_full_name",
        "account_name_detail",
        "tier",
        "contract_size",
        "cost",
        "activity",
        "deduction_benefit_long",
    ),
    enrollment_columns=("tier", "contract_size", "coverage_month"),
    # Two amounts that payroll is known to round down by one cent.
    amount_overrides={
        "employer_amount": {Decimal("593.84"): Decimal("593.85")},
        "payroll_total": {Decimal("733.12"): Decimal("733.13")},
    },
)

VISION = TieredProfile(
    benefit="vision",
    deduction_codes=("VIS01",),
    member_key="employee_number",
    tier_codes=dict(zip(("S", "S+DEP", "2P", "FAM"), TIERS)),
    tolerance=Decimal(0),
    has_cobra_account=False,
    keep_zero_postings=True,
    bill_columns=(
        "employee_number",
        "ssn",
        "subscriber_name",
        "tier",
        "cost",
        "activity",
        "benefit_option",
    ),
    enrollment_columns=("tier",),
)

LIFE = CoverageProfile(
    benefit="life",
    # Maps each payroll deduction code to its coverage.
    coverage_codes={
        "LIFL1": "LIFE",
        "LIFL2": "LIFE",
        "LIFL3": "LIFE",
        "LIFL4": "LIFE",
        "ADDL1": "AD+D",
        "ADDL2": "AD+D",
        "ADDL3": "AD+D",
        "ADDL4": "AD+D",
        "LTDL": "LTD",
        "LIFLE": "V LIFE",
        "ADDLE": "V AD+D",
        "LIFLS": "VS LIFE",
        "ADDLS": "VS AD+D",
        "LIFLC": "VC LIFE",
    },
    tolerance=ONE_CENT,
)

TIERED_PROFILES = (MEDICAL, VISION)


@dataclass(frozen=True)
class Profiles:
    """The profiles for all three benefits, accepted by every job that needs benefit configuration."""

    medical: TieredProfile = MEDICAL
    vision: TieredProfile = VISION
    life: CoverageProfile = LIFE

    def __post_init__(self):
        code_counts = Counter(
            code for profile in self.all for code in set(profile.deduction_codes)
        )
        if duplicates := sorted(
            code for code, count in code_counts.items() if count > 1
        ):
            raise ValueError(
                f"A deduction code belongs to one benefit only: {', '.join(duplicates)}"
            )

    @property
    def tiered(self) -> tuple[TieredProfile, ...]:
        return self.medical, self.vision

    @property
    def all(self) -> tuple[Profile, ...]:
        return *self.tiered, self.life

    def changed(self, **overrides: Mapping) -> "Profiles":
        """Return a copy of these profiles with per-benefit field overrides applied.

        Mapping fields such as `tier_codes` are merged: entries are added or replaced, or removed if
        set to None. Passing None for a whole mapping clears it. Any other field is replaced.
        """
        profiles = {
            name: _apply_overrides(getattr(self, name), fields)
            for name, fields in overrides.items()
        }
        return replace(self, **profiles)

    @staticmethod
    def read(path: str) -> "Profiles":
        """Read overrides from a JSON file (one object per benefit) and apply them to the defaults."""
        return Profiles().changed(
            **json.loads(Path(path).read_text("utf-8"), parse_float=Decimal)
        )


DEFAULT_PROFILES = Profiles()


def benefit_codes(*profiles: Profile) -> dict[str, str]:
    """Map each deduction code to its benefit."""
    return {
        code: profile.benefit
        for profile in profiles
        for code in profile.deduction_codes
    }


def _apply_overrides(profile: Profile, overrides: Mapping) -> Profile:
    fields = {}
    for name, override in overrides.items():
        current = getattr(profile, name)
        if name == "amount_overrides" and override:
            override = {
                column: amounts and _to_decimal_mapping(amounts)
                for column, amounts in override.items()
            }
        if isinstance(current, Mapping):
            fields[name] = _patch_mapping(current, override)
        elif isinstance(current, tuple):
            fields[name] = (override,) if isinstance(override, str) else tuple(override)
        else:
            fields[name] = type(current)(override)
    return replace(profile, **fields)


def _to_decimal_mapping(amounts: Mapping) -> dict:
    return {
        Decimal(str(old)): None if new is None else Decimal(str(new))
        for old, new in amounts.items()
    }


def _patch_mapping(current: Mapping, overrides: Mapping | None) -> dict:
    patched = {} if overrides is None else dict(current)
    for key, override in (overrides or {}).items():
        is_nested = isinstance(override, Mapping)
        patched[key] = (
            _patch_mapping(current.get(key, {}), override) if is_nested else override
        )
    return {key: value for key, value in patched.items() if value not in (None, {})}
