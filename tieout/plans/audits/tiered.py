"""The medical and vision audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.columns import select_report
from tieout.operators.copies import expand_copies, merge_extracts
from tieout.operators.matching import crosswalk_join_keys
from tieout.operators.ordering import issues_first
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.loads.extracts import clean_crosswalk
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import DEFAULT_PROFILES, Profiles, TieredProfile
from tieout.schemas import SCOPE_KEYS
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

_COST_SPLIT_COLUMNS = (
    "is_retro",
    "is_cobra",
    "cost",
    "ee_cost",
    "er_cost",
    "gl_ee",
    "gl_er",
)


def medical_premium_split(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Split each medical line into employee and employer shares, with a ledger code for each.

    Shares come from the rate matching the billed amount, negated for a refund. On the COBRA
    account the member pays in full. Any account but the employer's own posts to the COBRA code.
    """
    member_cols = ("ssn", "subscriber_full_name", "account_name_detail")
    output_cols = (*member_cols, "coverage_month", "tier", "contract_size", "activity")
    lines = Reconciliation(open_tables(spark, data), profiles.medical).split_lines(
        *output_cols
    )
    return expand_copies(select_report(lines, (*output_cols, *_COST_SPLIT_COLUMNS)))


def vision_premium_split(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Split each vision line into employee and employer shares, with a ledger code for each.

    Shares come from the rate matching the billed amount, negated for a refund. COBRA lines are
    split in the same way, but their employer share posts to the COBRA code.
    """
    output_cols = ("subscriber_name", "tier")
    lines = Reconciliation(open_tables(spark, data), profiles.vision).split_lines(
        *output_cols
    )
    return expand_copies(select_report(lines, (*output_cols, *_COST_SPLIT_COLUMNS)))


def medical_bill_audit(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Check every medical invoice line against payroll, enrollment and the employee master.

    A line appears once per combination of matching rows. Retro, COBRA and terminated employees'
    lines are labeled as such; the others pass if the payroll total is within a cent of their cost.
    """
    return _bill_report(open_tables(spark, data), profiles.medical)


def vision_bill_audit(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Identify vision subscribers by name, and check every line against the employer's records.

    Lines are classified as in the medical audit, but the amounts must match exactly.
    """
    return _bill_report(open_tables(spark, data), profiles.vision)


def medical_enrollment_audit(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Check that everyone enrolled in medical is billed at their tier, listing issues first.

    The census drives the join, so the audit finds enrolled members the carrier has not billed.
    A missing tier on either side is an issue.
    """
    return _enrollment_report(open_tables(spark, data), profiles.medical)


def vision_enrollment_audit(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Check that everyone enrolled in vision is billed at their tier, listing issues first.

    Lines are joined to employees through the crosswalk, so a name missing from it is reported as
    an enrolled member who is not billed.
    """
    return _enrollment_report(open_tables(spark, data), profiles.vision)


def unmatched_subscribers(spark: SparkSession, data: Data) -> DataFrame:
    """List the billed vision subscribers that have no employee number in the crosswalk.

    Their lines cannot be compared with payroll until the crosswalk is updated. `reason` says
    whether the entry is missing or blank, and `billed` is the subscriber's total for the scope.
    """
    tables = open_tables(spark, data)
    lines = merge_extracts(
        clean_vision_lines(tables["vision_sheets"]), "subscriber_name", "cost"
    )
    subscribers = lines.groupBy(*SCOPE_KEYS, "subscriber_name").agg(
        weighted_count().alias("bill_lines"), weighted_sum("cost").alias("billed")
    )
    unmatched = unmatched_members(
        subscribers, clean_crosswalk(tables["subscriber_crosswalk"])
    )
    return select_report(
        unmatched, ("subscriber_name", "reason", "bill_lines", "billed")
    )


def unmatched_members(subscribers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return subscribers with no crosswalk entry or a null employee number, with a `reason`."""
    join_keys = crosswalk_join_keys(crosswalk)
    entries = crosswalk.groupBy(*join_keys).agg(
        expr("any(employee_number IS NULL) AS has_blank")
    )
    unmatched = subscribers.join(entries, join_keys, "left").filter(
        "has_blank IS NOT FALSE"
    )
    return unmatched.withColumn(
        "reason", expr("IF(has_blank, 'blank_number', 'no_entry')")
    )


def _bill_report(tables: Tables, profile: TieredProfile) -> DataFrame:
    reconciliation = Reconciliation(tables, profile)
    report = select_report(reconciliation.bill_audit(), profile.bill_audit_layout)
    return expand_copies(report, spread=reconciliation.has_large_groups())


def _enrollment_report(tables: Tables, profile: TieredProfile) -> DataFrame:
    audit = issues_first(
        materialize(Reconciliation(tables, profile).enrollment_audit())
    )
    report = select_report(audit, ("line_no", *profile.enrollment_audit_layout))
    return expand_copies(report, numbered="line_no")
