"""Premiums for terminated employees, whom the bill audit labels but does not flag as issues."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, lead, max_by, when

from tieout.functions.dates import months_apart
from tieout.functions.totals import weighted_sum, sum_money
from tieout.functions.verdicts import has_left
from tieout.operators.columns import union_by_name
from tieout.operators.copies import merge_extracts
from tieout.plans.loads.extracts import clean_crosswalk, clean_employees
from tieout.plans.loads.life import current_members, unpivot_life_premiums
from tieout.plans.loads.medical import active_medical_lines, clean_medical_lines
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import COVERAGES
from tieout.schemas import EMPLOYEE_KEYS, NAME, PERSON_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

# Standard maximum duration of COBRA coverage after termination.
COBRA_MONTHS = 18

STATUS_IN_EFFECT = (
    "listed_in <= bill_month AND (relisted_in IS NULL OR bill_month < relisted_in)"
)


def terminated_premium_recovery(spark: SparkSession, data: Data) -> DataFrame:
    """Sum the recoverable medical premiums for months after termination, net of credits.

    An employee counts as terminated if all their rows are marked as such in the latest employee
    master that includes them.
    """
    tables = open_tables(spark, data)
    terminations = (
        _monthly_employment_status(clean_employees(tables["employee_master"]))
        .groupBy(*PERSON_KEYS)
        .agg(max_by("termination_date", "bill_month").alias("termination_date"))
    )
    lines = clean_medical_lines(tables["medical_invoice"]).filter("NOT is_cobra")
    monthly_totals = (
        merge_extracts(lines, "ssn", "covered_month", "cost")
        .groupBy(*PERSON_KEYS, "covered_month")
        .agg(
            weighted_sum("cost", "cost > 0").alias("charges"),
            weighted_sum("-cost", "cost < 0").alias("credits"),
        )
    )
    return (
        monthly_totals.join(terminations, list(PERSON_KEYS))
        .filter("covered_month > termination_date")
        .groupBy(*PERSON_KEYS, "termination_date")
        .agg(
            count("*").alias("months"),
            sum_money("charges").alias("charged"),
            sum_money("credits").alias("credited"),
            sum_money("charges - credits").alias("unrecovered"),
        )
    )


def cobra_roster(
    spark: SparkSession, data: Data, limit_months: int = COBRA_MONTHS
) -> DataFrame:
    """List members on COBRA medical coverage and the amount billed past the coverage limit.

    The limit is `limit_months` after the termination month. `billed_past_limit` is null if there
    is no termination date.
    """
    tables = open_tables(spark, data)
    lines = clean_medical_lines(tables["medical_invoice"]).filter(
        "is_cobra AND NOT is_retro"
    )
    monthly_totals = (
        merge_extracts(lines.filter("ssn IS NOT NULL"), "ssn", "cost")
        .groupBy(*PERSON_KEYS, "bill_month")
        .agg(weighted_sum("cost").alias("cost"))
    )
    terminations = (
        clean_employees(tables["employee_master"])
        .filter("termination_date IS NOT NULL")
        .groupBy(*PERSON_KEYS)
        .agg(F.max("termination_date").alias("left_on"))
    )
    billed_past_limit = sum_money("cost", f"months_since > {limit_months}")
    return (
        monthly_totals.join(terminations, list(PERSON_KEYS), "left")
        .withColumn("months_since", months_apart("bill_month", "left_on"))
        .groupBy(*PERSON_KEYS)
        .agg(
            F.min("bill_month").alias("first_month"),
            F.max("bill_month").alias("last_month"),
            count("*").alias("months"),
            sum_money("cost").alias("billed"),
            F.max("left_on").alias("termination_date"),
            when(count("left_on") > 0, billed_past_limit).alias("billed_past_limit"),
        )
    )


def leavers_still_billed(spark: SparkSession, data: Data) -> DataFrame:
    """List employees terminated before the bill month who are still billed by any carrier.

    The result is the list of drop notices to send. COBRA lines are excluded. This is also the only
    check of the life bill against employment status. If an employee is missing from a month's
    employee master, their last known status is carried forward.
    """
    tables = open_tables(spark, data)
    member_keys = [*SCOPE_KEYS, "ssn"]
    employees = clean_employees(tables["employee_master"])
    terminations = materialize(
        employment_status_spans(employees).filter("termination_date IS NOT NULL")
    )
    employee_numbers = employees.selectExpr(
        *PERSON_KEYS, "bill_month AS listed_in", "employee_number"
    ).distinct()
    terminations_by_name = (
        terminations.join(employee_numbers, [*PERSON_KEYS, "listed_in"])
        .join(clean_crosswalk(tables["subscriber_crosswalk"]), list(EMPLOYEE_KEYS))
        .drop("employee_number")
        .distinct()
    )
    medical = merge_extracts(
        active_medical_lines(tables["medical_invoice"]), "ssn", "cost"
    )
    vision = clean_vision_lines(tables["vision_sheets"]).filter(
        "NOT is_retro AND NOT is_cobra"
    )
    vision = merge_extracts(vision, "subscriber_name", "cost")
    life = unpivot_life_premiums(
        current_members(tables["life_sheets"], "ssn", *COVERAGES)
    )
    charges = union_by_name(
        medical.withColumnRenamed("cost", "medical").join(
            terminations, list(PERSON_KEYS)
        ),
        vision.withColumnRenamed("cost", "vision").join(
            terminations_by_name, list(NAME)
        ),
        life.withColumnRenamed("amount", "life").join(terminations, list(PERSON_KEYS)),
    )
    post_termination_charges = charges.filter(
        f"{STATUS_IN_EFFECT} AND termination_date < bill_month"
    )
    totals = post_termination_charges.groupBy(*member_keys, "termination_date").agg(
        *(
            weighted_sum(benefit).alias(benefit)
            for benefit in ("medical", "vision", "life")
        )
    )
    return totals.filter("greatest(medical, vision, life) > 0")


def employment_status_spans(employees: DataFrame) -> DataFrame:
    """Return each SSN's status history, effective from `listed_in` to `relisted_in` (exclusive)."""
    next_listed_month = lead("bill_month").over(
        Window.partitionBy(*PERSON_KEYS).orderBy("bill_month")
    )
    spans = _monthly_employment_status(employees).withColumn(
        "relisted_in", next_listed_month
    )
    return spans.withColumnRenamed("bill_month", "listed_in")


def _monthly_employment_status(employees: DataFrame) -> DataFrame:
    """Per scope and SSN, set `is_leaver` and `termination_date` if all rows show a termination."""
    is_terminated = every(has_left())
    termination_date = when(is_terminated, F.max("termination_date")).alias(
        "termination_date"
    )
    return employees.groupBy(*SCOPE_KEYS, "ssn").agg(
        is_terminated.alias("is_leaver"), termination_date
    )
