"""Estimate rates for salary-based life premiums, which have no rate card."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tieout.functions.totals import weighted_count
from tieout.operators.copies import merge_extracts
from tieout.operators.matching import resolve_by_ssn
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_employees
from tieout.plans.loads.life import current_members, unpivot_life_premiums
from tieout.profiles import SALARY_COVERAGES
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

_WEEKS_PER_YEAR = 52


def life_rate_fit(
    spark: SparkSession, data: Data, outlier_threshold: float = 0.5
) -> DataFrame:
    """Estimate the rate per thousand of annual pay by employer and coverage, and count outliers.

    The rate is the slope of a least-squares fit through the origin. A line is an outlier if its
    residual, as a fraction of the fitted premium, exceeds `outlier_threshold` in absolute value.
    """
    tables = open_tables(spark, data)
    policy_keys = ["employer_id", "coverage"]
    annual_pay = f"double(hourly_pay_rate) * scheduled_work_hours * {_WEEKS_PER_YEAR}"
    salaries = clean_employees(tables["employee_master"]).selectExpr(
        "*", f"{annual_pay} / 1000 AS pay"
    )
    # Spark orders NaN above infinity, so this filter also drops NaN.
    salaries = merge_extracts(
        salaries.filter("pay > 0 AND pay < double('inf')"), "ssn", "pay"
    )
    members = current_members(tables["life_sheets"], "ssn", *SALARY_COVERAGES)
    points = unpivot_life_premiums(resolve_by_ssn(members, salaries))
    points = materialize(
        points.selectExpr(*policy_keys, "pay", "double(amount) AS premium", "copies")
    )
    rates = points.groupBy(*policy_keys).agg(
        expr("try_divide(sum(copies * pay * premium), sum(copies * pay * pay)) AS rate")
    )
    is_outlier = f"abs(premium - rate * pay) > {outlier_threshold} * abs(rate * pay)"
    return (
        join_aggregate(points, rates, policy_keys)
        .groupBy(*policy_keys)
        .agg(
            weighted_count().alias("points"),
            F.max("rate").alias("rate"),
            weighted_count(is_outlier).alias("outliers"),
        )
    )
