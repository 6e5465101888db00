"""Enrollment spans and the lag between enrollment and the carrier's first bill."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from tieout.functions.dates import months_apart
from tieout.operators.columns import drop_null_rows
from tieout.operators.skew import join_aggregate
from tieout.operators.spans import mark_open, month_spans
from tieout.plans.loads.extracts import clean_census
from tieout.plans.loads.medical import clean_medical_lines
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import EMPLOYEE_KEYS, PERSON_KEYS
from tieout.sources.tables import Data, open_tables


def enrollment_spans(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Collapse the monthly census snapshots into spans of continuous enrollment at one tier.

    Any month without the election ends a span, even if its entire snapshot is missing. A span is
    open if it extends to the employer's latest snapshot.
    """
    census = clean_census(open_tables(spark, data)["benefit_census"], *profiles.tiered)
    election_keys = [*EMPLOYEE_KEYS, "benefit", "benefit_option"]
    enrolled_months = (
        drop_null_rows(census, *election_keys)
        .select(*election_keys, "bill_month")
        .distinct()
    )
    return mark_open(month_spans(enrolled_months, election_keys), census)


def enrollment_billing_lag(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Measure how many months each medical carrier takes to start billing a new enrollment.

    Members in an employer's first census snapshot are treated as already enrolled and excluded.
    """
    tables = open_tables(spark, data)
    census = clean_census(tables["benefit_census"], profiles.medical)
    start_months = census.groupBy(*PERSON_KEYS).agg(F.min("bill_month").alias("start"))
    first_snapshots = census.groupBy("employer_id").agg(
        F.min("bill_month").alias("first_list")
    )
    new_enrollments = join_aggregate(
        start_months, first_snapshots, ["employer_id"]
    ).filter("ssn IS NOT NULL AND start > first_list")
    billed_months = (
        clean_medical_lines(tables["medical_invoice"])
        .filter("NOT is_retro")
        .groupBy(*PERSON_KEYS)
        .agg(collect_set("bill_month").alias("billed"))
    )
    carrier_total = F.sum("enrollments").over(Window.partitionBy("medical_carrier"))
    return (
        new_enrollments.join(tables["employers"], "employer_id")
        .join(billed_months, list(PERSON_KEYS), "left")
        .withColumn(
            "first_bill", expr("array_min(filter(billed, month -> month >= start))")
        )
        .groupBy(
            "medical_carrier", months_apart("first_bill", "start").alias("lag_months")
        )
        .agg(count("*").alias("enrollments"))
        .withColumn("share", col("enrollments") / carrier_total)
    )
