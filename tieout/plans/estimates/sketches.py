"""Statistics across all employers, computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tieout.functions.money import variance
from tieout.operators.columns import drop_null_rows
from tieout.plans.audits.life import matched_amounts
from tieout.plans.loads.extracts import clean_payroll
from tieout.plans.variances.members import member_variance
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import MONEY_TYPE
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

# 2^15 registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_covered_members(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Estimate the number of distinct members paying for each benefit, by month and overall.

    Each benefit and month gets one HyperLogLog sketch; the subtotals are unions of those.
    """
    payroll = clean_payroll(
        open_tables(spark, data)["payroll_deductions"], *profiles.all
    )
    return (
        drop_null_rows(payroll, "ssn")
        .groupBy("benefit", "bill_month")
        .agg(hll_sketch_agg(xxhash64("ssn"), _REGISTER_BITS).alias("sketch"))
        .cube("benefit", "bill_month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("members"))
    )


def approx_variance_quantiles(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Estimate quantiles of absolute medical billing variances, to set review thresholds.

    Returns one row per month and status (overbilled or underbilled) across all employers. The
    quantiles are observed values, not interpolated; the count and the maximum are exact.
    """
    abs_variance = F.abs("variance")
    summary = (
        member_variance(spark, data, profiles)
        .filter("status IN ('overbilled', 'underbilled')")
        .groupBy("bill_month", "status")
        .agg(
            count("*").alias("members"),
            percentile_approx(
                abs_variance, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("q"),
            F.max(abs_variance).alias("largest"),
        )
    )
    quantiles = (f"q[{i}] AS {name}" for i, name in enumerate(_QUANTILES))
    return summary.selectExpr("bill_month", "status", "members", *quantiles, "largest")


def approx_frequent_variances(
    spark: SparkSession,
    data: Data,
    at_least_one_in: int = 200,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Find the most frequent life premium variances, each of which suggests an incorrect rate.

    Counts can be exact because they are combined map-side and only the frequent ones are returned.
    """
    difference = variance("invoice_sum", "payroll_total").cast(MONEY_TYPE)
    counts = materialize(
        matched_amounts(open_tables(spark, data), profiles.life)
        .filter(F.abs(difference) > profiles.life.tolerance)
        .groupBy("coverage", difference.alias("difference"))
        .agg(F.sum("copies").alias("occurrences"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(f"occurrences * {at_least_one_in} >= total_rows")
