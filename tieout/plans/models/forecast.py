"""Short-term medical premium forecasts for budgeting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    expr,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
)

from tieout.functions.dates import months_apart
from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.copies import merge_extracts
from tieout.plans.loads.medical import clean_medical_lines
from tieout.schemas import SCOPE_KEYS
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

# A total that deviates from the median of the last three by more than this fraction is an outlier,
# such as a mistyped premium.
_OUTLIER_THRESHOLD = 0.5
# Maps each output column to (quantile of the relative backtest errors, default error to use when
# no backtest errors are available).
_ERROR_QUANTILES = {"forecast": (0.5, 0.0), "low": (0.1, -0.1), "high": (0.9, 0.1)}
# Small employers are more volatile, so errors are pooled into three bands by invoice line count.
_SIZE_BAND = (
    "CASE WHEN bill_lines < 8 THEN 0 WHEN bill_lines < 25 THEN 1 ELSE 2 END AS band"
)


def premium_forecast(
    spark: SparkSession,
    data: Data,
    from_month: dt.date = dt.date(2024, 7, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each employer's medical premiums from `from_month`, with an 80% prediction interval.

    Each employer's latest level is carried forward. Backtesting this rule across all employers
    gives errors by size band and forecast horizon, which determine the drift and the interval.
    `actual` is the month's billed total, if available, and is not an input to the forecast.
    """
    lines = clean_medical_lines(open_tables(spark, data)["medical_invoice"]).filter(
        "NOT is_retro"
    )
    totals = materialize(
        merge_extracts(lines, "cost")
        .groupBy(*SCOPE_KEYS)
        .agg(weighted_sum("cost").alias("actual"), weighted_count().alias("bill_lines"))
    )
    history = totals.filter(col("bill_month") < from_month)
    levels = _estimate_levels(history)
    forecast_months = (
        levels.groupBy("employer_id")
        .agg(F.max(struct("as_of", "band", "level")).alias("latest"))
        .selectExpr(
            "employer_id", "latest.*", f"explode(sequence(0, {months - 1})) AS step"
        )
        .withColumn("bill_month", add_months(lit(from_month), "step"))
        .withColumn("ahead", least(months_apart("bill_month", "as_of"), lit(months)))
    )
    estimate_exprs = (
        f"level + abs(level) * coalesce({name}, {default}) AS {name}"
        for name, (_, default) in _ERROR_QUANTILES.items()
    )
    # Small enough to broadcast: one row per size band and forecast horizon.
    errors = broadcast(_backtest_errors(levels, history, months))
    return (
        forecast_months.join(errors, ["band", "ahead"], "left")
        .join(totals, list(SCOPE_KEYS), "left")
        .selectExpr(*SCOPE_KEYS, "actual", *estimate_exprs)
    )


def _estimate_levels(totals: DataFrame) -> DataFrame:
    """Estimate each employer's monthly `level`: the total, or the rolling median for outliers."""
    window = Window.partitionBy("employer_id").orderBy("bill_month").rowsBetween(-2, 0)
    level = (
        f"IF(abs(actual - median) > {_OUTLIER_THRESHOLD} * abs(median), median, actual)"
    )
    return (
        totals.withColumn("recent", sort_array(collect_list("actual").over(window)))
        .selectExpr("*", "IF(size(recent) = 3, recent[1], actual) AS median")
        .selectExpr(
            "employer_id",
            "bill_month AS as_of",
            _SIZE_BAND,
            f"double({level}) AS level",
        )
    )


def _backtest_errors(levels: DataFrame, totals: DataFrame, months: int) -> DataFrame:
    error = expr("(double(actual) - level) / abs(level)")
    return (
        levels.filter("level != 0")
        .selectExpr("*", f"explode(sequence(1, {months})) AS ahead")
        .withColumn("bill_month", add_months("as_of", "ahead"))
        .join(totals, list(SCOPE_KEYS))
        .groupBy("band", "ahead")
        .agg(
            *(
                percentile_approx(error, q).alias(name)
                for name, (q, _) in _ERROR_QUANTILES.items()
            )
        )
    )
