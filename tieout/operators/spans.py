"""Group consecutive months into spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieout.functions.dates import month_index
from tieout.operators.skew import join_aggregate


def month_spans(
    months: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate consecutive months into spans per key. Expects one row per key and `bill_month`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("bill_month"))
    return (
        months.withColumn("span", month_index("bill_month") - row_number)
        .groupBy(*keys, "span")
        .agg(
            F.min("bill_month").alias("first_month"),
            F.max("bill_month").alias("last_month"),
            count("*").cast("int").alias("months"),
            *aggregates,
        )
        .drop("span")
    )


def mark_open(spans: DataFrame, months: DataFrame) -> DataFrame:
    """Add `is_open`: whether a span reaches its employer's latest `bill_month` in `months`."""
    latest_months = months.groupBy("employer_id").agg(
        F.max("bill_month").alias("latest")
    )
    joined = join_aggregate(spans, latest_months, ["employer_id"])
    return joined.selectExpr("* EXCEPT (latest)", "last_month = latest AS is_open")
