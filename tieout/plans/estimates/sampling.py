"""Monetary unit sampling of invoice lines for auditors."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.operators.copies import expand_copies, merge_extracts, sum_copies
from tieout.operators.skew import add_preceding_total
from tieout.plans.loads.medical import clean_medical_lines
from tieout.schemas import MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

_SORT_COLUMNS = ("bill_month", "ssn", "cost")


def monetary_unit_sample(
    spark: SparkSession,
    data: Data,
    first_point: Decimal = Decimal(12_500),
    interval: Decimal = Decimal(25_000),
) -> DataFrame:
    """Draw a deterministic sample of medical lines, with probability proportional to amount.

    Absolute costs are accumulated per employer in month, SSN and cost order. A line is selected if
    its range contains one of the evenly spaced sampling points. Duplicate lines form one block,
    within which the selected lines are found arithmetically. All positions are in cents.
    """
    first_cents = int(first_point * 100)
    interval_cents = int(interval * 100)
    if not 0 < first_cents <= interval_cents:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_points_up_to(position: str) -> str:
        return f"(({position}) + {interval_cents - first_cents}) DIV {interval_cents}"

    lines = clean_medical_lines(open_tables(spark, data)["medical_invoice"]).filter(
        "cost != 0"
    )
    blocks = sum_copies(
        merge_extracts(lines, "ssn", "cost"), *SCOPE_KEYS, "ssn", "cost"
    )
    blocks = materialize(blocks.selectExpr("*", "bigint(abs(cost) * 100) AS size"))
    sample_count = (
        f"least(copies, {count_points_up_to('start + size * copies')} - passed)"
    )
    sampled_blocks = (
        add_preceding_total(blocks, "start", "size", ["employer_id"], _SORT_COLUMNS)
        .selectExpr("*", f"{count_points_up_to('start')} AS passed", "0L AS draw_no")
        .withColumn("copies", expr(sample_count))
        .filter("copies > 0")
    )
    # Lines at least as large as the interval are always selected. Smaller ones get one point each.
    sampling_point = f"{first_cents} + (passed + draw_no) * {interval_cents}"
    line_in_block = f"IF(size >= {interval_cents}, draw_no, ({sampling_point} - start - 1) DIV size) + 1"
    end_position = expr(f"start + ({line_in_block}) * size")
    sampled_lines = expand_copies(sampled_blocks, numbered="draw_no").withColumn(
        "stop", end_position
    )
    return sampled_lines.selectExpr(
        "employer_id",
        f"CAST(stop * 0.01 AS {MONEY_TYPE}) AS running_total",
        "bill_month",
        "ssn",
        "cost",
        f"{count_points_up_to('stop')} - {count_points_up_to('stop - size')} AS hits",
    )
