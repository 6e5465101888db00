"""Aggregates that follow accounting conventions: nulls are ignored and an empty total is 0.

Amounts and conditions are SQL expressions. The `weighted_*` aggregates weight each row by its
duplicate count in `copies` (see `tieout.operators.copies`).
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tieout.schemas import MONEY_TYPE


def sum_money(amount: str, condition: str = "true") -> Column:
    """Return the signed sum of `amount` over rows matching `condition`."""
    return _sum_cents(f"bigint(({amount}) * 100)", condition)


def weighted_sum(amount: str, condition: str = "true") -> Column:
    """Sum amounts like `sum_money`, weighting each row by `copies`."""
    return _sum_cents(f"bigint(({amount}) * 100) * copies", condition)


def weighted_count(condition: str = "true") -> Column:
    """Count rows matching `condition`, weighting each row by `copies`."""
    return expr(f"coalesce(sum(IF({condition}, copies, 0)), 0)")


def count_rows_and_issues(prefix: str) -> list[Column]:
    """Return weighted audit row and issue counts as `<prefix>_rows` and `<prefix>_issues`."""
    return [
        weighted_count().alias(f"{prefix}_rows"),
        weighted_count("audit LIKE 'Issue%'").alias(f"{prefix}_issues"),
    ]


def _sum_cents(cents: str, condition: str) -> Column:
    """Sum integer cents into an exact amount, avoiding Spark's slow high-precision decimal sum."""
    return expr(
        f"CAST(coalesce(sum(IF({condition}, {cents}, 0)), 0) * 0.01 AS {MONEY_TYPE})"
    )
