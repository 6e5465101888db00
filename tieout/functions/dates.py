"""Bill month arithmetic, date parsing and date formatting for reports."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit, regexp_replace, when

_PERIOD_FORMAT = "MM-yyyy"


def month_index(column: str) -> Column:
    """Convert a date to a sequential month index."""
    return expr(f"year({column}) * 12 + month({column})")


def months_apart(end_date: str, start_date: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return month_index(end_date) - month_index(start_date)


def parse_month(text: Column) -> Column:
    """Parse a strict MM/YYYY string to the first day of that month, or null if invalid."""
    is_valid = text.rlike(r"\A(0[1-9]|1[0-2])/(?!0000)[0-9]{4}\z")
    return when(
        is_valid, regexp_replace(text, "(..)/(....)", "$2-$1-01").try_cast("date")
    )


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string to a date, or null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def is_late_arrival() -> Column:
    """Return whether a row was received after the end of its bill month."""
    return expr("CAST(received_at AS date) > last_day(bill_month)")


def format_period(month_label: str | None = None) -> Column:
    """Format the bill month as MM-YYYY, or return `month_label` if provided."""
    return (
        lit(month_label) if month_label else date_format("bill_month", _PERIOD_FORMAT)
    )


def format_posting_date(run_date: dt.date) -> str:
    """Format the run date as M/D/YYYY without zero padding, as the ledger import requires."""
    return f"{run_date.month}/{run_date.day}/{run_date.year}"


def format_termination_month(column: Column | str) -> Column:
    """Format a termination date as MM-YYYY, or `unknown` if null."""
    return coalesce(date_format(column, _PERIOD_FORMAT), lit("unknown"))
