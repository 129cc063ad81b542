"""Trading calendar helpers. The calendar has one row per day, so it is small at any data volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame

from barlane.functions.sql import literal


def numbered_trading_days(
    calendar: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Return each trading `date`, its zero-based `day_no` and the count of trading `days_after`."""
    return (
        _collect_sorted_trading_days(calendar, end_date)
        .selectExpr(
            "posexplode(days) AS (day_no, date)", "array_size(days) AS all_days"
        )
        .selectExpr("date", "day_no", "all_days - day_no - 1 AS days_after")
    )


def trading_days_array(calendar: DataFrame, end_date: date | None = None) -> Column:
    """Return the sorted array of trading days as a scalar subquery, usable with any DataFrame."""
    return _collect_sorted_trading_days(calendar, end_date).scalar()


def trading_days(calendar: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return the `date` of each trading day, up to and including `end_date` if given."""
    days = calendar.filter("is_trading").selectExpr("cal_date AS date")
    return days if end_date is None else days.filter(f"date <= {literal(end_date)}")


def _collect_sorted_trading_days(
    calendar: DataFrame, end_date: date | None
) -> DataFrame:
    return trading_days(calendar, end_date).selectExpr(
        "sort_array(collect_set(date)) AS days"
    )
