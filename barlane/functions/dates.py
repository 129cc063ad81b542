"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from barlane.functions.sql import literal
from barlane.schemas import LOOKBACK_DAYS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

NO_DATE = "none"


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def holds(self, date_expr: str) -> str:
        """Build a predicate that checks whether `date_expr` is within the range."""
        return f"{date_expr} >= {literal(self.first)} AND {date_expr} <= {literal(self.last)}"

    def months(self) -> list[str]:
        """Return the `month_label` of every month that overlaps the range."""
        days = (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return sorted({day.isoformat()[:7] for day in days})


def get_lookback_range(
    as_of: date | None = None, days: int = LOOKBACK_DAYS
) -> DateRange:
    """Return the range from `days` days before `as_of` through `as_of` (default: today)."""
    if days < 0:
        raise ValueError(f"lookback days must not be negative, got {days}")
    end_date = as_of or date.today()
    return DateRange(end_date - timedelta(days), end_date)


def timestamp_literal(timestamp: datetime) -> str:
    """Build a SQL timestamp literal. `timestamp` must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP_LTZ'{timestamp.isoformat()}'"


def parse_strict_date(string_expr: str) -> str:
    """Parse `string_expr` as a strict yyyy-MM-dd date. Invalid input evaluates to null."""
    pattern = literal(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
    return f"if({string_expr} RLIKE {pattern}, try_cast({string_expr} AS date), NULL)"


def floor_div(value: str, divisor: int) -> str:
    """Divide an integer expression by `divisor`, rounding toward negative infinity."""
    return f"(({value}) - pmod({value}, {divisor})) DIV {divisor}"


def utc_date(timestamp_expr: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({timestamp_expr})', MICROS_PER_DAY)}))"


def week_start(date_expr: str) -> str:
    """Truncate `date_expr` to the Monday of its week."""
    return f"trunc({date_expr}, 'WEEK')"


def month_start(date_expr: str) -> str:
    """Truncate `date_expr` to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def month_label(date_expr: str) -> str:
    """Format `date_expr` as yyyy-MM, or 'none' if it is null."""
    return (
        f"nvl(left(string({date_expr}), length(string({date_expr})) - 3), '{NO_DATE}')"
    )
