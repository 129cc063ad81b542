"""Exact medians for small arrays and for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barlane.functions.sql import to_aliased_columns

_SKETCH_ACCURACY = 10_000
# Several times the sketch's maximum rank error, so the bounds always contain the middle values.
_MEDIAN_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def array_median(values: str) -> str:
    """Return an expression for the median of an array of doubles; null if the array is empty."""
    sorted_values = f"sort_array({values})"
    size = f"array_size({values})"
    lower = f"get({sorted_values}, int(({size} - 1) / 2))"
    upper = f"get({sorted_values}, int({size} / 2))"
    return f"({lower} / 2 + {upper} / 2)"


def with_daily_median(df: DataFrame, column: str) -> DataFrame:
    """Add `median`, the exact median of `column` for each `date`. Reads `df` three times.

    Spark's `median` keeps a count for each distinct value of a group in one task. To limit that
    state, a quantile sketch first finds bounds around the median, and values are clamped to them.
    This preserves the median while leaving about a thousandth of the distinct values. The
    broadcast tables have one row per calendar day, and `df` itself is never shuffled.
    """
    quantiles = (
        f"array({0.5 - _MEDIAN_QUANTILE_MARGIN}D, {0.5 + _MEDIAN_QUANTILE_MARGIN}D)"
    )
    bounds = df.groupBy("date").agg(
        *to_aliased_columns(
            _ends=f"percentile_approx({column}, {quantiles}, {_SKETCH_ACCURACY})"
        )
    )
    medians = (
        df.join(broadcast(bounds), "date")
        .groupBy("date")
        .agg(
            *to_aliased_columns(
                median=f"median(least(greatest({column}, _ends[0]), _ends[1]))"
            )
        )
    )
    return df.join(broadcast(medians), "date")
