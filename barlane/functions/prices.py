"""Price predicates. Spark sorts NaN above infinity and treats it as equal to itself."""

from __future__ import annotations

from collections.abc import Iterable

from barlane.functions.sql import all_of, any_of, comma_separated
from barlane.schemas import PRICES

PRICE_STRUCT = f"struct({comma_separated(PRICES)})"
HAS_BAR_KEY = "symbol IS NOT NULL AND date IS NOT NULL"
RELATIVE_RANGE = "abs(high - low) / close"


def is_finite(price: str) -> str:
    """Check that `price` is neither NaN nor infinite; null for null input."""
    return f"abs({price}) < double('infinity')"


def is_positive(price: str) -> str:
    """Check that `price` is finite and positive; null for null input."""
    return f"{price} > 0 AND {price} < double('infinity')"


def all_positive(prices: Iterable[str] = PRICES) -> str:
    """Check that all `prices` are finite and positive."""
    return all_of(is_positive(price) for price in prices)


# Data quality rules that flag a stored row as an invalid bar.
DEFECT_RULES = {
    "null_key": f"NOT ({HAS_BAR_KEY})",
    "null_price": any_of(f"{price} IS NULL" for price in PRICES),
    "not_finite": any_of(f"NOT {is_finite(price)}" for price in PRICES),
    "not_positive": any_of(f"{is_finite(price)} AND {price} <= 0" for price in PRICES),
}
