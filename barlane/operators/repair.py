"""Repairs for known publisher formatting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.json_tokens import TEXT_TAG, is_text
from barlane.functions.sql import ascii_lower, with_columns, literal, is_in
from barlane.schemas import PRICES

_DAY_FIRST_DATE_PATTERN = literal(rf"\A{TEXT_TAG}(\d\d)-(\d\d)-(\d\d\d\d)\z")


def repair_bars(decoded: DataFrame) -> DataFrame:
    """Lowercase keys, convert dd-MM-yyyy dates to yyyy-MM-dd and strip commas from quoted prices."""
    repaired_token = f"""CASE
        WHEN key = 'date' THEN regexp_replace(token, {_DAY_FIRST_DATE_PATTERN}, '{TEXT_TAG}$3-$2-$1')
        WHEN {is_in("key", PRICES)} AND {is_text("token")} THEN replace(token, ',', '')
        ELSE token END"""
    lowercased = with_columns(
        decoded, keys=f"transform(keys, key -> {ascii_lower('key')})"
    )
    return with_columns(
        lowercased, tokens=f"zip_with(keys, tokens, (key, token) -> {repaired_token})"
    )
