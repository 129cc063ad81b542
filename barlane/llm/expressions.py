"""SQL expressions for splitting text into words."""

from __future__ import annotations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text_expr: str) -> str:
    """Return SQL for the array of words matching `WORD_PATTERN`. Null text gives an empty array."""
    normalised_expr = f"nvl({text_expr}, '')"
    for whitespace_code in range(0x09, 0x0E):
        normalised_expr = f"replace({normalised_expr}, chr({whitespace_code}), ' ')"
    return f"array_remove(split({normalised_expr}, ' '), '')"
