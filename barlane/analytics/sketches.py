"""Approximations from mergeable sketches, for when an exact result does not justify a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from barlane.functions.dates import month_start, utc_date
from barlane.functions.prices import HAS_BAR_KEY
from barlane.functions.sql import (
    all_of,
    with_columns,
    comma_separated,
    to_aliased_columns,
)
from barlane.operators.bars import keyed_bars, compute_returns
from barlane.schemas import BAR_KEY, BIGINT, BINARY, DATE, schema_of

_BAR_HASH = f"xxhash64({comma_separated(BAR_KEY)})"

# 2**14 registers: 8 KB per sketch and a standard error of 0.8 percent.
_HLL_PRECISION = 14
DAY_SUMMARY_SCHEMA = schema_of(
    msg_day=DATE, messages=BIGINT, symbols=BINARY, bars=BINARY
)

_MERGE_FAN_IN = 256

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A key sets one bit in each word of one block. At 12 bits per key, the false positive rate is
# about 0.5 percent.
_FILTER_WORDS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = len(_FILTER_WORDS) * 64 / 12
BLOOM_FILTER_SCHEMA = schema_of(
    blocks=BIGINT, block=BIGINT, **dict.fromkeys(_FILTER_WORDS, BIGINT)
)


def build_day_summaries(messages: DataFrame) -> DataFrame:
    """Count accepted messages per UTC day and build HyperLogLog sketches of symbols and bar keys."""
    return (
        with_columns(keyed_bars(messages), msg_day=utc_date("msg_ts"))
        .groupBy("msg_day")
        .agg(
            *to_aliased_columns(
                messages="count(*)",
                symbols=f"hll_sketch_agg(xxhash64(symbol), {_HLL_PRECISION})",
                bars=f"hll_sketch_agg({_BAR_HASH}, {_HLL_PRECISION})",
            )
        )
    )


def estimate_distinct_bars(summaries: DataFrame) -> DataFrame:
    """Estimate distinct symbols and bars per day, and cumulative distinct bars.

    `summaries` can combine `build_day_summaries` output from any number of runs. The cumulative
    union uses an unpartitioned window, but over only one row per day.
    """
    daily_sketches = summaries.groupBy("msg_day").agg(
        *to_aliased_columns(
            messages="sum(messages)",
            symbols="hll_union_agg(symbols)",
            bars="hll_union_agg(bars)",
        )
    )
    return with_columns(
        with_columns(
            daily_sketches, bars_so_far="hll_union_agg(bars) OVER (ORDER BY msg_day)"
        ),
        **{
            name: f"hll_sketch_estimate({name})"
            for name in ("symbols", "bars", "bars_so_far")
        },
    )


def estimate_return_quantiles(bars: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Count each month's returns and estimate their `QUANTILES` to within `rank_error` in rank."""
    probabilities = f"array({comma_separated(f'{probability}D' for probability in QUANTILES.values())})"
    quantiles_expr = (
        f"percentile_approx(day_return, {probabilities}, {math.ceil(1 / rank_error)})"
    )
    monthly_quantiles = (
        with_columns(compute_returns(bars), month_start=month_start("date"))
        .groupBy("month_start")
        .agg(*to_aliased_columns(n="count(*)", estimates=quantiles_expr))
    )
    quantile_columns = (f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return monthly_quantiles.selectExpr("month_start", "n", *quantile_columns)


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key that accounts for at least `min_share` of a topic's keyed messages.

    Less frequent keys may also be reported, but none below half of `min_share`. The frequent-items
    sketch tracks enough keys to keep its error under a fifth of `min_share`. Partial sketches are
    merged in two stages so that no single task has to merge them all.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    keyed_messages = messages.filter("msg_key IS NOT NULL").selectExpr(
        "topic", "hex(msg_key) AS key"
    )
    top_keys_by_topic = (
        with_columns(keyed_messages, branch=f"spark_partition_id() % {_MERGE_FAN_IN}")
        .groupBy("topic", "branch")
        .agg(
            *to_aliased_columns(
                sketch=f"approx_top_k_accumulate(key, {max_items_tracked})",
                total="count(*)",
            )
        )
        .groupBy("topic")
        .agg(
            *to_aliased_columns(
                top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})",
                total="sum(total)",
            )
        )
    )
    return (
        top_keys_by_topic.selectExpr(
            "topic", "inline(top) AS (item, estimate)", "total"
        )
        .filter(f"estimate >= {0.75 * min_share}D * total")
        .selectExpr(
            "topic", "unhex(item) AS msg_key", "estimate", "total AS keyed_messages"
        )
    )


def build_bloom_filter(stored_bars: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the stored (symbol, date) keys, with one row per block.

    Storing it as a table lets one aggregation build it, and lets it scale with the number of keys
    without creating a single large value.
    """
    key_hashes = stored_bars.filter(HAS_BAR_KEY).selectExpr(f"{_BAR_HASH} AS bar_hash")
    (num_keys,) = key_hashes.selectExpr("approx_count_distinct(bar_hash)").first()
    num_blocks = math.ceil(num_keys / _KEYS_PER_BLOCK) + 1
    return (
        with_columns(
            key_hashes,
            blocks=f"{num_blocks}L",
            block=f"pmod(xxhash64(bar_hash), {num_blocks}L)",
        )
        .groupBy("blocks", "block")
        .agg(
            *to_aliased_columns(
                **{
                    word: f"bit_or({mask})"
                    for word, mask in _build_bloom_bit_masks().items()
                }
            )
        )
    )


def probe_bloom_filter(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check whether each incoming (symbol, date) key may be in a filter from `build_bloom_filter`.

    There are no false negatives: if `maybe_loaded` is false, the bar can be appended without
    reading the bar table.
    """
    (num_blocks,) = bloom_filter.selectExpr("nvl(max(blocks), 1)").first()
    incoming_keys = (
        keyed_bars(messages)
        .groupBy(*BAR_KEY)
        .agg(*to_aliased_columns(messages="count(*)"))
    )
    probes = incoming_keys.selectExpr(
        "*",
        f"{_BAR_HASH} AS bar_hash",
        f"pmod(xxhash64(bar_hash), {num_blocks}L) AS block",
    )
    all_bits_set = all_of(
        f"({word} & {mask}) <> 0" for word, mask in _build_bloom_bit_masks().items()
    )
    return probes.join(bloom_filter, "block", "left").selectExpr(
        *BAR_KEY, "messages", f"nvl({all_bits_set}, false) AS maybe_loaded"
    )


def _build_bloom_bit_masks() -> dict[str, str]:
    """Build a single-bit mask expression per word, each from a different six bits of `bar_hash`."""
    return {
        word: f"shiftleft(1L, int(shiftrightunsigned(bar_hash, {6 * i}) & 63))"
        for i, word in enumerate(_FILTER_WORDS)
    }
