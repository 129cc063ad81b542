"""Shuffle per-word integer records by key in compressed blocks.

One Spark row per word would take several times the size of the corpus text. Instead, a task packs
all of its records for a shard into a single row holding a compressed block. Each record is a column
of an int64 matrix, and its first field is the key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from barlane.llm.arrays import mix64
from barlane.llm.frames import get_shuffle_partitions

BLOCK_SCHEMA = "shard int, fields int, draw long, block binary"

_TEXT_BYTES_PER_SHARD = 6 << 20
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "fields": pa.int32(),
        "draw": pa.int64(),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of keys into `count` shards, processed by `tasks` tasks.

    A batch is split into at most `fan_out` blocks to keep them large enough to compress well. If
    there are more shards, records are first partitioned by shard range, and each subsequent
    shuffle narrows the ranges.
    """

    count: int
    tasks: int
    fan_out: int = 512

    def deal(self, records: np.ndarray) -> pa.Table:
        """Hash-partition `records` into compressed blocks, returned as `BLOCK_SCHEMA` rows."""
        return self._deal(records, self._widths()[0])

    def gather(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the `blocks` from `deal` so that each group holds all records of one shard."""
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            blocks = self._narrowed(blocks, width, next_width)
        return blocks.repartitionById(self.tasks, "shard").groupBy("shard")

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _deal(self, records: np.ndarray, width: int) -> pa.Table:
        if not records.size:
            return _BLOCK_ARROW_SCHEMA.empty_table()
        key_hashes = mix64(records[0].view(np.uint64))
        shard_ids = (key_hashes % self.count // width).astype(np.int32)
        order = np.argsort(
            (shard_ids - shard_ids.min()).astype(np.uint16), kind="stable"
        )
        splits = np.flatnonzero(np.diff(shard_ids[order])) + 1
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(_encode_byte_planes(part))
            for part in np.split(records.take(order, 1), splits, 1)
        ]
        # Summing keeps the salts deterministic even if a retried task reorders its records.
        salts = np.add.reduceat(key_hashes[order], np.r_[0, splits]).view(np.int64)
        block_shards = shard_ids[order[np.r_[0, splits]]]
        return pa.table(
            [block_shards, [len(records)] * len(blocks), salts, blocks],
            schema=_BLOCK_ARROW_SCHEMA,
        )

    def _narrowed(self, blocks: DataFrame, width: int, next_width: int) -> DataFrame:
        def repartition_group(group: pa.Table) -> pa.Table:
            field_counts = group["fields"].unique().to_pylist()
            return pa.concat_tables(
                self._deal(unpack_blocks(group, num_fields), next_width)
                for num_fields in field_counts
            )

        salted_df = blocks.selectExpr("*", f"pmod(draw, {width}) AS lane")
        return salted_df.groupBy("shard", "lane").applyInArrow(
            repartition_group, BLOCK_SCHEMA
        )


def plan_shards(texts: DataFrame, text_bytes: int) -> ShardLayout:
    """Size shards for `text_bytes` of text: about a million words each, spread evenly over tasks."""
    num_tasks = get_shuffle_partitions(texts)
    return ShardLayout(
        num_tasks * (text_bytes // (num_tasks * _TEXT_BYTES_PER_SHARD) + 1), num_tasks
    )


def unpack_blocks(blocks: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress and return the records in `blocks` that have `num_fields` fields."""
    decompress = zstandard.ZstdDecompressor().decompress
    matching_blocks = blocks["block"].filter(blocks["fields"].to_numpy() == num_fields)
    parts = [
        _decode_byte_planes(decompress(block.as_buffer()), num_fields)
        for block in matching_blocks
    ]
    return np.concatenate([np.empty((num_fields, 0), np.int64), *parts], axis=1)


def _encode_byte_planes(records: np.ndarray) -> bytes:
    """Delta- and zigzag-encode each field, then split it into byte planes (byte stream split)."""
    deltas = np.diff(records, prepend=0)
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63))
    return (
        zigzag.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _decode_byte_planes(planes: bytes, num_fields: int) -> np.ndarray:
    record_bytes = (
        np.frombuffer(planes, np.uint8).reshape(num_fields, 8, -1).transpose(0, 2, 1)
    )
    zigzag = record_bytes.copy().reshape(num_fields, -1).view(np.uint64)
    return np.cumsum(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
    )
