"""Merge-on-read tables maintained by a single stream, with write cost that follows batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlane.functions.sql import literal, literals, is_in
from barlane.operators.ordering import keep_max_by
from barlane.sources.files import escape_glob
from barlane.sources.tables import (
    BATCH_ID_PATTERN,
    COMPACTION_INTERVAL,
    Partitioning,
    Table,
)

MergeFunction = Callable[[DataFrame], DataFrame]
"""Merges all stored rows of each key into its current rows. Later batches have a higher `version`."""


@dataclass(frozen=True)
class TableLayout:
    """A live table's schema, partitioning and merge function. The key must determine the partition."""

    schema: StructType
    partitioning: Partitioning
    merge: MergeFunction


def upsert_by_key(keys: Sequence[str], removed: str = "false") -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key.

    A row matching the `removed` condition is a tombstone: it deletes the previous version.
    """
    return lambda df: keep_max_by(df, keys, by=["version"]).filter(f"NOT ({removed})")


class LiveTable(Table):
    """A merge-on-read table: each batch appends its changes, and `read` merges them.

    Every `fold_every` batches, the changes are compacted into the affected partitions. Until then
    the catalog entry exposes them unmerged, so read the table through this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        *,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(
            spark, path, layout.schema, layout.partitioning, fold_every=fold_every
        )
        self._merge = layout.merge

    def upsert(self, changes: DataFrame, load_id: str) -> None:
        """Write a micro-batch's changes idempotently, so that replays add no duplicates."""
        if not BATCH_ID_PATTERN.fullmatch(load_id):
            raise ValueError(f"{load_id!r} is not the load id of a micro-batch")
        self._append_once(changes, load_id)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Only partitions with uncompacted changes are shuffled."""
        partition_dirs = self._update_entry()
        batch_ids = _uncompacted_batches(partition_dirs)
        compacted = partition_dirs.keys() - batch_ids
        affected = []
        if batch_ids and compacted:
            affected = self.partitions_of(self._versions(partition_dirs, batch_ids))
        merged_df = self._current(self._versions(partition_dirs, affected + batch_ids))
        df = (
            self._versions(partition_dirs, compacted - set(affected))
            .drop("version")
            .union(merged_df)
        )
        partition_expr = self.partitioning.expression
        return (
            df if partitions is None else df.filter(is_in(partition_expr, partitions))
        )

    def lookup(self, keys: DataFrame, first: str, last: str = "~") -> DataFrame:
        """Return the current rows matching `keys` in partitions `first` to `last`, inclusive."""
        partition_dirs = self._update_entry()
        partitions = {
            value for value in partition_dirs if first <= value <= last
        }.union(_uncompacted_batches(partition_dirs))
        range_filter = f"{self.partitioning.expression} BETWEEN {literal(first)} AND {literal(last)}"
        df = self._versions(partition_dirs, partitions).filter(range_filter)
        return self._current(df.join(keys, keys.columns, "left_semi"))

    def _versions(
        self, partition_dirs: dict[str, str], partitions: Iterable[str]
    ) -> DataFrame:
        """Read `partitions` with a `version` column: 0 if compacted, else the batch's position.

        Reads the directories directly so that a later compaction cannot change the result.
        """
        existing = partition_dirs.keys() & partitions
        paths = [
            escape_glob(f"{self.path}/{partition_dirs[partition]}")
            for partition in existing
        ]
        partition = "regexp_extract(_metadata.file_path, '=([^/=]+)/[^/]+$')"
        version_expr = f"array_position(array({literals(['', *_uncompacted_batches(partition_dirs)])}), {partition}) AS version"
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .selectExpr("*", version_expr)
        )

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return self._merge(versioned_df).selectExpr(*self._columns())

    def _folds(self, load_id: str, earlier_id: str) -> bool:
        """Return whether to compact an earlier load. Includes batches left by a previous query."""
        return bool(BATCH_ID_PATTERN.fullmatch(earlier_id)) and load_id != earlier_id

    def _fold(self, batch_ids: list[str], compaction_id: str) -> None:
        partition_dirs = self._update_entry()
        affected = self.partitions_of(self._versions(partition_dirs, batch_ids))
        self.rewrite(
            self._current(self._versions(partition_dirs, affected + batch_ids)),
            affected,
            compaction_id,
        )


def _uncompacted_batches(partition_dirs: dict[str, str]) -> list[str]:
    """Return the ids of the batches not yet compacted, oldest first."""
    return list(filter(BATCH_ID_PATTERN.fullmatch, partition_dirs))
