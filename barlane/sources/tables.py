"""Output tables: Parquet tables in the catalog, and tables accessed through any Spark connector."""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlane.functions.dates import month_label, utc_date
from barlane.functions.sql import identifier, comma_separated, literal, is_in
from barlane.schemas import BAR_SCHEMA
from barlane.sources.files import Folder

_REWRITES_DIR = "_rewrites"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A micro-batch's load id: query id plus batch number. A compaction is named after the next batch.
BATCH_ID_PATTERN = re.compile(r"(?P<query>\w{8}(?:-\w{4}){3}-\w{12})-(?P<number>\d+)")
COMPACTION_INTERVAL = 100
_COMPACTION_MARKER = "_fold"


class Sink(Protocol):
    """A destination that an ingest job can append to."""

    schema: StructType

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Evaluate `df` and append the columns in `schema`. Retries use the same `load_id`."""


@dataclass(frozen=True)
class Partitioning:
    """A table's string partition column and the SQL expression that derives it.

    The values become directory names, so they may contain only letters, digits, `_`, `+` and `-`.
    """

    column: str
    expression: str


BY_BAR_MONTH = Partitioning("bar_month", month_label("date"))
BY_LOAD = Partitioning("load_id", "load_id")


def by_utc_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC day of a timestamp column."""
    return Partitioning("utc_day", f"string({utc_date(timestamp_col)})")


def by_utc_month(timestamp_col: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning("utc_month", month_label(utc_date(timestamp_col)))


class Table:
    """Parquet files under `path`, registered in the catalog as an external table.

    The table is created if it does not exist. No operation deletes a data file: `rewrite` writes
    a partition to a new directory and then updates its location in the catalog, so a crash loses
    no data and running queries keep their files. Any number of jobs may append concurrently, but
    a partition that is being rewritten must have no other writer.

    The file system is the source of truth and the catalog only mirrors it. Every read and append
    first syncs the catalog entry, so jobs may register one table under different names or catalogs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = BAR_SCHEMA,
        partitioning: Partitioning | None = None,
        *,
        name: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.name = name or _table_name_for_path(self.path)
        self._fold_every = fold_every
        self._registered: dict[str, str] = {}
        self._last_stamp = 0
        if spark.catalog.tableExists(self.name):
            self._check_entry()
        else:
            self._create()
        self._update_entry()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.read_labelled()
        if partitions is not None:
            df = df.filter(is_in(self._division().column, partitions))
        return df.drop(self.partitioning.column) if self.partitioning else df

    def read_labelled(self) -> DataFrame:
        """Read all rows, including the partition column."""
        self._update_entry()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def require(self, partitioning: Partitioning) -> None:
        """Raise ValueError unless the table uses the given partitioning."""
        if self.partitioning != partitioning:
            raise ValueError(
                f"table {self.name} must be divided by {partitioning.column}"
            )

    def partitions(self) -> list[str]:
        """Return the table's partition values, sorted."""
        return sorted(self._update_entry())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`, sorted."""
        partition_values = df.selectExpr(self._division().expression).distinct()
        return sorted(partition for (partition,) in partition_values.collect())

    def files(self, partitions: Iterable[str]) -> list[str]:
        """List the current data files of the given partitions."""
        dir_names = set(map(self._folder_name, partitions))
        all_files = self.read_labelled().inputFiles()
        return sorted(file for file in all_files if file.split("/")[-2] in dir_names)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df`. For tables partitioned `BY_LOAD`, appends are idempotent per `load_id`.

        Those tables also compact a stream's batches into daily partitions every `fold_every` batches.
        """
        if self.partitioning == BY_LOAD:
            self._append_once(df, load_id or uuid.uuid4().hex)
            return
        with self._folder.scratch() as staging_dir:
            self._write(self._laid_out(df), staging_dir)
            for source_dir, target_dir in self._homes(staging_dir).items():
                self._folder.move_files(source_dir, target_dir)
        self.spark.catalog.refreshTable(self.name)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite `partitions` (all by default) with `df`, plus any others that it has rows for.

        `df` may be derived from the table itself. Each partition is swapped atomically. A retry
        with the same `load_id` only completes the swap, so even a non-idempotent change is safe
        to retry.
        """
        target_partitions = self.partitions() if partitions is None else partitions
        self._replace(
            self._laid_out(df), target_partitions, load_id or uuid.uuid4().hex
        )

    def rewrite_ids(self) -> list[str]:
        """Return the load ids of completed rewrites, oldest first."""
        return [_parse_load_id(directory) for directory in self._complete_rewrites()]

    def superseded_folders(self) -> list[str]:
        """List directories superseded by rewrites and compactions, for a retention job to delete.

        Excludes any directory that has gained a file since its replacement began.
        """
        history, compacted_ids = self._history()
        active_dirs = self._update_entry().values()
        replaced_dirs = [
            directory
            for directory in set(history).difference(active_dirs)
            if self._folder.find(self._replacement_mark(directory))
        ]
        batch_dirs = [f"{_REWRITES_DIR}/{load_id}" for load_id in compacted_ids]
        return sorted(
            f"{self.path}/{directory}" for directory in replaced_dirs + batch_dirs
        )

    def _create(self) -> None:
        self._folder.make()
        self._check_layout()
        columns = comma_separated(
            f"{identifier(name)} {dtype}" for name, dtype in self._declared()
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partitioning.column})" if self.partitioning else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partition_clause}"
            f" LOCATION {literal(self.path)}"
        )

    def _check_layout(self) -> None:
        """Reject existing data with a different partitioning, which reads would silently skip."""
        partition_dirs = self._folder.find("*=*") + self._folder.find(
            f"{_REWRITES_DIR}/*/*/*=*"
        )
        partition_cols: set[str | None] = {
            directory.split("/")[-1].split("=")[0] for directory in partition_dirs
        }
        if self._folder.find("*.parquet"):
            partition_cols.add(None)
        if partition_cols - {self.partitioning and self.partitioning.column}:
            raise ValueError(f"{self.path} holds a table that is divided differently")

    def _check_entry(self) -> None:
        actual_dtypes = self.spark.table(self.name).dtypes
        if actual_dtypes != self._declared():
            raise ValueError(
                f"table {self.name} has columns {actual_dtypes}, not {self._declared()}"
            )
        if (location := self._location()) != self.path:
            raise ValueError(f"table {self.name} lies in {location}, not {self.path}")

    def _declared(self) -> list[tuple[str, str]]:
        columns = [
            (column.name, column.dataType.simpleString()) for column in self.schema
        ]
        return columns + (
            [(self.partitioning.column, "string")] if self.partitioning else []
        )

    def _columns(self) -> list[str]:
        return [
            f"cast({identifier(name)} AS {dtype}) AS {identifier(name)}"
            for name, dtype in self._declared()[: len(self.schema)]
        ]

    def _division(self) -> Partitioning:
        if self.partitioning is None:
            raise ValueError(f"table {self.name} is not divided into partitions")
        return self.partitioning

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and rebalance so each partition gets few, evenly sized files."""
        if self.partitioning is None:
            return df.selectExpr(*self._columns())
        column = self.partitioning.column
        expression = self.partitioning.expression
        output_df = df.selectExpr(*self._columns(), f"{expression} AS {column}")
        return output_df.hint("rebalance", column)

    def _append_once(self, df: DataFrame, load_id: str) -> None:
        """Write a load as its own partition, atomically and idempotently."""
        if self._complete_rewrites(_validate_label(load_id)):
            # Evaluate replayed batches too, so that the stream commits its state and metrics.
            df.write.format("noop").mode("append").save()
        partition_expr = f"{literal(load_id)} AS {self._division().column}"
        output_dir = self._write_once(
            df.selectExpr(*self._columns(), partition_expr), (), load_id
        )
        self._add_partitions(self._partition_folders(output_dir))
        batch_match = BATCH_ID_PATTERN.fullmatch(load_id)
        if batch_match and int(batch_match["number"]) % self._fold_every == 0:
            # This batch may still be replayed, so leave it for the next compaction.
            if batch_ids := [
                earlier_id
                for earlier_id in self.partitions()
                if self._folds(load_id, earlier_id)
            ]:
                self._fold(batch_ids, load_id + _COMPACTION_MARKER)

    def _folds(self, load_id: str, earlier_id: str) -> bool:
        """Return whether batch `load_id` compacts an earlier load. Queries compact only their own."""
        current = BATCH_ID_PATTERN.fullmatch(load_id)
        earlier = BATCH_ID_PATTERN.fullmatch(earlier_id)
        return (
            bool(current and earlier)
            and current["query"] == earlier["query"]
            and load_id != earlier_id
        )

    def _fold(self, batch_ids: list[str], compaction_id: str) -> None:
        daily_partition = f"{BATCH_ID_PATTERN.match(compaction_id)['query']}_{time.strftime('%Y-%m-%d', time.gmtime())}"
        df = self.read([daily_partition, *batch_ids]).hint("rebalance")
        self._replace(
            df.selectExpr("*", f"{literal(daily_partition)} AS {BY_LOAD.column}"),
            [daily_partition],
            compaction_id,
        )

    def _replace(
        self, output_df: DataFrame, target_partitions: Iterable[str], load_id: str
    ) -> None:
        previous_dirs, target_partitions = self._update_entry(), set(target_partitions)
        markers = {
            partition: self._replacement_mark(previous_dirs[partition])
            for partition in target_partitions & previous_dirs.keys()
        }
        self._write_once(output_df, target_partitions, load_id)
        for partition, directory in (
            previous_dirs.items() - self._update_entry().items()
        ):
            self._folder.make(
                markers.get(partition) or self._replacement_mark(directory)
            )

    def _replacement_mark(self, directory: str) -> str:
        """Return the marker path for a replaced directory. Its name records the data file count."""
        return (
            f"{directory}/_replaced_{len(self._folder.find(f'{directory}/*.parquet'))}"
        )

    def _write(self, output_df: DataFrame, output_dir: str) -> None:
        writer = output_df.write.mode("append")
        if self.partitioning:
            writer = writer.partitionBy(self.partitioning.column)
        writer.option(_SUCCESS_MARKER_OPTION, "true").parquet(
            f"{self.path}/{output_dir}"
        )

    def _write_once(
        self, output_df: DataFrame, target_partitions: Iterable[str], load_id: str
    ) -> str:
        """Write the load unless an earlier attempt completed, and return its directory."""
        if completed_dirs := self._complete_rewrites(_validate_label(load_id)):
            return completed_dirs[0]
        # Timestamps order the rewrites, so they must increase even if the local clock is behind.
        self._last_stamp = max(time.time_ns(), self._last_stamp + 1)
        output_dir = f"{_REWRITES_DIR}/{load_id}/{self._last_stamp}/"
        for partition in target_partitions:
            self._folder.make(output_dir + self._folder_name(partition))
        self._write(output_df, output_dir)
        return output_dir

    def _complete_rewrites(self, load_id: str = "*") -> list[str]:
        """List the directories of completed rewrites, oldest first."""
        markers = self._folder.find(f"{_REWRITES_DIR}/{load_id}/*/_SUCCESS")
        rewrite_dirs = [marker.removesuffix("_SUCCESS") for marker in markers]
        self._last_stamp = max(
            [self._last_stamp, *map(_parse_rewrite_version, rewrite_dirs)]
        )
        return sorted(rewrite_dirs, key=_parse_rewrite_version)

    def _history(self) -> tuple[list[str], set[str]]:
        """Return partition directories (oldest first, minus compacted batches) and compacted ids."""
        pattern = f"{self._division().column}=*"
        rewrites = self._complete_rewrites()
        uncompacted_ids: set[str] = set()
        for load_id in map(_parse_load_id, rewrites):
            if (batch_id := load_id.removesuffix(_COMPACTION_MARKER)) != load_id:
                uncompacted_ids = {
                    earlier_id
                    for earlier_id in uncompacted_ids
                    if not self._folds(batch_id, earlier_id)
                }
            elif BATCH_ID_PATTERN.fullmatch(load_id):
                uncompacted_ids.add(load_id)
        compacted_ids = (
            set(filter(BATCH_ID_PATTERN.fullmatch, map(_parse_load_id, rewrites)))
            - uncompacted_ids
        )
        dirs_by_rewrite = defaultdict(list)
        for directory in self._folder.find(f"{_REWRITES_DIR}/*/*/{pattern}"):
            if _parse_load_id(directory) not in compacted_ids:
                dirs_by_rewrite[directory.rpartition("/")[0] + "/"].append(directory)
        rewritten_dirs = [
            directory for rewrite in rewrites for directory in dirs_by_rewrite[rewrite]
        ]
        return self._folder.find(pattern) + rewritten_dirs, compacted_ids

    def _update_entry(self) -> dict[str, str]:
        """Sync the catalog with each partition's latest directory, and return that mapping."""
        active_dirs = self._live_folders()
        if active_dirs != self._registered:
            specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            catalog_partitions = {_parse_partition_value(spec) for (spec,) in specs}
            if catalog_partitions - active_dirs.keys():
                # List again to avoid dropping partitions that a concurrent job has just added.
                active_dirs = self._live_folders()
            if stale_specs := comma_separated(
                map(self._spec, catalog_partitions - active_dirs.keys())
            ):
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {stale_specs}")
            for partition, directory in active_dirs.items() - self._registered.items():
                if partition in catalog_partitions:
                    clause = f"{self._spec(partition)} SET LOCATION {literal(f'{self.path}/{directory}')}"
                    self.spark.sql(f"ALTER TABLE {self.name} {clause}")
            self._add_partitions(
                {
                    partition: active_dirs[partition]
                    for partition in active_dirs.keys() - catalog_partitions
                }
            )
            self._registered = active_dirs
        return active_dirs

    def _live_folders(self) -> dict[str, str]:
        partition_dirs = self._history()[0] if self.partitioning else ()
        return {
            _parse_partition_value(directory): directory for directory in partition_dirs
        }

    def _add_partitions(self, partition_dirs: dict[str, str]) -> None:
        if clauses := " ".join(
            f"{self._spec(partition)} LOCATION {literal(f'{self.path}/{directory}')}"
            for partition, directory in partition_dirs.items()
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            self._registered = self._registered | partition_dirs

    def _homes(self, staging_dir: str) -> dict[str, str]:
        """Map each staged directory to its destination, registering any new partitions."""
        if self.partitioning is None:
            return {staging_dir: self.path}
        staged_dirs = self._partition_folders(staging_dir)
        active_dirs = self._update_entry()
        new_dirs = {
            partition: self._folder_name(partition)
            for partition in staged_dirs.keys() - active_dirs.keys()
        }
        self._add_partitions(new_dirs)
        target_dirs = active_dirs | new_dirs
        return {
            directory: f"{self.path}/{target_dirs[partition]}"
            for partition, directory in staged_dirs.items()
        }

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return next(value for key, value, _ in details if key == "Location")

    def _partition_folders(self, parent_dir: str) -> dict[str, str]:
        partition_dirs = self._folder.find(f"{parent_dir}{self._division().column}=*")
        return {
            _parse_partition_value(directory): directory for directory in partition_dirs
        }

    def _folder_name(self, partition: str) -> str:
        return f"{self._division().column}={_validate_label(partition)}"

    def _spec(self, partition: str) -> str:
        return f"PARTITION ({self._division().column} = {literal(_validate_label(partition))})"


@dataclass(frozen=True)
class WarehouseTable:
    """A table accessed through any Spark connector, which creates it on the first append.

    `options` are passed to the connector unchanged. If `name` is set, the table is resolved
    through the catalog; otherwise the options must specify its location.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType = field(default_factory=lambda: BAR_SCHEMA)
    name: str | None = None

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` with at-least-once semantics: a retried load is written again."""
        output_df = df.selectExpr(*map(identifier, self.schema.names))
        writer = (
            output_df.write.format(self.format).options(**self.options).mode("append")
        )
        if self.name:
            writer.saveAsTable(self.name)
        else:
            writer.save()

    def read(self) -> DataFrame:
        """Read the whole table."""
        if self.name:
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)
        return self.spark.read.format(self.format).options(**self.options).load()


def _table_name_for_path(path: str) -> str:
    stem = re.sub(r"[^a-z0-9]+", "_", path.rsplit("/", 1)[-1].lower())
    return f"barlane_{stem}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def _parse_partition_value(directory: str) -> str:
    return directory.rsplit("=", 1)[1]


def _parse_load_id(rewrite: str) -> str:
    return rewrite.split("/")[1]


def _parse_rewrite_version(rewrite: str) -> int:
    return int(rewrite.split("/")[2])


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_+-]+", label):
        raise ValueError(f"{label!r} cannot be used as a folder name")
    return label
