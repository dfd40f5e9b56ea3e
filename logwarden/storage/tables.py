"""Parquet tables updated through numbered, atomic commits called loads.

A load is a ``load=<n>`` directory with its data and a manifest listing the table's current parts. Once a
partition has many small parts, the next load compacts them, so opening a table stays fast as its history
grows. Each table supports one writer process at a time. That process deletes its own superseded parts
after a retention period measured in loads; it never deletes parts written by earlier runs.
"""

import json
import math
import posixpath
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from logwarden.storage.folders import Folder, OwnFolder

MAX_SMALL_PARTS = 12
# Number of loads to retain a superseded part for, so DataFrames opened earlier can still read it.
GRACE_LOADS = 16
_FILE_BYTES = 128 * 2**20
_MANIFEST = "_manifest.json"
# Per table, maps each directory created by this process to the last load that referenced it.
_own_folders: defaultdict[str, dict[OwnFolder, int]] = defaultdict(dict)


class MicroBatch(NamedTuple):
    """Idempotency key made of a writer and its increasing batch number. A table commits each at most once."""

    writer: str
    number: int


class _Part(NamedTuple):
    load: int
    partition: str
    n_bytes: int


class _Manifest(NamedTuple):
    load: int
    parts: list[_Part]
    # Maps each writer to its last micro-batch number and the load that committed it.
    cycles: dict[str, tuple[int, int]]


class Table:
    """A table that supports appends, full overwrites and partition overwrites.

    Rows are aligned to the schema by column name: extra columns are dropped and missing ones are null.
    ``partition_by`` is a SQL expression whose values must be safe for directory names, such as dates.
    """

    _large_part_bytes: float = 8 * _FILE_BYTES

    def __init__(
        self, folder: Folder, schema: str, partition_by: str | None = None
    ) -> None:
        self.folder = folder
        self.partition_by = partition_by
        self._schema = StructType.fromDDL(f"{schema}, load bigint")
        self._last_read = _Manifest(-1, [], {})

    def partition(self) -> Column:
        """Return an expression for a row's partition value; an empty string if the table is unpartitioned."""
        return coalesce(expr(self.partition_by or "''").cast("string"), lit("none"))

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {part.partition for part in self._manifest().parts}

    def next_load(self) -> int:
        """Return the next load number, or 0 if nothing has been written."""
        load_numbers = [
            int(name.removeprefix("load="))
            for name in self.folder.names()
            if name.startswith("load=")
        ]
        return max(load_numbers, default=-1) + 1

    def last_cycle(self, writer: str) -> int | None:
        """Return the writer's last committed micro-batch number, if any."""
        return self._manifest().cycles.get(writer, [None])[0]

    def has(self, cycle: MicroBatch) -> bool:
        """Return whether the micro-batch has already been committed."""
        last_committed = self.last_cycle(cycle.writer)
        return last_committed is not None and cycle.number <= last_committed

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        parts = [
            part
            for part in self._manifest().parts
            if partitions is None or part.partition in partitions
        ]
        return self._scan(parts).drop("load")

    def read_numbered(self, first_load: int = 0) -> DataFrame:
        """Read the current rows added in or after ``first_load``, including their ``load`` number."""
        parts = [part for part in self._manifest().parts if part.load >= first_load]
        return self._scan(parts).filter(col("load") >= first_load)

    def read_load(self, load: int) -> DataFrame:
        """Read the current rows added by the given load."""
        return self.read_numbered(load).filter(col("load") == load).drop("load")

    def read_last_load(self) -> DataFrame:
        """Read the rows added by the latest load. The result is empty if there are no loads."""
        return self.read_load(self.next_load() - 1)

    def unread_by(self, downstream: "Table") -> tuple[DataFrame, MicroBatch]:
        """Return the rows ``downstream`` has not yet consumed, and the micro-batch to commit the results under."""
        batch = MicroBatch(posixpath.basename(self.folder.path), self.next_load())
        return (
            self.read_numbered(downstream.last_cycle(batch.writer) or 0).drop("load"),
            batch,
        )

    def append(self, rows: DataFrame, cycle: MicroBatch | None = None) -> DataFrame:
        """Append rows unless their micro-batch is already committed, and return the stored rows."""
        return self.read_load(self.replace(rows, cycle, partitions=()))

    def replace(
        self,
        rows: DataFrame,
        cycle: MicroBatch | None = None,
        partitions: Collection[str] | None = None,
    ) -> int:
        """Atomically drop ``partitions`` (default: all) and add ``rows``, which may read them. Return the load number."""
        manifest = self._manifest()
        if cycle and self.has(cycle):
            return manifest.cycles[cycle.writer][1]
        load = manifest.load + 1
        committed_batches = manifest.cycles | (
            {cycle.writer: (cycle.number, load)} if cycle else {}
        )
        retained_parts = [
            part
            for part in manifest.parts
            if partitions is not None and part.partition not in partitions
        ]
        parts_to_compact = self._due_for_merging(retained_parts)
        parts = [part for part in retained_parts if part not in parts_to_compact]
        output_df = rows.withColumn("load", lit(load)).to(self._schema)
        if parts_to_compact:
            compacted_df = self._condense(
                self._scan(parts_to_compact), is_everything=not parts
            ).to(self._schema)
            output_df = output_df.union(
                compacted_df.coalesce(
                    math.ceil(
                        sum(part.n_bytes for part in parts_to_compact) / _FILE_BYTES
                    )
                )
            )

        def write_load(staging_path: str) -> None:
            parts.extend(
                self._write_parts(
                    output_df, Folder(self.folder.spark, staging_path), load
                )
            )
            Folder(self.folder.spark, staging_path).write_text(
                _MANIFEST, json.dumps({"parts": parts, "cycles": committed_batches})
            )

        load_dir = (self.folder / f"load={load}").publish(write_load)
        partition_dirs = [
            load_dir / f"part={part.partition}"
            for part in parts
            if part.load == load and part.partition
        ]
        _own_folders[self.folder.path] |= dict.fromkeys(
            [*partition_dirs, load_dir], load
        )
        self.expire(GRACE_LOADS)
        return load

    def expire(self, retention_loads: int = 0) -> None:
        """Delete directories written by this process that were superseded at least ``retention_loads`` loads ago."""
        manifest = self._manifest()
        owned_dirs = _own_folders[self.folder.path]
        referenced_paths = self._needed_paths(manifest)
        for folder, last_referenced_load in list(owned_dirs.items()):
            if folder.path in referenced_paths:
                owned_dirs[folder] = manifest.load
            elif last_referenced_load < manifest.load - retention_loads:
                folder.remove()
                del owned_dirs[folder]

    def superseded(self) -> list[str]:
        """List the directories that the current manifest no longer references, for manual cleanup."""
        referenced_paths = self._needed_paths(self._manifest())
        load_dirs = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith("load=")
        ]
        partition_dirs = [
            load_dir / name
            for load_dir in load_dirs
            if load_dir.path in referenced_paths
            for name in load_dir.names()
            if "=" in name
        ]
        return sorted(
            folder.path
            for folder in [*load_dirs, *partition_dirs]
            if folder.path not in referenced_paths
        )

    def _needed_paths(self, manifest: _Manifest) -> set[str]:
        loads = {manifest.load, *(part.load for part in manifest.parts)}
        return {
            *map(self._path, manifest.parts),
            *(self._path(_Part(load, "", 0)) for load in loads),
        }

    def _path(self, part: _Part) -> str:
        load_dir = self.folder / f"load={part.load}"
        return (
            load_dir / f"part={part.partition}" if part.partition else load_dir
        ).path

    def _manifest(self) -> _Manifest:
        """Return the latest load's manifest. Loads are immutable, so it is read once and cached."""
        load = self.next_load() - 1
        manifest = self._last_read
        if manifest.load != load:
            raw_manifest = (
                json.loads(self.folder.read_text(f"load={load}/{_MANIFEST}"))
                if load >= 0
                else {}
            )
            manifest = _Manifest(
                load,
                [_Part(*part) for part in raw_manifest.get("parts", [])],
                raw_manifest.get("cycles", {}),
            )
            self._last_read = manifest
        return manifest

    def _due_for_merging(self, parts: Sequence[_Part]) -> list[_Part]:
        """Select parts to compact. To limit write amplification, skip old parts larger than all newer ones combined."""
        small_parts_by_partition = defaultdict(list)
        parts_to_compact = []
        for part in parts:
            if part.n_bytes < self._large_part_bytes:
                small_parts_by_partition[part.partition].append(part)
        for candidates in small_parts_by_partition.values():
            if len(candidates) >= MAX_SMALL_PARTS:
                while len(candidates) > 2 and candidates[0].n_bytes > sum(
                    part.n_bytes for part in candidates[1:]
                ):
                    del candidates[0]
                parts_to_compact += candidates
        return parts_to_compact

    def _condense(self, rows: DataFrame, is_everything: bool) -> DataFrame:
        """Return the rows to retain during compaction. The base class retains all of them."""
        return rows

    def _write_parts(
        self, rows: DataFrame, staging_dir: Folder, load: int
    ) -> list[_Part]:
        if not self.partition_by:
            rows.write.parquet(staging_dir.path)
            return [_Part(load, "", staging_dir.size())]
        rows.withColumn("part", self.partition()).write.partitionBy("part").parquet(
            staging_dir.path
        )
        dir_names = [name for name in staging_dir.names() if name.startswith("part=")]
        return [
            _Part(load, name.removeprefix("part="), (staging_dir / name).size())
            for name in dir_names
        ]

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return spark.range(0).limit(0).to(self._schema)
        return spark.read.schema(self._schema).parquet(*map(self._path, parts))


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. An upsert writes only the changed rows.

    Reads return the latest row per key or, with ``keeps_greatest``, the maximum of each column per key.
    """

    _large_part_bytes = math.inf

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        keeps_greatest: bool = False,
    ) -> None:
        super().__init__(folder, f"{schema}, is_deleted boolean")
        self.keys = list(keys)
        self.keeps_greatest = keeps_greatest

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. ``partitions`` is ignored because keyed tables are unpartitioned."""
        return self.read_some(lambda rows: rows)

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows selected by ``key_filter``, which filters on key columns before the shuffle."""
        return self._condense(
            key_filter(self.read_numbered()), is_everything=True
        ).drop("is_deleted", "load")

    def upsert(
        self,
        rows: DataFrame,
        cycle: MicroBatch | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deleted``. Each key may appear only once."""
        changes_df = rows.withColumn("is_deleted", lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.replace(changes_df, cycle, partitions=())

    def _condense(self, rows: DataFrame, is_everything: bool) -> DataFrame:
        if self.keeps_greatest:
            return rows.groupBy(*self.keys).agg(
                *(F.max(name).alias(name) for name in rows.drop(*self.keys).columns)
            )
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("load"))
        )
        latest_df = (
            rows.withColumn("_recency", recency_rank)
            .filter(col("_recency") == 1)
            .drop("_recency")
        )
        return latest_df.filter(~col("is_deleted")) if is_everything else latest_df
