"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder that is also being read loses data if the job fails midway. Each change
is therefore written to a new folder and becomes visible only once a manifest lists it. Nothing is
overwritten or deleted, and an upsert writes only the incoming rows.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gaugeworks.functions import with_columns
from gaugeworks.sources.folders import Folder
from gaugeworks.workspace import Workspace, materialize

# Compact a partition's tier into the next at this many folders, so the folder count grows only logarithmically.
FOLDERS_PER_TIER = 8


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. `folders` maps partitions to data folders, and `keys` are the upsert keys."""

    columns: str
    partition_by: str | None
    number: int = 0
    step: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    keys: Sequence[str] = ()


class VersionedTable:
    """A single-writer Parquet table in a workspace, with atomic commits.

    `partition_by` is a low-cardinality SQL expression yielding a date or a small integer. Rows are
    rebalanced so that `writers` tasks write each partition, or more if it is large. `writers=0`
    skips the shuffle, which suits input that is already ordered by partition.

    A commit may carry a monotonically increasing `step`, such as a micro-batch id. A commit whose
    step the table has already reached is skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema_ddl: str,
        partition_by: str | None = None,
        writers: int = 1,
    ):
        self._spark = workspace.spark
        self._folder = workspace.path(name)
        self._notes = _get_manifest_folder(workspace, name)
        self._empty = _Manifest(schema_ddl, partition_by)
        self._schema = StructType.fromDDL(schema_ddl).toNullable()
        self._partition = (
            partition_by and f"nvl(string({partition_by}), 'null') AS part"
        )
        self._writers = writers

    @classmethod
    def open(cls, workspace: Workspace, name: str) -> "VersionedTable":
        """Open an existing table in the workspace."""
        manifest = _read_latest_manifest(_get_manifest_folder(workspace, name))
        if manifest is None:
            raise FileNotFoundError(f"There is no table {name} in {workspace.root}.")
        return cls(workspace, name, manifest.columns, manifest.partition_by)

    @property
    def step(self) -> int | None:
        """The most recently committed step, if any."""
        return self._current().step

    def has_reached(self, step: int | None) -> bool:
        """Return whether this step, or a later one, has already been committed."""
        return (
            step is not None
            and (last_step := self.step) is not None
            and step <= last_step
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        manifest = self._current()
        return self._rows(manifest, list(manifest.folders))

    def read_partitions_of(
        self, rows: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the partitions that `rows` fall in, keeping only rows that match on `join_keys` if given."""
        manifest = self._current()
        partitions = list(manifest.folders)
        if self._partition and partitions:
            affected_partitions = rows.selectExpr(self._partition).distinct().collect()
            partitions = [
                name for (name,) in affected_partitions if name in manifest.folders
            ]
        keys_df = (
            materialize(rows.select(*join_keys).distinct())
            if join_keys and partitions
            else None
        )
        return self._rows(manifest, partitions, keys_df)

    def append(self, rows: DataFrame, step: int | None = None) -> DataFrame:
        """Append `rows` and return the appended rows, read back from storage."""
        return self._files(self._add(self._own(rows), step)).select(self._schema.names)

    def replace_partitions(self, rows: DataFrame, step: int | None = None) -> None:
        """Overwrite only the partitions present in `rows`."""
        if not self.has_reached(step):
            self._change(self._own(rows), step, replaces="data/")

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows` with `merge_fn(existing rows, rows)`.

        If the table is empty, `merge_fn` is skipped, so `rows` must be valid to store as is.
        """
        if self.has_reached(step):
            return
        if self._current().folders:
            rows = rows.select(*self._schema.names)
            if self._partition is not None:
                rows = materialize(rows)
            rows = merge_fn(self.read_partitions_of(rows), rows)
        self.replace_partitions(rows, step)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        step: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, superseding existing rows with the same non-null `keys`.

        If `replacing` gives the existing rows, only changes are written, with tombstones for keys absent from `rows`.
        """
        manifest, rows = self._current(), self._own(rows)
        if replacing is not None and manifest.folders:
            rows = materialize(rows)
            tombstones = with_columns(
                self._own(replacing).join(rows, list(keys), "left_anti"),
                _withdrawn="true",
            )
            rows = rows.subtract(self._own(replacing)).unionByName(
                tombstones, allowMissingColumns=True
            )
        self._add(with_columns(rows, _revision=f"{manifest.number}L"), step, keys)

    def compact(self) -> None:
        """Compact the output of many small commits into fewer files."""
        manifest = self._current()
        stored_rows = self._files(
            [folder for folders in manifest.folders.values() for folder in folders]
        )
        self._change(_get_latest_rows(stored_rows, manifest.keys), replaces="data/")

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference, for a retention job to delete between runs."""
        referenced = {
            folder.split("/")[1]
            for folders in self._current().folders.values()
            for folder in folders
        }
        all_folders = Folder(self._spark, f"{self._folder}/data").names()
        return [
            f"{self._folder}/data/{name}"
            for name in all_folders
            if name not in referenced
        ]

    def _current(self) -> _Manifest:
        return _read_latest_manifest(self._notes) or self._empty

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._schema.names).to(self._schema)

    def _add(
        self, rows: DataFrame, step: int | None, keys: Sequence[str] = ()
    ) -> list[str]:
        if self.has_reached(step):
            return []
        new_folders = self._change(rows, step, keys=keys)
        tier = 0
        while to_compact := _find_folders_to_compact(
            manifest := self._current(), f"data/{tier}-"
        ):
            self._change(
                _get_latest_rows(self._files(to_compact), manifest.keys),
                replaces=f"data/{tier}-",
                tier=tier + 1,
            )
            tier += 1
        return new_folders

    def _change(
        self,
        rows: DataFrame,
        step: int | None = None,
        replaces: str = "",
        tier: int = 0,
        keys: Sequence[str] = (),
    ) -> list[str]:
        """Write and commit `rows`, superseding folders with the prefix `replaces` in the affected partitions."""
        manifest = self._current()
        folders = dict(manifest.folders)
        new_folders = self._write(rows, f"data/{tier}-{uuid.uuid4().hex}")
        for partition, folder in new_folders.items():
            retained = [
                path
                for path in folders.get(partition, [])
                if not (replaces and path.startswith(replaces))
            ]
            folders[partition] = [*retained, folder]
        step = manifest.step if step is None else step
        updated = replace(
            manifest,
            number=manifest.number + 1,
            step=step,
            folders=folders,
            keys=keys or manifest.keys,
        )
        self._notes.add_text(
            _format_manifest_name(updated.number), json.dumps(asdict(updated))
        )
        return list(new_folders.values())

    def _rows(
        self,
        manifest: _Manifest,
        partitions: list[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        folders = [
            folder for partition in partitions for folder in manifest.folders[partition]
        ]
        rows = self._files(folders)
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi")
        if manifest.keys:
            rows = (
                _get_latest_rows(rows, manifest.keys)
                if len(folders) > len(partitions)
                else rows
            ).filter("_withdrawn IS NULL")
        return rows.select(self._schema.names)

    def _files(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_revision", "long")
            .add("_withdrawn", "boolean")
        )
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{folder}" for folder in folders)
        )

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write to the new folder and return the subfolder of each partition."""
        path = f"{self._folder}/{folder}"
        if self._partition is None:
            rows.write.parquet(path, compression="snappy")
            return {"all": folder}
        rows = rows.selectExpr("*", self._partition)
        if self._writers == 1:
            rows = rows.hint("rebalance", "part")
        elif self._writers:
            salted_rows = rows.selectExpr(
                "*", f"pmod(xxhash64(*), {self._writers}) AS _writer"
            )
            rows = salted_rows.hint("rebalance", "part", "_writer").drop("_writer")
        rows.write.parquet(path, partitionBy="part", compression="snappy")
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in Folder(self._spark, path).names()
        }


class RangePartitionedTable(VersionedTable):
    """A partitioned table whose updates can be computed and written in the same stage."""

    def dealt_out(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Range-partition `rows` by `order`, which table partitions must follow, and add their partition as `_part`.

        Rows that still have that column are written without repartitioning. An intermediate grouping by
        `_part` and `order` therefore shares one shuffle and one sort with the write.
        """
        return with_columns(
            rows.repartitionByRange(*order), _part=self._empty.partition_by
        )

    def _own(self, rows: DataFrame) -> DataFrame:
        if "_part" not in rows.columns:
            return super()._own(rows)
        schema = StructType([*self._schema, rows.schema["_part"]])
        return rows.select(*schema.names).to(schema)

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        if "_part" not in rows.columns:
            return super()._write(rows, folder)
        path = f"{self._folder}/{folder}"
        rows.withColumnRenamed("_part", "part").write.parquet(
            path, partitionBy="part", compression="snappy"
        )
        return {
            name.removeprefix("part=").replace(
                "__HIVE_DEFAULT_PARTITION__", "null"
            ): f"{folder}/{name}"
            for name in Folder(self._spark, path).names()
        }


def store_table(rows: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Overwrite a workspace table with `rows` and return them, read back from storage."""
    table = VersionedTable(workspace, name, rows.schema.toDDL())
    table.replace_partitions(rows)
    return table.read()


def read_stored_table(workspace: Workspace, name: str) -> DataFrame:
    """Read the current snapshot of an existing workspace table."""
    return VersionedTable.open(workspace, name).read()


def _get_latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return rows
    ranked = with_columns(
        rows,
        _age=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _revision DESC)",
    )
    return ranked.filter("_age = 1").drop("_age")


def _find_folders_to_compact(manifest: _Manifest, prefix: str) -> list[str]:
    groups = (
        [folder for folder in folders if folder.startswith(prefix)]
        for folders in manifest.folders.values()
    )
    return [
        folder for group in groups if len(group) >= FOLDERS_PER_TIER for folder in group
    ]


def _get_manifest_folder(workspace: Workspace, name: str) -> Folder:
    return Folder(workspace.spark, workspace.path(name, "versions"))


def _format_manifest_name(number: int) -> str:
    return f"{number:012d}.json"


def _read_latest_manifest(folder: Folder) -> _Manifest | None:
    """Read the latest manifest, if any. Versions run from 1 without gaps, so binary search avoids a listing."""
    upper_bound = 1
    while folder.has(_format_manifest_name(upper_bound)):
        upper_bound *= 2
    latest = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not folder.has(_format_manifest_name(number)),
    )
    return (
        _Manifest(**json.loads(folder.read_text(_format_manifest_name(latest))))
        if latest
        else None
    )
