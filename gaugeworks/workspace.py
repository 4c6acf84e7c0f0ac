"""Storage locations for job outputs and intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import quoted
from gaugeworks.session import is_local
from gaugeworks.sources.folders import Folder

# Folders created by `materialize` inside the innermost `short_lived_results` block.
_SHORT_LIVED_FOLDERS: ContextVar[list[Folder]] = ContextVar("short_lived")


@dataclass(frozen=True)
class Workspace:
    """A shared folder for a job's tables, topics and streaming checkpoints.

    Rerunning a job in the same workspace resumes from the stored state.
    """

    spark: SparkSession
    root: str
    database_suffix: str = ""

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, database_suffix: str = ""
    ) -> "Workspace":
        """Return a persistent workspace at `root`."""
        return cls(spark, Folder(spark, root).uri, database_suffix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace with a unique database suffix. It is deleted when the application ends."""
        uri = _get_scratch_folder(spark).uri
        return cls(spark, uri, "_" + uri.rpartition("-")[2])

    def path(self, *parts: str) -> str:
        """Return the path of a file or folder inside the workspace."""
        return "/".join((self.root, *parts))

    def database(self, name: str) -> str:
        """Create the database if it does not exist and return its name in the catalog."""
        database = name + self.database_suffix
        location = self.path("warehouse", f"{name}.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(location)}"
        )
        actual_location = self.spark.catalog.getDatabase(database).locationUri
        if actual_location != location:
            raise ValueError(
                f"Database {database} already lives in {actual_location}; give this workspace a database suffix."
            )
        return database


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage once, so that reuse is cheap and survives executor loss.

    The result is read back in `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    folder = _get_scratch_folder(spark)
    _SHORT_LIVED_FOLDERS.get([]).append(folder)
    df.write.parquet(f"{folder.uri}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.uri}/rows")


@contextmanager
def short_lived_results(keep_last: bool = False) -> Iterator[list[Folder]]:
    """On exit, delete the results materialized inside the block. With `keep_last`, retain the last one."""
    token = _SHORT_LIVED_FOLDERS.set(folders := [])
    try:
        yield folders
    finally:
        _SHORT_LIVED_FOLDERS.reset(token)
        drop_results(folders, keep=int(keep_last))
        _SHORT_LIVED_FOLDERS.get([]).extend(folders)


def drop_results(folders: list[Folder], keep: int) -> None:
    """Delete all but the latest `keep` results inside a `short_lived_results` block, e.g. after a loop iteration."""
    while len(folders) > keep:
        folders.pop(0).remove_temporary()


def _get_scratch_folder(spark: SparkSession) -> Folder:
    folder = Folder(
        spark, f"{_get_checkpoint_dir(spark)}/gaugeworks-{uuid.uuid4().hex[:16]}"
    )
    folder.create_temporary()
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
    return context.getCheckpointDir()
