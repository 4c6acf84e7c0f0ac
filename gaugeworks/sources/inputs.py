"""Readers for input tables, each stored as a `<name>.parquet` file or directory in the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.schemas import TABLE_SCHEMAS
from gaugeworks.sources.folders import Folder

# Maximum input size per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 256 * 2**30

# Minimum split size used by Spark's file scans.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with `schema`, which defaults to the table's declared schema."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(
        f"{_escape_glob(data_dir)}/{name}.parquet"
    )


def read_for_parsing(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table whose text is expensive to parse relative to its compressed size.

    Like `read_table`, but repartitions tables that are too small to use all cores. Large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name, schema)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = (
        Folder(spark, f"{data_dir}/{name}.parquet").size() // _MIN_SPLIT_BYTES + 1
    )
    return df.repartition(num_cores) if num_splits <= num_cores // 2 else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_order: bool = False
) -> DataFrame:
    """Read an input table as a stream that picks up every file added to it.

    Pending files have no guaranteed order. Jobs that depend on arrival order should set `in_order` to receive
    all of them in a single micro-batch, which `make_chunked_handler` then processes by arrival time.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if not in_order:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{_escape_glob(data_dir)}/{{{name}.parquet}}")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(path))
