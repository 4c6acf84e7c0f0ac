"""Infer schemas for downloaded CSV files and load them into typed tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, with_columns
from gaugeworks.functions.times import parse_timestamp
from gaugeworks.operators.joins import salted_join
from gaugeworks.plans.files.sniffing import NULL_MARKERS, sniff_downloads
from gaugeworks.registry import job
from gaugeworks.sources.files import resolve_filesystem, write_file_atomically
from gaugeworks.sources.inputs import read_for_parsing
from gaugeworks.sources.versioned import VersionedTable, store_table
from gaugeworks.workspace import Workspace, materialize

CELLS_PER_FILE = 5_000_000

_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
# Values with leading zeros (codes such as postcodes) or more than 18 digits (IDs) remain strings.
_INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
_NUMBER = rf"(?:{_INTEGER}(?:\.[0-9]+)?|-?\.[0-9]+)(?:[eE][-+]?[0-9]{{1,2}})?"
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "STRING": pa.string(),
}


def infer_schemas(tabular_files: DataFrame) -> DataFrame:
    """Infer `columns` as (place, name, type) per `table_name`, using the narrowest types that fit all its files."""

    def full_match_sql(pattern: str) -> str:
        return "cell RLIKE " + quoted(rf"\A{pattern}\z")

    cell_type = f"""CASE
        WHEN cell IS NULL OR lower(cell) IN {NULL_MARKERS} THEN NULL
        WHEN {full_match_sql(_INTEGER)} THEN 'BIGINT'
        WHEN {full_match_sql(_NUMBER)} THEN 'DOUBLE'
        WHEN lower(cell) IN ('true', 'false') THEN 'BOOLEAN'
        WHEN {parse_timestamp("replace(cell, 'T', ' ')")} IS NOT NULL THEN 'TIMESTAMP_NTZ'
        WHEN {parse_timestamp("concat(cell, ' 00:00:00')")} IS NOT NULL THEN 'DATE'
        ELSE 'STRING'
    END AS kind"""
    common_type = """CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN kinds = array('BIGINT', 'DOUBLE') THEN 'DOUBLE'
        WHEN kinds = array('DATE', 'TIMESTAMP_NTZ') THEN 'TIMESTAMP_NTZ'
        ELSE 'STRING'
    END"""
    return (
        tabular_files.selectExpr(
            "table_name", "names", "posexplode(cells) AS (place, cells)"
        )
        .selectExpr(
            "table_name",
            "place",
            "names[place] AS name",
            "explode_outer(cells) AS cell",
        )
        .selectExpr("table_name", "place", "name", cell_type)
        .distinct()
        .groupBy("table_name", "place", "name")
        .agg(*exprs("sort_array(collect_list(kind)) AS kinds"))
        .groupBy("table_name")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(place, name, {common_type} AS type))) AS columns"
            )
        )
    )


def _to_columnar(files: DataFrame) -> DataFrame:
    """Replace `header` with unique, normalized column `names` and `body` with `cells`, one trimmed array per column."""
    normalized_name = (
        f"btrim(regexp_replace(lower(name), {quoted(_NOT_ALPHANUMERIC)}, '_'), '_')"
    )
    files = with_columns(files, names=f"transform(header, name -> {normalized_name})")
    needs_suffix = (
        "name IN ('', 'download_id', 'record_no') OR array_position(names, name) <= i"
    )
    return with_columns(
        files,
        names=f"transform(names, (name, i) -> if({needs_suffix}, concat(name, '__', i + 1), name))",
        cells="transform(header, (name, i) -> transform(body, record -> nullif(trim(get(record, i)), '')))",
        records="bigint(size(body))",
    ).drop("header", "body")


def _write_tables(tabular_files: DataFrame, load_id: int) -> None:
    """Write typed Parquet directly from the tasks, since one Spark job per schema would not scale to many schemas."""

    def write_shard(files: pa.Table) -> pa.Table:
        record_counts = files["records"].to_pylist()
        typed_columns = {
            "download_id": np.repeat(files["download_id"].to_numpy(), record_counts),
            "record_no": np.concatenate(
                [np.arange(1, count + 1) for count in record_counts]
            ),
        }
        for column in files["columns"][0].as_py():
            cells = pc.list_flatten(pc.list_element(files["cells"], column["place"]))
            if column["type"] != "STRING":
                cells = pc.if_else(
                    pc.is_in(pc.utf8_lower(cells), pa.array(NULL_MARKERS)), None, cells
                )
            typed_columns[column["name"]] = cells.cast(_ARROW_TYPES[column["type"]])
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(typed_columns), buffer, compression="snappy")
        filesystem, base_path = resolve_filesystem(files["location"][0].as_py())
        write_file_atomically(
            filesystem,
            f"{base_path}/part-{load_id}-{files['shard'][0]}.parquet",
            [buffer.getvalue()],
        )
        return pa.table({"records": [sum(record_counts)]})

    shards = with_columns(
        tabular_files, shard="pmod(xxhash64(download_id), shards)"
    ).groupBy("table_name", "shard")
    shards.applyInArrow(write_shard, "records BIGINT").agg(
        *exprs("sum(records)")
    ).collect()


def build_tables(downloads: DataFrame, workspace: Workspace) -> DataFrame:
    """Write one typed Parquet table per CSV layout and return the outcome of each download.

    The `csv_catalog` table lists each table's columns and `location`. Non-tabular downloads are quarantined
    in `csv_set_aside`, and rejected rows in `csv_set_aside_rows`. Every generated table also has
    `download_id` and `record_no`. Loads are incremental: later runs append only new downloads, and a table
    is rewritten to a new location only when they widen one of its column types.
    """
    output_dir = workspace.path("csv_tables")
    ledger = VersionedTable(
        workspace, "csv_loaded", "download_id BIGINT, location STRING"
    )
    load_id = (ledger.step or 0) + 1
    tabular_columns = (
        "table_name",
        "encoding",
        "delimiter",
        "records",
        "names",
        "cells",
        "set_aside",
    )
    files = materialize(
        _to_columnar(sniff_downloads(downloads)).selectExpr(
            "download_id",
            "uri",
            "outcome",
            *(
                f"if(outcome = 'table', {name}, NULL) AS {name}"
                for name in tabular_columns
            ),
            "if(outcome = 'table', NULL, payload) AS payload",
        )
    )
    tabular_files = files.filter("outcome = 'table'")
    shard_counts = tabular_files.groupBy("table_name").agg(
        *exprs(f"sum(records * size(names)) div {CELLS_PER_FILE} + 1 AS shards")
    )
    catalog = materialize(
        with_columns(
            infer_schemas(tabular_files).join(shard_counts, "table_name"),
            table_columns="array_join(transform(columns, c -> concat('`', c.name, '` ', c.type)), ', ')",
            location=f"concat_ws('/', {quoted(output_dir)}, table_name, left(sha2(to_json(columns), 256), 12))",
        )
    )
    files_with_location = salted_join(
        tabular_files, catalog, ["table_name"], "download_id"
    )
    pending_files = files_with_location.join(
        ledger.read(), ["download_id", "location"], "left_anti"
    ).drop("set_aside")
    _write_tables(pending_files, load_id)
    ledger.append(pending_files, load_id)
    store_table(
        tabular_files.selectExpr("download_id", "inline(set_aside)"),
        workspace,
        "csv_set_aside_rows",
    )
    quarantined_files = files.filter("outcome != 'table'").select(
        "download_id", "uri", "outcome", "payload"
    )
    store_table(quarantined_files, workspace, "csv_set_aside")
    store_table(
        catalog.select("table_name", "table_columns", "location"),
        workspace,
        "csv_catalog",
    )
    return salted_join(files, catalog, ["table_name"], "download_id", "left").select(
        "download_id",
        "uri",
        "outcome",
        "table_name",
        "table_columns",
        "encoding",
        "delimiter",
        "records",
    )


@job
def downloaded_csv_to_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load downloaded CSV files with unknown schemas into typed tables, quarantining non-tabular files."""
    return build_tables(
        read_for_parsing(spark, data_dir, "downloads"),
        workspace or Workspace.scratch(spark),
    )
