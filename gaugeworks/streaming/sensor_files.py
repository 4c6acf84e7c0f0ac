"""Streaming ingestion of sensor CSV files."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.joins import salted_join
from gaugeworks.plans.sensors.exports import write_intake
from gaugeworks.registry import job
from gaugeworks.sources.inputs import stream_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.streaming.runner import process_available_batches, make_chunked_handler
from gaugeworks.workspace import Workspace, materialize

_CONTENT_KEYS = ["home_id", "digest"]
_LEDGER_SCHEMA = "file_id BIGINT, home_id BIGINT, first_file_id BIGINT, is_new BOOLEAN, byte_count BIGINT, digest BINARY"


def ingest_new_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write files to `intake`, deduplicated by home and content, and return the ledger of all received files.

    Contents are compared by SHA-256, so the ledger stays small and no text is shuffled to find duplicates.
    """
    ledger = VersionedTable(workspace, "file_ledger", _LEDGER_SCHEMA)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.has_reached(batch_id):
            return
        entries = materialize(_build_ledger_entries(batch, ledger.read()))
        write_intake(
            batch.join(entries.filter("is_new"), "file_id", "left_semi"),
            workspace.path("intake"),
        )
        ledger.append(entries, batch_id)

    process_available_batches(
        files,
        workspace,
        "file_ledger",
        make_chunked_handler(ingest_batch, "received_at"),
    )
    return ledger.read().drop("digest")


def _build_ledger_entries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    incoming = materialize(
        with_columns(files, csv_text="nvl(csv_text, '')").selectExpr(
            "file_id",
            "home_id",
            "received_at",
            "unhex(sha2(csv_text, 256)) AS digest",
            "bigint(octet_length(csv_text)) AS byte_count",
        )
    )
    # Originals from earlier batches have a null `received_at` here, so they sort before any duplicates.
    existing = ledger.filter("is_new").join(
        incoming.select(_CONTENT_KEYS).distinct(), _CONTENT_KEYS, "left_semi"
    )
    by_content = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
        _CONTENT_KEYS
    )
    first_files = by_content.agg(
        *exprs("min(struct(received_at, file_id)).file_id AS first_file_id")
    )
    return with_columns(
        salted_join(incoming, first_files, _CONTENT_KEYS, "file_id"),
        is_new="first_file_id = file_id",
    )


@job
def stream_csv_arrivals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest arriving CSV files, skipping duplicates that a home resends."""
    files = stream_table(spark, data_dir, "sensor_files", in_order=True)
    return ingest_new_files(files, workspace or Workspace.scratch(spark))
