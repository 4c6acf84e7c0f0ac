"""Download remote files and detect changes between downloads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import with_columns
from gaugeworks.functions.text import line_count
from gaugeworks.operators.ordered import with_lag
from gaugeworks.registry import job
from gaugeworks.sources.files import read_files, subfolder_sql
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.sources.web import RecordedService, Service
from gaugeworks.workspace import Workspace

log = logging.getLogger(__name__)

SUCCEEDED = "(http_status BETWEEN 200 AND 299 AND payload IS NOT NULL) IS TRUE"


def store_downloads(
    manifest: DataFrame, service: Service, workspace: Workspace
) -> DataFrame:
    """Fetch each `uri` that is not stored yet and write its raw bytes to a file under `downloads/`.

    Returns the manifest with each stored file's `path`, null where the fetch failed. A download is
    recorded in the ledger only after its file is fully written, so an interrupted run loses no data.
    """
    ledger = VersionedTable(
        workspace, "download_ledger", "download_id BIGINT, path STRING"
    )
    pending = manifest.join(ledger.read(), "download_id", "left_anti")
    requests = pending.selectExpr(
        "download_id",
        "uri AS url",
        f"{subfolder_sql('download_id')} || '/' || download_id AS path",
    )
    ledger.append(service.download(requests, workspace.path("downloads")))
    stored = manifest.join(ledger.read(), "download_id", "left")
    if failed_count := stored.filter("path IS NULL").count():
        log.warning("%d downloads failed; nothing was stored for them", failed_count)
    return stored


@job
def download_store_count(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Download files, store their raw bytes, and return the size, hash and line count of each stored copy.

    If no `service` is given, replay the recorded downloads instead of making network requests.
    """
    workspace = workspace or Workspace.scratch(spark)
    downloads = read_table(spark, data_dir, "downloads")
    service = service or RecordedService(
        with_columns(downloads, content="payload"), ["download_id"]
    )
    stored = store_downloads(downloads.select("download_id", "uri"), service, workspace)
    return read_files(stored, workspace.path("downloads")).selectExpr(
        "download_id",
        "uri",
        "nvl2(content, 'stored', 'failed') AS outcome",
        "bigint(length(content)) AS byte_count",
        "sha2(content, 256) AS sha256_hex",
        f"{line_count('content')} AS line_count",
    )


def changes(downloads: DataFrame) -> DataFrame:
    """Compare each successful download, byte for byte, with the previous one from the same URI."""
    order_by = ["fetched_at", "download_id"]
    return with_lag(
        downloads.filter(SUCCEEDED), ["uri"], order_by, ["download_id", "payload"]
    ).selectExpr(
        "download_id",
        "uri",
        "previous_download_id AS previous_id",
        """CASE
            WHEN previous_download_id IS NULL THEN 'first'
            WHEN payload = previous_payload THEN 'same'
            WHEN startswith(payload, previous_payload) THEN 'appended'
            ELSE 'rewritten'
        END AS change_kind""",
        "bigint(length(payload)) - length(previous_payload) AS byte_growth",
    )


@job
def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the remote file in each daily download as new, unchanged, appended to or rewritten."""
    return changes(read_table(spark, data_dir, "downloads"))
