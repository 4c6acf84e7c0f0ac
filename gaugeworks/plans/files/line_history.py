"""Maintain a line-level history (SCD Type 2) of downloaded files for point-in-time lookups.

A *validity period* spans consecutive downloads of a URI in which a line has the same occurrence count. Lines are raw
bytes: they are split on line feeds, stripped of one trailing carriage return and dropped if then empty.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.functions.times import to_micros
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.ordered import with_lag
from gaugeworks.plans.files.downloads import SUCCEEDED
from gaugeworks.registry import job
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize

_HISTORY_SCHEMA = (
    "uri STRING, line_hex STRING, copies BIGINT, first_download_id BIGINT, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ"
)
_LEDGER_SCHEMA = "uri STRING, fetched_at TIMESTAMP_NTZ, download_id BIGINT, load INT"
_DOWNLOAD_KEY = ["uri", "fetched_at", "download_id"]


def extend_line_history(downloads: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge unprocessed successful downloads into the `line_history` table and return the updated history.

    Earlier downloads can be omitted, since the open periods describe each file's latest content. A URI's history
    is rebuilt only when a download arrives out of order, in which case all of its downloads must be provided.
    """
    history = VersionedTable(workspace, "line_history", _HISTORY_SCHEMA)
    ledger = VersionedTable(workspace, "line_history_downloads", _LEDGER_SCHEMA)
    downloads = downloads.filter(SUCCEEDED)
    load_id = (ledger.step or 0) + 1
    # Record downloads in the ledger before merging them, so none are lost if the job stops between the two steps.
    if not (
        new_downloads := downloads.join(ledger.read(), "download_id", "left_anti")
    ).isEmpty():
        ledger.append(with_columns(new_downloads, load=str(load_id)), load_id)
    if history.step == ledger.step:
        return history.read()

    entries = with_columns(
        ledger.read(),
        is_new=f"load > {history.step or 0}",
        place="struct(fetched_at, download_id)",
    )
    needs_rebuild = "(min(if(is_new, place, NULL)) < max(if(is_new, NULL, place))) IS TRUE AS is_rebuilt"
    affected_uris = materialize(
        entries.groupBy("uri")
        .agg(*exprs("any(is_new) AS has_new", needs_rebuild))
        .filter("has_new")
    )
    pending = (
        lookup_join(entries, affected_uris, ["uri"], "download_id")
        .filter("is_new OR is_rebuilt")
        .select(_DOWNLOAD_KEY)
    )
    pending = materialize(
        pending.join(downloads.select("download_id", "payload"), "download_id", "left")
    )
    if missing := pending.filter("payload IS NULL").first():
        raise ValueError(
            f"The history of {missing.uri} needs download {missing.download_id} again."
        )

    stored_periods = lookup_join(
        history.read_partitions_of(affected_uris, ["uri"]),
        affected_uris,
        ["uri"],
        "line_hex",
    )
    periods_to_replace = materialize(
        stored_periods.filter("is_rebuilt OR valid_to IS NULL")
    )
    periods = _build_validity_periods(
        pending, periods_to_replace.filter("NOT is_rebuilt")
    )
    history.upsert(
        periods,
        ["first_download_id", "line_hex"],
        ledger.step,
        replacing=periods_to_replace,
    )
    return history.read()


def _build_validity_periods(downloads: DataFrame, open_periods: DataFrame) -> DataFrame:
    """Return the periods started by `downloads` plus `open_periods`, closing any that the downloads supersede."""
    lagged = with_lag(downloads, ["uri"], _DOWNLOAD_KEY[1:], ["payload"])
    # Most downloads are identical to the previous one, so filter them out before splitting into lines.
    changed = materialize(lagged.filter("NOT payload <=> previous_payload"))
    first_downloads = changed.filter("previous_payload IS NULL").select(_DOWNLOAD_KEY)
    baseline_counts = lookup_join(
        open_periods, first_downloads, ["uri"], "line_hex"
    ).selectExpr(*_DOWNLOAD_KEY, "line_hex", "copies AS before")
    counts = _explode_lines(changed, "payload", "now").unionByName(
        _explode_lines(changed, "previous_payload", "before"), True
    )
    change_events = (
        counts.unionByName(baseline_counts, True)
        .groupBy(
            *exprs(
                "uri",
                "line_hex",
                "download_id AS first_download_id",
                "fetched_at AS valid_from",
            )
        )
        .agg(*exprs("nvl(sum(now), 0) AS copies", "nvl(sum(before), 0) AS before"))
        .filter("copies != before")
        .drop("before")
    )
    change_events = change_events.union(open_periods.select(change_events.columns))
    change_events = materialize(
        with_columns(change_events, line_digest="sha2(line_hex, 256)")
    )
    newest_first = [f"-{to_micros('valid_from')}", "~first_download_id"]
    periods = with_lag(
        change_events, ["uri", "line_digest"], newest_first, ["valid_from"]
    )
    return periods.filter("copies > 0").withColumnRenamed(
        "previous_valid_from", "valid_to"
    )


def _explode_lines(downloads: DataFrame, payload_col: str, count_col: str) -> DataFrame:
    # Latin-1 maps each byte to one character, so the round trip is lossless.
    text = f"decode({payload_col}, 'ISO-8859-1')"
    lines = downloads.selectExpr(
        *_DOWNLOAD_KEY, rf"explode(split({text} || '\n', '\r?\n')) AS line"
    )
    line_hex = "lower(hex(encode(line, 'ISO-8859-1'))) AS line_hex"
    return lines.filter("line != ''").selectExpr(
        *_DOWNLOAD_KEY, line_hex, f"1L AS {count_col}"
    )


@job
def download_line_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the daily downloads into a history of each file's lines and their validity periods."""
    return extend_line_history(
        read_table(spark, data_dir, "downloads"), workspace or Workspace.scratch(spark)
    )
