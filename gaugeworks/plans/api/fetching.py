"""Fetching a table of URLs with retries and a persistent cache."""

import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession

from gaugeworks.functions import exprs, with_columns
from gaugeworks.operators.joins import salted_join
from gaugeworks.plans.api.responses import judged, logged_calls
from gaugeworks.registry import job
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.sources.web import RecordedService, Service
from gaugeworks.workspace import Workspace, materialize

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "url STRING, attempts INT, outcome STRING, body_text STRING"


def fetch_json(
    requests: DataFrame,
    service: Service,
    workspace: Workspace,
    retries: int = 3,
    pause: timedelta = timedelta(0),
    strict: bool = False,
) -> DataFrame:
    """Fetch each request's `url` and return its `attempts`, last `outcome` and, if 'ok', its `body_text`.

    URLs are deduplicated across requests and retried until they succeed or exhaust their retries. Successful
    responses are persisted after every attempt and never refetched; failed URLs start over in the next run.
    `pause` is the delay before each retry. With `strict`, raise `ConnectionError` if any URL still fails
    after all attempts have finished.
    """
    results = VersionedTable(workspace, "fetch_results", _RESULT_SCHEMA)
    urls = requests.select("url").dropna().distinct()
    pending = urls.join(results.read().filter("outcome = 'ok'"), "url", "left_anti")
    for attempt in range(1, retries + 2):
        if attempt > 1:
            time.sleep(pause.total_seconds())
        responses = service.get(pending.selectExpr("url", f"{attempt} AS call_no"))
        calls = judged(with_columns(responses, body_text="string(content)")).selectExpr(
            "url",
            "call_no AS attempts",
            "verdict AS outcome",
            "if(verdict = 'ok', body_text, NULL) AS body_text",
        )
        calls = calls.observe(
            metrics := Observation(), *exprs("count_if(outcome != 'ok') AS failed")
        )
        pending = results.append(calls).filter("outcome != 'ok'")
        if not (num_failed := metrics.get["failed"]):
            break

    if num_failed:
        if strict:
            raise ConnectionError(
                f"{num_failed} addresses still fail after {retries + 1} attempts"
            )
        log.warning(
            "%d addresses still fail after %d attempts", num_failed, retries + 1
        )
    final_results = results.read().filter("outcome = 'ok'").union(pending)
    return salted_join(
        requests, final_results, ["url"], "request_id", "left"
    ).selectExpr(
        "request_id",
        "url",
        "nvl(attempts, 0) AS attempts",
        "nvl(outcome, 'no_url') AS outcome",
        "body_text",
    )


@job
def api_fetch_retry(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    service: Service | None = None,
    retries: int = 3,
    pause: timedelta = timedelta(0),
) -> DataFrame:
    """Fetch JSON for every request, with three retries by default, a status check on the body and one result per URL.

    If no `service` is given, logged responses are replayed instead of making network calls.
    """
    if service is None:
        responses = logged_calls(spark, data_dir).filter(f"call_no <= {retries + 1}")
        responses = materialize(
            responses.selectExpr(
                "url", "call_no", "http_status", "binary(body_text) AS content"
            )
        )
        service = RecordedService(responses, ["url", "call_no"])
    requests = read_table(spark, data_dir, "api_requests")
    return fetch_json(
        requests, service, workspace or Workspace.scratch(spark), retries, pause
    )
