"""Tests for file storage, downloads and API calls. All URLs and payloads are synthetic."""

import io
import urllib.error
import urllib.request
import uuid
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from gaugeworks.plans.api import fetching
from gaugeworks.plans.api.fetching import api_fetch_retry, fetch_json
from gaugeworks.plans.files.csv_tables import downloaded_csv_to_tables
from gaugeworks.plans.files.downloads import download_store_count
from gaugeworks.plans.files.texts import read_texts, text_write_read
from gaugeworks.sources.files import write_files
from gaugeworks.sources.versioned import read_stored_table
from gaugeworks.sources.web import IncompleteResponseError, HttpService, http_get
from gaugeworks.workspace import Workspace
from tests.support import at, collect_sorted_tuples


class FakeNetwork:
    """Return each URL's canned responses in order, recording calls in a directory shared by all Spark tasks."""

    def __init__(self, call_log_dir, responses_by_url):
        self._folder = call_log_dir

        def transport(url, timeout_seconds):
            call_index = len(list(call_log_dir.glob(f"{url}.call-*")))
            (call_log_dir / f"{url}.call-{uuid.uuid4().hex}").touch()
            return responses_by_url[url][call_index]

        self.service = HttpService(transport=transport)

    def calls(self):
        return Counter(path.stem for path in self._folder.glob("*.call-*"))


def downloads(*payloads):
    metadata = {"fetched_at": at(0), "http_status": 200}
    return [
        metadata | {"download_id": i, "uri": f"file{i}", "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def test_failed_urls_are_retried_and_successful_urls_are_not_refetched(
    spark, data, workspace, tmp_path, caplog
):
    timeout = (None, None)
    api_error = (200, b'{"status_code": 418}')
    success = (500, b"[]")
    network = FakeNetwork(
        tmp_path,
        {
            "flaky": [timeout, api_error, success],
            "down": [timeout, timeout, timeout, api_error, success],
        },
    )
    urls = ["flaky", "flaky", "down"]
    data.add(
        "api_requests",
        [
            {"request_id": i, "url": url, "requested_at": at(0)}
            for i, url in enumerate(urls)
        ],
    )

    first_run = api_fetch_retry(spark, data.path, workspace, network.service)
    assert collect_sorted_tuples(first_run, "attempts", "outcome", "body_text") == [
        (3, "ok", "[]"),
        (3, "ok", "[]"),
        (4, "error", None),
    ]
    assert "1 addresses still fail" in caplog.text
    second_run = api_fetch_retry(spark, data.path, workspace, network.service)
    assert collect_sorted_tuples(second_run, "attempts", "outcome") == [
        (1, "ok"),
        (3, "ok"),
        (3, "ok"),
    ]
    assert network.calls() == {"flaky": 3, "down": 5}


def test_strict_fetch_raises_but_persists_successful_responses(
    spark, workspace, tmp_path
):
    network = FakeNetwork(tmp_path, {"up": [(200, b"{}")], "down": [(None, None)]})
    requests = spark.createDataFrame([(1, "up"), (2, "down")], ["request_id", "url"])
    with pytest.raises(ConnectionError, match="1 addresses"):
        fetch_json(requests, network.service, workspace, retries=0, strict=True)
    assert ("up", "ok") in collect_sorted_tuples(
        read_stored_table(workspace, "fetch_results"), "url", "outcome"
    )


def test_read_texts_raises_on_missing_file_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_texts(
            spark.sql("SELECT '/absent.txt' AS file_path"),
            str(tmp_path),
            missing_ok=False,
        )


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no such host"), (None, None)),
        (
            urllib.error.HTTPError("", 503, "", None, io.BytesIO(b"later")),
            (503, b"later"),
        ),
    ],
)
def test_http_get_converts_network_errors_to_responses(monkeypatch, error, answer):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("http://a.example/", 1) == answer


def test_http_get_rejects_file_urls():
    assert http_get(Path(__file__).as_uri(), 1) == (None, None)


def test_rerun_fetches_only_failed_downloads(spark, data, workspace, tmp_path):
    network = FakeNetwork(
        tmp_path,
        {"file0": [(200, b"")], "file1": [(503, b"busy"), (200, b"\na\n\n\xff\n")]},
    )
    data.add("downloads", downloads(None, None))
    runs = [
        download_store_count(spark, data.path, workspace, network.service)
        for _ in range(2)
    ]
    assert [collect_sorted_tuples(run, "byte_count", "line_count") for run in runs] == [
        [(0, 1), (None, None)],
        [(0, 1), (6, 3)],
    ]
    assert network.calls() == {"file0": 1, "file1": 2}


def test_texts_are_written_as_plain_files_and_overwritten_on_rerun(
    spark, data, tmp_path, caplog
):
    workspace = Workspace.at(spark, str(tmp_path / "año 100%"))
    data.add(
        "text_writes",
        [{"write_id": 0, "file_path": "/absent.txt", "written_at": at(0)}],
    )
    for write_id, text in enumerate(["a longer first text", "é\r\n"], start=1):
        write = {
            "write_id": write_id,
            "file_path": "/a/_b.txt",
            "written_at": at(0),
            "file_text": text,
        }
        data.add("text_writes", [write])
        text_write_read(spark, data.path, workspace)
        assert (tmp_path / "año 100%/texts/a/_b.txt").read_bytes() == text.encode()
    assert "1 files do not exist" in caplog.text


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leaves its folder"):
        write_files(
            spark.sql("SELECT '../x' AS path, binary('') AS content"),
            str(tmp_path / "root"),
        )


def test_csv_files_with_same_header_share_a_table_with_widened_types(
    spark, data, workspace
):
    tabular_payloads = [
        '# señal\n"Id", "Año", "id", "day", "ok"\r\n1, 2, 007, 2025-03-09, TRUE\r\n'.encode(
            "latin-1"
        ),
        '\ufeffId;Año;id;day;ok\n2;2.5;"a;b";;false\n\n3;-1e2\n4;;;;\n'.encode(),
        b"only\theader\n",
    ]
    rejected_payloads = {
        None: "failed",
        b"\x89PNG\0": "binary",
        b" \r\n": "empty",
        b"<p>a, b</p>": "markup",
        b"just words\n": "single_column",
        b"a,b\n1,2,3\n": "ragged",
    }
    data.add("downloads", downloads(*tabular_payloads, *rejected_payloads))
    results = (
        downloaded_csv_to_tables(spark, data.path, workspace)
        .orderBy("download_id")
        .collect()
    )
    assert [row.outcome for row in results] == ["table"] * 3 + list(
        rejected_payloads.values()
    )
    assert (
        results[0].table_columns
        == "`id` BIGINT, `año` DOUBLE, `id__3` STRING, `day` DATE, `ok` BOOLEAN"
    )

    locations = dict(
        collect_sorted_tuples(
            read_stored_table(workspace, "csv_catalog"), "table_name", "location"
        )
    )
    assert collect_sorted_tuples(
        spark.read.parquet(locations[results[0].table_name])
    ) == [
        (0, 1, 1, 2.0, "007", date(2025, 3, 9), True),
        (1, 1, 2, 2.5, "a;b", None, False),
        (1, 2, 3, -100.0, None, None, None),
        (1, 3, 4, None, None, None, None),
    ]
    assert (
        dict(
            collect_sorted_tuples(
                read_stored_table(workspace, "csv_set_aside"), "payload", "outcome"
            )
        )
        == rejected_payloads
    )


def test_all_sample_download_records_are_loaded(spark, sample_data, workspace):
    results = downloaded_csv_to_tables(spark, str(sample_data / "sf0.01"), workspace)
    locations = [
        location
        for (location,) in collect_sorted_tuples(
            read_stored_table(workspace, "csv_catalog"), "location"
        )
    ]
    stored_counts = (
        spark.read.schema("download_id BIGINT")
        .parquet(*locations)
        .groupBy("download_id")
        .count()
    )
    assert collect_sorted_tuples(stored_counts) == collect_sorted_tuples(
        results.filter("records > 0"), "download_id", "records"
    )
    assert stored_counts.count() > results.count() / 2


def test_ambiguous_csv_headers_and_malformed_rows_cause_no_data_loss(
    spark, data, workspace
):
    expected = {
        b"#,name,score\n1,ana,5\n2,bob,6\n": [(1, "ana", 5), (2, "bob", 6)],
        b"# by ana, bob\nx,y\n1,2\n": [(1, 2)],
        b"#tag,use\n#a,often\n": [("#a", "often")],
        b"1,2\n3,4\n5,6\n": [(1, 2), (3, 4), (5, 6)],
        b"month,1958,1959\nJAN,340,360\n": [("JAN", 340, 360)],
        b"\tv\nr\t1\n": [("r", 1)],
        b"[id],v\n1,a\n": [(1, "a")],
        b"weight, kg;n\n1;2\n3;4\n": [(1, 2), (3, 4)],
        b"k,l\n" + b"1,2\n" * 3 + b"1,2,3\n": [(1, 2)] * 3,
        b"n,t,c\n1.5,2025-03-09T02:30:00,NA\nn/a,,FR\n": [
            (1.5, datetime(2025, 3, 9, 2, 30), "NA"),
            (None, None, "FR"),
        ],
    }
    rejected_payloads = {
        b"Sorry, the service is down": "prose",
        b'{"a": 1, "b": 2}\n{"a": 3, "b": 4}': "markup",
    }
    data.add("downloads", downloads(*expected, *rejected_payloads))
    results = (
        downloaded_csv_to_tables(spark, data.path, workspace)
        .orderBy("download_id")
        .collect()
    )
    assert [row.outcome for row in results] == ["table"] * len(expected) + list(
        rejected_payloads.values()
    )
    locations = dict(
        collect_sorted_tuples(
            read_stored_table(workspace, "csv_catalog"), "table_name", "location"
        )
    )
    for row, expected_records in zip(results, expected.values()):
        assert [
            record[2:]
            for record in collect_sorted_tuples(
                spark.read.parquet(locations[row.table_name])
            )
        ] == expected_records
    quarantined_rows = [
        (1, 1, "comment", ["# by ana", "bob"]),
        (8, 5, "long_record", ["1", "2", "3"]),
    ]
    assert (
        collect_sorted_tuples(read_stored_table(workspace, "csv_set_aside_rows"))
        == quarantined_rows
    )


def test_new_csv_files_are_appended_without_rewriting_the_table(spark, data, workspace):
    files_per_run = []
    for download in downloads(b"a,b\n1,2\n", b"a,b\n3,4\n"):
        data.add("downloads", [download])
        downloaded_csv_to_tables(spark, data.path, workspace)
        table = spark.read.parquet(
            read_stored_table(workspace, "csv_catalog").first().location
        )
        files_per_run.append(set(table.inputFiles()))
    assert files_per_run[0] < files_per_run[1] and collect_sorted_tuples(
        table, "a"
    ) == [(1,), (3,)]


def test_texts_use_requested_paths_unless_conflicting_or_unsafe(
    spark, data, tmp_path, caplog
):
    workspace = Workspace.at(spark, str(tmp_path / "work"))
    valid_paths = [
        "/a/README",
        "/v1.2/notes.txt",
        "rel/x.txt",
        "/a/.env",
        "/short" * 60,
    ]
    unusable_paths = ["a/README", "/a/README/under", "/v1.2", "/../out"]
    for paths in (valid_paths, unusable_paths):
        writes = [
            {"write_id": 0, "file_path": path, "written_at": at(0), "file_text": path}
            for path in paths
        ]
        data.add("text_writes", writes)
        texts = text_write_read(spark, data.path, workspace)
    assert collect_sorted_tuples(texts, "file_path", "file_text") == [
        (path, path) for path in sorted(valid_paths + unusable_paths)
    ]
    assert [
        Path(f"{tmp_path}/work/texts/{path}").read_text() for path in valid_paths
    ] == valid_paths
    assert "4 texts cannot lie at their own paths" in caplog.text


def test_retries_sleep_between_attempts_and_stop_when_nothing_is_pending(
    spark, workspace, tmp_path, monkeypatch
):
    sleep_calls = []
    monkeypatch.setattr(fetching, "time", SimpleNamespace(sleep=sleep_calls.append))
    network = FakeNetwork(
        tmp_path, {"flaky": [(200, b'{"status_code": 1e400}'), (200, b"{}")]}
    )
    requests = spark.createDataFrame([(1, "flaky")], ["request_id", "url"])
    responses = fetch_json(
        requests, network.service, workspace, retries=50, pause=timedelta(minutes=5)
    )
    assert (collect_sorted_tuples(responses, "attempts", "outcome"), sleep_calls) == (
        [(2, "ok")],
        [300],
    )


def test_download_streams_chunks_and_discards_incomplete_responses(spark, tmp_path):
    def transport(url, timeout_seconds):
        def iter_chunks():
            yield from (b"one ", b"two")
            if url == "broken":
                raise IncompleteResponseError(url)

        return 200, iter_chunks()

    requests = spark.createDataFrame([("whole", "a"), ("broken", "b")], ["url", "path"])
    assert collect_sorted_tuples(
        HttpService(transport=transport).download(requests, str(tmp_path))
    ) == [("whole", "a")]
    assert [(file.name, file.read_bytes()) for file in tmp_path.glob("[ab]")] == [
        ("a", b"one two")
    ]
