"""Small edge-case input tables covering ties, boundary values, hot keys and malformed values.

All data here is synthetic, including the corrupted JSON and CSV, the addresses and the people.
"""

import json
import random
from datetime import datetime, timedelta

from gaugeworks.plans.metrics.samples import CPU_METRIC, MEMORY_METRIC
from gaugeworks.schemas import MEASURES, SENSOR_FIELDS
from tests.support import INF, NAN, DataFolder, at

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "\\N",
        "\\",
        "\\\\n",
        "%0A",
        "%25",
        '"',
        '""',
        '"quoted", twice',
        "a,b",
        "#note",
    ),
    *("two\nlines", "cr\ronly", "crlf\r\n", "\ttab", "nul\0byte", "\ufeffmark", "NULL"),
    *("Ñandú", "ñandú", "😀", "\uffee"),
]
TIMES = [
    "2025-03-09 02:30:00",
    "2025-03-09 02:30:00.5",
    "2025-03-09 23:59:59.999999",
    "2025-03-10 00:00:00",
]
BAD_TIMES = [
    *(
        "",
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-03-09T10:00:00",
        "2025-03-09",
    ),
    *(
        "2025-03-09 10:00:00.1234567",
        "2025-03-09 10:00:00.",
        " 2025-03-09 10:00:00",
        "2025-03-09 10:00:00\n",
    ),
]
BAD_VALUES = ["", "n/a", "NaN", "21,5", " 1", "1\n", "1e3", "+1", ".5", "5.", "٣"]
NON_OBJECT_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "plain text",
        "[]",
        '[{"a": 1}]',
        "null",
        "7",
        '"text"',
        "{",
        '{"a": 1',
        '{"a": 1} tail',
    ),
    *(
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
    ),
]


def generate_edge_case_tables(seed=0):
    """Return shuffled rows for every input table, keyed by table name."""
    generators = {
        "sensor_readings": _generate_readings,
        "sensor_files": _files,
        "topic_messages": _generate_messages,
        "metric_samples": _generate_samples,
        "metric_requests": _generate_metric_requests,
        "api_requests": _generate_api_requests,
        "api_responses": _generate_api_responses,
        "downloads": _generate_downloads,
        "text_writes": _generate_text_writes,
        "shop_users": _generate_users,
        "customer_addresses": _generate_addresses,
    }
    rng = random.Random(seed)
    tables = {name: list(generate(rng)) for name, generate in generators.items()}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def create_edge_case_folder(path, seed=0):
    """Create a data folder from `generate_edge_case_tables`, with three files per table so groups span several tasks."""
    folder = DataFolder(path)
    for name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            folder.add(name, rows[part::3])
    return folder


def _generate_readings(rng):
    choices = {
        "temperature": [-40, -30, -0.0, 0, 19.37, 20.5, 22.81, 60, 85, 1e30],
        "humidity": [0, -5, 45, 50, 50, 55, 55.1, 70],
        "air": [0, 400, 1000, 1000.5, 1200, 1200, 5000],
    }
    intervals = [
        0,
        0,
        1e-6,
        1,
        60,
        300,
        900,
        900,
        1800,
        3600,
        3600 + 1e-6,
        900 - 1e-6,
        6 * 3600,
        24 * 3600,
    ]
    reading_id = -3
    for home_id, count, home_intervals in [
        (1, 1200, intervals[:5]),
        (2, 500, intervals),
        (-3, 400, intervals[4:10]),
        (4, 3, intervals),
    ]:
        ts, values = at(0), dict.fromkeys(MEASURES)
        for _ in range(count):
            reading_id += 1
            ts += timedelta(seconds=rng.choice(home_intervals))
            for measure in MEASURES:
                if rng.random() < 0.2 and (home_id, measure[-6:]) != (2, "bureau"):
                    values[measure] = rng.choice(
                        [*choices[measure.split("_")[0]], None, NAN, INF, -INF]
                    )
            landed_at = ts.replace(second=0, microsecond=0) + timedelta(
                hours=rng.choice([0] * 20 + [1, 3, 500])
            )
            reported_ts = rng.choice(
                [ts] * 40 + [None, datetime(2000, 1, 1), datetime(1969, 12, 31, 23, 40)]
            )
            yield {
                "reading_id": reading_id,
                "home_id": home_id,
                "ts": reported_ts,
                "landed_at": landed_at,
                **values,
            }


def _generate_sensor_record(rng):
    timestamp = rng.choice(
        [*TIMES, *BAD_TIMES, *(str(at(60 * minute)) for minute in range(30))]
    )
    valid_values = ["50", "55.0", "-3.25", "007", "0", "45"] * 8
    return {"timestamp": timestamp} | {
        measure: rng.choice(valid_values + BAD_VALUES) for measure in MEASURES
    }


def _files(rng):
    def format_csv_line(cells):
        unquoted_flags = (
            not set(cell) & set(',"\n') and rng.random() < 0.97 for cell in cells
        )
        return ",".join(
            cell if is_unquoted else f'"{cell}"'
            for cell, is_unquoted in zip(cells, unquoted_flags)
        )

    header = ",".join(SENSOR_FIELDS)
    texts = [
        None,
        "",
        "\n",
        "\n" + header,
        header,
        header + ",",
        header.upper(),
        " " + header,
        header + ",air_salon",
    ]
    edge_case_lines = [
        '""',
        ",",
        " ",
        'a"b,c',
        '"a""b",c',
        '"a"b"c,d',
        '"never closed,\r\n1,2',
        "lone\rreturn",
    ]
    edge_case_lines += ["," * 13, "a,"]
    texts += [
        f"{header}\r\n{line}{ending}"
        for line in edge_case_lines
        for ending in ("", "\n", "\r\n\r\n")
    ]
    for _ in range(40):
        columns = rng.sample(SENSOR_FIELDS, rng.choice([13] * 9 + [12]))
        records = [
            [record[column] for column in columns]
            for record in (_generate_sensor_record(rng) for _ in range(15))
        ]
        lines = [
            format_csv_line(columns),
            *(
                format_csv_line(record[: rng.choice([13] * 8 + [0, 5])])
                for record in records
            ),
        ]
        texts.append(rng.choice(["\n", "\r\n"]).join(lines))
    for file_id, text in enumerate(texts + rng.choices(texts, k=30) + [texts[-1]] * 20):
        home_id = rng.choice([1, 1, -3])
        received_at = at(rng.randrange(20))
        yield {
            "file_id": file_id,
            "home_id": home_id,
            "file_path": "/a",
            "received_at": received_at,
            "csv_text": text,
        }


def _generate_sensor_payload(rng):
    if rng.random() < 0.15:
        return rng.choice(NON_OBJECT_PAYLOADS)
    record = _generate_sensor_record(rng)
    field = rng.choice(SENSOR_FIELDS)
    record[field] = rng.choice(
        [record[field], 1.5, -2, 1e-7, 2.5e20, None, True, [1], {"x": 1}]
    )
    if rng.random() < 0.1:
        record[field.upper()] = record.pop(field)
    text = json.dumps(record, indent=rng.choice([None, None, 1]))
    extra_field = rng.choice(
        [
            "",
            "",
            ', "air_salon": "9"',
            ', "home_id": 99',
            ', "x": {"y": 1, "y": 2}',
            ', "a.b": ""',
        ]
    )
    return f"{rng.choice(['', ' '])}{text[:-1]}{extra_field}}}"


def _generate_messages(rng):
    other_values = [None, "{}", "a\r\nb", "\ufeffé"]
    for topic, partition_id, count in [
        ("sensores", 0, 500),
        ("sensores", 2**40, 100),
        ("_Odd/topic é", 0, 200),
    ]:
        offset = 2**32 - 50
        for _ in range(count):
            offset += rng.choice([1] * 30 + [2, 70_000])
            message = {
                "topic": topic,
                "partition_id": partition_id,
                "msg_offset": offset,
                "appended_at": at(rng.randrange(50)),
                "home_id": rng.choice([1, 1, 1, 2, -3, None]),
                "msg_key": (
                    None if topic == "sensores" else rng.choice(TEXTS + ["hot"] * 12)
                ),
                "msg_value": (
                    _generate_sensor_payload(rng)
                    if topic == "sensores"
                    else rng.choice(other_values)
                ),
            }
            yield from [message] * rng.choice([1] * 9 + [3])


def _generate_samples(rng):
    intervals = [5] * 60 + [1e-6, 4.5, 7.5, 7.5 - 1e-6, 12.5, 60, 300, 300 + 1e-6]
    container_names = [
        "web",
        "Web",
        "web",
        " ",
        "",
        None,
        "node-agent",
        "namenode",
        'line\n"break"',
    ]
    for index, name in enumerate(container_names):
        container = {
            "container_name": name,
            "host": f"host-{index % 2}",
            "cgroup": f"/{index % 4}",
        }
        seconds = 3000 + 60 * index
        counter = rng.choice([-20, 0, 1000])
        for scrape in range(rng.choice([1, 150, 250]) if index > 2 else 250):
            seconds += rng.choice(intervals) if index else 5
            counter = rng.choice([counter + scrape // 12 % 5] * 50 + [0, 0.25])
            memory = 2**30 + rng.choice([0] + [4096 * scrape] * 30) * (index % 3)
            values = [
                (CPU_METRIC, None, counter),
                (CPU_METRIC, "", counter / 2),
                ("other_total", "total", 3),
            ]
            values += [(MEMORY_METRIC, None, memory), (MEMORY_METRIC, "0", 0)]
            for metric, cpu, value in values[: 5 - index % 2]:
                value = rng.choice([value] * 60 + [NAN, INF])
                sample = container | {
                    "metric": metric,
                    "cpu": cpu,
                    "ts": at(seconds),
                    "sample_value": value,
                }
                yield from [sample] * rng.choice([1] * 9 + [2])


def _generate_metric_requests(rng):
    steps = [
        "1m",
        "47s",
        "30",
        "007s",
        "1h",
        "9" * 30,
        "0",
        "0m",
        "-5s",
        "1.5m",
        "5 s",
        "5S",
        "5s\n",
        "",
        None,
    ]
    for request_id in range(80):
        start = rng.choice([None, at(0), at(3000), at(3300), at(3599.5), at(90_000)])
        yield {
            "request_id": request_id,
            "usage_kind": rng.choice(["cpu", "memory"] * 5 + ["CPU", None]),
            "is_instant": rng.random() < 0.25,
            "asked_at": at(rng.choice([0, 3005, 3600, 3661.25, 4550, 90_000])),
            "range_start": start,
            "range_end": rng.choice([None, start, at(3700), at(4300), at(20_000)]),
            "step_text": rng.choice(steps[:5] * 3 + steps),
        }


_URLS = [
    f"http://{host}{path}"
    for host in ("a.example", "A.example", "")
    for path in ("", "/", "?q=://", "/x/y")
]
_URLS += ["", "no-scheme", *(f"https://b.example/{index}" for index in range(30))]


def _generate_api_requests(rng):
    for request_id in range(200):
        url = rng.choice([*_URLS, *[_URLS[0]] * 20, None, "http://silent.example"])
        yield {
            "request_id": request_id,
            "url": url,
            "requested_at": at(request_id * 7 % 40 * 150),
        }


def _generate_api_responses(rng):
    statuses = [
        "200",
        "400",
        "400.5",
        "4.18e2",
        "418",
        '"418"',
        "null",
        "true",
        "[500]",
        '500, "status_code": 200',
    ]
    bodies = [f'{{"status_code": {status}}}' for status in statuses]
    bodies += [
        '{"Status_Code": 500}',
        '{"a": {"status_code": 500}}',
        '{"message": "é"}\n',
        *NON_OBJECT_PAYLOADS,
        None,
        None,
    ]
    for url in _URLS:
        for call_no in rng.sample(range(1, 7), 5):
            response = {
                "url": url,
                "call_no": call_no,
                "elapsed_ms": rng.randrange(9),
                "body_text": rng.choice(bodies),
            }
            yield from [response] * rng.choice([1, 1, 2])


def _generate_downloads(rng):
    payloads = [
        None,
        b"",
        b" \t\r\n\v\f",
        b"a,b\n1,2\n",
        b"a,b\n1,2\n3,4\n",
        b"\na\n\nb\r\n",
    ]
    payloads += [b"\xa0\n\x85", b"\0\xff\n\0"]
    for download_id in range(-5, 600):
        yield {
            "download_id": download_id,
            "uri": rng.choice(
                ["http://a.example/x"] * 3 + ["http://a.example/X", "", "../é"]
            ),
            "fetched_at": at(rng.randrange(100)),
            "http_status": rng.choice([200] * 8 + [199, 299, 300, None]),
            "payload": rng.choice(payloads),
        }


def _generate_text_writes(rng):
    paths = [
        "/a/b.txt",
        "/a/B.txt",
        "a/b.txt",
        "/a//b.txt",
        "/a/b.txt/c.txt",
        "/a",
        "/a/",
        "/../up.txt",
        "",
        "/",
        ".",
    ]
    paths += ["/a/_hidden.txt", "/a/.dot", "/año [1]/{x}*?.gz", "/a/100%20:.txt"]
    paths += ["/" + "long" * 100 + ".txt", "/\0.txt"]
    for write_id in range(60):
        path = rng.choice(paths)
        written_at = at(rng.randrange(3))
        yield {
            "write_id": write_id,
            "file_path": path,
            "written_at": written_at,
            "file_text": rng.choice(TEXTS),
        }
    yield {
        "write_id": 60,
        "file_path": "/never/written.txt",
        "written_at": at(0),
        "file_text": None,
    }


def _generate_users(rng):
    yield {"batch_no": 1}
    for _ in range(300):
        user_id = rng.choice([None, -1, 2**40, *[7] * 10, *range(20)])
        batch_no = rng.choice([-1, 1, 5])
        yield {
            "user_id": user_id,
            "nombre": rng.choice(TEXTS),
            "email": rng.choice(TEXTS),
            "batch_no": batch_no,
        }


def _generate_addresses(rng):
    yield from [{"customer_name": "a,b", "address": None}] * 701
    for _ in range(1500):
        yield {"customer_name": rng.choice(TEXTS), "address": rng.choice(TEXTS)}
