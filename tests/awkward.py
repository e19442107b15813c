"""Generators for small snapshots that cover edge cases and malformed input.

All IDs, URLs and malformed bodies are synthetic test data.
"""

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.functions.identifiers import ZERO_ID
from adtally.reports import (
    DETAIL_REPORTS,
    IMPRESSIONS,
    REPORTS,
    STATS,
    STATS_DIMENSIONS,
    STATS_MEASURES,
    USERS,
    Report,
)
from adtally.snapshot import ROW_TABLES

_TEXT = pa.string()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_ID = pa.int64()
_RESPONSE_FIELDS = {"pulled_at": _TIME, "status_code": pa.int32(), "body": _TEXT}
_MARKET_FIELDS = {"appKey": _TEXT, "ad_unit": _TEXT, "country": _TEXT}
_INSTANCE_FIELDS = {"ad_network": _TEXT, "instance_name": _TEXT}
_SCHEMAS = {
    **{name: to_arrow_schema(report.schema) for report, name in ROW_TABLES.items()},
    "stats_responses": {
        "response_id": _ID,
        "start_date": _DAY,
        "end_date": _DAY,
        **_RESPONSE_FIELDS,
    },
    "report_manifests": {
        "manifest_id": _ID,
        "report_name": _TEXT,
        "appKey": _TEXT,
        "date": _DAY,
        **_RESPONSE_FIELDS,
    },
    "report_files": {"url": _TEXT, "fetched_at": _TIME, "body": _TEXT},
    "import_log": {
        "data_date": _DAY,
        "import_date": _TIME,
        "report_name": _TEXT,
        "rows_imported": _ID,
        "appKey": _TEXT,
    },
    "app_registry": {"appKey": _TEXT, "report_name": _TEXT, "table_name": _TEXT},
    "app_list": {"appKey": _TEXT},
    "ad_requests": {
        "request_id": _ID,
        "requested_at": _TIME,
        **_MARKET_FIELDS,
        "offers": pa.list_(pa.struct({**_INSTANCE_FIELDS, "bid_micros": _ID})),
    },
    "waterfall_lines": {
        **_MARKET_FIELDS,
        **_INSTANCE_FIELDS,
        "position": pa.int32(),
        "floor_micros": _ID,
    },
    "device_reviews": {
        "review_id": _ID,
        "advertising_id": _TEXT,
        "reviewed_at": _TIME,
        "verdict": _TEXT,
    },
}

_DESTINATIONS = {
    "007": "1.50",
    "1e3": "1.50",
    "A b/c=%": "x/y: {z,(w)}*+$",
    "unlisted": "spare",
}
_APPS = ["007", "007", "1e3", "A b/c=%", "unlisted", "unmapped"]
_NAMES = [None, "", "NA", " pad ", 'a,"b"', "ホーム", "#1", "back\\slash", "😀", "～"]
_NETWORKS = [None, "Net One", "netone", "net_2"]
_DEVICES = [
    None,
    "",
    ZERO_ID,
    ZERO_ID,
    "abc",
    "ABC",
    *(f"device-{n}" for n in range(150)),
]
_PRICES = [
    None,
    0.0,
    -0.0,
    -0.25,
    0.0000005,
    -0.0000015,
    1.005,
    0.01,
    0.02,
    0.3,
    1e-3,
    12345.678,
]
_COUNTS = [None, 0, 1, 2, 3, 8, 200]
_DAYS = [
    date(2024, 1, 24) + timedelta(days=n) for n in range(41) if n not in (9, 10, 30)
]


def write_empty_snapshot(output_dir: Path) -> str:
    return _write_snapshot(output_dir, {})


def write_edge_case_snapshot(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    tables = {
        name: _generate_stored_rows(rng, report) for report, name in ROW_TABLES.items()
    }
    tables["impression_rows"] += _generate_boundary_impressions(rng)
    tables["stats_rows"].append(_row(rng, STATS) | {"appKey": "idle", "date": None})
    tables["stats_responses"] = list(_responses(rng, tables["stats_rows"]))
    tables["report_manifests"], tables["report_files"] = _generate_manifests_and_files(
        rng, tables
    )
    tables["app_list"] = [
        {"appKey": app} for app in [*_APPS, "idle"] if app != "unlisted"
    ]
    tables["app_registry"] = [
        {"appKey": app, "report_name": report.name, "table_name": table}
        for app, table in {**_DESTINATIONS, "idle": "idle"}.items()
        for report in REPORTS
    ]
    tables["import_log"] = [
        {
            "data_date": date(2024, 3, 4)
            - timedelta(days=rng.choice([0, 3, 4, 9, 20, 30])),
            "import_date": _random_pull_time(rng, _day(rng)),
            "report_name": rng.choice([None, *(report.name for report in REPORTS * 2)]),
            "appKey": rng.choice([None, *_APPS]),
        }
        for _ in range(24)
    ]
    tables["ad_requests"], tables["waterfall_lines"] = (
        _generate_requests_and_waterfalls(rng)
    )
    tables["device_reviews"] = [
        {
            "review_id": review_id,
            "advertising_id": rng.choice(_DEVICES[:30]),
            "reviewed_at": _random_pull_time(rng, _DAYS[0]),
            "verdict": rng.choice([None, "unclear", "Invalid", "valid", "invalid"]),
        }
        for review_id in range(120)
    ]
    return _write_snapshot(output_dir, tables)


def _generate_requests_and_waterfalls(rng: Random) -> tuple[list[dict], list[dict]]:
    def generate_offer() -> dict | None:
        instance = {
            "ad_network": rng.choice(_NETWORKS),
            "instance_name": rng.choice(_NAMES[:3]),
        }
        return _maybe_choose(
            rng, [None], instance | {"bid_micros": rng.choice([-1, *_COUNTS])}
        )

    requests = [
        {
            "request_id": request_id,
            "requested_at": _random_pull_time(rng, _day(rng)),
            "appKey": rng.choice(_APPS),
            "ad_unit": _maybe_choose(rng, [None], "banner"),
            "country": rng.choice(_NAMES[:3]),
            "offers": _maybe_choose(
                rng, [None], [generate_offer() for _ in range(rng.randrange(9))]
            ),
        }
        for request_id in range(600)
    ]
    waterfall_lines = [
        dict(zip([*_MARKET_FIELDS, *_INSTANCE_FIELDS], line_key, strict=True))
        | {"position": rng.choice([1, 2, 5]), "floor_micros": rng.choice(_COUNTS)}
        for line_key in product(
            _APPS[1:4], ["banner"], _NAMES[1:3], _NETWORKS[1:], _NAMES[1:4]
        )
        if rng.random() < 0.8
    ]
    return requests, waterfall_lines


def _write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _day(rng: Random) -> date:
    return rng.choice(_DAYS)


def _random_pull_time(rng: Random, day: date) -> datetime:
    delay = timedelta(
        days=rng.choice([0, 2, 2, 5]), microseconds=rng.choice([0, 0, 0, 500])
    )
    return datetime.combine(day, time()) + delay


def _maybe_choose(rng: Random, choices: list, default: object) -> object:
    return rng.choice(choices) if rng.random() < 0.1 else default


def _row(rng: Random, report: Report) -> dict:
    day = _day(rng)
    row = {
        name: _maybe_choose(rng, [*_NAMES, "two\nlines", "cr\r\nlf"], "x")
        for name in report.key
    }
    row |= {
        "appKey": rng.choice(_APPS),
        "date": day,
        "import_time": _random_pull_time(rng, day),
    }
    if report is STATS:
        row |= {
            "date": _maybe_choose(rng, [None], day),
            "providerName": rng.choice(_NETWORKS),
        }
    else:
        row |= {
            "event_timestamp": _maybe_choose(
                rng, [None, datetime(2024, 2, 1)], _random_pull_time(rng, day)
            ),
            "advertising_id": rng.choice(_DEVICES[: rng.choice([8, 30, None])]),
            "advertising_vendor_id": _maybe_choose(rng, _DEVICES[:40], None),
            "user_id": _maybe_choose(rng, ["guest", *_DEVICES[:40]], None),
            "ad_network": rng.choice(_NETWORKS),
            "country": rng.choice(_NAMES),
            "AB_Testing": _maybe_choose(rng, [None, "a"], rng.choice("AB")),
        }
    return row | _random_measures(rng)


def _random_measures(rng: Random) -> dict:
    return {
        **{name: rng.choice(_COUNTS) for name in STATS_MEASURES},
        "revenue": rng.choice(_PRICES),
        "facebook_encrypted_cpm": rng.choice(_NAMES),
    }


def _generate_stored_rows(rng: Random, report: Report) -> list[dict]:
    """Generate new rows mixed with duplicates, ties, restatements, renames and date changes."""
    rows = [_row(rng, report) for _ in range(900)]
    for _ in range(700):
        row = rng.choice(rows)
        later_import = {
            "import_time": row["import_time"] + timedelta(days=rng.choice([1, 8]))
        }
        changes = [
            {},
            _random_measures(rng),
            {"date": _day(rng)},
            {"appName": "renamed"},
        ]
        rows.append(row | rng.choice(changes) | rng.choice([{}, later_import]))
    return rows


def _generate_boundary_impressions(rng: Random) -> Iterator[dict]:
    """Generate impressions with gaps at the one-minute and 30-minute boundaries, spanning
    midnight and the hour skipped by the spring DST transition."""
    gap_seconds = [0, 0, 0.5, 1, 1, 2, 3, 5] * 5 + [59.999999, 60, 1800, 1800.000001]
    for device in (ZERO_ID, "abc", "device-1", "device-9"):
        for event_time in (
            datetime(2024, 2, 19, 23, 59, 30),
            datetime(2024, 3, 10, 1, 59, 40),
        ):
            row = _row(rng, IMPRESSIONS) | {"advertising_id": device, "appKey": "007"}
            for _ in range(90):
                event_time += timedelta(seconds=rng.choice(gap_seconds))
                yield row | {
                    "event_timestamp": event_time,
                    "ad_network": rng.choice(_NETWORKS),
                }


def _responses(rng: Random, stored_rows: list[dict]) -> Iterator[dict]:
    def generate_record() -> dict:
        row = rng.choice(stored_rows) | {"instanceId": _maybe_choose(rng, [0, -7], "x")}
        element = _random_measures(rng) | {"countryCode": row["countryCode"]}
        data = _maybe_choose(rng, [None, [], [{}]], [element] * rng.choice([1, 2]))
        fields = {name: row[name] for name in ("date", *STATS_DIMENSIONS)}
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.02
        }
        return sampled_fields | {
            "data": data,
            "new": _maybe_choose(rng, [{"date": 5}, [1], True], "{}"),
        }

    invalid_bodies = [
        None,
        "",
        "<html>",
        '[{"date"',
        '{"code": null}',
        "{}",
        "[1]",
        '[{"appKey": 7}]',
    ]
    invalid_bodies += [
        '[{"date": "2024-02-30"}]',
        '[{"data": [{"revenue": "1"}]}]',
        '[{"data": {}}]',
    ]
    valid_bodies = [
        json.dumps([generate_record() for _ in range(size)], default=str)
        for size in range(30)
    ]
    for response_id, body in enumerate(invalid_bodies + valid_bodies):
        start_date = rng.choice([date(2024, 2, 2), date(2024, 3, 4)])
        yield {
            "response_id": response_id,
            "start_date": start_date,
            "end_date": start_date + timedelta(days=rng.choice([-1, 0, 2])),
            "pulled_at": _random_pull_time(rng, date(2024, 3, 1)),
            "status_code": rng.choice([None, 200, 500]),
            "body": body,
        }


def _generate_manifests_and_files(
    rng: Random, tables: dict
) -> tuple[list[dict], list[dict]]:
    manifests = []
    files = []
    invalid_bodies = [
        None,
        "",
        '{"urls": ["a"',
        '{"code": 1, "urls": []}',
        '{"urls": [null]}',
        "[]",
    ]
    for manifest_id in range(200):
        report = rng.choice(DETAIL_REPORTS)
        stored_rows = tables[ROW_TABLES[report]]
        app = rng.choice(_APPS)
        day = date(2024, 3, 4) - timedelta(days=rng.randrange(15))
        inject_errors = (app == "A b/c=%" and day.day % 4 == 2) or day.day in (4, 19)
        pulled_at = _random_pull_time(rng, day)
        urls = []
        for part in range(rng.randrange(3)):
            rows = [
                row
                for row in stored_rows
                if row["appKey"] == app and rng.random() < 0.02
            ]
            urls += [f"https://files.invalid/{manifest_id}/{part}?x=é"] * _maybe_choose(
                rng, [0, 2], 1
            )
            files.append(
                {
                    "url": f"https://files.invalid/{manifest_id}/{part}?x=é",
                    "fetched_at": pulled_at
                    + timedelta(seconds=rng.choice([-5, 600, 601])),
                    "body": _generate_file_body(
                        rng, report, rows, inject_errors and rng.random() < 0.4
                    ),
                }
            )
        body = json.dumps({"urls": urls})
        if inject_errors and rng.random() < 0.4:
            body = rng.choice(
                [*invalid_bodies, json.dumps({"urls": [*urls, "never downloaded"]})]
            )
        manifests.append(
            {
                "manifest_id": manifest_id,
                "report_name": _maybe_choose(
                    rng, ["trial", STATS.name, USERS.name], report.name
                ),
                "appKey": app,
                "date": day,
                "pulled_at": pulled_at,
                "body": body,
            }
        )
    return manifests, files


def _generate_file_body(
    rng: Random, report: Report, rows: list[dict], corrupt: bool
) -> str | None:
    columns = report.file_columns
    header = rng.choice(
        [columns, columns[::-1], columns[1:], ["more", *columns, "revenue"]]
    )
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for row in rows:
        event_time = row["event_timestamp"]
        row = (
            row
            | _random_measures(rng)
            | {"event_timestamp": event_time and event_time.replace(microsecond=0)}
        )
        fields = [row.get(name) for name in header]
        if not any("\n" in str(field) for field in fields):
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                fields
            )
    body = ",".join(header) + line_ending + buffer.getvalue()
    if corrupt:
        wrong_types = ",".join(["?"] * len(header))
        return rng.choice([None, "", "\n" + body, body + '"open', body + wrong_types])
    return rng.choice([body, body.removesuffix(line_ending)])
