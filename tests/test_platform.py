"""Tests for the platform source using fake endpoints, keys and tokens, with no network access."""

import gzip
import io
import json
import urllib.error
import urllib.request
import uuid
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext

from adtally.ingest.loader import Loader
from adtally.plans.apps import AppConfig
from adtally.plans.windows import Run
from adtally.reports import REPORTS, STATS, USERS
from adtally.session import create_local_dataframe
from adtally.sources.platform import PlatformFeed
from adtally.sources.platform_client import (
    HttpResponse,
    Credentials,
    HttpsTransport,
    LoginError,
    PlatformClient,
)
from adtally.storage.warehouse import Warehouse
from tests.support import DAY, PULL_TIME, values

HOST = "https://platform.invalid"
CREDENTIALS = Credentials("made-up-secret", "made-up-refresh")
AUTH_HEADERS = {"Authorization": "Bearer made-up-token"}


@pytest.fixture
def journal(tmp_path):
    log_dir = tmp_path / "requests"
    log_dir.mkdir()
    return log_dir


@pytest.fixture
def feed(journal) -> PlatformFeed:
    def transport(url, headers):
        (journal / uuid.uuid4().hex).write_text(json.dumps([url, headers]))
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        if parsed_url.path == "/login":
            body = "made-up-token"
        elif parsed_url.path == "/gone":
            return HttpResponse(404, b"revenue\n1", PULL_TIME)
        elif parsed_url.path == "/file":
            return HttpResponse(
                200, gzip.compress(b"user_id,revenue\n007,0.5"), PULL_TIME
            )
        elif query["appKey"] == "refused":
            body = {"code": 429}
        elif parsed_url.path == f"/{STATS.name}":
            body = [{**query, "date": query["endDate"], "data": [{"revenue": 0.5}]}]
        else:
            body = {
                "urls": [f"{HOST}/{'gone' if query['appKey'] == 'lost' else 'file'}"]
            }
        return HttpResponse(200, json.dumps(body).encode(), PULL_TIME)

    urls = {report.name: f"{HOST}/{report.name}" for report in REPORTS}
    return PlatformFeed(f"{HOST}/login", urls, CREDENTIALS, transport, connections=2)


def get_requests_to(journal, path: str) -> list[tuple[dict, dict]]:
    """Return the query parameters and headers of each request sent to the given path."""
    requests = [json.loads(file.read_text()) for file in journal.iterdir()]
    parsed = [(urlsplit(url), headers) for url, headers in requests]
    return [
        (dict(parse_qsl(url.query)), headers)
        for url, headers in parsed
        if url.path == path
    ]


def test_token_is_sent_with_detail_requests_but_not_downloads(spark, feed, journal):
    apps = ["a&b c", "a&b c", "refused", "lost"]
    result = feed.read(spark, USERS.name, apps, date(2024, 3, 2), DAY)

    assert result.rows.drop("answer_id").schema == USERS.schema
    assert values(result.rows, "appKey", "date", "user_id", "import_time") == [
        ("a&b c", date(2024, 3, 2), "007", PULL_TIME),
        ("a&b c", DAY, "007", PULL_TIME),
    ]
    errors = set(values(result.problems, "appKey", "reason", "file_status"))
    assert errors == {("refused", "error_code", None), ("lost", "missing_file", 404)}
    requests = get_requests_to(journal, f"/{USERS.name}")
    assert [(query["reportType"], headers) for query, headers in requests] == [
        ("1", AUTH_HEADERS)
    ] * 6
    assert get_requests_to(journal, "/file") == [({}, {})]
    assert len(get_requests_to(journal, "/login")) <= feed.connections


def test_stats_requests_include_metrics_and_breakdowns(spark, feed, journal):
    result = feed.read(spark, STATS.name, ["a"], DAY, DAY)
    assert result.rows.drop("answer_id").schema == STATS.schema
    ((query, headers),) = get_requests_to(journal, f"/{STATS.name}")
    assert (
        query["startDate"] == query["endDate"] == "2024-03-03"
        and headers == AUTH_HEADERS
    )
    assert len(query["metrics"].split(",")) == len(query["breakdowns"].split(",")) == 10


def test_single_manifest_downloads_are_distributed_across_all_cores(spark):
    def echo_partition_id(url, headers):
        return HttpResponse(
            200, str(TaskContext.get().partitionId()).encode(), PULL_TIME
        )

    body = json.dumps({"urls": [f"{HOST}/{i}" for i in range(80)]})
    feed = PlatformFeed(f"{HOST}/login", {}, CREDENTIALS, echo_partition_id)
    partition_ids = values(
        feed.download(create_local_dataframe(spark, [(body,)], "body string")), "body"
    )
    assert (len(partition_ids), len(set(partition_ids))) == (
        80,
        spark.sparkContext.defaultParallelism,
    )


def test_loader_reads_directly_from_platform(spark, feed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    apps = AppConfig(
        frozenset("a"), {("a", report.name): "table" for report in REPORTS}
    )
    Loader(warehouse, feed, apps).run(Run(date(2024, 3, 5)))
    for report in REPORTS:
        assert values(warehouse.destinations(report).read(), "date", "revenue") == [
            (DAY, 0.5)
        ]


def test_invalid_arguments_raise_before_any_request(spark, feed, journal):
    with pytest.raises(ValueError, match="unknown report"):
        feed.read(spark, "trial", ["a"], DAY, DAY)
    with pytest.raises(ValueError, match="after the last day"):
        feed.read(spark, USERS.name, ["a"], DAY, date(2024, 3, 1))
    assert not any(journal.iterdir())


def test_secrets_do_not_leak_into_repr_or_errors(feed):
    def echo(url, headers):
        return HttpResponse(403, json.dumps(dict(headers)).encode(), PULL_TIME)

    with pytest.raises(LoginError) as exc_info:
        PlatformClient(HOST, CREDENTIALS, echo).request(HOST)
    assert "made-up" not in f"{feed!r} {exc_info.value}"


def test_secrets_echoed_in_response_are_redacted():
    def echo(url, headers):
        body = (
            "made-up-token"
            if url == HOST
            else f"{headers['Authorization']} {CREDENTIALS.secret_key}"
        )
        return HttpResponse(200, json.dumps(body).encode(), PULL_TIME)

    response = PlatformClient(HOST, CREDENTIALS, echo).request(f"{HOST}/report")
    assert response.text() == '"Bearer [secret] [secret]"'


def test_expired_token_is_refreshed():
    responses = iter(
        [(200, '"old"'), (200, "1"), (401, "{}"), (200, '"new"'), (200, "2")]
    )
    sent_auth_headers = []

    def transport(url, headers):
        sent_auth_headers.append(headers.get("Authorization"))
        status, text = next(responses)
        return HttpResponse(status, text.encode(), PULL_TIME)

    client = PlatformClient(HOST, CREDENTIALS, transport)
    assert [client.request(HOST).text() for _ in range(2)] == ["1", "2"]
    assert sent_auth_headers == [None, "Bearer old", "Bearer old", None, "Bearer new"]


def test_truncated_download_has_no_text():
    assert (
        HttpResponse(200, gzip.compress(b"revenue\n1\n" * 99)[:-9], PULL_TIME).text()
        is None
    )


def test_https_transport_retries_and_does_not_forward_headers_on_redirect(monkeypatch):
    def make_http_error(status: int) -> urllib.error.HTTPError:
        return urllib.error.HTTPError(HOST, status, "refused", {}, io.BytesIO(b"why"))

    errors = iter([TimeoutError(), make_http_error(503), make_http_error(404)])
    requests = []

    def urlopen(request, timeout):
        requests.append(request)
        raise next(errors)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    response = HttpsTransport(first_pause_seconds=0)(HOST, AUTH_HEADERS)
    assert (response.status, response.text(), len(requests)) == (404, "why", 3)
    assert requests[0].unredirected_hdrs == AUTH_HEADERS and not requests[0].headers


def test_https_transport_converts_failures_to_error_responses(monkeypatch):
    requested_urls = []

    def urlopen(request, timeout):
        requested_urls.append(request.full_url)
        raise ConnectionResetError

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    transport = HttpsTransport(attempts=2, first_pause_seconds=0)
    assert [transport(url, {}).status for url in (HOST, "file:///etc/hostname")] == [
        503,
        400,
    ]
    assert requested_urls == [HOST, HOST]


def test_default_transport_runs_on_executors(spark):
    manifest_df = create_local_dataframe(
        spark, [('{"urls": ["file:///etc/hostname"]}',)], "body string"
    )
    assert (
        PlatformFeed(f"{HOST}/login", {}, CREDENTIALS).download(manifest_df).collect()
        == []
    )
