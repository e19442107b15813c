"""Platform API source that fetches reports with one request per app and date."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.plans.windows import explode_window_dates
from adtally.reports import BREAKDOWNS, STATS, USERS, Report, report_named
from adtally.session import create_local_dataframe
from adtally.sources import platform_client
from adtally.sources.detail_files import list_urls, read_details
from adtally.sources.fetched import FetchResult
from adtally.sources.platform_client import (
    Credentials,
    HttpsTransport,
    PlatformClient,
    Transport,
)
from adtally.sources.stats_answers import read_stats
from adtally.storage.scratch import ScratchDir

# Pickle the client module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(platform_client)

# Metrics requested for the stats report, as named by the platform API.
METRICS = (
    "revenue",
    "eCPM",
    "impressions",
    "completions",
    "clicks",
    "clickThroughRate",
    "adSourceChecks",
    "adSourceResponses",
    "adSourceAvailabilityRate",
    "impressionPerEngagedSessions",
)


@dataclass(frozen=True)
class PlatformFeed:
    """Fetches reports in Spark tasks, with at most ``connections`` concurrent tasks per report.

    ``report_urls`` maps report names to endpoints. Responses are written to scratch storage before
    parsing, so reading the result never calls the API again. File URLs are repartitioned before
    downloading to avoid skew from apps with many files.
    ``any_level`` is passed to :func:`read_stats`.
    """

    login_url: str
    report_urls: Mapping[str, str]
    credentials: Credentials
    transport: Transport = HttpsTransport()
    connections: int | None = None
    any_level: bool = False

    def read(
        self,
        spark: SparkSession,
        report_name: str,
        app_keys: Sequence[str],
        start_date: date,
        end_date: date,
    ) -> FetchResult:
        """Read a report for the given apps over an inclusive date range."""
        report = report_named(report_name)
        if start_date > end_date:
            raise ValueError(
                f"the first day {start_date} is after the last day {end_date}"
            )
        windows = [(app_key, start_date, end_date) for app_key in sorted(set(app_keys))]
        schema = "appKey string, start_date date, end_date date"
        return self.fetch(
            report,
            explode_window_dates(create_local_dataframe(spark, windows, schema)),
            ScratchDir(spark),
        )

    def fetch(
        self, report: Report, requests: DataFrame, scratch: ScratchDir
    ) -> FetchResult:
        responses_df = scratch.keep(self.request(report, requests))
        if report is not STATS:
            attempts_df = scratch.keep(self._attempt_downloads(responses_df))
            details = read_details(
                report, responses_df, _get_successful_downloads(attempts_df), scratch
            )
            failed_df = attempts_df.filter(F.col("status_code") != 200)
            statuses_df = failed_df.select(
                "url", F.col("status_code").alias("file_status")
            )
            errors_df = details.problems.drop("file_status").join(
                statuses_df, "url", "left"
            )
            return FetchResult(details.rows, errors_df)
        stats = read_stats(responses_df, scratch, any_level=self.any_level)
        # Each request covers a single app, so an invalid response affects only that app.
        response_apps_df = responses_df.select(
            F.col("response_id").alias("answer_id"), "appKey"
        )
        return FetchResult(
            stats.rows,
            response_apps_df.join(stats.problems.drop("appKey"), "answer_id"),
        )

    def request(self, report: Report, requests: DataFrame) -> DataFrame:
        """Return raw stats responses or manifests for (``appKey``, ``date``) pairs, ready to land.

        Every action on the result resends the requests.
        """
        urls_df = requests.select(
            "appKey", "date", self._request_url(report).alias("url")
        )
        responses_df = self._call(urls_df, with_token=True)
        response_id = F.xxhash64("url", "pulled_at")
        if report is STATS:
            date_cols = [
                F.col("date").alias("start_date"),
                F.col("date").alias("end_date"),
            ]
            request_cols = [response_id.alias("response_id"), "appKey", *date_cols]
        else:
            report_name_col = F.lit(report.name).alias("report_name")
            request_cols = [
                response_id.alias("manifest_id"),
                report_name_col,
                "appKey",
                "date",
            ]
        return responses_df.select(*request_cols, "pulled_at", "status_code", "body")

    def download(self, manifests: DataFrame) -> DataFrame:
        """Download each distinct file listed in the manifests, omitting failed downloads."""
        return _get_successful_downloads(self._attempt_downloads(manifests))

    def _attempt_downloads(self, manifests: DataFrame) -> DataFrame:
        return self._call(
            list_urls(manifests).select("url").distinct(), with_token=False
        )

    def _request_url(self, report: Report) -> Column:
        date_str = F.col("date").cast("string")
        query_params = {"appKey": F.url_encode("appKey")}
        if report is STATS:
            query_params |= {
                "startDate": date_str,
                "endDate": date_str,
                "metrics": F.lit(",".join(METRICS)),
                "breakdowns": F.lit(",".join(BREAKDOWNS)),
            }
        else:
            query_params["date"] = date_str
        if report is USERS:
            query_params["reportType"] = F.lit("1")
        pairs = [
            F.concat(F.lit(f"{name}="), value) for name, value in query_params.items()
        ]
        return F.concat(
            F.lit(f"{self.report_urls[report.name]}?"), F.concat_ws("&", *pairs)
        )

    def _call(self, df: DataFrame, with_token: bool) -> DataFrame:
        """Fetch each row's ``url``, adding ``pulled_at``, ``status_code`` and ``body`` columns."""
        client = PlatformClient(self.login_url, self.credentials, self.transport)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fetch_url = client.request if with_token else client.download
            for batch in batches:
                # Emit one response per batch so a task holds only one body in memory at a time.
                for index, url in enumerate(batch["url"].to_pylist()):
                    response = fetch_url(url)
                    yield (
                        batch.take([index])
                        .append_column("pulled_at", pa.array([response.received_at]))
                        .append_column(
                            "status_code", pa.array([response.status], pa.int32())
                        )
                        .append_column(
                            "body", pa.array([response.text()], batch["url"].type)
                        )
                    )

        num_partitions = (
            self.connections or df.sparkSession.sparkContext.defaultParallelism
        )
        schema = f"{df.schema.toDDL()}, pulled_at timestamp_ntz, status_code int, body string"
        # Do not partition by URL: after a distinct, Spark would skip that shuffle and use one task.
        return df.repartition(num_partitions).mapInArrow(fetch_partition, schema)


def _get_successful_downloads(attempts: DataFrame) -> DataFrame:
    successful_df = attempts.filter(F.col("status_code") == 200)
    return successful_df.select("url", F.col("pulled_at").alias("fetched_at"), "body")
