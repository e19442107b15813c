"""The result that a source returns to a load: valid rows, and errors for rejected responses."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import date_range
from adtally.functions.json_text import error_message
from adtally.functions.measures import revenue_micros
from adtally.functions.text import strip_url_queries
from adtally.reports import Report
from adtally.storage.scratch import ScratchDir

# An error affects first_date through last_date for its app, or for all apps if appKey is null.
# url and line_no locate the error in the source file, if any, and file_status is the HTTP status
# of a failed download. status_code is the HTTP status of the response; if the response itself was
# rejected, error_body and error_message hold its body and error text.
PROBLEM_SCHEMA = (
    "answer_id bigint, appKey string, first_date date, last_date date, reason string, "
    "url string, line_no bigint, file_status int, status_code int, error_body string, "
    "error_message string"
)


def build_error_columns(rejected_body: Column) -> list[Column]:
    """Build the ``error_body`` and ``error_message`` columns, with URL query strings removed."""
    return [
        strip_url_queries(rejected_body).alias("error_body"),
        strip_url_queries(error_message(rejected_body)).alias("error_message"),
    ]


def format_platform_error() -> Column:
    """Format an error's HTTP status and message, e.g. ``HTTP 429: slow down``."""
    status = F.concat(F.lit("HTTP "), F.col("status_code").cast("string"))
    return F.concat_ws(
        ": ", F.coalesce(status, F.lit("no HTTP status")), "error_message"
    )


@dataclass(frozen=True)
class FetchResult:
    """``rows`` has ``answer_id`` and the report's columns, and comes from valid responses only.
    ``problems`` holds the errors, with schema :data:`PROBLEM_SCHEMA`."""

    rows: DataFrame
    problems: DataFrame

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Return the rows for the requested (``appKey``, ``date``) pairs."""
        return self.rows.join(requests, ["appKey", "date"], "left_semi")

    def problems_for(self, requests: DataFrame) -> DataFrame:
        """Return one row per error and requested (``appKey``, ``date``) pair that it affects."""
        affected_date = F.explode(date_range(F.col("first_date"), F.col("last_date")))
        scoped_errors = self.problems.withColumn(
            "scope", F.array_compact(F.array("appKey"))
        )
        daily_errors = scoped_errors.drop("appKey").withColumn("date", affected_date)
        # Each request gets two join keys: its own app, and an empty scope for errors affecting all apps.
        scopes = F.array(F.array("appKey"), F.array().cast("array<string>"))
        return requests.withColumn("scope", F.explode(scopes)).join(
            daily_errors, ["scope", "date"]
        )

    def spoiled(self, requests: DataFrame) -> DataFrame:
        """Return the failed requests, each with one ``cause`` and its error message in ``said``."""
        cause = F.format_string("%s in answer %d", "reason", "answer_id").alias("cause")
        status = F.col("file_status").cast("string")
        download_error = F.concat(F.lit("HTTP "), status, F.lit(" for a file"))
        first_error = F.min(
            F.struct(
                cause, F.coalesce(download_error, format_platform_error()).alias("said")
            )
        )
        failures = (
            self.problems_for(requests)
            .groupBy("appKey", "date")
            .agg(first_error.alias("first"))
        )
        return failures.select("appKey", "date", "first.*")

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Return each request's status (``ok``, ``empty`` or ``error``) and load metrics."""
        key_cols = ["appKey", "date"]
        request_metrics = self.rows.groupBy(*key_cols).agg(
            F.count("*").alias("row_count"),
            revenue_micros(),
            F.max("import_time").alias("import_time"),
        )
        status = (
            F.when(F.col("cause").isNotNull(), "error")
            .when(F.col("row_count").isNull(), "empty")
            .otherwise("ok")
        )
        return (
            requests.join(self.spoiled(requests), key_cols, "left")
            .join(request_metrics, key_cols, "left")
            .select(
                *key_cols,
                status.alias("status"),
                "row_count",
                "revenue_micros",
                "import_time",
            )
            .fillna(0)
        )


class Feed(Protocol):
    """A data source for loads: either the platform API or previously landed responses."""

    def fetch(
        self, report: Report, requests: DataFrame, scratch: ScratchDir
    ) -> FetchResult:
        """Fetch data for at least the distinct (``appKey``, ``date``) pairs in ``requests``.

        The result may be read any number of times for as long as ``scratch`` exists.
        """
