"""Diagnose failed loads using the platform's error responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.json_text import error_message
from adtally.functions.text import strip_url_queries
from adtally.sources.fetched import FetchResult, format_platform_error

FAILURE_SCHEMA = (
    "report_name string, appKey string, answer_id bigint, status_code int, cause string, "
    "file_url string, answer_body string, error_message string"
)


def find_failed_responses(
    fetched: FetchResult, requests: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Return one row per app and response that invalidates one of the app's requested days.

    ``bodies`` has each response's ``answer_id`` and ``body``. In order of precedence, ``cause`` is
    ``bad_answer``, ``missing_file`` or ``bad_file``; ``file_url`` is the first URL in sort order
    with that cause. URL signatures are redacted.
    """
    is_missing_file = F.col("reason") == "missing_file"
    file_cause = F.when(is_missing_file, "missing_file").otherwise("bad_file")
    cause = F.when(F.isnull("url"), "bad_answer").otherwise(file_cause)
    first_error = F.min(F.struct(~is_missing_file, "url", cause.alias("cause"))).alias(
        "first"
    )
    errors = fetched.problems_for(requests)
    failed_responses = errors.groupBy("appKey", "answer_id", "status_code").agg(
        first_error
    )
    return failed_responses.join(bodies, "answer_id").select(
        "appKey",
        "answer_id",
        "status_code",
        "first.cause",
        strip_url_queries(F.col("first.url")).alias("file_url"),
        strip_url_queries(F.col("body")).alias("answer_body"),
        strip_url_queries(error_message(F.col("body"))).alias("error_message"),
    )


def build_failure_messages(failures: DataFrame) -> DataFrame:
    """Build one ``message`` per report and app, preferring an example that has an error message."""
    text = F.format_string(
        "%s in answer %d (%s)", "cause", "answer_id", format_platform_error()
    )
    example = F.min(
        F.struct(F.isnull("error_message"), "answer_id", text.alias("text"))
    )["text"]
    message = F.format_string("%d bad answers, such as %s", F.count("*"), example)
    return failures.groupBy("report_name", "appKey").agg(message.alias("message"))
