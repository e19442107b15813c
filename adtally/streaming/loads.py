"""Upsert streaming rows and API responses into the warehouse.

The destination tables are the only state. Rows include their fetch time, so arrival order does not
matter. ``stream_name`` distinguishes a stream's log entries from those of other loads and must
stay the same for the lifetime of its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adtally.plans.apps import AppConfig
from adtally.reports import STATS, Report
from adtally.session import run_concurrently
from adtally.sources.detail_files import read_details
from adtally.sources.fetched import FetchResult
from adtally.sources.stats_answers import read_stats
from adtally.storage.scratch import ScratchDir
from adtally.storage.warehouse import Warehouse


def load_rows(
    stream_df: DataFrame,
    report: Report,
    warehouse: Warehouse,
    apps: AppConfig,
    stream_name: str,
) -> DataStreamWriter:
    """Load a stream of rows that already have the report's columns."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.load(
            f"{stream_name}-{batch_id}", report, apps.route(batch_df, report)
        )

    return stream_df.writeStream.foreachBatch(load_batch)


def load_stats_responses(
    responses_df: DataFrame, warehouse: Warehouse, apps: AppConfig, stream_name: str
) -> DataStreamWriter:
    """Load raw stats responses, recording invalid ones as rejects without failing the stream."""
    return _load_responses(
        responses_df, read_stats, STATS, warehouse, apps, stream_name
    )


def load_manifests(
    manifests_df: DataFrame,
    get_files: Callable[[DataFrame], DataFrame],
    report: Report,
    warehouse: Warehouse,
    apps: AppConfig,
    stream_name: str,
) -> DataStreamWriter:
    """Load a detail report's files as manifests arrive, recording invalid manifests as rejects.

    ``get_files`` takes each batch's manifests and returns the files downloaded for them so far.
    :meth:`IndexedFeed.files_of` does this without scanning unrelated files.
    """

    def read_batch(batch_df: DataFrame, scratch: ScratchDir) -> FetchResult:
        mapped_df = batch_df.join(
            apps.mapped(batch_df.sparkSession, report), "appKey", "left_semi"
        )
        return read_details(report, mapped_df, get_files(mapped_df), scratch)

    return _load_responses(
        manifests_df, read_batch, report, warehouse, apps, stream_name
    )


def _load_responses(
    responses_df: DataFrame,
    read_batch: Callable[[DataFrame, ScratchDir], FetchResult],
    report: Report,
    warehouse: Warehouse,
    apps: AppConfig,
    stream_name: str,
) -> DataStreamWriter:
    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_name}-{batch_id}"
        with ScratchDir(warehouse.spark) as scratch:
            fetch_result = read_batch(batch_df, scratch)
            dated_df = fetch_result.rows.filter("date IS NOT NULL")
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.set_aside(load_id, report, fetch_result.problems),
                lambda: warehouse.load(load_id, report, apps.route(dated_df, report)),
            )

    return responses_df.writeStream.foreachBatch(load_batch)
