"""Feeds that read previously fetched responses from landing tables.

The tables are append-only, and most of their data predates any load window. Each Parquet file is
therefore indexed once, so that a load opens only the files it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.frames import spread
from adtally.reports import STATS, Report
from adtally.session import map_concurrently, create_local_dataframe
from adtally.sources.detail_files import (
    FILE_SCHEMA,
    MANIFEST_SCHEMA,
    list_urls,
    read_details,
)
from adtally.sources.fetched import FetchResult
from adtally.sources.stats_answers import (
    RESPONSE_SCHEMA,
    explode_affected_dates,
    read_stats,
)
from adtally.storage.files import HadoopPath, escape_glob
from adtally.storage.scratch import ScratchDir

_INDEX_SCHEMA = "file string, key long"


@dataclass(frozen=True)
class LandedFeed:
    """An unindexed feed over raw stats responses, detail manifests and their downloaded files."""

    responses: DataFrame
    manifests: DataFrame
    files: DataFrame
    any_level: bool = False

    def fetch(
        self, report: Report, requests: DataFrame, scratch: ScratchDir
    ) -> FetchResult:
        if report is STATS:
            return read_stats(self.responses, scratch, requests, self.any_level)
        requested_manifests = self.manifests.join(
            requests, ["appKey", "date"], "left_semi"
        )
        return read_details(report, requested_manifests, self.files, scratch)


@dataclass(frozen=True)
class FileIndex:
    """A data-skipping index that maps keys to the Parquet files of the table at ``table_path``.

    ``keyed`` adds a 64-bit ``key`` column, emitting one row per key. Files are identified by
    path, size and modification time, so an overwritten file is reindexed.
    """

    spark: SparkSession
    path: str
    table_path: str
    schema: str
    keyed: Callable[[DataFrame], DataFrame]
    _lock: Lock = field(default_factory=Lock, repr=False)
    _indexed: set[str] = field(default_factory=set, repr=False)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return all rows from the files that contain any of the keys, indexing new files first."""
        current_files = self.refresh()
        matching_files = (
            self._entries().join(keys, "key", "left_semi").select("file").distinct()
        )
        return self._read(
            current_files & {file_id for (file_id,) in matching_files.collect()}
        )

    def refresh(self) -> set[str]:
        """Index any new files, and return the IDs of all files currently in the table."""
        metadata = F.col("_metadata")
        fingerprint = F.xxhash64(metadata.file_size, metadata.file_modification_time)
        file_id_col = F.concat_ws(
            " ", fingerprint.cast("string"), metadata.file_path
        ).alias("file")
        listing = (
            self.spark.read.format("binaryFile")
            .load(self.table_path)
            .select(file_id_col)
        )
        current_files = {file_id for (file_id,) in listing.collect()}
        with self._lock:
            if (
                current_files - self._indexed
                and HadoopPath(self.spark, self.path).exists()
            ):
                indexed_files = self._entries().select("file").distinct()
                self._indexed.update(file_id for (file_id,) in indexed_files.collect())
            if new_files := current_files - self._indexed:
                new_entries = self.keyed(
                    self._read(new_files).select("*", file_id_col)
                ).select("file", "key")
                # Add a null-key marker per file, so that files without keys are not rescanned.
                markers = create_local_dataframe(
                    self.spark, [(f, None) for f in new_files], _INDEX_SCHEMA
                )
                new_entries.union(markers).distinct().write.mode("append").parquet(
                    self.path
                )
                self._indexed.update(new_files)
        return current_files

    def _entries(self) -> DataFrame:
        if not HadoopPath(self.spark, self.path).exists():
            return create_local_dataframe(self.spark, [], _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)

    def _read(self, file_ids: set[str]) -> DataFrame:
        if not file_ids:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [
            escape_glob(unquote(file_id.partition(" ")[2]))
            for file_id in sorted(file_ids)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)


class IndexedFeed:
    """A feed that reads a snapshot's raw tables using the file indexes stored at ``index_path``.

    Responses are indexed by the dates that their bodies actually contain or invalidate, manifests
    by date, and downloaded files by URL hash. See :func:`read_stats` for ``any_level``.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot_dir: str,
        index_path: str,
        any_level: bool = False,
    ) -> None:
        def create_index(
            table: str, schema: str, add_key: Callable[[DataFrame], DataFrame]
        ) -> FileIndex:
            # A response's dates depend on the parsing mode, so each mode has its own index.
            path = f"{index_path}/{'any_level' if any_level else 'usual'}/{table}"
            return FileIndex(
                spark, path, f"{snapshot_dir}/{table}.parquet", schema, add_key
            )

        def with_response_date_key(responses: DataFrame) -> DataFrame:
            return _with_date_key(explode_affected_dates(spread(responses), any_level))

        self._any_level = any_level
        self._responses = create_index(
            "stats_responses", RESPONSE_SCHEMA, with_response_date_key
        )
        self._manifests = create_index(
            "report_manifests", MANIFEST_SCHEMA, _with_date_key
        )
        self._files = create_index("report_files", FILE_SCHEMA, _with_url_key)
        self._spark = spark

    def refresh(self, reports: Sequence[Report]) -> None:
        """Index the reports' newly landed files now, instead of during their next load."""
        indexes = [self._responses] if STATS in reports else []
        if any(report is not STATS for report in reports):
            indexes += [self._manifests, self._files]
        map_concurrently(self._spark, FileIndex.refresh, indexes)

    def fetch(
        self, report: Report, requests: DataFrame, scratch: ScratchDir
    ) -> FetchResult:
        if report is STATS:
            responses = spread(self._responses.rows_for(_with_date_key(requests)))
            return read_stats(responses, scratch, requests, self._any_level)
        manifests = self._manifests.rows_for(_with_date_key(requests)).filter(
            F.col("report_name") == report.name
        )
        requested_manifests = manifests.join(requests, ["appKey", "date"], "left_semi")
        return read_details(
            report, requested_manifests, self.files_of(requested_manifests), scratch
        )

    def files_of(self, manifests: DataFrame) -> DataFrame:
        """Return the files downloaded so far for the manifests. The result may include other files."""
        return spread(self._files.rows_for(_with_url_key(list_urls(manifests))))


def _with_date_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.unix_date("date").cast("long"))


def _with_url_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.xxhash64("url"))
