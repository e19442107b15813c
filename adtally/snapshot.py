"""A publisher's data as a directory of Parquet tables, used as input by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.analytics.waterfalls import REQUEST_SCHEMA, WATERFALL_SCHEMA
from adtally.operators.frames import spread
from adtally.operators.sharing import reduce_by_key
from adtally.operators.versions import keep_latest
from adtally.plans.apps import AppConfig
from adtally.reports import IMPRESSIONS, REPORTS, STATS, USERS, Report
from adtally.sources.detail_files import FILE_SCHEMA, MANIFEST_SCHEMA
from adtally.sources.landed import IndexedFeed, LandedFeed
from adtally.sources.stats_answers import RESPONSE_SCHEMA
from adtally.storage.journal import LOG_SCHEMA
from adtally.storage.warehouse import Warehouse
from adtally.storage.withholding import REVIEW_SCHEMA

# Default run date for the built-in jobs.
RUN_DAY = date(2024, 3, 5)

ROW_TABLES = {STATS: "stats_rows", IMPRESSIONS: "impression_rows", USERS: "user_rows"}


@dataclass(frozen=True)
class Snapshot:
    """Reads ``<path>/<table>.parquet`` (a file or directory), always with an explicit schema.

    If the path is a warehouse, its destination tables and log are read instead of the row tables
    and ``import_log``. They contain only current rows, so no deduplication is needed.
    """

    spark: SparkSession
    path: str

    def stored(self, report: Report) -> DataFrame:
        """Return the rows as stored, for callers that tolerate duplicates and superseded versions."""
        if self._is_warehouse:
            return (
                Warehouse(self.spark, self.path)
                .destinations(report)
                .read()
                .drop("table_name")
            )
        return self._table(ROW_TABLES[report], report.schema)

    def versions(self, report: Report) -> DataFrame:
        """Return all row versions from past loads. Fails for a warehouse that keeps no history."""
        if self._is_warehouse:
            return (
                Warehouse(self.spark, self.path)
                .history(report)
                .read()
                .drop("table_name")
            )
        return self.stored(report)

    def all_stored(self) -> dict[Report, DataFrame]:
        return {report: self.stored(report) for report in REPORTS}

    def current(self, report: Report) -> DataFrame:
        """Return the latest version of each stored row."""
        stored_df = self.stored(report)
        if self._is_warehouse:
            return stored_df
        return reduce_by_key(stored_df, report, partial(keep_latest, report=report))

    @property
    def responses(self) -> DataFrame:
        return spread(self._table("stats_responses", RESPONSE_SCHEMA))

    @property
    def manifests(self) -> DataFrame:
        return self._table("report_manifests", MANIFEST_SCHEMA)

    @property
    def files(self) -> DataFrame:
        return spread(self._table("report_files", FILE_SCHEMA))

    @property
    def import_log(self) -> DataFrame:
        if self._is_warehouse:
            return Warehouse(self.spark, self.path).log.read().drop("load_id")
        return self._table("import_log", LOG_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        return self._table("device_reviews", REVIEW_SCHEMA)

    @property
    def ad_requests(self) -> DataFrame:
        return self._table("ad_requests", REQUEST_SCHEMA)

    @property
    def waterfalls(self) -> DataFrame:
        return self._table("waterfall_lines", WATERFALL_SCHEMA)

    def feed_for(self, warehouse: Warehouse, any_level: bool = False) -> IndexedFeed:
        """Return a raw-table feed for repeated loads, indexed in the warehouse to skip old files."""
        return IndexedFeed(self.spark, self.path, warehouse.landing_index, any_level)

    @cached_property
    def feed(self) -> LandedFeed:
        """A raw-table feed for one-off reads; does not write an index."""
        return LandedFeed(self.responses, self.manifests, self.files)

    @cached_property
    def apps(self) -> AppConfig:
        return AppConfig.from_tables(
            self._table("app_list", "appKey string"),
            self._table(
                "app_registry", "appKey string, report_name string, table_name string"
            ),
        )

    @cached_property
    def _is_warehouse(self) -> bool:
        return Warehouse(self.spark, self.path).exists()

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
