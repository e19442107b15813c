"""Report storage with upserts that keep the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adtally.functions.dates import day_of
from adtally.operators.conform import conform_to_schema
from adtally.operators.sharing import reduce_by_key, small_splits
from adtally.operators.versions import (
    summarize_daily_changes,
    keep_latest,
    build_key_date_filter,
    get_key_time_column,
    merge_with_audit,
)
from adtally.reports import Report
from adtally.session import run_concurrently
from adtally.storage.day_table import DatePartitionedTable
from adtally.storage.scratch import materialize


class ReportTable(DatePartitionedTable):
    """A table for one report, partitioned by the string columns ``split_by`` and then by date.

    An upsert reads and rewrites only the partitions it can affect, so its cost scales with the
    batch size rather than the table size.

    The impression key does not include ``date``, so an existing version can be in any date
    partition, although ``date`` nearly always matches the event date. Rows where it does not
    ("strays") are recorded once each by key hash in a small index partitioned by event month,
    which avoids a full table scan on every load. Every write updates the index before the data.
    A stale index entry or a hash collision only causes an unnecessary rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        report: Report,
        split_by: Sequence[str] = (),
    ) -> None:
        partition_fields = [StructField(name, StringType()) for name in split_by]
        super().__init__(
            spark,
            path,
            StructType([*partition_fields, *report.schema]),
            [*split_by, "date"],
        )
        self.report = report
        self.split_by = list(split_by)
        self._keys_span_days = "date" not in report.key
        self._strays_path = f"{path}/_meta/strays_by_month"
        self._strays_complete = self._folder / "_meta/strays_by_month/_COMPLETE"

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._note_strays(df)
        super().append(df)

    def replace(
        self, partitions: set[str] | None, df: DataFrame, clustered: bool = False
    ) -> None:
        pre_commit_hook = self._note_strays if self._keys_span_days else None
        self._swap_in(partitions, df, pre_commit_hook, clustered)

    def upsert(
        self,
        batch_df: DataFrame,
        batch_partitions: set[str] | None = None,
        load_id: str | None = None,
    ) -> set[str]:
        """Merge a batch into the table and return the partitions that were rewritten.

        The upsert is idempotent and retains existing keys that are absent from the batch. The
        batch is read more than once, so it should be a plain scan. Pass ``batch_partitions``, if
        known, to save one pass.

        Pass ``load_id`` for a load that may be restarted. If the table's last write merged the
        same rows under that ID, the merge is skipped and that write's partitions are returned.
        Rows are compared by checksum, which takes an extra pass over the batch.
        """
        self.recover()
        batch_df = conform_to_schema(batch_df, self.schema)
        idempotency_key = [load_id, _compute_checksum(batch_df)] if load_id else None
        if (
            idempotency_key
            and (last_commit := self._last_receipt()).get("merged") == idempotency_key
        ):
            return set(last_commit["rewritten"])
        if affected_partitions := self._affected_by(batch_df, batch_partitions):
            self._note_strays(batch_df)
            commit_info = (
                {"merged": idempotency_key, "rewritten": sorted(affected_partitions)}
                if idempotency_key
                else {}
            )
            self._merge(affected_partitions, batch_df, **commit_info)
        return affected_partitions

    def upsert_and_count(self, batch_df: DataFrame, dry_run: bool = False) -> DataFrame:
        """Upsert a batch and return a summary of the changes per app and day.

        With ``dry_run``, return the same summary without modifying the table. A dry run cannot
        recover an interrupted write, so it raises an error if the table has one.
        """
        if not dry_run:
            self.recover()
        self.check_published()
        batch_df = conform_to_schema(batch_df, self.schema)
        affected_partitions = self._affected_by(batch_df)
        existing_df = self.read(affected_partitions).filter(
            build_key_date_filter(batch_df, self.report)
        )
        changes_df = summarize_daily_changes(
            merge_with_audit(existing_df, batch_df, self.report, self.split_by)
        )
        if dry_run:
            return materialize(changes_df)
        summary_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(changes_df),
            lambda: self._note_strays(batch_df),
        )
        self._merge(affected_partitions, batch_df)
        return summary_df

    def deduplicate(self) -> None:
        """Deduplicate the whole table, keeping the latest version of each row.

        A cheap count by key hash runs first, so partitions without duplicates are not rewritten.
        """
        self.recover()
        version_count = F.count("*").alias("versions")
        if self._keys_span_days:
            dates = F.collect_set(F.struct("date")).alias("dates")
            key_counts_df = (
                self.read()
                .groupBy(*self.split_by, self._key_hash())
                .agg(version_count, dates)
            )
            key_counts_df = key_counts_df.select("*", F.inline("dates"))
        else:
            key_counts_df = (
                self.read()
                .groupBy(*self.partition_by, self._key_hash())
                .agg(version_count)
            )
        if partitions := self.partitions_of(
            key_counts_df.filter(F.col("versions") > 1)
        ):
            self._swap_in_latest(partitions, self.read(partitions))

    def _merge(
        self, partitions: set[str], batch_df: DataFrame, **commit_info: object
    ) -> None:
        self._swap_in_latest(
            partitions, self.read(partitions).unionByName(batch_df), **commit_info
        )

    def _swap_in_latest(
        self, partitions: set[str], versions_df: DataFrame, **commit_info: object
    ) -> None:
        """Overwrite the partitions with the latest row per key.

        A single shuffle by time range co-locates both each key's versions and each day's rows.
        """
        deduplicate_fn = partial(keep_latest, report=self.report, within=self.split_by)
        cluster_by = [*self.split_by, get_key_time_column(self.report)]
        has_device = bool(self.report.device)
        with small_splits(self.spark):
            latest_df = reduce_by_key(
                versions_df, self.report, deduplicate_fn, cluster_by, pack=has_device
            )
            self._swap_in(partitions, latest_df, clustered=True, **commit_info)

    def _affected_by(
        self, batch_df: DataFrame, batch_partitions: set[str] | None = None
    ) -> set[str]:
        """Return the batch's partitions plus any that contain other versions of its keys."""
        if not self._keys_span_days or not self._folder.exists():
            return (
                self.partitions_of(batch_df)
                if batch_partitions is None
                else batch_partitions
            )
        batch_locations_df = self._locations(batch_df)
        exploded_dates = F.posexplode(F.array("date", "shown_on"))
        date_rows, mismatched_df = run_concurrently(
            self.spark,
            batch_locations_df.select(*self.split_by, exploded_dates)
            .distinct()
            .collect,
            lambda: self._strays(batch_locations_df),
        )
        batch_partitions, event_partitions = (
            {
                self.partition_name((*split_values, day))
                for *split_values, pos, day in date_rows
                if pos == target_pos
            }
            for target_pos in (0, 1)
        )
        candidates_df = self._locations(
            self.read(event_partitions - batch_partitions)
        ).unionByName(mismatched_df)
        if candidates_df.isEmpty():
            return batch_partitions
        keys_df = batch_locations_df.select(*self.split_by, "key_hash").distinct()
        return batch_partitions | self.partitions_of(
            candidates_df.join(keys_df, keys_df.columns, "left_semi")
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.report.key).alias("key_hash")

    def _locations(self, df: DataFrame) -> DataFrame:
        event_date = day_of("event_timestamp")
        month = F.coalesce(
            F.year(event_date) * 100 + F.month(event_date), F.lit(0)
        ).alias("month")
        return df.select(
            *self.partition_by, event_date.alias("shown_on"), self._key_hash(), month
        )

    def _strays_among(self, df: DataFrame) -> DataFrame:
        return self._locations(df).filter(~F.col("shown_on").eqNullSafe(F.col("date")))

    def _strays(self, locations_df: DataFrame) -> DataFrame:
        """Return the locations of rows stored outside their event date's partition.

        The result covers at least the event months in ``locations_df``.
        """
        if not self._strays_complete.exists():
            # The table is new or was written by another tool, so it needs a one-time full scan.
            return self._strays_among(self.read())
        index_table = DatePartitionedTable(
            self.spark, self._strays_path, locations_df.schema, ["month"]
        )
        return index_table.read(index_table.partitions_of(locations_df))

    def _note_strays(self, df: DataFrame) -> None:
        if not self._keys_span_days:
            return
        incoming_df = self._strays_among(conform_to_schema(df, self.schema))
        existing_df = self._strays(incoming_df)
        if self._strays_complete.exists():
            new_entries_df = incoming_df.subtract(existing_df)
        else:
            new_entries_df = incoming_df.unionByName(existing_df).distinct()
        new_entries_df.write.mode("append").partitionBy("month").parquet(
            self._strays_path
        )
        self._strays_complete.write_text("")


def _compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    return f"{row_count}:{hash_sum}"
