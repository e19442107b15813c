"""Aggregate report rows by business key, keeping partition sizes bounded as the table grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.reports import Report
from adtally.session import setting

# This many report rows take about 130 MB in a sort or a hash table.
ROWS_PER_TASK = 400_000
# Rows sampled per ROWS_PER_TASK rows, to detect hot keys that would fill a quarter of a task.
_SAMPLES_PER_TASK = 100
# A Parquet split of this size holds roughly ROWS_PER_TASK rows.
_SPLIT_BYTES = 4 << 20
# Sorting a split with more than this many tasks' rows may spill, cancelling the gain from packing.
_TASKS_PER_SORT = 3


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the file split size so that a task can sort its split in memory."""
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES),
        setting(spark, "spark.sql.files.openCostInBytes", _SPLIT_BYTES // 32),
    ):
        yield


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks ``df`` needs. This triggers a count, so pass a plain scan."""
    return math.ceil(df.count() / ROWS_PER_TASK)


def reduce_by_key(
    df: DataFrame,
    report: Report,
    reduce_fn: Callable[[DataFrame], DataFrame],
    cluster_by: Sequence[str] = (),
    pack: bool = False,
) -> DataFrame:
    """Apply ``reduce_fn``, which must group by at least the business key and ``cluster_by``.

    A plain aggregation sorts or hashes each whole file split before the shuffle. Most keys have
    only a few versions, so this saves little, and a highly compressed split exceeds task memory.
    Instead, rows are first repartitioned by key, with the partition count scaled to the row count,
    so aggregations in ``reduce_fn`` need no further shuffle. Hot keys that would skew a partition
    use the plain aggregation, which combines them map-side.

    With ``cluster_by``, rows are range-partitioned on those columns, so the result can be written
    directly to partition directories. ``df`` is read more than once and should be a plain scan.

    A shuffle compresses only about a hundred rows at a time, and the busier an app is, the fewer
    of those share a device. ``pack`` improves compression by first sorting each split of a detail
    report by audience, device and ad. Evaluate the result under :func:`small_splits`: the sort is
    skipped if any split is too large to sort in memory.
    """
    required_tasks = estimate_task_count(df)
    if required_tasks <= 1 and not cluster_by:
        return reduce_fn(df)
    num_partitions = max(
        required_tasks, df.sparkSession.sparkContext.defaultParallelism
    )
    pack = (
        pack
        and required_tasks > 1
        and _count_largest_split_rows(df) <= _TASKS_PER_SORT * ROWS_PER_TASK
    )

    def repartition_by_key(subset_df: DataFrame) -> DataFrame:
        if pack:
            subset_df = _sort_within_splits(subset_df, report)
        if cluster_by:
            return subset_df.repartitionByRange(
                num_partitions, *dict.fromkeys([*cluster_by, *report.key])
            )
        return subset_df.repartition(num_partitions, *report.key)

    if required_tasks > 1 and (hot_key_hashes := _find_hot_key_hashes(df, report.key)):
        is_hot_key = F.xxhash64(*report.key).isin(hot_key_hashes)
        return reduce_fn(repartition_by_key(df.filter(~is_hot_key))).unionByName(
            reduce_fn(df.filter(is_hot_key))
        )
    return reduce_fn(repartition_by_key(df))


def reduce_in_parts(
    df: DataFrame,
    column: str,
    report: Report,
    reduce_fn: Callable[[DataFrame], DataFrame],
    source_df: DataFrame,
) -> DataFrame:
    """Apply ``reduce_fn``, which must group by ``column`` and ``part``, to deduplicated rows.

    ``part`` is a salt that splits hot values of ``column`` across tasks and is 0 otherwise. The
    result is partitioned by ``column``, so partial aggregates can be merged without another
    shuffle. Sizes are estimated from ``source_df``, the stored rows underlying ``df``, and never
    affect the result.
    """
    required_tasks = estimate_task_count(source_df)
    num_partitions = max(
        required_tasks, df.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = F.xxhash64(column).isin(
        _find_hot_key_hashes(source_df, [column]) if required_tasks > 1 else []
    )
    salt = F.when(
        is_hot_key, F.pmod(F.xxhash64(*report.key), F.lit(num_partitions))
    ).otherwise(0)
    salted_df = df.withColumn("part", salt).repartition(num_partitions, column, "part")
    return reduce_fn(salted_df).repartition(num_partitions, column)


def _sort_within_splits(df: DataFrame, report: Report) -> DataFrame:
    """Sort each split so similar rows are adjacent. A leading hash reduces string comparisons."""
    audience_hash = F.xxhash64(*report.audience, *map(F.isnull, report.device))
    sorted_df = df.sortWithinPartitions(audience_hash, *report.device, *report.ad)
    # This always-true, order-dependent filter stops Spark from removing a sort below an aggregation.
    return sorted_df.filter(F.monotonically_increasing_id() >= 0)


def _count_largest_split_rows(df: DataFrame) -> int:
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    return partition_sizes.agg(F.max("count")).first()[0]


def _find_hot_key_hashes(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Sample for hot key hashes, at most about four per task. They affect the plan, not the result."""
    sample_df = df.sample(min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0)
    key_counts = sample_df.groupBy(F.xxhash64(*columns)).count()
    return [
        key_hash
        for key_hash, _ in key_counts.filter(
            F.col("count") * 4 >= _SAMPLES_PER_TASK
        ).collect()
    ]
