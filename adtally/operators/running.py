"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import null_to_zero
from adtally.operators.frames import join_null_safe
from adtally.storage.scratch import materialize


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the group's preceding rows, and
    ``group_total``. ``order_by`` must have no ties within a group.

    A plain window function would sort each group in a single task. This range-partitions the rows
    into blocks of similar size, sums each block independently and combines only the block totals.
    """
    # Range boundaries are sampled, so materialise the blocks to keep both plans consistent.
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    blocks = materialize(
        partitioned_df.withColumns(
            {"_block": F.spark_partition_id(), "_amount": amount}
        )
    )
    block_keys = [*group_by, "_block"]
    preceding_rows = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*group_by)
    block_totals = blocks.groupBy(*block_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = block_totals.select(
        *block_keys,
        F.sum("_amount")
        .over(group_window.orderBy("_block").rowsBetween(*preceding_rows))
        .alias("_offset"),
        F.sum("_amount").over(group_window).alias("group_total"),
    )
    block_window = (
        Window.partitionBy(*block_keys).orderBy(*order_by).rowsBetween(*preceding_rows)
    )
    partial_sums = blocks.withColumn("_within", F.sum("_amount").over(block_window))
    return (
        join_null_safe(partial_sums, offsets, block_keys)
        .withColumn("total_before", null_to_zero("_offset") + null_to_zero("_within"))
        .select(*df.columns, "total_before", "group_total")
    )
