"""Salted join for output skew that Spark does not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.storage.scratch import ScratchDir


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    scratch: ScratchDir,
    hot_key_threshold: int = 20,
) -> DataFrame:
    """Inner join with salting, for when one ``left`` row may match many distinct ``right`` rows.

    Spark detects join skew from input sizes, so it misses keys that are large only in the output.
    For keys with more than ``hot_key_threshold`` matches, left rows are replicated once per salt
    and right rows are assigned a salt by hash. All other rows use a regular join.
    """
    hot_keys = right.groupBy(key).count().filter(F.col("count") > hot_key_threshold)
    if hot_keys.isEmpty():
        return left.join(right, key)

    num_partitions = left.sparkSession.sparkContext.defaultParallelism
    num_salts = F.least(
        F.ceil(F.col("count") / hot_key_threshold), F.lit(4 * num_partitions)
    )
    hot_keys = scratch.keep(hot_keys.select(key, num_salts.alias("_salts")))
    replicated_left = (
        left.join(hot_keys, key)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .repartition(num_partitions, key, "_salt")
    )
    salted_right = right.join(hot_keys, key).withColumn(
        "_salt", F.pmod(F.xxhash64(*right.columns), "_salts")
    )
    hot_matches = replicated_left.join(
        salted_right.drop("_salts"), [key, "_salt"]
    ).drop("_salt", "_salts")
    return left.join(right.join(hot_keys, key, "left_anti"), key).unionByName(
        hot_matches
    )
