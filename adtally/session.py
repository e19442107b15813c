"""Spark session setup and driver-side helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = Lock()


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local-mode session. On a cluster, pass your own session to the library instead."""
    settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Loads and iterations repeat query plans; these two settings let them reuse generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Preserves parallelism when a small load is written to many date partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # On a local disk, listing directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Streaming state never expires. RocksDB keeps it on disk and checkpoints only the changes.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("adtally")
    spark = builder.config(map=settings).getOrCreate()
    # Parquet has built-in checksums, and .crc sidecar files would double the file count.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(hadoop_conf).setWriteChecksum(
        False
    )
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark config value for the actions in the block.

    The override is visible to other threads, so it must not affect query results. When blocks
    overlap, the last one to exit restores the original value.
    """
    with _settings_lock:
        previous_values = _previous_settings.setdefault((spark, name), [])
        previous_values.append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := previous_values.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
            if not previous_values:
                del _previous_settings[spark, name]


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec for bulk writes, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with size statistics from control data, such as the app list.

    A plain Python list would become an RDD of unknown size that needs Python workers to be read.
    Going through Arrow lets Spark check the size and broadcast the DataFrame if it is small enough.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently; raise the first error after all finish."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run unrelated zero-argument actions using :func:`map_concurrently`."""
    return map_concurrently(spark, operator.call, actions)
