"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.session import get_parquet_codec
from adtally.storage.files import HadoopPath
from adtally.storage.scratch import ScratchDir


def replay(
    job: Callable[..., DataStreamWriter],
    *tables: tuple[DataFrame, str],
    num_batches: int = 3,
) -> None:
    """Stream all rows of the tables through ``job``, which takes one input stream per table.

    Each table is paired with a batching column: rows with the same value in that column arrive in
    the same micro-batch, and the values arrive in no particular order. The job processes one
    micro-batch, stops, and resumes from its checkpoint for the next.
    """
    spark = tables[0][0].sparkSession
    with ScratchDir(spark) as scratch:
        table_dirs = [f"{scratch.path}/{index}" for index in range(len(tables))]
        streams = []
        for table_dir, (df, batch_key) in zip(table_dirs, tables, strict=True):
            _write_micro_batches(df, batch_key, num_batches, f"{table_dir}/waiting")
            HadoopPath(spark, f"{table_dir}/arrived").make_folder()
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            streams.append(reader.parquet(f"{table_dir}/arrived"))

        for batch_index in range(num_batches):
            for table_dir in table_dirs:
                staged_path = HadoopPath(
                    spark, f"{table_dir}/waiting/delivery={batch_index}"
                )
                if staged_path.exists():
                    staged_path.move_to(
                        HadoopPath(spark, f"{table_dir}/arrived/{batch_index}")
                    )
            writer = job(*streams).option(
                "checkpointLocation", f"{scratch.path}/progress"
            )
            writer.trigger(availableNow=True).start().awaitTermination()


def _write_micro_batches(
    df: DataFrame, batch_key: str, num_batches: int, staging_dir: str
) -> None:
    """Write one batch per pass, since a partitioned write would sort and spill whole file splits."""
    batch_col = F.pmod(F.xxhash64(batch_key), F.lit(num_batches))
    for (batch_index,) in df.select(batch_col).distinct().collect():
        writer = df.filter(batch_col == batch_index).write
        writer.parquet(
            f"{staging_dir}/delivery={batch_index}",
            compression=get_parquet_codec(df.sparkSession),
        )
