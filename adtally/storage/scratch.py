"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from adtally.storage.files import HadoopPath

_owner: ContextVar[str | None] = ContextVar("scratch_owner", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that goes
    when the process ends, and the session's settings stay as they are.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{_get_process_temp_dir().name}"


class ScratchDir(HadoopPath):
    """A unique scratch directory under ``parent``, which defaults to the checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it remains until the enclosing
    :func:`scratch_scope` exits, so lazy DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self.name = f"adtally-{uuid.uuid4().hex}"
        self.path = (
            f"{parent or _owner.get() or get_checkpoint_root(spark)}/{self.name}"
        )
        super().__init__(spark, self.path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back with truncated lineage and a known size."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up all scratch space allocated inside the block when it exits.

    Lazy DataFrames read from that space, so write or collect them before the block ends.
    """
    with ScratchDir(spark) as scratch:
        token = _owner.set(scratch.path)
        try:
            yield
        finally:
            _owner.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame in scratch storage for a lazy plan that outlives the call.

    Use this for a result that is read several times, or for an aggregate that is joined to a large
    DataFrame. Spark can then use its actual size to broadcast it if it is small, and otherwise
    apply skew join optimization, which it cannot do directly on top of an aggregation.
    """
    return ScratchDir(rows.sparkSession).keep(rows, compression)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="adtally-", ignore_cleanup_errors=True)
