"""A date-partitioned Parquet table with crash-safe partition overwrites."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from adtally.operators.conform import conform_to_schema
from adtally.session import create_local_dataframe, get_parquet_codec
from adtally.storage.files import HadoopPath
from adtally.storage.scratch import ScratchDir

log = logging.getLogger(__name__)

# Spark's partition directory naming rules: the null placeholder and the characters to escape.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


class DatePartitionedTable:
    """Plain Parquet in ``date=...`` directories, readable by any Spark job.

    Partitions are identified by directory name, such as ``date=2024-03-01``. Only one writer at a
    time is supported, and a read during an overwrite may see a mix of old and new partitions.
    Replaced partitions are archived under ``_meta/retired``; set a retention policy on that path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = ("date",),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._folder = HadoopPath(spark, path)
        self._pending = self._folder / "_meta/pending.json"
        self._receipt = self._folder / "_meta/receipt.json"

    def create(self) -> None:
        """Create an empty table with a schema any reader can discover, if it does not exist."""
        self._folder.declare_schema(self.schema)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        if partitions is not None:
            paths = [
                f"{self.path}/{name}" for name in sorted(self._existing(partitions))
            ]
        else:
            paths = [self.path] if self._folder.exists() else []
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.fieldNames())

    def partition_name(self, values: Sequence) -> str:
        """Build the relative partition path from values of the leading partition columns."""
        return "/".join(
            f"{column}={_escape_partition_value(value)}"
            for column, value in zip(self.partition_by, values, strict=False)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        partition_values_df = df.select(*self.partition_by).distinct()
        return {self.partition_name(values) for values in partition_values_df.collect()}

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. A failed job appends nothing."""
        self.recover()
        self.create()
        self._leave_receipt({})
        self._writer(self._clustered(df)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.replace(None, df, clustered)

    def replace(
        self, partitions: set[str] | None, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may itself read from this table.

        Set ``clustered`` to skip the shuffle when each task already holds few table partitions.
        """
        self._swap_in(partitions, df, clustered=clustered)

    def recover(self) -> None:
        """Complete an interrupted partition overwrite, if there is one."""
        if pending_commit := self._pending_note():
            log.warning(
                "finishing the interrupted write of %s from %s",
                self.path,
                pending_commit["staged"],
            )
            self._finish(**pending_commit)

    def check_published(self) -> None:
        if self._pending_note():
            raise RuntimeError(
                f"{self.path} is partly published; recover() it before reading it"
            )

    def _swap_in(
        self,
        partitions: set[str] | None,
        df: DataFrame,
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
        clustered: bool = False,
        **commit_metadata: object,
    ) -> None:
        """Write ``df`` once to a staging directory, then move its partitions into the table.

        Partitions move one at a time, so a pending-commit marker points to the staging directory
        until all have moved. :meth:`_last_receipt` then returns ``commit_metadata`` until the next
        write.
        """
        self.check_published()
        staging_dir = ScratchDir(self.spark, parent=f"{self.path}/_meta/staging")
        try:
            clustered_df = (
                conform_to_schema(df, self.schema) if clustered else self._clustered(df)
            )
            self._writer(clustered_df).parquet(staging_dir.path)
            staged_partitions = self._partitions_under(staging_dir)
            # Spark generated these names, so this also checks that partition_name matches Spark.
            if partitions is not None and (
                unexpected_partitions := staged_partitions - partitions
            ):
                raise ValueError(
                    f"rows lie in {min(unexpected_partitions)}, which is not to be replaced"
                )
            if pre_commit_hook:
                pre_commit_hook(
                    self.spark.read.schema(self.schema).parquet(staging_dir.path)
                )
        except BaseException:
            staging_dir.discard()
            raise
        emptied = sorted((partitions or staged_partitions) - staged_partitions)
        pending_commit = {
            "staged": staging_dir.name,
            "emptied": emptied,
            **commit_metadata,
        }
        self._pending.write_text(json.dumps(pending_commit))
        self._finish(**pending_commit)
        staging_dir.discard()

    def _finish(
        self, staged: str, emptied: list[str], **commit_metadata: object
    ) -> None:
        """Publish the remaining staged partitions. Idempotent."""
        staging_dir = self._folder / f"_meta/staging/{staged}"
        self._publish(staging_dir, self._partitions_under(staging_dir), set(emptied))
        self._leave_receipt(commit_metadata)
        self._pending.write_text("")

    def _publish(
        self, staging_dir: HadoopPath, staged_partitions: set[str], emptied: set[str]
    ) -> None:
        archive_dir = self._folder / f"_meta/retired/{uuid.uuid4().hex}"
        stale_partitions = self._existing(staged_partitions | emptied)
        for directory, names in (
            (archive_dir, stale_partitions),
            (self._folder, staged_partitions),
        ):
            for parent in {name.rpartition("/")[0] for name in names}:
                (directory / parent).make_folder()
        for name in sorted(staged_partitions | stale_partitions):
            partition_dir = self._folder / name
            if name in stale_partitions:
                partition_dir.move_to(archive_dir / name)
            if name in staged_partitions:
                (staging_dir / name).move_to(partition_dir)

    def _pending_note(self) -> dict | None:
        return _read_json_or_none(self._pending)

    def _last_receipt(self) -> dict:
        return _read_json_or_none(self._receipt) or {}

    def _leave_receipt(self, commit_metadata: dict) -> None:
        if commit_metadata or self._receipt.exists():
            self._receipt.write_text(json.dumps(commit_metadata))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster by partition columns to avoid small files; rebalancing splits skewed dates."""
        rebalanced_df = conform_to_schema(df, self.schema).hint(
            "rebalance", *self.partition_by
        )
        return rebalanced_df.sortWithinPartitions(*self.partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.partition_by)
        return writer.option("compression", get_parquet_codec(self.spark))

    def _partitions_under(self, directory: HadoopPath) -> set[str]:
        return directory.find("/".join(f"{column}=*" for column in self.partition_by))

    def _existing(self, partitions: Iterable[str]) -> set[str]:
        """Return the given partitions that exist, listing each parent directory only once."""
        leaves_by_parent = defaultdict(list)
        for name in partitions:
            parent, separator, leaf = name.rpartition("/")
            leaves_by_parent[parent + separator].append(leaf)
        return {
            parent + leaf
            for parent, leaves in leaves_by_parent.items()
            for leaf in (self._folder / parent).children().intersection(leaves)
        }


def parse_partition_values(name: str) -> list[str]:
    """Parse a partition name into string values, returning an empty string for null."""
    values = [segment.partition("=")[2] for segment in name.split("/")]
    return ["" if value == _NULL_PARTITION else unquote(value) for value in values]


def _read_json_or_none(file: HadoopPath) -> dict | None:
    try:
        return json.loads(file.read_text()) if file.exists() else None
    except json.JSONDecodeError:
        # The file was cleared, or its write was interrupted before anything depended on it.
        return None


def _escape_partition_value(value: object) -> str:
    if value is None or value == "":
        return _NULL_PARTITION
    return _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
