"""Spark helpers shared by the corpus operators: row keys, text UDFs and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import iter_text_slices
from adtally.storage.scratch import ScratchDir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_CELLS = 1 << 20


def text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids; only exact duplicates share a key."""
    # Cast to the exact type the key has when read back, so a join's partitioning can be reused.
    return F.struct("doc_id", F.xxhash64(text_bytes())).cast(
        "struct<id long, hash long>"
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false for null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to ``texts`` as an Arrow UDF, in batches of about ``batch_bytes`` bytes."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch, batch_bytes):
                yield func(batch[row_slice])
        # The Python worker outlives the task and may sit idle while other workers need the memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(texts)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns of the same name."""
    temp_col = _generate_temp_name()
    struct_df = df.withColumn(temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must be unique on its ``row`` key, onto ``docs``."""
    temp_col = _generate_temp_name()
    values = F.struct(*annotations.drop("row").columns)
    keyed_annotations = annotations.select(
        F.col("row").alias(f"{temp_col}_row"), values.alias(temp_col)
    )
    keyed_docs = docs.withColumn(f"{temp_col}_row", row_key())
    joined = keyed_docs.join(keyed_annotations, f"{temp_col}_row", "left")
    return with_struct_fields(joined, F.col(temp_col)).drop(temp_col, f"{temp_col}_row")


def join_sparse_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Like :func:`join_annotations`, but for sparse annotations: only possible matches are shuffled.

    Documents are prefiltered with a fixed-size broadcast bitmap. As the bitmap fills up, more false
    positives go through the join, which does not affect the result.
    """
    temp_col = _generate_temp_name()

    def cell_index(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(_BITMAP_CELLS))

    def bit_mask(key: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key), F.lit(64))
        )

    cells = annotations.groupBy(cell_index(F.col("row")).alias(f"{temp_col}_cell"))
    bitmap = F.broadcast(cells.agg(F.bit_or(bit_mask(F.col("row"))).alias(temp_col)))
    docs_with_bitmap = docs.join(
        bitmap, cell_index(row_key()) == F.col(f"{temp_col}_cell"), "left"
    )
    may_match = F.coalesce(temp_col, F.lit(0)).bitwiseAND(bit_mask(row_key())) != 0
    joined = join_annotations(docs_with_bitmap.filter(may_match), annotations)
    unmatched = docs_with_bitmap.filter(~may_match).drop(
        *annotations.drop("row").columns
    )
    return joined.unionByName(unmatched, allowMissingColumns=True).drop(
        temp_col, f"{temp_col}_cell"
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class WorkTables(ScratchDir):
    """Scratch storage for corpus-sized intermediate tables.

    Tables are compressed with zstd, and a step's shuffle files are deleted once its table is
    written, so peak disk usage is that of the largest step rather than the sum of all steps.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df, compression="zstd")
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _generate_temp_name() -> str:
    return f"_{uuid.uuid4().hex}"
