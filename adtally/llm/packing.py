"""Pack tokenised documents into training sequences, splitting only those over the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, concat_ranges, iter_text_slices
from adtally.llm.corpus import text_bytes
from adtally.llm.packing_plan import Configuration, plan_sequences
from adtally.llm.tokenizer import SharedTokenizer
from adtally.operators.frames import spread
from adtally.session import create_local_dataframe
from adtally.storage.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, sequence long, offset long"
_BATCH_BYTES = 2 << 20
_ROWS_PER_SALT = 50_000


def chunk_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int
) -> DataFrame:
    """Tokenise documents and return one row per chunk.

    The output columns are ``doc_id``, ``piece`` (chunk index), ``start`` (offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Other columns are dropped.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full. A
    null or empty text yields only the end token. Duplicate rows produce duplicate chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["data"], _BATCH_BYTES):
                token_ids = tokenizer.encode(batch["data"][row_slice])
                chunk_counts = (token_ids.lengths - 1) // capacity + 1
                doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                ends = (
                    token_ids.offsets[doc_indices + 1]
                    - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
                )
                chunks = RaggedArray(token_ids.values, np.append(0, ends))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunks.offsets[:-1] - token_ids.offsets[doc_indices],
                        "length": chunks.lengths,
                        "ids": chunks.to_binary(),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    return spread(texts).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Each row must have a ``length`` from 1 to ``capacity``; other columns are passed through. Only
    the length histogram is collected, and the broadcast plan's size is bounded by the capacity.
    """
    chunks_df = materialize(
        chunks.select(F.col("length").cast("long"), F.struct("*").alias("piece")),
        "zstd",
    )
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = create_local_dataframe(
        chunks_df.sparkSession,
        _iter_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    n_salts = max(32, max(histogram.values(), default=0) // _ROWS_PER_SALT)
    rank = F.col("rank")
    assigned_df = (
        _rank_within_length(chunks_df, n_salts)
        .join(F.broadcast(slots_df), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    )
    rank_in_slot = rank - F.col("first_rank")
    sequence_id = F.col("sequence") + F.call_function(
        "div", rank_in_slot, F.col("copies")
    )
    offset = F.col("offset") + rank_in_slot % F.col("copies") * F.col("length")
    chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_df.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _iter_slots(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield slots mapping each length's rank ranges to sequences, ``copies`` chunks to each."""
    next_rank, sequence_id = Counter(), 0
    for configuration, count in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, copies, sequence_id, offset
            next_rank[length] += count * copies
            offset += copies * length
        sequence_id += count


def _rank_within_length(df: DataFrame, n_salts: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the key because it may be skewed."""
    chunk_hash = F.xxhash64("piece")
    salted_df = df.withColumn("salt", F.pmod(chunk_hash, F.lit(n_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_counts = salted_df.groupBy("length", "salt").count()
    salt_offsets = salt_counts.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(chunk_hash, "piece")
    )
    return salted_df.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
