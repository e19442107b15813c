"""Read and write token ids as compact binary files, in ascending ``doc_id`` order.

Token ids are replaced by their frequency rank in the corpus, so that the most frequent take one
byte, and are encoded with :mod:`adtally.llm.stream_vbyte`. The output directory contains:

- ``vocabulary``: a Parquet table of ``rank``, ``token_id`` and ``count``;
- ``shards``: binary files, each with a header, one entry per document, all control bytes, all data
  bytes and a trailing line feed. The header stores the shard's global token offset. Numbers are
  little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import stream_vbyte
from adtally.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    iter_batch_slices,
    iter_text_slices,
)
from adtally.llm.corpus import WorkTables, text_bytes
from adtally.llm.tokenizer import SharedTokenizer

_MAGIC = b"RANKSVB1"
_HEADER_DTYPE = np.dtype([("magic", "S8"), ("start", "<i8"), ("n_docs", "<i8")])
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_VOCABULARY_SCHEMA = "rank long, token_id long, count long"
_TOKENISED_SCHEMA = "doc_id long, task int, start long, n_tokens long, ids binary"
_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 17


def write_token_files(
    docs: DataFrame, path: str, tokenizer: SharedTokenizer, shard_tokens: int = 1 << 22
) -> None:
    """Tokenise documents into a new directory, in shards of up to about ``shard_tokens`` tokens.

    Null or empty text produces only the end-of-text token. Null document ids sort first, and ties
    are broken by a hash of the text. Only per-token-id counts and per-task totals are collected to
    the driver.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", F.xxhash64("data")]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with WorkTables(spark) as work:
        tokenised = work.keep(
            sorted_texts.mapInArrow(partial(_tokenise, tokenizer), _TOKENISED_SCHEMA)
        )
        counts = _count_ids(tokenised, tokenizer.n_ids)
        by_rank = np.argsort(-counts, stable=True)
        vocabulary = {
            "rank": np.arange(len(counts)),
            "token_id": by_rank,
            "count": counts[by_rank],
        }
        spark.createDataFrame(pa.table(vocabulary), _VOCABULARY_SCHEMA).write.parquet(
            f"{path}/vocabulary"
        )

        totals = dict(tokenised.groupBy("task").sum("n_tokens").collect())
        task_starts = lengths_to_offsets(
            [totals.get(task, 0) for task in range(max(totals, default=0))]
        )
        encode = partial(
            _encode_shards,
            np.argsort(by_rank).astype(np.uint32),
            task_starts,
            shard_tokens,
        )
        shards = tokenised.mapInArrow(encode, "shard binary").select(
            F.col("shard").cast("string")
        )
        # The text writer preserves raw bytes and uses Spark's file systems and commit protocol.
        shards.write.option("maxRecordsPerFile", 1).text(
            f"{path}/shards", compression="none"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds the tokenizer's ids as
    little-endian unsigned 32-bit integers.
    """
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary").toArrow()
    )
    by_rank = vocabulary.sort_by("rank")["token_id"].to_numpy().astype("<u4")
    shards = (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .filter(F.col("length") > 0)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards.select("path", "content").mapInArrow(
        partial(_decode_documents, by_rank), schema
    )


def _tokenise(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids in the smallest dtype, with a task-local ``start`` offset."""
    token_offset = 0
    for batch in batches:
        for rows in iter_text_slices(batch["data"], _BATCH_BYTES):
            ids = tokenizer.encode(batch["data"][rows])
            downcast_ids = RaggedArray(
                ids.values.astype(np.min_scalar_type(tokenizer.n_ids)), ids.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "task": np.full(
                        len(ids.lengths), TaskContext.get().partitionId(), np.int32
                    ),
                    "start": token_offset + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": downcast_ids.to_binary(),
                }
            )
            token_offset += len(ids.values)


def _unpack_ids(ids: pa.Array, vocab_size: int) -> np.ndarray:
    return RaggedArray.of_bytes(ids).values.view(np.min_scalar_type(vocab_size))


def _count_ids(tokenised: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in iter_text_slices(batch["ids"], _BATCH_BYTES):
                totals += np.bincount(
                    _unpack_ids(batch["ids"][rows], vocab_size), minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partition_counts = tokenised.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    global_counts = partition_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[global_counts["id"].to_numpy()] = global_counts["n"].to_numpy()
    return counts


def _encode_shards(
    ranks: np.ndarray,
    task_starts: np.ndarray,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode shards, starting a new one at the token limit or at a non-consecutive document."""
    blocks, start, end = [], 0, 0
    for run_start, docs in _iter_consecutive_runs(
        batches, task_starts, min(limit, _BATCH_TOKENS)
    ):
        offsets = lengths_to_offsets(docs["n_tokens"].to_numpy())
        if blocks and (run_start != end or end + offsets[-1] - start > limit):
            yield _serialise_shard(start, blocks)
            blocks = []
        start = start if blocks else run_start
        end = run_start + offsets[-1]
        token_ranks = RaggedArray(ranks[_unpack_ids(docs["ids"], len(ranks))], offsets)
        blocks.append(_block(docs["doc_id"], token_ranks))
    if blocks:
        yield _serialise_shard(start, blocks)


def _iter_consecutive_runs(
    batches: Iterator[pa.RecordBatch], task_starts: np.ndarray, n_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (global token offset, consecutive documents) in runs of about ``n_tokens`` tokens."""
    for batch in batches:
        starts = task_starts[batch["task"].to_numpy()] + batch["start"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        is_run_start = changes(starts - lengths_to_offsets(lengths)[:-1])
        is_run_start[[rows.start for rows in iter_batch_slices(lengths, n_tokens)]] = (
            True
        )
        for start_row, end_row in pairwise([*np.flatnonzero(is_run_start), len(batch)]):
            yield starts[start_row], batch[start_row:end_row]


def _block(
    doc_ids: pa.Array, ranks: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    control, data = stream_vbyte.encode(ranks)
    id_fields = [np.asarray(doc_ids.fill_null(0)), np.asarray(doc_ids.is_null())]
    entries = np.rec.fromarrays([*id_fields, ranks.lengths, data.lengths], _ENTRY_DTYPE)
    return entries, control.values, data.values


def _serialise_shard(start: int, blocks: list[tuple]) -> pa.RecordBatch:
    entries, control, data = zip(*blocks, strict=True)
    header = np.array([(_MAGIC, start, sum(map(len, entries)))], _HEADER_DTYPE)
    return pa.record_batch({"shard": [b"".join([header, *entries, *control, *data])]})


def _decode_documents(
    by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            shard = np.frombuffer(content.as_buffer(), np.uint8)
            start, entries, control, data = _parse_shard(path, shard)
            counts = entries["n_tokens"].astype(np.int64)
            doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
            starts = start + lengths_to_offsets(counts)
            for rows in iter_batch_slices(counts, _BATCH_TOKENS):
                ranks = stream_vbyte.decode(
                    control.flat(rows), data.flat(rows), counts[rows]
                )
                ids = RaggedArray(by_rank[ranks.values], ranks.offsets).to_binary()
                metadata = {
                    "doc_id": doc_ids[rows],
                    "start": starts[rows],
                    "n_tokens": counts[rows],
                }
                yield pa.record_batch(metadata | {"ids": ids})


def _parse_shard(
    path: str, content: np.ndarray
) -> tuple[int, np.ndarray, RaggedArray, RaggedArray]:
    """Parse a shard into its start offset, entries, and per-document control and data bytes."""
    magic, start, n_docs = np.frombuffer(content, _HEADER_DTYPE, 1)[0]
    if magic != _MAGIC:
        raise ValueError(f"{path} is not a token shard")
    entries = np.frombuffer(content, _ENTRY_DTYPE, n_docs, _HEADER_DTYPE.itemsize)
    control = lengths_to_offsets(stream_vbyte.count_control_bytes(entries["n_tokens"]))
    data = lengths_to_offsets(entries["n_bytes"])
    body = content[_HEADER_DTYPE.itemsize + entries.nbytes : -1]
    if len(body) != control[-1] + data[-1]:
        raise ValueError(f"{path} does not have the length that its entries give")
    return (
        start,
        entries,
        RaggedArray(body[: control[-1]], control),
        RaggedArray(body[control[-1] :], data),
    )
