"""Exact substring deduplication using a suffix array built per bucket.

1. Each suffix is bucketed by its minimizer (``anchor``): the q-gram with the lowest hash in its
   first ``min_length`` bytes. Equal substrings therefore share a bucket. Adjacent suffixes usually
   share a minimizer, so a run of them can be shuffled as a single *chunk* of text.
2. Identical chunks are counted and deduplicated. A bucket with one suffix needs no sorting, so
   most of the corpus is resolved without shuffling any text.
3. The remaining buckets are sorted to depth ``min_length`` by bucket-pointer refinement.
4. A bucket too large for one task, e.g. from a line shared by many documents, is first rebucketed
   with longer q-grams. In the worst case q reaches ``min_length``, where only exact duplicates
   share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    RaggedArray,
    SpanHashes,
    changes,
    concat_ranges,
    iter_batch_slices,
)
from adtally.llm.corpus import (
    WorkTables,
    evaluate_once,
    row_key,
    text_bytes,
    join_sparse_annotations,
)
from adtally.llm.suffix_array import SuffixArray
from adtally.operators.frames import spread
from adtally.storage.scratch import materialize

_ROW_KEY_FIELD = "row struct<id long, hash long>"
_CHUNK_SCHEMA = f"{_ROW_KEY_FIELD}, origin long, start long, end long, anchor long, digest binary, periodic boolean"
_BATCH_BYTES = 1 << 17


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Substrings
    never cross document boundaries. Repeated rows count as duplicates, and null text is treated as
    empty. ``bucket_bytes`` limits how much a task sorts at once and does not affect the result.
    Adds these columns:

    - ``spans``: the maximal removed ranges as sorted (``start``, ``end``) byte offsets;
    - ``kept_bytes``: the remaining UTF-8 bytes;
    - ``kept_text``: the remaining text, with partial characters at span boundaries trimmed.
    """
    spans = find_duplicate_spans(docs, min_length, bucket_bytes)
    annotated = join_sparse_annotations(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    segments = evaluate_once(
        text_bytes(), partial(_extract_retained_segments, F.col("spans"))
    )
    return annotated.withColumns(
        {
            "kept_bytes": F.array_join(segments, "").cast("binary"),
            "kept_text": F.array_join(F.transform(segments, _trim_partial_utf8), ""),
        }
    )


def find_duplicate_spans(
    docs: DataFrame, min_length: int, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Return the ``row`` key and duplicate ``spans`` of each document with duplicate substrings."""
    passages = spread(docs.select("doc_id", "text")).select(
        row_key().alias("row"),
        F.lit(0).cast("long").alias("origin"),
        text_bytes().alias("data"),
    )
    reach = max(3 * min_length // 4, 1)
    with WorkTables(docs.sparkSession) as work:
        ranges = _find_duplicate_ranges(passages, min_length, reach, bucket_bytes, work)
        return materialize(work.keep(_merge(ranges)))


def _find_duplicate_ranges(
    passages: DataFrame, length: int, reach: int, bucket_bytes: int, work: WorkTables
) -> DataFrame:
    """Return ranges (``row``, ``start``, ``end``) covering the passages' duplicate substrings.

    A passage is the ``data`` of a ``row`` starting at byte offset ``origin``. ``reach`` is the
    minimizer window size in q-grams, so q is ``length - reach + 1``.
    """
    chunks = work.keep(
        passages.mapInArrow(partial(_chunk_passages, length, reach), _CHUNK_SCHEMA)
    )
    first_chunk = F.min(F.struct("row", "origin", "start", "end", "periodic")).alias(
        "first"
    )
    chunk_counts = chunks.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), first_chunk
    )
    duplicate_digest = F.when(F.col("copies") > 1, F.col("digest")).alias("digest")
    distinct_chunks = work.keep(
        chunk_counts.select("anchor", duplicate_digest, "first.*")
    )
    duplicate_chunks = chunks.join(distinct_chunks.select("digest"), "digest").select(
        "row", "start", "end"
    )

    buckets = distinct_chunks.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.bool_or("periodic")).alias("open"),
        F.sum(F.col("end") - F.col("start")).alias("size"),
    )
    is_oversized = (F.col("size") > bucket_bytes) & F.lit(reach > 1)
    buckets = work.keep(
        buckets.filter("open").select("anchor", is_oversized.alias("overfull"))
    )
    chunk_texts = work.keep(
        _join_chunk_text(distinct_chunks.join(buckets, "anchor"), passages)
    )

    sortable_chunks = chunk_texts.filter(~F.col("overfull")).repartition("anchor")
    grouped = sortable_chunks.groupBy("anchor").agg(
        F.collect_list(F.struct("row", "origin", "data")).alias("pieces"),
        F.sum(F.length("data")).alias("size"),
    )
    matches = grouped.mapInArrow(
        partial(_sort_buckets, length), f"{_ROW_KEY_FIELD}, start long, end long"
    )
    ranges = duplicate_chunks.unionByName(matches)
    if buckets.filter("overfull").isEmpty():
        return ranges
    remaining = chunk_texts.filter("overfull").select("row", "origin", "data")
    rebucketed_ranges = _find_duplicate_ranges(
        remaining, length, max(reach // 8, 1), bucket_bytes, work
    )
    return ranges.unionByName(rebucketed_ranges)


def _chunk_passages(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into chunks and yield each chunk's position, minimizer and 128-bit digest."""
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["data"])
        view = memoryview(texts.values)
        for begin, end in _iter_byte_ranges(texts, length):
            offsets = np.unique(np.clip(texts.offsets, begin, end)) - begin
            starts, ends, minimizers, is_periodic = _find_chunk_bounds(
                RaggedArray(texts.values[begin:end], offsets), length, reach
            )
            starts, ends = starts + begin, ends + begin
            contents = map(view.__getitem__, map(slice, starts.tolist(), ends.tolist()))
            rows = texts.row_of(starts)
            origins = batch["origin"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    "row": batch["row"].take(rows),
                    "origin": origins,
                    "start": origins + starts - texts.offsets[rows],
                    "end": origins + ends - texts.offsets[rows],
                    "anchor": minimizers.view(np.int64),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, contents), pa.binary()
                    ),
                    "periodic": is_periodic,
                }
            )


def _iter_byte_ranges(texts: RaggedArray, length: int) -> Iterator[tuple[int, int]]:
    """Yield size-limited byte ranges such that each ``length``-byte substring is in exactly one."""
    for rows in iter_batch_slices(texts.lengths, _BATCH_BYTES):
        batch_start = int(texts.offsets[rows.start])
        batch_end = int(texts.offsets[rows.stop])
        for begin in range(batch_start, batch_end - length + 1, _BATCH_BYTES):
            yield begin, min(begin + _BATCH_BYTES + length - 1, batch_end)


def _find_chunk_bounds(
    texts: RaggedArray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, minimizer and periodic flag of each chunk.

    A chunk is a run of suffixes that share a minimizer. It is periodic if the minimizer occurs at
    multiple positions; only then can it contain duplicates within itself.
    """
    qgram_hashes = SpanHashes(texts.values).windows(length - reach + 1)
    positions = _sliding_argmin(qgram_hashes, reach)
    minimizers = qgram_hashes[positions]

    boundaries = np.append(changes(minimizers), True)
    text_bounds = np.concatenate([texts.offsets, texts.offsets - length + 1])
    boundaries[np.clip(text_bounds, 0, len(minimizers))] = True
    boundaries = np.flatnonzero(boundaries)
    in_bounds = (
        boundaries[:-1] + length <= texts.offsets[texts.row_of(boundaries[:-1]) + 1]
    )
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    # Only periodic text has runs longer than the minimizer window. Split them to limit chunk size.
    max_run_length = 8 * reach
    n_chunks = (stops - starts - 1) // max_run_length + 1
    starts = np.repeat(starts, n_chunks) + max_run_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    last_starts = np.minimum(starts + max_run_length, np.repeat(stops, n_chunks)) - 1
    return (
        starts,
        last_starts + length,
        minimizers[starts],
        positions[starts] != positions[last_starts],
    )


def _sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the first argmin of each window of ``reach`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)


def _join_chunk_text(chunks: DataFrame, passages: DataFrame) -> DataFrame:
    """Join chunks to their text and return them as passages with ``anchor`` and ``overfull``."""

    def extract_chunk(data: Column, chunk: Column) -> Column:
        text = F.substring(
            data, chunk.start - F.col("origin") + 1, chunk.end - chunk.start
        )
        return chunk.withField("origin", chunk.start).withField("data", text)

    chunks_by_passage = chunks.groupBy("row", "origin").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "anchor", "overfull"))
        ).alias("wanted")
    )
    chunk_texts = evaluate_once(
        F.col("data"), lambda data: F.transform("wanted", partial(extract_chunk, data))
    )
    joined = passages.join(chunks_by_passage, ["row", "origin"])
    # Deduplicate, or each copy of a repeated row would emit its chunks and overflow their buckets.
    return joined.select("row", F.inline(chunk_texts)).drop("start", "end").distinct()


def _sort_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes a few buckets at a time and yield the byte ranges of duplicate substrings."""
    for batch in batches:
        for bucket_slice in iter_batch_slices(
            batch["size"].to_numpy(), _BATCH_BYTES // 2
        ):
            chunks = batch["pieces"][bucket_slice].flatten()
            texts = RaggedArray.of_bytes(chunks.field("data"))
            match_starts = np.sort(SuffixArray(texts, length).repeated)
            # Positions in a run are consecutive; adding the chunk index splits runs between chunks.
            chunk_indices = texts.row_of(match_starts)
            is_run_start = changes(
                match_starts - np.arange(len(match_starts)) + chunk_indices
            )
            rows = chunk_indices[is_run_start]
            shift = chunks.field("origin").to_numpy()[rows] - texts.offsets[rows]
            yield pa.record_batch(
                {
                    "row": chunks.field("row").take(rows),
                    "start": match_starts[is_run_start] + shift,
                    "end": match_starts[np.roll(is_run_start, -1)] + length + shift,
                }
            )


def _merge(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into sorted ``spans`` for each ``row``."""
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = flagged.withColumn("span", F.count_if("opens").over(window))
    span_bounds = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = with_span_ids.groupBy("row", "span").agg(span_bounds.alias("extent"))
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list("extent")).alias("spans")
    )


def _extract_retained_segments(spans: Column, data: Column) -> Column:
    """Return the bytes outside the spans, as strings that may start or end mid-character."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )


def _trim_partial_utf8(part: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)
