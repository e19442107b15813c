"""Document scoring with a context-mixing model trained on the full corpus.

The number of contexts is unbounded, so their corpus-wide counts stay in a DataFrame. Distinct
events are hash-partitioned into *streams*, each joined only to the counts of its own contexts.

Online learning is sequential, so each stream trains its own mixer in one pass, and the mixers are
averaged. Each parameter is weighted by the stream's exposure to it, so that updates for rare
contexts seen by few streams are not diluted. The result depends only on the texts, not on their
order or partitioning.

The most frequent events would be hot join keys, so their code lengths are broadcast for a map-side
lookup. All other code lengths are retrieved with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    iter_text_slices,
)
from adtally.llm.context_mixing import ContextMixer, Events, MixerInputs, MixerTrainer
from adtally.llm.corpus import (
    WorkTables,
    map_texts,
    row_key,
    text_bytes,
    join_annotations,
)
from adtally.llm.unigram import get_count_histogram, get_min_frequent_count
from adtally.operators.frames import spread
from adtally.storage.scratch import materialize

_BATCH_BYTES = 1 << 20
_STREAM_EVENTS = 1 << 18
_COUNT_BUFFER_EVENTS = 1 << 21
_LOOKUP_SCHEMA = "n_bytes long, bits double, word array<long>, recent array<long>"


class LanguageModel(NamedTuple):
    """A mixer, its n-gram counts (``gram``, ``count``) and its table of frequent events."""

    mixer: ContextMixer
    counts: DataFrame
    frequent: DataFrame


def train_language_model(
    docs: DataFrame, *, stream_bytes: int = 32 << 20, frequent_events: int = 2_000_000
) -> LanguageModel:
    """Train on all texts, including duplicate rows. Empty input yields an untrained model.

    Each stream covers about ``stream_bytes`` of text, or less if its distinct events would not fit
    in one task. At most ``frequent_events`` code lengths are broadcast; this limit does not affect
    scores. The model's tables remain valid until the enclosing ``scratch_scope`` exits.
    """
    with WorkTables(docs.sparkSession) as work_tables:
        texts = spread(docs.select(text_bytes().alias("data")))
        partial_counts = texts.mapInArrow(
            _count_events, "word long, recent long, count long"
        )
        # Each task has already aggregated its events, so a map-side combine would gain nothing.
        by_event = partial_counts.repartition(*Events._fields).groupBy(*Events._fields)
        total_count = F.sum("count").alias("count")
        events = work_tables.keep(by_event.agg(total_count))
        grams = events.mapInArrow(_emit_ngrams, "gram long, count long")
        counts = WorkTables(docs.sparkSession).keep(
            grams.groupBy("gram").agg(total_count)
        )

        histogram = get_count_histogram(events)
        n_streams = (
            sum(count * n_events for count, n_events in histogram) // stream_bytes + 1
        )
        schema = "parameter long, value float, experience double"
        stream_params = _map_streams(
            _train_on_stream, events, counts, schema, n_streams
        )
        weighted_mean = F.sum(F.col("value") * F.col("experience")) / F.sum(
            "experience"
        )
        avg_params = work_tables.keep(
            stream_params.groupBy("parameter").agg(weighted_mean.alias("value"))
        ).toArrow()
        mixer = ContextMixer.blank()
        mixer.parameters[avg_params["parameter"].to_numpy()] = avg_params[
            "value"
        ].to_numpy()

        frequent = events.filter(
            F.col("count") >= get_min_frequent_count(histogram, frequent_events)
        )
        return LanguageModel(mixer, counts, materialize(frequent.drop("count")))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of the text, and its ``bits_per_byte``.

    Each text is normalised by lowercasing A-Z, following each word with one space and appending a
    newline as an end marker. A null or empty text consists of the end marker only.
    """
    return join_annotations(docs, compute_score_annotations(docs, model))


def compute_score_annotations(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct ``row`` key with the columns that :func:`score_texts` adds."""
    with WorkTables(docs.sparkSession) as work_tables:
        broadcast_lengths = _broadcast_code_lengths(
            work_tables.keep(_add_code_lengths(model.frequent, model))
        )
        lookup_result = map_texts(
            partial(_look_up_frequent_events, broadcast_lengths),
            text_bytes(),
            _LOOKUP_SCHEMA,
            _BATCH_BYTES,
        )
        texts = spread(docs.select("doc_id", "text"))
        rows = texts.select(row_key().alias("row"), lookup_result.alias("it"))
        rows = work_tables.keep(rows.select("row", "it.*").dropDuplicates(["row"]))

        rare_events = rows.select("row", F.inline(F.arrays_zip(*Events._fields)))
        distinct_events = work_tables.keep(
            rare_events.drop("row").repartition(*Events._fields).distinct()
        )
        rare_events = rare_events.join(
            work_tables.keep(_add_code_lengths(distinct_events, model)),
            list(Events._fields),
        )
        score_terms = rows.select("row", "n_bytes", "bits").union(
            rare_events.select("row", F.lit(0), "bits")
        )
        scores = score_terms.groupBy("row").agg(
            (-F.sum("bits") * math.log10(2)).alias("score"),
            (F.sum("bits") / F.sum("n_bytes")).alias("bits_per_byte"),
        )
        return WorkTables(docs.sparkSession).keep(scores)


class _HashIndex(NamedTuple):
    """Sorted distinct hashes, bucketed by their leading bits to avoid a binary search."""

    hashes: np.ndarray
    directory: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> _HashIndex:
        hashes = np.sort(np.append(hashes, np.uint64(2**64 - 1)))
        hashes = hashes[changes(hashes)]
        shift = 64 - len(hashes).bit_length()
        bucket_sizes = np.bincount((hashes >> shift).view(np.int64))
        return cls(hashes, lengths_to_offsets(bucket_sizes).astype(np.int32), shift)

    def places(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or of the next higher hash if it is absent.

        The maximum possible hash is always present as a sentinel.
        """
        positions = self.directory.take((query_hashes >> self.shift).view(np.int64))
        pending = np.flatnonzero(self.hashes.take(positions) < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self.hashes.take(positions[pending]) < query_hashes[pending]
            ]
        return positions


def _normalise(texts: pa.Array) -> RaggedArray:
    word_lists = (data.lower().split() for data in texts.to_pylist())
    return RaggedArray.of_bytes([b" ".join([*words, b"\n"]) for words in word_lists])


def _to_events(rows: pa.Table | pa.RecordBatch) -> Events:
    return Events(*(rows[name].to_numpy() for name in Events._fields))


def _aggregate_event_counts(
    events: Events, weights: np.ndarray | None = None
) -> pa.RecordBatch:
    hashes = events.hashes()
    positions = _HashIndex.of(hashes).places(hashes)
    counts = np.bincount(positions, weights).astype(np.int64)
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[positions] = np.arange(len(positions))
    return pa.record_batch(events.take(unique_indices)._asdict() | {"count": counts})


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = []

    def drain_and_merge() -> pa.RecordBatch:
        *events, weights = map(
            np.concatenate, zip(*(x.columns for x in partial_counts), strict=True)
        )
        partial_counts.clear()
        return _aggregate_event_counts(Events(*events), weights)

    for batch in batches:
        for row_slice in iter_text_slices(batch["data"], 2 * _BATCH_BYTES):
            partial_counts.append(
                _aggregate_event_counts(Events.of(_normalise(batch["data"][row_slice])))
            )
            if sum(map(len, partial_counts)) > _COUNT_BUFFER_EVENTS:
                partial_counts.append(drain_and_merge())
                if len(partial_counts[0]) > 0.7 * _COUNT_BUFFER_EVENTS:
                    yield from pa.table(partial_counts.pop()).to_batches(1 << 16)
    if partial_counts:
        yield from pa.table(drain_and_merge()).to_batches(1 << 16)


def _emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams in _to_events(batch).grams():
            yield pa.record_batch({"gram": grams, "count": batch["count"]})


def _map_streams(
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    events: DataFrame,
    counts: DataFrame,
    output_schema: str,
    min_streams: int = 1,
) -> DataFrame:
    """Apply ``func`` to each stream's events and the n-grams and counts of their contexts."""

    def extract_contexts(rows: pa.Table) -> pa.Table:
        contexts = np.sort(np.concatenate(_to_events(rows).grams()) >> 8)
        contexts = contexts[changes(contexts)]
        stream = pa.repeat(rows["stream"][0], len(contexts))
        return pa.table({"stream": stream, "context": contexts})

    def process_stream(rows: pa.Table, gram_counts: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return func(
            rows, gram_counts["gram"].to_numpy(), gram_counts["count"].to_numpy()
        )

    n_streams = max(events.count() // _STREAM_EVENTS + 1, min_streams)
    history_hash = F.xxhash64("word", F.shiftright("recent", 8))
    streams = events.withColumn(
        "stream", F.pmod(history_hash, F.lit(n_streams))
    ).groupBy("stream")
    stream_contexts = streams.applyInArrow(
        extract_contexts, "stream long, context long"
    )
    stream_counts = stream_contexts.join(
        counts.withColumn("context", F.shiftright("gram", 8)), "context"
    )
    return streams.cogroup(
        stream_counts.drop("context").groupBy("stream")
    ).applyInArrow(process_stream, output_schema)


def _train_on_stream(rows: pa.Table, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
    events = _to_events(rows)
    trainer = MixerTrainer(ContextMixer.blank())
    order = np.argsort(events.hashes())
    weights = rows["count"].to_numpy()[order]
    trainer.learn(
        MixerInputs.of(events.take(order), grams, counts, leave_out=True), weights
    )
    param_weights = trainer.experience()
    trained_indices = np.flatnonzero(param_weights)
    values = trainer.model.parameters[trained_indices]
    return pa.table(
        {
            "parameter": trained_indices,
            "value": values,
            "experience": param_weights[trained_indices],
        }
    )


def _add_code_lengths(events: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each event's code length as ``bits``, including events not seen in training."""
    parameters = model.mixer.parameters

    def compute_code_lengths(
        rows: pa.Table, grams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        stream_events = _to_events(rows)
        bits = ContextMixer(parameters).bits(
            MixerInputs.of(stream_events, grams, counts)
        )
        return pa.table(stream_events._asdict() | {"bits": bits})

    return _map_streams(
        compute_code_lengths,
        events,
        model.counts,
        "word long, recent long, bits double",
    )


def _broadcast_code_lengths(code_lengths: DataFrame) -> Broadcast:
    rows = code_lengths.toArrow()
    hashes = _to_events(rows).hashes()
    index = _HashIndex.of(hashes)
    bits = np.zeros(len(index.hashes))
    bits[index.places(hashes)] = rows["bits"].to_numpy()
    return code_lengths.sparkSession.sparkContext.broadcast((*index, bits))


def _look_up_frequent_events(frequent: Broadcast, column: pa.Array) -> pa.Array:
    """Return each text's length, the total bits of its frequent events, and its rare events."""
    *index, bits = frequent.value
    index = _HashIndex(*index)
    texts = _normalise(column)
    events = Events.of(texts)
    hashes = events.hashes()
    positions = index.places(hashes)
    is_frequent = index.hashes.take(positions) == hashes
    rare_indices = np.flatnonzero(~is_frequent)
    rare_offsets = np.searchsorted(rare_indices, texts.offsets)
    rare_columns = [
        pa.ListArray.from_arrays(rare_offsets, values)
        for values in events.take(rare_indices)
    ]
    fields = [
        texts.lengths,
        RaggedArray(bits.take(positions) * is_frequent, texts.offsets).sums(),
        *rare_columns,
    ]
    return pa.StructArray.from_arrays(fields, ["n_bytes", "bits", *Events._fields])
