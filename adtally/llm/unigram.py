"""An exact word unigram model, used as a baseline for other language models.

The vocabulary is unbounded, so it is kept in a DataFrame. The most frequent words would skew a
join, so they are broadcast and looked up map-side; all other words are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, lengths_to_offsets, iter_text_slices
from adtally.llm.corpus import (
    WorkTables,
    map_texts,
    row_key,
    text_bytes,
    join_annotations,
)
from adtally.operators.frames import spread
from adtally.storage.scratch import materialize

_SLICE_BYTES = 16 << 20
_LOOKUP_SCHEMA = "n_words long, n_known long, gain double, rare array<binary>"


def add_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, frequent_words: int = 500_000
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end
    token; a null text has only the end token. With N tokens in ``train_docs``, V of them distinct,
    a token with training count c adds log10((c + 0.5) / (N + 0.5 * (V + 1))) to the score, and is
    known if c > 0. At most ``frequent_words`` words of up to 32 bytes are broadcast.
    """
    return join_annotations(
        docs, compute_unigram_scores(docs, train_docs, frequent_words)
    )


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, frequent_words: int = 500_000
) -> DataFrame:
    """Return each distinct ``row`` key with the columns that :func:`add_unigram_scores` adds."""
    with WorkTables(docs.sparkSession) as work:
        texts = spread(train_docs.select(text_bytes().alias("data")))
        batch_counts = texts.mapInArrow(_count_words, "word binary, count long")
        vocabulary = work.keep(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        histogram = get_count_histogram(vocabulary)
        min_count = get_min_frequent_count(histogram, frequent_words)
        row_totals = _aggregate_word_scores(docs, vocabulary, min_count, work)

        n_end_tokens = train_docs.count()
        n_tokens = n_end_tokens + sum(count * n_words for count, n_words in histogram)
        n_distinct = min(n_end_tokens, 1) + sum(n_words for _, n_words in histogram)
        oov_log_prob = float(np.log10(0.5 / (n_tokens + 0.5 * (n_distinct + 1))))
        doc_length = F.col("n_words") + 1
        scores = row_totals.select(
            "row",
            doc_length.alias("n_tokens"),
            (F.col("n_known") + min(n_end_tokens, 1)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (
                doc_length * oov_log_prob
                + F.col("gain")
                + float(_score_gain(n_end_tokens))
            ).alias("base_score"),
        )
        return materialize(scores)


def _score_gain(count: np.ndarray | int) -> np.ndarray:
    """Return the log10 probability gain of a token with this count over an unknown token."""
    return np.log10(2 * count + 1)


def get_count_histogram(counts_df: DataFrame) -> list[tuple[int, int]]:
    """Return ``(count, number of rows)`` pairs in descending order of ``count``."""
    # Safe to collect: counts that sum to N have fewer than sqrt(2N) distinct values.
    return sorted(counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True)


def get_min_frequent_count(histogram: list[tuple[int, int]], room: int) -> int:
    """Return the lowest count threshold that selects at most ``room`` rows."""
    for count, n_words in histogram:
        room -= n_words
        if room < 0:
            return count + 1
    return 1


def _aggregate_word_scores(
    docs: DataFrame, vocabulary: DataFrame, min_count: int, work: WorkTables
) -> DataFrame:
    """Aggregate ``n_words``, ``n_known`` and ``gain`` for each distinct ``row`` key."""
    is_frequent = (F.col("count") >= min_count) & (F.length("word") <= 32)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_frequent).toArrow()
    )
    lookup_result = map_texts(
        partial(_look_up_words, broadcast_vocab),
        text_bytes(),
        _LOOKUP_SCHEMA,
        _SLICE_BYTES // 2,
    )
    texts = spread(docs.select("doc_id", "text"))
    lookups = texts.select(row_key().alias("row"), lookup_result.alias("it"))
    lookups = work.keep(lookups.select("row", "it.*").dropDuplicates(["row"]))

    rare_words = lookups.select("row", F.explode("rare").alias("word"))
    rare_words = rare_words.join(vocabulary.filter(~is_frequent), "word")
    gain = F.log10(2 * F.col("count") + 1)
    terms = lookups.drop("rare").union(
        rare_words.select("row", F.lit(0), F.lit(1), gain)
    )
    return terms.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in terms.columns[1:])
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the index of each text's first word."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(non_empty).view(pa.binary()),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["data"], _SLICE_BYTES):
            words, _ = _tokenize(batch["data"][rows])
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "count"]
            )


def _look_up_words(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    words, word_offsets = _tokenize(texts)
    vocab_indices = pc.index_in(words, frequent.value["word"].combine_chunks())
    counts = frequent.value["count"].take(vocab_indices).fill_null(0).to_numpy()
    known_mask = RaggedArray(counts > 0, word_offsets)
    n_known = known_mask.sums(np.int64)
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(known_mask.lengths - n_known), words.filter(counts == 0)
    )
    fields = [
        known_mask.lengths,
        n_known,
        RaggedArray(_score_gain(counts), word_offsets).sums(),
        rare_words,
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_known", "gain", "rare"])
