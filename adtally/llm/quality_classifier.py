"""A text classifier on averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, and a softmax layer outputs the probabilities of the two
labels. Both layers are trained with stochastic gradient descent (SGD), one document at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, SpanHashes, mix64
from adtally.llm.corpus import map_texts, text_bytes
from adtally.storage.scratch import ScratchDir

_NGRAM_LENGTHS = (2, 3, 4)
# End and repeat tokens. Both are whitespace, so they cannot collide with a real word.
_END, _AGAIN = b"\n", b"\t"


class TrainingConfig(NamedTuple):
    """Hyperparameters for training a classifier.

    ``max_rows`` caps the number of labelled training rows; if there are more, those with the lowest
    ID hashes are used. Training runs for ``epochs`` epochs, or more if needed to reach
    ``min_updates``. The model size is ``4 * dimensions * 2 ** table_bits`` bytes.
    """

    max_rows: int = 10_000
    epochs: int = 2
    min_updates: int = 4000
    table_bits: int = 19
    dimensions: int = 8
    rate: float = 1.0


class Classifier(NamedTuple):
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def blank(cls, training: TrainingConfig) -> Classifier:
        """Create an untrained model that scores every text 0.5. Unseen features stay neutral."""
        output = np.random.default_rng(0).standard_normal(
            (training.dimensions, 2), np.float32
        )
        return cls(
            np.zeros((1 << training.table_bits, training.dimensions), np.float32),
            output,
        )

    def learn(self, text: bytes, label: int, learning_rate: float) -> None:
        """Take one gradient step on the cross-entropy loss of a single document."""
        feature_ids = np.concatenate(
            [group.values for group in features([text], len(self.embeddings))]
        )
        feature_ids, counts = np.unique(feature_ids, return_counts=True)
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = self.embeddings.take(feature_ids, axis=0)
        hidden = weights @ vectors
        error = learning_rate * (
            np.eye(2, dtype=np.float32)[label] - _softmax(hidden @ self.output)
        )
        # Normalise the step; otherwise a long document's mean embedding would barely change.
        update = (
            self.output @ error / (weights @ weights) / np.square(self.output).sum()
        )
        self.embeddings[feature_ids] = vectors + np.outer(weights, update)
        self.output[:] += np.outer(hidden, error) / (1 + hidden @ hidden)


def features(texts: list[bytes], n_buckets: int) -> Iterator[RaggedArray]:
    """Yield the embedding table indices of each text, one array per feature type."""
    joined_texts = RaggedArray.of_bytes(
        [b" " + b" ".join(_tokenise(text)) for text in texts]
    )
    hashes = SpanHashes(joined_texts.values)
    shift = np.uint64(65 - n_buckets.bit_length())
    is_word_start = joined_texts.values == ord(" ")
    is_char_start = joined_texts.values & 0xC0 != 0x80
    for unit_type, (is_start, ngram_lengths) in enumerate(
        [(is_word_start, (1, 2)), (is_char_start, _NGRAM_LENGTHS)]
    ):
        boundaries = np.flatnonzero(np.append(is_start, True))
        unit_starts = RaggedArray(
            boundaries[:-1], np.searchsorted(boundaries, joined_texts.offsets)
        )
        text_ends = np.repeat(joined_texts.offsets[1:], unit_starts.lengths)
        for length in ngram_lengths:
            ends = boundaries.take(np.arange(len(text_ends)) + length, mode="clip")
            ngram_hashes = (
                hashes.between(unit_starts.values, np.minimum(ends, text_ends))
                + unit_type
            )
            yield RaggedArray(
                (mix64(ngram_hashes) >> shift).astype(np.int32), unit_starts.offsets
            )


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on the full text of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Null labels, other label values and labels without a matching document are ignored. Rows are
    deduplicated by ID, keeping the lowest label and the first text in sort order. Returns an
    untrained model if there are no valid labels.
    """
    binary_labels = labels.filter(F.col("label").isin(0, 1))
    valid_labels = binary_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training.max_rows
    )
    texts = docs.select("doc_id", text_bytes().alias("data")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample = scratch.keep(
            texts.groupBy("doc_id", "label").agg(F.min("data").alias("data"))
        )
        n_rows = sample.count()
        if not n_rows:
            return Classifier.blank(training)
        epochs = max(training.epochs, math.ceil(training.min_updates / n_rows))
        # SGD is sequential, so stream the bounded sample through one task, reordered each epoch.
        epoch = F.explode(F.sequence(F.lit(1), F.lit(epochs)))
        examples = sample.repartition(1).withColumn("epoch", epoch)
        examples = examples.sortWithinPartitions("epoch", F.xxhash64("epoch", "doc_id"))
        train_partition = partial(_run_sgd, training, epochs * n_rows)
        model_df = examples.mapInArrow(
            train_partition, "embeddings binary, output binary"
        )
        ((embeddings, output),) = model_df.collect()
    return Classifier(
        np.frombuffer(embeddings, np.float32).reshape(-1, training.dimensions),
        np.frombuffer(output, np.float32).reshape(training.dimensions, -1),
    )


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the text. Null is treated as empty."""
    # Mean pooling and the output layer are both linear, so per-feature logits can be precomputed.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.copy()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        logits, n_features = np.zeros((2, len(texts))), 0
        for feature_ids in features(texts.to_pylist(), broadcast_logits.value.shape[1]):
            logits += [
                RaggedArray(row.take(feature_ids.values), feature_ids.offsets).sums()
                for row in broadcast_logits.value
            ]
            n_features += feature_ids.lengths
        return pa.array(_softmax(logits / n_features)[1])

    return docs.withColumn(
        "score", map_texts(score_batch, text_bytes(), "double", 1 << 16)
    )


def _tokenise(text: bytes) -> list[bytes]:
    """Split a text into words, preserving case and punctuation as quality signals.

    Mean pooling cannot capture repetition, so the second word of a repeated bigram is replaced with
    a repeat token. An end token is appended so that an empty text still has features.
    """
    words, first_seen = text.split(), {}
    tokens = [
        bigram[1] if first_seen.setdefault(bigram, index) == index else _AGAIN
        for index, bigram in enumerate(pairwise(words))
    ]
    return [*words[:1], *tokens, _END]


def _run_sgd(
    training: TrainingConfig, n_updates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = Classifier.blank(training)
    examples = (
        example
        for batch in batches
        for example in zip(batch["data"], batch["label"], strict=True)
    )
    for step, (text, label) in enumerate(examples):
        model.learn(text.as_py(), label.as_py(), training.rate * (1 - step / n_updates))
    yield pa.record_batch(
        {name: [array.tobytes()] for name, array in model._asdict().items()}
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
