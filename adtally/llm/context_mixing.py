"""A bitwise context-mixing language model (Mahoney, Florida Tech report CS-2005-16).

Each byte is predicted bit by bit. One predictor per context (the previous one to four bytes, and
the current word prefix) counts how often a 0 and a 1 follow that context in the corpus. A logistic
mixer takes a weighted sum of their log odds, with a gate selecting the weight set by bit position
and by the counts of the longest contexts. An adaptive probability map (APM) then refines the sum.
The mixer and APM are trained online. To match inference on unseen text, each training bit is
predicted from leave-one-out counts before the parameters are updated.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from adtally.llm.arrays import (
    RaggedArray,
    SpanHashes,
    lengths_to_offsets,
    mix64,
    shift_values,
)

_MAX_ORDER = 4
_N_PREDICTORS = _MAX_ORDER + 1
_N_LEVELS = 8
_N_GATES = 8 * _N_LEVELS**2
_MAX_LOGIT = 12
_MAP_STEPS = 2 * _MAX_LOGIT + 1
_PRIOR = np.float32(0.1)
_BATCH_EVENTS = 2048
_MIN_STEPS = 256
_BATCH_BYTES = 1 << 16

# Lookup tables indexed by [bit position, byte], most significant bit first: the bit value, and
# the preceding bits of the byte prefixed with a sentinel 1.
_BIT_POSITIONS = np.arange(8)[:, None]
_BYTE_BITS = (np.arange(256) >> 7 - _BIT_POSITIONS & 1).astype(np.int8)
_BIT_PREFIXES = np.arange(256, 512) >> 8 - _BIT_POSITIONS


class Events(NamedTuple):
    """Bytes paired with their full context. Duplicate events need only one prediction.

    ``word`` is a 64-bit hash of the word prefix; ``recent`` packs the previous four bytes and
    the current byte.
    """

    word: np.ndarray
    recent: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Events:
        """Build one event per byte of ``texts``."""
        events = cls(*np.empty((2, len(texts.values)), np.int64))
        for span, batch in texts.parts(_BATCH_BYTES):
            data, starts = batch.values, batch.offsets[:-1]
            padded = np.concatenate([np.zeros(7, np.uint8), data])
            recent = np.ndarray(len(data), ">i8", padded, strides=(1,)) & 2**40 - 1
            for pos in range(_MAX_ORDER):
                recent[starts[batch.lengths > pos] + pos] &= 256 ** (pos + 1) - 1

            is_word_start = shift_values(data == ord(" "), 1)
            is_word_start[starts[batch.lengths > 0]] = True
            word_starts = np.maximum.accumulate(np.arange(len(data)) * is_word_start)
            word_hashes = SpanHashes(data + np.uint64(1)).between(
                word_starts, slice(None, -1)
            )
            events.word[span], events.recent[span] = (
                mix64(word_hashes).view(np.int64),
                recent,
            )
        return events

    def take(self, indices: np.ndarray | slice) -> Events:
        return Events(self.word[indices], self.recent[indices])

    def hashes(self) -> np.ndarray:
        return self.word.view(np.uint64) ^ mix64(self.recent.view(np.uint64))

    def grams(self) -> list[np.ndarray]:
        """Return n-gram keys per predictor: 56 context bits, then the byte. Word keys are negative."""
        orders = range(1, _MAX_ORDER + 1)
        byte_ngrams = [
            self.recent & 256 ** (order + 1) - 1 | order << 40 for order in orders
        ]
        return [*byte_ngrams, self.word & ~255 | self.recent & 255 | -(2**63)]


class MixerInputs(NamedTuple):
    """Per-bit features for a batch of bytes: each predictor's log odds, and the gate index."""

    data: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray

    @classmethod
    def of(
        cls,
        events: Events,
        ngrams: np.ndarray,
        counts: np.ndarray,
        leave_out: bool = False,
    ) -> MixerInputs:
        """Compute features from ``ngrams`` and ``counts``, which must fully cover each event's contexts.

        Set ``leave_out`` when the counts include the events, to exclude each event's own count.
        """
        order = np.argsort(ngrams)
        ngrams = ngrams[order]
        cum_counts = lengths_to_offsets(counts[order])
        data = events.recent.astype(np.uint8)
        inputs = np.empty((_N_PREDICTORS, 8, len(data)), np.float32)
        levels = np.zeros((8, len(data)), np.int16)
        for predictor, keys in enumerate(events.grams()):
            keys, inverse = np.unique(keys, return_inverse=True)
            # N-grams sharing the current bit prefix form a contiguous range, which each bit bisects.
            low = cum_counts[np.searchsorted(ngrams, keys & ~255)]
            high = cum_counts[np.searchsorted(ngrams, keys | 255, side="right")]
            for bit_pos in range(8):
                bit_mask = 128 >> bit_pos
                is_one = keys & bit_mask > 0
                middle = cum_counts[
                    np.searchsorted(ngrams, keys & -bit_mask | bit_mask)
                ]
                n_zeros = (middle - low - (leave_out & ~is_one)).astype(
                    np.float32
                ) + _PRIOR
                n_ones = (high - middle - (leave_out & is_one)).astype(
                    np.float32
                ) + _PRIOR
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
                inputs[predictor, bit_pos] = np.log(n_ones / n_zeros)[inverse]
                if predictor >= _N_PREDICTORS - 2:
                    count_level = np.minimum(
                        np.log(n_zeros + n_ones + 1) + 0.4, _N_LEVELS - 1
                    )
                    levels[bit_pos] = (
                        levels[bit_pos] * _N_LEVELS
                        + count_level.astype(np.int16)[inverse]
                    )
        return cls(data, inputs, levels * 8 + _BIT_POSITIONS.astype(np.int16))

    def steps(self, min_batches: int = 1) -> list[MixerInputs]:
        size = len(self.data)
        n_batches = max(min(size, min_batches), size // _BATCH_EVENTS, 1)
        bounds = pairwise(np.arange(n_batches + 1) * size // n_batches)
        return [
            MixerInputs(*(field[..., start:stop] for field in self))
            for start, stop in bounds
        ]


class _Prediction(NamedTuple):
    mixed: np.ndarray
    cells: np.ndarray
    refined: np.ndarray


class ContextMixer:
    """Mixer weights and APM, stored as views of one parameter vector so models can be averaged."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        weights, self.refinements = np.split(parameters, [_N_PREDICTORS * _N_GATES])
        self.weights = weights.reshape(_N_PREDICTORS, _N_GATES)

    @classmethod
    def blank(cls) -> ContextMixer:
        """Create an untrained mixer with uniform predictor weights."""
        mixer = cls(np.zeros(_N_PREDICTORS * _N_GATES + 256 * _MAP_STEPS, np.float32))
        mixer.weights[:] = 1 / _N_PREDICTORS
        return mixer

    def bits(self, features: MixerInputs) -> np.ndarray:
        """Return the code length of each byte in bits, without updating the model."""
        nats = []
        for batch in features.steps():
            error_logits = (1 - 2 * _BYTE_BITS.take(batch.data, axis=1)) * self.predict(
                batch
            ).refined
            nats.append(np.log1p(np.exp(error_logits)).sum(axis=0, dtype=float))
        return np.concatenate(nats) / np.log(2)

    def predict(self, features: MixerInputs) -> _Prediction:
        """Return the log odds of a 1 for each bit of each byte, with the intermediate values."""
        weighted = self.weights.take(features.gates, axis=1) * features.inputs
        mixed = weighted.sum(axis=0).clip(-_MAX_LOGIT, _MAX_LOGIT)
        logit_bins = np.rint(mixed + _MAX_LOGIT).astype(np.int32)
        apm_indices = (
            _BIT_PREFIXES.take(features.data, axis=1) * _MAP_STEPS + logit_bins
        )
        return _Prediction(
            mixed, apm_indices, mixed + self.refinements.take(apm_indices)
        )


class MixerTrainer:
    """Trains a mixer online with per-parameter adaptive learning rates (AdaGrad)."""

    def __init__(self, model: ContextMixer, learning_rate: float = 0.1) -> None:
        self.model = model
        self._rate = learning_rate
        self._weight_squares = np.ones(model.weights.shape)
        self._refinement_squares = np.ones(model.refinements.shape)

    def learn(self, features: MixerInputs, counts: np.ndarray) -> None:
        """Update the mixer and APM in mini-batches, weighting each byte by its occurrence count."""
        for batch in features.steps(_MIN_STEPS):
            batch_counts, counts = np.split(counts, [len(batch.data)])
            self._correct(batch, batch_counts.astype(np.float32))

    def experience(self) -> np.ndarray:
        """Return the L2 norm of each parameter's gradient history."""
        return np.sqrt(np.append(self._weight_squares, self._refinement_squares) - 1)

    def _correct(self, features: MixerInputs, counts: np.ndarray) -> None:
        prediction = self.model.predict(features)
        bits = _BYTE_BITS.take(features.data, axis=1)

        def compute_errors(log_odds: np.ndarray) -> np.ndarray:
            return (counts * (bits - 1 / (1 + np.exp(-log_odds)))).ravel()

        gates = features.gates.ravel()
        mixing_errors = compute_errors(prediction.mixed)
        inputs = features.inputs.reshape(_N_PREDICTORS, -1)
        grads = [np.bincount(gates, mixing_errors * row, _N_GATES) for row in inputs]
        self._step(self.model.weights, self._weight_squares, np.array(grads))
        refinements = self.model.refinements
        grads = np.bincount(
            prediction.cells.ravel(),
            compute_errors(prediction.refined),
            len(refinements),
        )
        self._step(refinements, self._refinement_squares, grads)

    def _step(
        self, parameters: np.ndarray, sum_squares: np.ndarray, grads: np.ndarray
    ) -> None:
        sum_squares += grads**2
        parameters += self._rate * grads / np.sqrt(sum_squares)
