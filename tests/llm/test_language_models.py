import math
import random
from collections import Counter

import numpy as np
import pytest

from adtally.llm.arrays import RaggedArray
from adtally.llm.context_mixing import ContextMixer, Events, MixerInputs
from adtally.llm.lm_scoring import score_texts, train_language_model
from adtally.llm.unigram import add_unigram_scores
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values

TRAINING = [(100 + i, generate_text(150, 100 + i)) for i in range(300)]
# Entropy of the synthetic text in bits per byte, a lower bound for any model.
ENTROPY = 1.93


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING), stream_bytes=100_000)


def compute_code_lengths(model, texts):
    counts = (column.to_numpy() for column in model.counts.toArrow().columns)
    return RaggedArray(
        model.mixer.bits(MixerInputs.of(Events.of(texts), *counts)), texts.offsets
    ).sums()


def test_next_byte_probabilities_sum_to_one(model):
    for prefix in (b"", b"bace di", b"zz\0"):
        texts = [prefix, *(prefix + bytes([byte]) for byte in range(256))]
        prefix_bits, *extended_bits = compute_code_lengths(
            model, RaggedArray.of_bytes(texts)
        )
        assert sum(
            2 ** (prefix_bits - bits) for bits in extended_bits
        ) == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(n, n).encode() for n in range(30)]
    unbatched_bits = [
        compute_code_lengths(model, RaggedArray.of_bytes([text]))[0] for text in texts
    ]
    assert compute_code_lengths(model, RaggedArray.of_bytes(texts)) == pytest.approx(
        unbatched_bits
    )


def test_bits_per_byte_is_low_for_unseen_text_and_high_for_scrambled_text(spark, model):
    text = generate_text(2000, seed=7)
    scrambled = "".join(random.Random(0).sample(text, len(text)))
    scored_df = score_texts(documents(spark, [(1, text), (2, scrambled)]), model)
    (_, text_bpb), (_, scrambled_bpb) = values(scored_df, "doc_id", "bits_per_byte")
    assert ENTROPY - 0.03 < text_bpb < 2.1 and scrambled_bpb > 6


def test_trained_weights_have_under_half_the_excess_bits_of_uniform_weights(model):
    baseline_model = model._replace(mixer=ContextMixer.blank())
    text = RaggedArray.of_bytes([generate_text(2000, seed=8).encode()])
    min_bits = ENTROPY * len(text.values)
    assert (
        compute_code_lengths(model, text) - min_bits
        < (compute_code_lengths(baseline_model, text) - min_bits) / 2
    )


def test_mixer_inputs_match_reference_counts_per_context(model):
    def iter_grams(data):
        for i, byte in enumerate(data):
            contexts = [(bytes(4) + data[:i])[-order:] for order in range(1, 5)]
            for predictor, context in enumerate(
                [*contexts, data[:i].rpartition(b" ")[2]]
            ):
                yield i, (predictor, context, f"{byte:08b}")

    texts = [f"{text} \n".encode() for _, text in TRAINING]
    gram_counts = Counter(gram for text in texts for _, gram in iter_grams(text))
    prefix_counts = Counter()
    for (predictor, context, bits), count in gram_counts.items():
        prefix_counts.update(
            {
                (predictor, context, bits[: bit_index + 1]): count
                for bit_index in range(8)
            }
        )

    text = generate_text(100, seed=9).encode() + random.Random(0).randbytes(500)
    expected = np.empty((5, 8, len(text)))
    for i, (predictor, context, bits) in iter_grams(text):
        for bit_index in range(8):
            zeros, ones = (
                prefix_counts[predictor, context, bits[:bit_index] + bit] + 0.1
                for bit in "01"
            )
            expected[predictor, bit_index, i] = math.log(ones / zeros)
    count_columns = (column.to_numpy() for column in model.counts.toArrow().columns)
    mixer_inputs = MixerInputs.of(
        Events.of(RaggedArray.of_bytes([text])), *count_columns
    )
    assert model.counts.count() == len(gram_counts)
    assert np.allclose(mixer_inputs.inputs, expected, atol=1e-5)


def test_word_contexts_with_shared_suffix_do_not_collide():
    words = RaggedArray.of_bytes([b"%dtion " % i for i in range(100_000)])
    word_end_events = Events.of(words).take(words.offsets[1:] - 1)
    assert len(set(word_end_events.grams()[-1])) == 100_000


@pytest.mark.parametrize("n_frequent", [0, 2000])
def test_scores_match_for_broadcast_and_joined_events(spark, model, n_frequent):
    training_df = documents(spark, TRAINING)
    capped_model = train_language_model(
        training_df, stream_bytes=100_000, frequent_events=n_frequent
    )
    assert n_frequent / 2 <= capped_model.frequent.count() <= n_frequent
    texts = [
        b" ".join([*(text or "").encode().lower().split(), b"\n"])
        for _, text in EDGE_CASE_ROWS
    ]
    scores = -math.log10(2) * compute_code_lengths(model, RaggedArray.of_bytes(texts))
    expected = [
        (doc_id, float(score))
        for (doc_id, _), score in zip(EDGE_CASE_ROWS, scores, strict=True)
    ]
    scored_df = score_texts(documents(spark, EDGE_CASE_ROWS), capped_model)
    assert_same_rows(values(scored_df, "doc_id", "score"), expected)


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    shuffled_df = documents(spark, TRAINING[::-1]).repartition(5)
    retrained_model = train_language_model(shuffled_df, stream_bytes=100_000)
    assert np.allclose(retrained_model.mixer.parameters, model.mixer.parameters)
    assert values(retrained_model.counts) == values(model.counts)


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_rows = score_texts(docs, train_language_model(docs)).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        -math.inf < row.score < 0 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert compute_code_lengths(
        untrained_model, RaggedArray.of_bytes([b"abc"])
    ) == pytest.approx(24)


def test_unigram_scores_are_exact_for_broadcast_and_joined_words(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    training_rows = [*EDGE_CASE_ROWS[:9], (9, "x" * 40 + " " + "x" * 40)]
    rows = [*EDGE_CASE_ROWS, training_rows[-1]]
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected_scores(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), counts.total(), log_prob

    scored_df = add_unigram_scores(
        documents(spark, rows), documents(spark, training_rows), frequent_words=25
    )
    assert_same_rows(
        values(scored_df.drop("text")),
        [(i, *compute_expected_scores(text)) for i, text in rows],
    )
