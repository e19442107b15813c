import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.packing import assemble_sequences, chunk_documents, pack
from adtally.llm.packing_plan import (
    KnapsackSolver,
    pack_best_fit_decreasing,
    plan_sequences,
    solve_program,
)
from adtally.llm.tokenizer import SharedTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_packed,
    documents,
    generate_text,
    get_tokenizer_path,
)

PRICE_AND_LIMIT = st.tuples(st.integers(1, 50), st.integers(1, 5))


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), PRICE_AND_LIMIT, min_size=1, max_size=4))
def test_knapsack_finds_max_value_sequence(items):
    prices = {length: price for length, (price, _) in items.items()}
    limits = {length: limit for length, (_, limit) in items.items()}
    choices = product(*(range(limit + 1) for limit in limits.values()))
    max_value = max(
        np.dot(n, [*prices.values()]) for n in choices if np.dot(n, [*items]) <= 20
    )
    knapsack = KnapsackSolver(prices, limits, 20)
    assert knapsack.offers[0].value == max_value
    for candidate in knapsack.offers:
        chunk_counts = knapsack.pieces(candidate)
        assert (
            sum(prices[length] * n for length, n in chunk_counts.items())
            == candidate.value
        )
        assert sum(length * n for length, n in chunk_counts.items()) <= 20
        assert Counter(chunk_counts) <= Counter(limits)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_includes_every_chunk_exactly_once(histogram):
    plan = plan_sequences(histogram, 40)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert sum(configuration) <= 40
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_linear_program_beats_best_fit_decreasing_on_worst_case_input():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert pack_best_fit_decreasing({}, histogram, 100).total() == 11_000
    assert sum(solve_program(histogram, 100).values()) == pytest.approx(9000, rel=0.01)
    assert plan_sequences(histogram, 100).total() == pytest.approx(9000, rel=0.01)


def test_packing_is_near_optimal_for_typical_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5, 1)) % 512 + 1 for _ in range(50_000)]
    assert plan_sequences(Counter(lengths), 512).total() <= 1.001 * math.ceil(
        sum(lengths) / 512
    )


def test_rejects_chunk_longer_than_sequence():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)


def test_sequences_preserve_document_token_ids(spark, many_small_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "a" + " a" * 62),
        *((100 + i, generate_text(i, i)) for i in range(60)),
    ]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack(
        chunk_documents(
            documents(spark, rows), SharedTokenizer(spark, tokenizer_path, 0), 64
        ),
        64,
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert_packed(chunks, 64)

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    assert Counter((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == Counter(
        expected
    )

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(
        chunk.ids for chunk in chunks
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)
