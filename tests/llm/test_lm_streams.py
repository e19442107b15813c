import math

import pytest

from adtally.llm.lm_scoring import score_texts, train_language_model
from tests.llm.support import documents, generate_text
from tests.support import values


def test_rare_repeated_word_scores_similarly_with_single_and_multiple_streams(spark):
    word = "bacedifoguhajeki"
    rows = [(i, generate_text(150, i) + f" {word}" * (i < 3)) for i in range(300)]

    def compute_bits(stream_bytes):
        model = train_language_model(documents(spark, rows), stream_bytes=stream_bytes)
        [(score,)] = values(score_texts(documents(spark, [(1, word)]), model), "score")
        return -score / math.log10(2)

    assert compute_bits(stream_bytes=10_000) == pytest.approx(
        compute_bits(stream_bytes=1 << 20), rel=0.1
    )
