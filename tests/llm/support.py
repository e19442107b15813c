"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from adtally.session import create_local_dataframe

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su tü va we xi yo".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate lowercase nonsense words with no long repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÄRGER Straße und Ω 日本語 \U0001f600\x00 a\x1fb é <|endoftext|> it's"),
    (6, generate_text(120, seed=1)),
    (6, generate_text(120, seed=1)),
    (7, generate_text(130, seed=2)),
    (7, generate_text(140, seed=3)),
    (None, generate_text(150, seed=4)),
    (None, None),
    (-8, "la " * 900),
    (2**62, generate_text(40_000, seed=5)),
]


def assert_packed(chunks: Iterable[Row], capacity: int) -> None:
    """Assert that sequences have no gaps, fit within capacity and are near-minimal in number."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / capacity + 1
