import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import repeats
from adtally.llm.arrays import RaggedArray
from adtally.llm.repeats import remove_duplicate_substrings
from adtally.llm.suffix_array import SuffixArray
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text


def brute_force_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        data[i : i + min_length]
        for _, data in texts
        for i in range(len(data) - min_length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if masked
        ]
        kept_bytes = bytes(
            byte
            for byte, masked in zip(data, duplicate_mask, strict=True)
            if not masked
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, min_length))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5), st.integers(1, 40)
)
def test_suffix_array_sorts_to_depth_and_finds_duplicates(texts, depth):
    texts = [text.encode() for text in texts]
    prefixes = [text[i : i + depth] for text in texts for i in range(len(text))]
    suffix_array = SuffixArray(RaggedArray.of_bytes(texts), depth)
    assert [prefixes[i] for i in suffix_array.suffixes] == sorted(prefixes)
    counts = Counter(prefixes)
    duplicate_offsets = [
        i
        for i, prefix in enumerate(prefixes)
        if len(prefix) == depth and counts[prefix] > 1
    ]
    assert sorted(suffix_array.repeated) == duplicate_offsets


def test_handles_edge_case_rows_and_substrings_at_length_threshold(spark):
    at_limit, below_limit = (
        generate_text(200, seed=10).encode()[:400],
        generate_text(200, seed=11).encode()[:399],
    )
    at_limit, below_limit = (
        text.decode("ascii", "replace").replace("�", "e")
        for text in (at_limit, below_limit)
    )
    repeated_text = generate_text(100, seed=12)
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{at_limit}>"),
        (21, f"[{at_limit}]"),
        (22, f"<{below_limit}>"),
        (23, f"[{below_limit}]"),
        (24, f"{repeated_text} and again {repeated_text}"),
        (25, "z" * 401),
        (26, "y" * 400),
        (27, long_text[120_000:135_000]),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 9, 24])
def test_handles_two_letter_alphabet_with_oversized_buckets(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("aaab", k=rng.randrange(150)))) for i in range(60)]
    assert_matches_brute_force(spark, rows, length, bucket_bytes=100)


def test_frequent_substring_is_split_across_buckets(spark, many_small_tasks):
    shared_text = generate_text(90, seed=20)
    rows = [
        (
            i,
            f"{generate_text(60, i)} {shared_text[: 300 + i]} {generate_text(60, 1000 + i)}",
        )
        for i in range(150)
    ]
    assert_matches_brute_force(spark, rows, 400, bucket_bytes=5000)


def test_duplicate_rows_do_not_exceed_bucket_size_limit(spark, monkeypatch):
    original_sort_buckets = repeats._sort_buckets

    def sort_with_size_check(length, batches):
        for batch in batches:
            assert max(batch["size"].to_pylist()) <= 5000
            yield from original_sort_buckets(length, [batch])

    monkeypatch.setattr(repeats, "_sort_buckets", sort_with_size_check)
    text = generate_text(300, seed=21)
    rows = [(1, text)] * 200 + [(2, f"{text[:900]} {generate_text(100, seed=22)}")]
    assert_matches_brute_force(spark, rows, 400, bucket_bytes=5000)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    rows = [(1, "one é0123456789ü two"), (2, "six ©0123456789ö ten"), (3, "� whole")]
    deduped_rows = (
        remove_duplicate_substrings(documents(spark, rows), 10)
        .orderBy("doc_id")
        .collect()
    )
    assert bytes(deduped_rows[0].kept_bytes) == b"one \xc3\xbc two"
    assert [row.kept_text for row in deduped_rows] == [
        "one  two",
        "six  ten",
        "� whole",
    ]
