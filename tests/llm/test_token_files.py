from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from adtally.llm import stream_vbyte
from adtally.llm import tokenizer as tokenizer_module
from adtally.llm.arrays import RaggedArray, lengths_to_offsets
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.tokenizer import SharedTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_tokenizer_path,
)

FRAGMENTS = [*"ab.,!?:;'s1 \n\r\t\x0b\x1c\x85\xa0  　é́Σ日", "<|endoftext|>", "'re"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


def as_lists(rows: RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in np.split(rows.values, rows.offsets[1:-1])]


def assert_encoding_matches_library(shared_tokenizer, reference_tokenizer, texts):
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert as_lists(shared_tokenizer.encode(pa.array(texts, pa.binary()))) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_WORDS", 200)
    shared_tokenizer = SharedTokenizer(spark, get_tokenizer_path(name), end_id=7)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert shared_tokenizer.by_words

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def check_encoding(texts):
        assert_encoding_matches_library(shared_tokenizer, reference_tokenizer, texts)

    check_encoding()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference_tokenizer.save(str(tmp_path / "spaced.json"))
    shared_tokenizer = SharedTokenizer(spark, str(tmp_path / "spaced.json"), end_id=7)
    assert not shared_tokenizer.by_words
    assert_encoding_matches_library(
        shared_tokenizer, reference_tokenizer, ["One, two.\nThree", ""]
    )


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
@settings(deadline=None)
def test_stream_vbyte_round_trip(rows):
    lengths = np.array([len(row) for row in rows])
    flat_values = np.array([value for row in rows for value in row], np.uint32)
    control, data = stream_vbyte.encode(
        RaggedArray(flat_values, lengths_to_offsets(lengths))
    )
    assert as_lists(stream_vbyte.decode(control.values, data.values, lengths)) == rows


def test_stream_vbyte_layout_of_single_group():
    row = RaggedArray(np.array([1, 256, 65536, 2**24], np.uint32), np.array([0, 4]))
    control, data = stream_vbyte.encode(row)
    assert control.values.tolist() == [0b11_10_01_00]
    assert data.values.tobytes().hex(" ") == "01 00 01 00 00 01 00 00 00 01"


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, many_small_tasks):
    rows = [*EDGE_CASE_ROWS, *((1000 - i, generate_text(80, i)) for i in range(100))]
    path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        documents(spark, rows), path, SharedTokenizer(spark, tokenizer_path, 1), 1000
    )
    loaded_rows = read_token_files(spark, path).orderBy("start").collect()

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (i, (*reference_tokenizer.encode(t or "", add_special_tokens=False).ids, 1))
        for i, t in rows
    ]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in loaded_rows
    ]
    assert Counter(actual) == Counter(expected)
    assert [i for i, _ in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_tokens = (
        spark.read.parquet(f"{path}/vocabulary")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row.token_id for row in ranked_tokens] == sorted(
        token_counts, key=lambda t: (-token_counts[t], t)
    )
    shards = list((tmp_path / "tokens" / "shards").glob("part-*"))
    assert len(shards) > 8
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * token_counts.total()
