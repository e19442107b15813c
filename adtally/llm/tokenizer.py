"""Apply a ``tokenizers`` tokenizer on the executors, encoding each distinct word only once."""

from __future__ import annotations

from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from adtally.llm.arrays import RaggedArray, lengths_to_offsets, shift_values

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
# Added token that delimits words in one encode call. It spans a split point, so no word contains it.
_WORD_SEPARATOR = "\x00a \x01"
_SPACE, _STOP, _LETTER = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_KINDS[list(b"!,.:;?")] = _STOP
_BYTE_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_PROBE_TEXT = (
    "It's the end.\nOf  New York,\n\n of   é\t12 345?!\r\nself.x; a\n(b) we'll: ...\n"
)


class SharedTokenizer:
    """Broadcast tokenizer that appends ``end_id`` to ``encode(text, add_special_tokens=False)``.

    Most tokenizers never merge across word boundaries. For those, texts are split into words and
    each worker keeps a bounded cache of token ids per word. A probe text checks for this property;
    if it does not hold, texts are encoded whole. The tokenizer file is read on the driver.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.by_words = _encodes_words_independently(tokenizer)
        if self.by_words:
            tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        # Workers reuse broadcast values across tasks, so the word cache persists between them.
        state = SimpleNamespace(
            tokenizer=tokenizer, known=_WORD_CACHE_SCHEMA.empty_table()
        )
        self._state = spark.sparkContext.broadcast(state)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each UTF-8 text as unsigned 32-bit integers."""
        if not self.by_words:
            tokenizer = self._state.value.tokenizer
            id_lists = [
                [*_encode_text(tokenizer, text), self.end_id]
                for text in texts.to_pylist()
            ]
            return RaggedArray(
                np.fromiter(chain(*id_lists), np.uint32),
                lengths_to_offsets(list(map(len, id_lists))),
            )
        words, word_offsets = _split_into_words(RaggedArray.of_bytes(texts))
        dict_encoded = words.dictionary_encode()
        packed_ids = RaggedArray.of_bytes(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        # Release the replaced cache table's memory, which Arrow would retain even in an idle worker.
        pa.default_memory_pool().release_unused()
        offsets = packed_ids.offsets[word_offsets] // 4
        ids = np.insert(packed_ids.values.view(np.uint32), offsets[1:], self.end_id)
        return RaggedArray(ids, offsets + np.arange(len(offsets)))

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, encoding only the cache misses."""
        tokenizer = self._state.value.tokenizer
        cache = self._state.value.known
        indices = pc.index_in(cache["word"], distinct_words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = _encode_words_separately(tokenizer, new_words)
        ids = pa.concat_arrays(
            [*cache["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        self._state.value.known = _update_word_cache(
            cache, pa.table([new_words, new_ids], _WORD_CACHE_SCHEMA.names)
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))


def _update_word_cache(known: pa.Table, new_entries: pa.Table) -> pa.Table:
    """Add short words to the cache. An Arrow table uses a fifth of the memory of a dict."""
    if len(known) >= _REMEMBERED_WORDS:
        # Evict the newest entries, since frequent words tend to be cached first.
        known = known[: 3 * _REMEMBERED_WORDS // 4]
    cacheable = new_entries.filter(
        pc.less_equal(pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH)
    )
    return pa.concat_tables([known, cacheable])[:_REMEMBERED_WORDS].combine_chunks()


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    # The fast batch API skips offset tracking, and a single-item batch stays on the task's core.
    batch = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids


def _encode_words_separately(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    chunks = (
        words[start : start + 256].to_pylist() for start in range(0, len(words), 256)
    )
    id_lists = (
        _encode_text(tokenizer, _WORD_SEPARATOR.encode().join([*chunk, b""]))
        for chunk in chunks
    )
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(_WORD_SEPARATOR))
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return RaggedArray(np.delete(ids, separator_indices), offsets).to_binary()


def _split_into_words(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Leading whitespace stays with a word; trailing punctuation is split off.
    """
    data = texts.values
    byte_kinds = _BYTE_KINDS[data]
    is_space = byte_kinds == _SPACE
    is_letter = byte_kinds == _LETTER
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3. Do not split a run of whitespace.
    after_space = (
        shift_values(is_space, 1)
        | (shift_values(data, 2) == 0xC2)
        | (shift_values(data, 3) - 0xE1 < 3)
    )
    is_boundary = is_space & ~after_space
    is_boundary |= is_letter & shift_values(is_boundary & (data == ord("\n")), 1)
    is_boundary |= (byte_kinds == _STOP) & shift_values(is_letter, 1)
    is_boundary = np.append(is_boundary, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, "end"]).encode()])
    words, _ = _split_into_words(RaggedArray.of_bytes(probe))

    def encode_and_count_pretokens(texts: pa.Array) -> tuple[list[int], int]:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = [
            tokenizer.encode(text, add_special_tokens=False) for text in strings
        ]
        ids = [token for encoding in encodings for token in encoding.ids]
        return ids, sum(len(set(encoding.word_ids)) for encoding in encodings)

    return encode_and_count_pretokens(words) == encode_and_count_pretokens(probe)
