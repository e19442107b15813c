"""Text templates: lower-cased words with typed placeholders for numbers, names and units."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import (
    RaggedArray,
    SpanHashes,
    lengths_to_offsets,
    mix64,
    shift_values,
)

WORD, PRONOUN, NUMBER, UNIT, NAME = range(5)

# English words by token kind. Pronouns are masked because they vary with the names they refer to.
# WORD lists common sentence starters, which must not be mistaken for names when capitalised.
_LEXICON = {
    WORD: """a after all an and are as at before but by calculate can compute did do does each
        every find for from how i if in is it of on or so solve suppose that the then there
        these they this to was we what when where which while who why with you""",
    PRONOUN: "he her hers herself him himself his she",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen half twice""",
    UNIT: """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
        kilometre kilometres inch inches ft foot feet yard yards mi mile miles mph kph
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
        ml l liter liters litre litres cup cups pint pints gallon gallons
        sec second seconds min minute minutes h hr hour hours day days week weeks month months
        year years cent cents dollar dollars euro euros yen rupee rupees percent degree degrees""",
}
_WORD_KINDS = {word: kind for kind, words in _LEXICON.items() for word in words.split()}


class Tokens(NamedTuple):
    """Tokenised texts, stored as the hash and kind of each lower-cased token."""

    words: RaggedArray
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenise valid UTF-8 texts into words and numbers, dropping punctuation and whitespace."""
        tokens, offsets = _split(RaggedArray.of_bytes(texts))
        encoded = tokens.dictionary_encode()
        vocab = pc.utf8_lower(pc.replace_substring(encoded.dictionary, "ß", "ss"))
        vocab_bytes = RaggedArray.of_bytes(vocab)
        hashes = SpanHashes(vocab_bytes.values).between(
            vocab_bytes.offsets[:-1], vocab_bytes.offsets[1:]
        )

        lexicon_indices = pc.index_in(vocab, pa.array(_WORD_KINDS.keys()))
        kinds = np.where(np.asarray(pc.utf8_is_title(encoded.dictionary)), NAME, WORD)
        kinds[_is_digit(vocab_bytes.values[vocab_bytes.offsets[:-1]])] = NUMBER
        kinds = pc.coalesce(
            pa.array(_WORD_KINDS.values()).take(lexicon_indices), kinds
        ).to_numpy()
        vocab_indices = encoded.indices.to_numpy()
        return cls(
            RaggedArray(mix64(hashes)[vocab_indices], offsets),
            kinds.astype(np.int8)[vocab_indices],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, hash and placeholder count of each ``width``-token window in a text.

        A window containing names is emitted a second time with the names unmasked, so that it
        matches lower-cased copies. If that variant still contains only placeholders, the window is
        also emitted with no masking.
        """
        word_hashes = self.words.values

        def hash_windows(is_placeholder: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            window_hashes = SpanHashes(
                np.where(is_placeholder, self.kinds.view(np.uint8), word_hashes)
            ).windows(width)
            prefix_sums = lengths_to_offsets(is_placeholder)
            return window_hashes, (prefix_sums[width:] - prefix_sums[:-width]).astype(
                np.int32
            )

        cased = hash_windows(self.kinds != WORD)
        uncased = hash_windows((self.kinds != WORD) & (self.kinds != NAME))
        literal = hash_windows(np.zeros(len(word_hashes), bool))
        in_bounds = self.words.room()[: len(cased[0])] >= width
        variants = [(cased, True), (uncased, uncased[1] < cased[1])]
        parts = []
        for (hashes, n_placeholders), should_emit in [
            *variants,
            (literal, uncased[1] == width),
        ]:
            starts = np.flatnonzero(in_bounds & should_emit)
            parts.append((starts, hashes[starts], n_placeholders[starts]))
        return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _is_digit(data: np.ndarray) -> np.ndarray:
    return data - ord("0") < 10


def _split(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts and return the token strings and the offset of each text's first token."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_text_start = is_boundary[:-1]
    is_text_end = is_boundary[1:]

    # Treat UTF-8 sequences starting with C2, E2 or E3 80 as punctuation, symbols or whitespace.
    is_3byte_symbol = (data == 0xE2) | (data == 0xE3) & (shift_values(data, -1) == 0x80)
    is_symbol = is_3byte_symbol | (data == 0xC2)
    is_symbol = (
        is_symbol | shift_values(is_symbol, 1) | shift_values(is_3byte_symbol, 2)
    )
    is_alpha = ((data | 0x20) - ord("a") < 26) | (data >= 0x80) & ~is_symbol
    is_num = _is_digit(data)
    is_separator = (
        ((data == ord(".")) | (data == ord(","))) & ~is_text_start & ~is_text_end
    )
    is_num |= is_separator & shift_values(is_num, 1) & shift_values(is_num, -1)

    in_token = is_alpha | is_num
    # Lead bytes from E3 up cover scripts written without spaces, so each character is a token.
    starts = (
        is_alpha & ~shift_values(is_alpha, 1)
        | is_num & ~shift_values(is_num, 1)
        | is_text_start
        | (data >= 0xE3)
    )
    starts &= in_token
    token_bytes = data[in_token]
    tokens = RaggedArray(
        token_bytes, np.append(np.flatnonzero(starts[in_token]), len(token_bytes))
    )
    offsets = lengths_to_offsets(RaggedArray(starts, texts.offsets).sums(np.int32))
    return tokens.to_binary().view(pa.string()), offsets
