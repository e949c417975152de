"""Vectorised tokenization and shingle hashing for batches of texts, without a Python loop over words."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from gazeframe.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
)

_SEPARATOR = b" "
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ALL_BYTES = bytes(range(256))

# Byte translation tables that map every separator to a space and, except for the cased one, lowercase A to Z.
# Separators are either ASCII whitespace or all non-alphanumeric ASCII characters.
CASED_SPACE_SEPARATED = re.sub(rb"[\x20\x09-\x0D]", _SEPARATOR, _ALL_BYTES)
SPACE_SEPARATED = CASED_SPACE_SEPARATED.lower()
ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", _SEPARATOR, _ALL_BYTES.lower())


class TokenizedTexts(NamedTuple):
    """The concatenated, dictionary-encoded tokens of several texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``codes`` are indices into ``distinct``. ``starts`` and ``ends`` are byte offsets into the concatenated
    texts, in which text ``i`` begins at ``origins[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def byte_span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the byte span of a text's tokens ``start:stop``, relative to the beginning of that text."""
        token_offset = self.bounds[text_index]
        byte_offset = self.origins[text_index]
        return int(self.starts[token_offset + start] - byte_offset), int(
            self.ends[token_offset + stop - 1] - byte_offset
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize non-null texts into words."""
    data, text_offsets = to_byte_buffer(texts)
    data = data.translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(_SEPARATOR)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = from_byte_buffer(
        data.translate(None, _SEPARATOR), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_offsets,
    )


def hash_shingles(
    tokens: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``shingle_size``-word shingles in text order, and each text's offsets into them.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.distinct.to_numpy(False)), np.uint64
    )
    n_words = np.diff(tokens.bounds)
    # Zero-pad each text so that short texts fill a shingle and no shingle crosses into the next text.
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    token_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    token_hashes[concat_ranges(padded_offsets[:-1], n_words)] = vocab_hashes[
        tokens.codes
    ]
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_size):
        shingle_hashes += token_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return shingle_hashes[concat_ranges(padded_offsets[:-1], n_shingles)].view(
        np.int64
    ), lengths_to_offsets(n_shingles)


def byte_spans_to_char_spans(
    raw: bytes, spans: list[tuple[int, int]]
) -> list[list[int]]:
    """Convert UTF-8 byte spans to code point spans."""
    is_char_start = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    return lengths_to_offsets(is_char_start)[
        np.array(spans, int).reshape(-1, 2)
    ].tolist()
