"""Encode text to token ids and decode it, using a byte-level BPE vocabulary with end-of-word suffixes.

Each batch of texts is deduplicated into distinct words, which ``bpe_trie`` encodes together. No
shuffle is required. The tokenizer file uses the JSON format of the ``tokenizers`` library, and the
resulting ids match that library exactly.
"""

import json
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from gazeframe.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    value_lengths,
    concat_ranges,
    iter_slices,
    with_arrow_columns,
)
from gazeframe.llm.bpe_trie import PrefixEncoder
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.words import CASED_SPACE_SEPARATED, split_words

# Larger batches reuse more words and prefixes, at the cost of more memory.
_TRIE_BYTES = 8_000_000
_MAX_IDS_PER_BATCH = 1 << 18
_NON_LATIN_PATTERN = r"[^\x20-\x{024F}]"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# A symbol is a byte represented as a character. The last byte of a word is offset by 256.
_END_OF_WORD_SYMBOLS = {chr(byte): chr(256 + byte) for byte in range(256)}


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points to bytes: printable Latin-1 is unchanged, and the rest start at U+0100."""
    extra_code_points = count(256)
    return {
        b if chr(b).isprintable() and chr(b) != " " else next(extra_code_points): b
        for b in range(256)
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. ``tokens`` is indexed by id, with None for unused ids."""

    tokens: Sequence[str | None]
    merges: Sequence[tuple[int, int, int]]
    special_ids: dict[str, int]
    word_pattern: str
    word_end: str

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer that uses NFC, lowercasing, regex pre-tokenization and an end-of-word suffix."""
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            not model.get("end_of_word_suffix")
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_to_id = model["vocab"]
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            tokens=[
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            special_ids=special_ids,
            word_pattern=steps[0]["pattern"]["Regex"],
            word_end=model["end_of_word_suffix"],
        )

    def spellings(self) -> dict[int, str]:
        """Map each non-special token id to its symbol string."""
        byte_decoder = _unicode_to_bytes()
        id_to_symbols = {}
        for token_id, token in enumerate(self.tokens):
            if token and token not in self.special_ids:
                symbols = token.removesuffix(self.word_end).translate(byte_decoder)
                ends_word = token.endswith(self.word_end)
                id_to_symbols[token_id] = (
                    symbols[:-1] + _END_OF_WORD_SYMBOLS[symbols[-1]]
                    if ends_word
                    else symbols
                )
        return id_to_symbols


class TextEncoder:
    """Batch text encoder. Tokens never span whitespace, so each distinct non-whitespace run is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        self._trie_encoder = PrefixEncoder(vocabulary.spellings(), vocabulary.merges)
        self._pattern = vocabulary.word_pattern
        self._special_ids = vocabulary.special_ids

    def _latin_words(self, runs: pa.Array) -> pa.Array:
        """Split Latin-script runs into words in one regex call, emitting a newline after each run."""
        text = "\n".join([*runs.to_numpy(False), ""]).lower()
        return pa.array(regex.findall(f"\n|{self._pattern}", text), pa.string())

    def _other_words(self, runs: pa.Array) -> pa.Array:
        """Split runs like ``_latin_words``, but normalize with ``tokenizers`` and keep special tokens as words."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)
        delimiter_pattern = "|".join(
            map(re.escape, sorted([*self._special_ids, "\n"], key=len, reverse=True))
        )
        parts = re.split(
            f"({delimiter_pattern})", "\n".join([*runs.to_numpy(False), ""])
        )
        words = []
        for part, delimiter in zip(parts[::2], parts[1::2]):
            words += [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]
            words.append(delimiter)
        return pa.array(words, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word. A newline maps to an empty list."""
        ids, index_by_symbols = array("i"), {}
        starts = array("q", [0]) * len(words)
        lengths = array("q", [0]) * len(words)
        for index, word in enumerate(words.to_numpy(False)):
            if word in self._special_ids:
                starts[index], lengths[index] = len(ids), 1
                ids.append(self._special_ids[word])
            elif word != "\n":
                symbols = word.encode().decode("latin-1")
                index_by_symbols[symbols[:-1] + _END_OF_WORD_SYMBOLS[symbols[-1]]] = (
                    index
                )
        for symbols, tokens in self._trie_encoder.encode(index_by_symbols):
            index = index_by_symbols[symbols]
            starts[index], lengths[index] = len(ids), len(tokens)
            ids.fromlist(tokens)
        starts = np.asarray(starts)
        lengths = np.asarray(lengths)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.asarray(ids)[concat_ranges(starts, lengths)]
        )

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Return the token ids of each distinct run.

        Python and the tokenizers library use different Unicode versions. They agree on the Latin
        blocks, which NFC leaves unchanged, so those runs take the much faster Python path.
        """
        needs_fallback = pc.match_substring_regex(
            runs, "|".join([_NON_LATIN_PATTERN, *map(re.escape, self._special_ids)])
        )
        groups = [
            (self._latin_words, runs.filter(pc.invert(needs_fallback))),
            (self._other_words, runs.filter(needs_fallback)),
        ]
        word_chunks = [
            pre_tokenize(group[rows])
            for pre_tokenize, group in groups
            for rows in iter_slices(group)
        ]
        words = pa.chunked_array(word_chunks, pa.string()).combine_chunks()
        run_offsets = np.append(
            0, np.flatnonzero(pc.equal(words, "\n").to_numpy(False)) + 1
        )
        dict_encoded = words.dictionary_encode()
        ids_by_run = _concat_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            run_offsets,
        )
        return ids_by_run.take(
            np.argsort(np.argsort(needs_fallback.to_numpy(False), kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        run_chunks, run_counts = [], []
        for rows in iter_slices(texts):
            runs = split_words(texts[rows], CASED_SPACE_SEPARATED)
            run_chunks.append(
                pa.DictionaryArray.from_arrays(
                    runs.codes, runs.distinct.cast(pa.string())
                )
            )
            run_counts.append(np.diff(runs.bounds))
        runs = pa.chunked_array(run_chunks).unify_dictionaries().combine_chunks()
        return _concat_lists(
            self._encode_runs(runs.dictionary).take(runs.indices),
            lengths_to_offsets(np.hstack(run_counts)),
        )


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _decode_vocabulary(vocabulary: Vocabulary) -> list[bytes | None]:
    word_end_table = str.maketrans(
        {
            end_symbol: f"{symbol} "
            for symbol, end_symbol in _END_OF_WORD_SYMBOLS.items()
        }
    )
    pieces = {
        token_id: symbols.translate(word_end_table).encode("latin-1")
        for token_id, symbols in vocabulary.spellings().items()
    }
    pieces |= {
        token_id: f"{token} ".encode()
        for token, token_id in vocabulary.special_ids.items()
    }
    return [pieces.get(token_id) for token_id in range(len(vocabulary.tokens))]


class TextDecoder:
    """Batch decoder for token ids, given as lists or as packed binary."""

    def __init__(self, vocabulary: Vocabulary, readable: bool):
        pieces = _decode_vocabulary(vocabulary) if readable else vocabulary.tokens
        self._pieces = pa.array(pieces, pa.binary())
        self._gap = b"" if readable else b" "
        self._is_known = np.array([*(piece is not None for piece in pieces), False])

    def _decode_some(self, column: pa.Array) -> pa.Array:
        if pa.types.is_nested(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(value_lengths(column))
        else:
            data, byte_offsets = to_byte_buffer(column.fill_null(b""))
            ids = np.frombuffer(data, "<i4")
            offsets = byte_offsets // 4
        is_known = self._is_known[np.clip(ids, -1, len(self._pieces))]
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(is_known)[offsets], self._pieces.take(ids[is_known])
        )
        joined = pc.binary_join(tokens, pa.scalar(self._gap))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def decode(self, column: pa.Array) -> pa.Array:
        """Return the decoded text of each token id sequence."""
        return pa.concat_arrays(
            [
                self._decode_some(column[rows])
                for rows in iter_slices(column, _MAX_IDS_PER_BATCH)
            ]
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, without inserting special tokens, padding or truncating.

    The ids are an array or, with ``packed``, a binary of little-endian 32-bit integers that can be
    appended directly to a training shard. A special token that appears literally in a text maps to its id.
    ``round_trip`` also adds the ``decoded`` column that ``decode`` would produce, in the same Python worker.

    NULL and empty texts have no tokens. Long texts and long words are encoded in full, in linear time.
    Duplicate rows get identical results. Existing output columns are overwritten and all others are preserved.
    Empty input returns an empty result.
    """
    encoder = TextEncoder(vocabulary)
    decoder = TextDecoder(vocabulary, readable=False)

    def encode_batch(texts: pa.Array) -> list:
        ids = encoder.encode(texts)
        lengths = value_lengths(ids)
        if packed:
            ids = from_byte_buffer(
                np.asarray(ids.flatten(), "<i4"), 4 * lengths_to_offsets(lengths)
            )
        return [ids, lengths, decoder.decode(ids)] if round_trip else [ids, lengths]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if round_trip else ""
    return with_arrow_columns(
        docs, [text_or_empty(text_column)], encode_batch, schema, _TRIE_BYTES
    )


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    readable: bool = False,
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add a ``decoded`` column from token ids in either format produced by ``encode``.

    By default the output is the raw vocabulary tokens joined by spaces, matching what the
    tokenizers library returns for a file without a decoder. With ``readable`` it is the normalized
    words, each followed by a space. NULL and unknown ids are skipped, and a NULL sequence decodes to
    an empty string. Long sequences are decoded in full, and duplicate rows get identical results.
    An existing ``decoded`` column is overwritten and all others are preserved. Empty input returns
    an empty result.
    """
    decoder = TextDecoder(vocabulary, readable)
    return with_arrow_columns(
        encoded_df,
        [F.col(ids_column)],
        lambda ids: [decoder.decode(ids)],
        "decoded string",
    )
