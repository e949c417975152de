"""Detect and collapse periodic runs: word sequences that repeat consecutively.

Looping text generators, scraper bugs and keyword stuffing produce such runs, with periods from one word to
thousands. Each task builds a ``suffix_array`` over a slice of its texts, which finds all runs of any period.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import lengths_to_offsets, with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.suffix_array import find_maximal_runs
from gazeframe.llm.words import (
    CASED_SPACE_SEPARATED,
    byte_spans_to_char_spans,
    split_words,
)
from gazeframe.operators.tables import get_unique_column_name

MIN_RUN_WORDS = 12

# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"
_REMOVAL_SCHEMA = "clean_text string, spans array<struct<start: long, end: long>>"


def _compute_keep_mask(
    n_words: int, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a word mask that is False for words inside a run but past its first period."""
    n_positions = n_words + 1
    deltas = np.bincount(starts + periods, minlength=n_positions) - np.bincount(
        starts + lengths, minlength=n_positions
    )
    return np.cumsum(deltas[:-1]) == 0


def _find_and_collapse(min_words: int, texts: pa.Array) -> list:
    words = split_words(texts, CASED_SPACE_SEPARATED)
    starts, lengths, periods = find_maximal_runs(words.codes, words.bounds, min_words)
    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    keep_mask = _compute_keep_mask(len(words.codes), starts, lengths, periods)
    kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
    kept_words = pa.LargeListArray.from_arrays(
        kept_offsets, words.distinct.take(words.codes[keep_mask])
    )
    return [
        np.diff(words.bounds),
        pa.LargeListArray.from_arrays(run_offsets, runs),
        np.diff(words.bounds - kept_offsets),
        pc.binary_join(kept_words, pa.scalar(b" ")),
    ]


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, the periodic ``runs``, the ``collapsed`` text and the number of words removed, ``n_dropped``.

    Words are split on ASCII whitespace and compared exactly. A run has a minimal ``period``, a ``length`` of
    at least two periods and at least ``min_words``, and cannot be extended in either direction. Its ``start``
    is a zero-based word index. Runs may overlap or nest, and are sorted by start, then period. Collapsing
    drops every word past the first period of any run and joins the remaining words with single spaces.

    NULL and empty texts have no words or runs and collapse to an empty string. Long texts are searched in full,
    in O(n log n) comparisons. Rows, including duplicates, are processed independently with no shuffle. Existing
    columns with the four output names are replaced; all others pass through. Empty input gives an empty result.
    """
    return with_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        partial(_find_and_collapse, min_words),
        _RUNS_SCHEMA,
        _SLICE_BYTES,
    )


def _remove_runs(min_words: int, texts: pa.Array) -> list:
    """Return each text with its repetitions removed (None if it has none), and the removed spans."""
    words = split_words(texts, CASED_SPACE_SEPARATED)
    keep_mask = _compute_keep_mask(
        len(words.codes), *find_maximal_runs(words.codes, words.bounds, min_words)
    )
    # A text's first word is always kept, so a removed span can start at the end of the preceding word.
    dropped_ranges = np.flatnonzero(
        np.diff(keep_mask, prepend=True, append=True)
    ).reshape(-1, 2)
    offsets = np.searchsorted(dropped_ranges[:, 0], words.bounds)
    clean_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for i in np.flatnonzero(np.diff(offsets)).tolist():
        raw, byte_spans = (
            texts[i].as_py().encode(),
            words.ends[dropped_ranges[offsets[i] : offsets[i + 1]] - 1]
            - words.origins[i],
        )
        boundaries = [0, *byte_spans.ravel().tolist(), len(raw)]
        clean_texts[i] = b"".join(
            raw[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ).decode()
        removed_spans[i] = [
            {"start": start, "end": end}
            for start, end in byte_spans_to_char_spans(raw, byte_spans.tolist())
        ]
    return [clean_texts, removed_spans]


def remove_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the collapsed text with its original whitespace, and the removed ``spans``.

    Each word that ``find_periodic_runs`` drops is removed along with the whitespace before it, so other line and
    paragraph breaks are preserved. Spans are code point offsets with an exclusive ``end``.

    Texts without a run, including NULL and empty ones, are unchanged. Long texts are searched in full, and
    duplicate rows get the same result. Existing columns with the two output names are replaced; all others pass
    through. Empty input gives an empty result.
    """
    original_column = get_unique_column_name(docs, "given")
    docs = docs.withColumn(original_column, F.col(text_column))
    cleaned_df = with_arrow_columns(
        docs,
        [text_or_empty(original_column)],
        partial(_remove_runs, min_words),
        _REMOVAL_SCHEMA,
        _SLICE_BYTES,
    )
    return cleaned_df.withColumn(
        "clean_text", F.coalesce("clean_text", original_column)
    ).drop(original_column)
