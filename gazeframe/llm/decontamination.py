"""Remove benchmark contamination from training texts.

Texts are streamed through a ``suffix_automaton`` built from the normalized benchmark items, and spans
that meet the overlap thresholds are removed. Removing a span makes the words on either side adjacent,
which can create a new match across that boundary (a seam). One extra pass removes all such matches,
however deeply items are nested. The result does not depend on the benchmark's size: if it exceeds one
automaton, ``benchmark_shards`` routes texts to shards of the items.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.benchmark_shards import ShardedBenchmark
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.suffix_automaton import (
    SuffixAutomaton,
    OverlapThresholds,
    spans_to_mask,
    find_true_runs,
)
from gazeframe.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_spans_to_char_spans,
    split_words,
)
from gazeframe.operators.groups import measure
from gazeframe.operators.tables import get_unique_column_name
from gazeframe.sources.scratch import materialize

MAX_AUTOMATON_BYTES = 2_000_000

_RESULT_SCHEMA = (
    "clean_text string, spans array<struct<start: long, end: long>>, n_words long, n_hit long, "
    "longest_match long, item_ids array<string>"
)


def _remove_matches(
    texts: pa.Array,
    words: TokenizedTexts,
    matches_by_text: list,
    expand_mask: Callable[[int, np.ndarray], np.ndarray],
) -> list:
    """Remove matched spans and return the result columns.

    ``expand_mask`` takes a text's index and its mask of matched words, and returns the mask of words to remove.
    """
    rows = []
    for i, (n_words, matches) in enumerate(
        zip(np.diff(words.bounds).tolist(), matches_by_text, strict=True)
    ):
        if not matches:
            rows.append((None, [], n_words, 0, 0, []))
            continue
        match_mask = spans_to_mask(
            (run for match in matches for run in match["stretches"]), n_words
        )
        removal_mask = expand_mask(i, match_mask)
        text_bytes, byte_spans = texts[i].as_py().encode(), [
            words.byte_span(i, *run) for run in find_true_runs(removal_mask)
        ]
        offsets = [
            0,
            *(offset for span in byte_spans for offset in span),
            len(text_bytes),
        ]
        clean_bytes = b"".join(
            text_bytes[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        char_spans = [
            {"start": start, "end": end}
            for start, end in byte_spans_to_char_spans(text_bytes, byte_spans)
        ]
        item_ids = sorted({item_id for match in matches for item_id in match["items"]})
        longest_match = max(match["longest"] for match in matches)
        rows.append(
            (
                clean_bytes.decode(),
                char_spans,
                n_words,
                int(match_mask.sum()),
                longest_match,
                item_ids,
            )
        )
    return list(zip(*rows, strict=True))


def _scan_and_remove_matches(
    automaton: SuffixAutomaton, close_seams: bool, texts: pa.Array
) -> list:
    words = split_words(texts, ALPHANUMERIC)
    word_ids_by_text = np.split(automaton.word_ids(words), words.bounds[1:-1])
    matches_by_text = [
        match and [match] for match in map(automaton.scan, word_ids_by_text)
    ]
    return _remove_matches(
        texts,
        words,
        matches_by_text,
        lambda i, mask: (
            automaton.close_seams(word_ids_by_text[i], mask) if close_seams else mask
        ),
    )


def _remove_shard_matches(
    limits: OverlapThresholds, texts: pa.Array, scans: pa.StructArray
) -> list:
    """Remove the matches found by the shards, using a text's ``windows``, if any, to also remove seam matches."""
    matches, windows = scans.flatten()

    def expand_mask(i: int, match_mask: np.ndarray) -> np.ndarray:
        if not windows[i].is_valid:
            return match_mask
        automaton = SuffixAutomaton(
            [None] * len(windows[i]),
            windows[i].values,
            OverlapThresholds(limits.length),
        )
        return automaton.close_seams(
            automaton.word_ids(split_words(texts[i : i + 1], ALPHANUMERIC)), match_mask
        )

    return _remove_matches(
        texts, split_words(texts, ALPHANUMERIC), matches.to_pylist(), expand_mask
    )


def _scan_shards(
    texts: DataFrame,
    benchmark: ShardedBenchmark,
    limits: OverlapThresholds,
    close_seams: bool,
) -> DataFrame:
    """Return ``findings`` for each matched ``document``, plus ``windows`` if removal creates a seam match."""
    routed_df = benchmark.route(texts)
    matches = measure(benchmark.scan(routed_df))
    null_windows = F.lit(None).cast("array<string>").alias("windows")
    if close_seams and matches.n_rows:
        inputs = [F.col("text"), F.struct("findings", null_windows)]
        matched_df = routed_df.join(matches.as_lookup(), "document")
        cleaned_df = with_arrow_columns(
            matched_df, inputs, partial(_remove_shard_matches, limits), _RESULT_SCHEMA
        )
        rerouted_df = benchmark.route(
            materialize(
                cleaned_df.select("document", F.col("clean_text").alias("text"))
            )
        )
        nested_matches = measure(benchmark.scan(rerouted_df).select("document"))
        if nested_matches.n_rows:
            windows_df = benchmark.spellable_windows(
                rerouted_df.join(nested_matches.as_lookup(), "document")
            )
            return matches.df.join(windows_df, "document", "left")
    return matches.df.select("*", null_windows)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapThresholds = OverlapThresholds(),
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    close_seams: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find and remove text that overlaps ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Adds:

    - ``n_words``: the word count; ``n_hit``: the number of words in matches that meet ``limits``.
    - ``item_ids``: the matched item ids, as sorted strings; ``longest_match``: the longest match against
      one of those items, or the widest window if no match reaches the length threshold.
    - ``spans``: the removed code point ranges; ``clean_text``: the text without them. With ``close_seams``
      the spans also cover new matches created by a removal, so ``clean_text`` matches no item.

    The benchmark's size determines the strategy. Up to ``max_automaton_bytes``, a single automaton is built
    and the texts are read once with no shuffle. A larger benchmark stays on the executors in shards of that
    size, and the texts are read three times regardless of the shard count. In both cases each text takes
    linear time, and the number of Spark jobs is bounded.

    NULL and empty texts have no words and are unchanged; long texts are scanned in full. Items without words
    match nothing, items without an id are removed but not listed, and duplicate items count once.
    Duplicate documents get identical results. The six output columns are overwritten if present and all
    others are preserved. Empty ``docs`` return an empty result, and an empty benchmark removes nothing.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8(text_or_empty("text"))
    )
    items = measure(items.toDF("id", "text").distinct())
    text = text_or_empty(text_column)
    if items.n_bytes <= max_automaton_bytes:
        items_table = items.df.toArrow()
        automaton = SuffixAutomaton(
            items_table["id"].to_pylist(),
            pa.array(items_table["text"].to_pylist(), pa.string()),
            limits,
        )
        cleaned_df = with_arrow_columns(
            docs,
            [text],
            partial(_scan_and_remove_matches, automaton, close_seams),
            _RESULT_SCHEMA,
        )
    else:
        shards = ShardedBenchmark(
            items.df, math.ceil(items.n_bytes / max_automaton_bytes), limits
        )
        join_key = get_unique_column_name(docs, "document")
        scan_column = get_unique_column_name(docs, "scan")
        keyed_df = docs.withColumn(
            join_key,
            F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")),
        )
        texts = keyed_df.select(join_key, F.make_valid_utf8(text)).toDF(
            "document", "text"
        )
        matches_df = _scan_shards(texts, shards, limits, close_seams).select(
            "document", F.struct("findings", "windows")
        )
        scanned_df = keyed_df.join(
            measure(matches_df.toDF(join_key, scan_column)).as_lookup(),
            join_key,
            "left",
        )
        cleaned_df = with_arrow_columns(
            scanned_df,
            [text, F.col(scan_column)],
            partial(_remove_shard_matches, limits),
            _RESULT_SCHEMA,
        ).drop(join_key, scan_column)
    return cleaned_df.withColumn("clean_text", F.coalesce("clean_text", text_column))
