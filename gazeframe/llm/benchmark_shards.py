"""Sharded matching for benchmarks too large for one automaton, without scanning the corpus once per shard.

Benchmark items are hash-partitioned into shards. A Bloom filter over their window (word n-gram) hashes
rules out most texts map-side. Windows that pass are joined to the shards containing them, and only those
texts are shuffled, in size-bounded blocks. Each task builds an automaton from the shard's items that share
a window hash with its block. Hash collisions only add false-positive candidates; the automaton decides
what counts as a match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazeframe.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    with_arrow_columns,
)
from gazeframe.llm.suffix_automaton import (
    MATCH_SCHEMA,
    SuffixAutomaton,
    OverlapThresholds,
)
from gazeframe.llm.words import ALPHANUMERIC, hash_shingles, split_words
from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.sources.scratch import materialize

BLOCK_BYTES = 32_000_000

# Each hash sets four bits in one 64-bit cell. At the 32 MB cap, more hashes only raise the false-positive rate.
_MAX_BLOOM_FILTER_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)
_ROW_OVERHEAD = 100


def _hash_item_windows(limits: OverlapThresholds, texts: pa.Array) -> list:
    """Return the window width and window hashes of each item."""
    words = split_words(texts, ALPHANUMERIC)
    widths = [limits.window(n_words) for n_words in np.diff(words.bounds).tolist()]
    shingles_by_width = {width: hash_shingles(words, width) for width in set(widths)}
    shingles = (shingles_by_width[width] for width in widths)
    return [
        widths,
        [
            hashes[offsets[i] : offsets[i + 1]]
            for i, (hashes, offsets) in enumerate(shingles)
        ],
    ]


def _build_bloom_filter(routes: MaterializedTable) -> np.ndarray:
    cells = np.zeros(min(routes.n_rows + 1, _MAX_BLOOM_FILTER_CELLS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_masks = (
        routes.df.groupBy(F.pmod("gram", F.lit(len(cells))))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _probe_bloom_filter(widths: list[int], cells: np.ndarray, texts: pa.Array) -> list:
    """Return, for each text, the distinct window hashes that pass the Bloom filter."""
    words = split_words(texts, ALPHANUMERIC)
    hits = [np.empty((2, 0), np.int64)]
    for width in widths:
        hashes, offsets = hash_shingles(words, width)
        masks = np.bitwise_or.reduce(
            [1 << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS]
        )
        hit_indices = np.flatnonzero((cells[hashes % len(cells)] & masks) == masks)
        hits.append(
            np.stack(
                [
                    np.searchsorted(offsets, hit_indices, "right") - 1,
                    hashes[hit_indices],
                ]
            )
        )
    text_indices, hashes = np.unique(np.hstack(hits), axis=1)
    return [
        pa.LargeListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), hashes
        )
    ]


def _filter_candidate_items(
    limits: OverlapThresholds, texts: pa.Array, items: pa.Table
) -> pa.Table:
    """Return the items that share a window hash with at least one text.

    Hashing is much cheaper than adding the non-matching items to the automaton.
    """
    widths, window_hashes = _hash_item_windows(limits, items["text"].combine_chunks())
    unique_hashes, inverse_indices = np.unique(
        np.concatenate(window_hashes), return_inverse=True
    )
    item_hashes = pa.array(unique_hashes)
    is_matched = np.zeros(len(unique_hashes), bool)
    for row_slice in iter_slices(texts):
        words = split_words(texts[row_slice], ALPHANUMERIC)
        text_hashes = np.concatenate(
            [hash_shingles(words, width)[0] for width in set(widths)]
        )
        is_matched[pc.index_in(text_hashes, item_hashes).drop_null().to_numpy()] = True
    item_indices = np.repeat(np.arange(len(items)), list(map(len, window_hashes)))
    return items.take(np.unique(item_indices[is_matched[inverse_indices]]))


def _scan_block(limits: OverlapThresholds, texts: pa.Array, items: pa.Table) -> list:
    items = _filter_candidate_items(limits, texts, items)
    automaton = SuffixAutomaton(
        items["id"].to_pylist(), items["text"].combine_chunks(), limits
    )
    matches = []
    for row_slice in iter_slices(texts):
        words = split_words(texts[row_slice], ALPHANUMERIC)
        matches += map(
            automaton.scan, np.split(automaton.word_ids(words), words.bounds[1:-1])
        )
    return matches


def _find_candidate_windows(
    limits: OverlapThresholds, texts: pa.Array, items: pa.Table
) -> list:
    """Return, for each text, the distinct item windows whose words all occur in it, or None if there are none."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    results = []
    widths = np.array(
        [limits.window(n_words) for n_words in np.diff(words.bounds).tolist()], int
    )
    n_windows = np.diff(words.bounds) - widths + 1
    starts = concat_ranges(words.bounds[:-1], n_windows)
    vocab = words.distinct.to_numpy(False)
    stops = starts + np.repeat(widths, n_windows)
    for i in range(len(texts)):
        is_in_text = pc.is_in(
            words.distinct, split_words(texts[i : i + 1], ALPHANUMERIC).distinct
        ).to_numpy(False)
        cumulative_missing = lengths_to_offsets(~is_in_text[words.codes])
        is_covered = cumulative_missing[starts] == cumulative_missing[stops]
        windows = {
            b" ".join(vocab[words.codes[a:b]]).decode()
            for a, b in zip(starts[is_covered], stops[is_covered])
        }
        results.append(list(windows) or None)
    return results


class ShardedBenchmark:
    """A materialized table of benchmark items (``id``, ``text``), hash-partitioned into ``n_shards`` shards.

    Items are never collected to the driver.
    """

    def __init__(
        self,
        items: DataFrame,
        n_shards: int,
        limits: OverlapThresholds,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._n_shards = n_shards
        self._limits = limits
        self._block_bytes = block_bytes
        self._items = items.withColumn(
            "shard", F.pmod(F.xxhash64("id", "text"), F.lit(n_shards))
        )
        windows_df = with_arrow_columns(
            self._items,
            [F.col("text")],
            partial(_hash_item_windows, limits),
            "width long, grams array<long>",
        ).withColumn("gram", F.explode("grams"))
        routes = measure(
            windows_df.groupBy("gram").agg(
                F.collect_set("shard").alias("shards"), F.max("width").alias("width")
            ),
            widths="collect_set(width)",
        )
        self._routes = routes.df.drop("width")
        self._probe = partial(
            _probe_bloom_filter,
            list(routes.facts["widths"]),
            _build_bloom_filter(routes),
        )

    def route(self, texts: DataFrame) -> DataFrame:
        """Materialize each distinct candidate ``document`` with its ``text`` and the ``shards`` it may match."""
        probed_df = with_arrow_columns(
            texts, [F.col("text")], self._probe, "grams array<long>"
        )
        grams_df = materialize(
            probed_df.select("document", F.explode("grams").alias("gram"))
        )
        gram_lookup = materialize_lookup(
            grams_df.groupBy("gram")
            .agg(F.count("*").alias("load"))
            .join(self._routes, "gram")
        )
        doc_shards = skew_aware_join(
            grams_df, gram_lookup, "gram", F.col("document"), "inner"
        ).withColumn("shard", F.explode("shards"))
        doc_shards = measure(
            doc_shards.groupBy("document").agg(F.collect_set("shard").alias("shards"))
        )
        return materialize(
            texts.join(doc_shards.as_lookup(), "document").dropDuplicates(["document"])
        )

    def _ask(
        self, routed_df: DataFrame, block_func: Callable[..., list], result_type: str
    ) -> DataFrame:
        """Cogroup texts with the items of their ``shards`` and apply ``block_func`` to each block.

        Non-NULL results are collected into ``answers``, one row per ``document``.
        """
        doc_shards = routed_df.select(
            "document", "text", F.explode("shards").alias("shard")
        )
        n_blocks = F.ceil(
            F.sum(F.octet_length("text") + _ROW_OVERHEAD) / self._block_bytes
        )
        shard_stats = materialize_lookup(
            doc_shards.groupBy("shard").agg(
                F.count("*").alias("load"), n_blocks.alias("n_blocks")
            )
        )
        blocks_df = skew_aware_join(doc_shards, shard_stats, "shard", F.col("document"))
        blocks_df = blocks_df.withColumn(
            "block", F.pmod(F.xxhash64("document"), "n_blocks")
        )
        replicated_items_df = self._items.join(shard_stats.as_lookup(), "shard")
        replicated_items_df = replicated_items_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        schema = StructType(
            [routed_df.schema["document"], *StructType.fromDDL(f"answer {result_type}")]
        )
        limits = self._limits
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: pa.Table, items: pa.Table) -> pa.Table:
            results = (
                block_func(limits, block["text"].combine_chunks(), items)
                if len(items)
                else [None] * len(block)
            )
            return pa.table(
                [
                    block["document"],
                    pa.array(results, arrow_schema.field("answer").type),
                ],
                schema=arrow_schema,
            )

        results_df = (
            blocks_df.select("shard", "block", "document", "text")
            .groupBy("shard", "block")
            .cogroup(
                replicated_items_df.select("shard", "block", "id", "text").groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(process_block, schema)
        )
        return (
            results_df.where("answer IS NOT NULL")
            .groupBy("document")
            .agg(F.collect_list("answer").alias("answers"))
        )

    def scan(self, routed_df: DataFrame) -> DataFrame:
        """Return each routed ``document`` that has matches, with at most one ``findings`` entry per shard."""
        return self._ask(routed_df, _scan_block, MATCH_SCHEMA).withColumnRenamed(
            "answers", "findings"
        )

    def spellable_windows(self, texts: DataFrame) -> DataFrame:
        """Return, per ``document``, the benchmark ``windows`` that could appear after removing words from its text.

        Every text is replicated to every shard, so use this only for the rare texts that contain nested items.
        """
        all_shards_df = texts.withColumn(
            "shards", F.sequence(F.lit(0).cast("long"), F.lit(self._n_shards - 1))
        )
        candidates_df = self._ask(
            all_shards_df, _find_candidate_windows, "array<string>"
        )
        return candidates_df.select("document", F.flatten("answers").alias("windows"))
