"""Exact Jaccard similarity self-join of a corpus on word shingles.

1. Documents with identical shingle sets are deduplicated into one set.
2. A prefix filter on each set's smallest hashes discards the sets that cannot have a match, which is most of them.
3. The rest are assigned to buckets (see ``meetings``). When boilerplate causes many assignments,
   ``parity_bitmaps`` first prunes those in which a set cannot have a match.
4. The sets are sampled into small blocks, which ``set_skipping`` joins in one task each. Each task returns a
   spanning forest rather than all pairs, and the forests are merged into connected components. This takes
   linear work and connects a cluster of near-duplicates of any size.
5. Large buckets that still contain several components are joined exhaustively, on the shingles that different
   components share. Two sets in a bucket's largest component are never compared again.

No step loses a match. Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.llm.batches import value_lengths, with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.components import connected_components
from gazeframe.llm.meetings import (
    TILE_KEY,
    BlockLimits,
    compute_bucket_stats,
    assign_exhaustive_tiles,
    assign_sampled_tiles,
    assign_buckets,
)
from gazeframe.llm.parity_bitmaps import may_be_similar, with_bitmaps
from gazeframe.llm.repeats import count_keys, deduplicate_by_key
from gazeframe.llm.set_skipping import BlockIndex, find_similar_sets
from gazeframe.llm.words import SPACE_SEPARATED, hash_shingles, split_words
from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import summarize
from gazeframe.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The prefilter extends the minimal prefix (which guarantees one shared shingle) by this percentage of the set.
_PREFILTER_PERCENT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80
    blocks: BlockLimits = BlockLimits()

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def n_screened(self, size: int) -> int:
        """Return the prefix length: the number of a set's smallest hashes that the prefilter uses."""
        return (
            size + (-self.percent * size // 100) + 1 + self.screen_percent * size // 100
        )

    @property
    def screen_percent(self) -> int:
        return min(_PREFILTER_PERCENT, self.percent // 2)

    def n_screened_in_common(self, size: Column) -> Column:
        """Return the minimum prefix overlap with any match, a bound set by the smallest possible matching set."""
        return 1 + F.floor(size * self.percent * self.screen_percent / 10_000)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its output is materialized, as no later step reads them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_shingles(
    texts: DataFrame, similarity: SimilarityConfig, whole: bool
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``fingerprint``, ``size`` and sorted ``shingles``.

    ``shingles`` holds the full set if ``whole`` is true, and only the prefilter prefix otherwise.
    """

    def shingle_batch(batch: pa.Array) -> list:
        hashes, offsets = hash_shingles(
            split_words(batch, SPACE_SEPARATED), similarity.shingle_words
        )
        sets = []
        for sorted_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
            is_first = np.ones(len(sorted_hashes), bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            sets.append(sorted_hashes[is_first])
        return [
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            [len(shingles) for shingles in sets],
            (
                sets
                if whole
                else [
                    shingles[: similarity.n_screened(len(shingles))]
                    for shingles in sets
                ]
            ),
        ]

    schema = "fingerprint binary, size long, shingles array<long>"
    return with_arrow_columns(texts, [F.col("text")], shingle_batch, schema).drop(
        "text"
    )


def _prefilter_ids(
    prefixes: DataFrame, doc_stats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids with enough prefix shingles that also occur in other documents' prefixes.

    Counting the shingles that occur only once needs only aggregations, so a frequent shingle cannot cause skew.
    """
    postings = prefixes.select("id", F.explode("shingles").alias("shingle"))
    postings = postings.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    unique_counts = (
        postings.filter("n = 1").groupBy("id").agg(F.count("*").alias("n_unique"))
    )
    n_shared = F.col("n_screened") - F.coalesce("n_unique", F.lit(0))
    with_counts = doc_stats.join(unique_counts, "id", "left")
    return with_counts.filter(
        n_shared >= similarity.n_screened_in_common(F.col("size"))
    ).select("id")


def _prune_by_bitmap(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop the tile assignments in ``seats`` where the set's bitmap rules out every candidate in the tile."""
    sketches = with_bitmaps(sets, "shingles").select("id", "bitmap", "folded")
    member = F.struct("id", "size", "block", "bitmap", "folded")
    tiles = (
        seats.join(sketches, "id")
        .groupBy(*TILE_KEY)
        .agg(F.collect_list(member).alias("guests"))
    )

    def has_candidate(x: Column) -> Column:
        def is_comparable(y: Column) -> Column:
            return F.when(F.col("low") == F.col("high"), x["id"] != y["id"]).otherwise(
                x["block"] != y["block"]
            )

        return F.exists(
            "guests", lambda y: is_comparable(y) & may_be_similar(x, y, percent)
        )

    return tiles.select(*TILE_KEY, F.inline(F.filter("guests", has_candidate))).drop(
        "bitmap", "folded"
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's count of matching documents in the tile, and the smallest id connected to it there.

    Pairs that share an earlier bucket (``earlier_homes``) are handled in that bucket, so each match is counted once.
    """
    ids, n_docs, blocks = (tile[name].to_numpy() for name in ("id", "n_docs", "block"))
    shingles = tile["shingles"].combine_chunks()
    earlier_buckets = tile["earlier_homes"].to_pylist()
    in_low = blocks == tile["low"][0].as_py()
    in_high = blocks == tile["high"][0].as_py()
    rows_by_bucket: dict[int, list[int]] = {}
    for row, buckets in enumerate(earlier_buckets):
        for bucket in buckets:
            rows_by_bucket.setdefault(bucket, []).append(row)
    row_arrays_by_bucket = {
        bucket: np.array(rows) for bucket, rows in rows_by_bucket.items()
    }

    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    index = BlockIndex(shingles.flatten().to_numpy(), value_lengths(shingles))
    for row, matches in find_similar_sets(index, in_low, percent):
        is_eligible = in_high.copy()
        if in_high[row]:
            is_eligible[:row] = False
        for bucket in earlier_buckets[row]:
            is_eligible[row_arrays_by_bucket[bucket]] = False
        matches = matches[is_eligible[matches]]
        n_links[row] += n_docs[matches].sum()
        n_links[matches] += n_docs[row]
        other_roots = roots[matches][roots[matches] != roots[row]]
        if len(other_roots):
            roots[np.isin(roots, other_roots) | (roots == roots[row])] = min(
                other_roots.min(), roots[row]
            )
    has_links = n_links > 0
    return pa.table(
        {"id": ids[has_links], "root": roots[has_links], "n_links": n_links[has_links]}
    )


def _forests(
    seats: DataFrame,
    sets: MaterializedTable,
    similarity: SimilarityConfig,
    count_once: bool = False,
) -> DataFrame:
    """Join every tile and materialize the resulting spanning forests.

    ``count_once`` counts each match once, and is valid only if the tile assignments in ``seats`` are exhaustive.
    """
    assignments = measure(seats, n_shingles="coalesce(sum(size), 0)")
    if (
        assignments.facts["n_shingles"]
        > similarity.blocks.max_copies * sets.facts["n_shingles"]
    ):
        assignments = measure(
            _prune_by_bitmap(assignments.df, sets.df, similarity.percent)
        )
    tiles = sets.df.select("id", "n_docs", "shingles").join(
        assignments.as_lookup().drop("size"), "id"
    )
    earlier_buckets = F.array().cast("array<long>")
    if count_once:
        tiles = tiles.join(
            assignments.df.groupBy("id").agg(
                F.collect_set("home").alias("earlier_homes")
            ),
            "id",
        )
        earlier_buckets = F.filter(
            "earlier_homes", lambda bucket: bucket < F.col("home")
        )
    tiles = tiles.withColumn("earlier_homes", earlier_buckets).groupBy(*TILE_KEY)
    percent = similarity.percent
    return materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, percent), "id long, root long, n_links long"
        )
    )


def _forests_to_edges(forests: DataFrame) -> DataFrame:
    return forests.filter("root < id").select("id", "root").toDF("node", "parent")


def _find_components(
    sets: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` of each set, except the set with the smallest id in each component."""
    bucketed = assign_buckets(sets.df, similarity.percent).df
    bucket_stats = compute_bucket_stats(bucketed, similarity.blocks)
    roots = connected_components(
        _forests_to_edges(
            _forests(assign_sampled_tiles(bucketed, bucket_stats), sets, similarity)
        )
    )

    large_buckets = skew_aware_join(
        bucketed, bucket_stats, "home", F.col("id"), "inner"
    ).filter("n_blocks > 1")
    large_buckets = large_buckets.join(roots.toDF("id", "root"), "id", "left")
    large_buckets = materialize(
        large_buckets.select(
            "id", "home", F.coalesce("root", "id").alias("component_id")
        )
    )
    mixed_buckets = summarize(
        large_buckets,
        ["home"],
        load="count(*)",
        is_divided="min(component_id) < max(component_id)",
    )
    mixed_buckets = materialize_lookup(mixed_buckets.filter("is_divided"))
    if mixed_buckets.n_rows:
        unresolved = skew_aware_join(
            large_buckets, mixed_buckets, "home", F.col("id"), "inner"
        ).select("id", "component_id")
        unresolved = measure(unresolved.distinct()).as_lookup()
        rebucketed = assign_buckets(
            materialize(sets.df.join(unresolved, "id")),
            similarity.percent,
            owner="component_id",
        )
        if rebucketed.n_rows:
            forests = _forests(
                assign_exhaustive_tiles(
                    rebucketed.df.join(unresolved, "id"), similarity.blocks
                ),
                sets,
                similarity,
            )
            roots = connected_components(roots.union(_forests_to_edges(forests)))
    return roots.toDF("id", "component_id")


def _find_components_and_degrees(
    sets: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` (matching documents in other sets) for each set that has a match."""
    bucketed = assign_buckets(sets.df, similarity.percent).df.withColumn(
        "component_id", F.col("id")
    )
    forests = _forests(
        assign_exhaustive_tiles(bucketed, similarity.blocks),
        sets,
        similarity,
        count_once=True,
    )
    degrees = forests.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return degrees.join(
        connected_components(_forests_to_edges(forests)).toDF("id", "component_id"),
        "id",
        "left",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per integer id with only ``n_shingles`` and ``component_id``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id in
    the document's connected component. The ``percent`` threshold is inclusive. Any number of exact duplicates
    is processed as one set, and a cluster of near-duplicates takes work linear in its size. ``count_links``
    adds ``n_links``, the number of other documents that match directly. For n distinct near-duplicates
    that takes O(n^2) work, spread over tasks of bounded size.

    A text shorter than a shingle counts as one shingle. NULL and empty texts match nothing, and long
    texts are not truncated. Rows with a NULL id are dropped. Rows that share an id are treated as one
    document, using the largest of their shingle sets. Empty input returns an empty result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    texts = texts.filter("id IS NOT NULL")
    with _shuffle_file_cleanup(docs.sparkSession):
        prefixes = materialize(_compute_shingles(texts, similarity, whole=False))
        doc_stats = prefixes.groupBy("id").agg(
            F.max(F.struct("size", "fingerprint")).alias("set"),
            F.sum(F.size("shingles")).alias("n_screened"),
        )
        doc_stats = materialize(doc_stats.select("id", "set.*", "n_screened"))
        distinct_sets = doc_stats.filter("size > 0").groupBy("fingerprint")
        distinct_sets = materialize(
            distinct_sets.agg(F.min("id").alias("id"), F.count("*").alias("n_docs"))
        )

        candidates = measure(
            distinct_sets.join(_prefilter_ids(prefixes, doc_stats, similarity), "id")
        ).as_lookup()
        sets = _compute_shingles(
            texts.join(candidates.withColumnRenamed("fingerprint", "wanted"), "id"),
            similarity,
            True,
        )
        sets = sets.filter("fingerprint = wanted").select(
            "id", "n_docs", "size", "shingles"
        )
        sets = measure(sets.dropDuplicates(["id"]), n_shingles="coalesce(sum(size), 0)")
        if count_links:
            components = _find_components_and_degrees(sets, similarity)
        else:
            components = _find_components(sets, similarity).withColumn(
                "n_links", F.lit(1)
            )

        component_lookup = materialize_lookup(
            distinct_sets.join(components, "id", "left")
            .select(
                "fingerprint",
                F.col("n_docs").alias("load"),
                F.coalesce("component_id", "id").alias("component_id"),
                (F.col("n_docs") - 1 + F.coalesce("n_links", F.lit(0))).alias(
                    "n_links"
                ),
            )
            .filter("n_links > 0")
        )
    keyed_docs = doc_stats.withColumn(
        "fingerprint", F.when(F.col("size") > 0, F.col("fingerprint"))
    )
    return skew_aware_join(
        keyed_docs, component_lookup, "fingerprint", F.col("id")
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Rows that share an id are deduplicated to the one with the longest text. All rows with a NULL id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity, id_column, text_column)
    duplicate_ids = measure(
        groups.filter(F.col(id_column) != F.col("component_id")).select(id_column)
    )
    has_id = F.col(id_column).isNotNull()
    retained_docs = docs.filter(has_id).join(
        duplicate_ids.as_lookup(), id_column, "left_anti"
    )
    longest_first = [F.octet_length(text_column).desc(), F.col(text_column)]
    deduplicated = deduplicate_by_key(
        retained_docs, count_keys(docs, id_column), id_column, longest_first
    )
    return docs.filter(~has_id).unionByName(deduplicated)
