"""Candidate generation for a Jaccard similarity join: decide which sets are compared in the same task.

Shingles are ordered rarest first. Each maps to a *bucket* (the ``home`` column), and a set is assigned to the
buckets of its prefix shingles. Similar sets share a prefix shingle, so they share a bucket. Each bucket is split
into blocks, and sets are routed to tasks by *tile*: a pair of blocks, ``low`` and ``high``, within one bucket.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import summarize
from gazeframe.sources.scratch import materialize

TILE_KEY = ("home", "low", "high")


@dataclass(frozen=True)
class BlockLimits:
    """Approximate limits per block: ``n_sets`` sets (``n_mingling`` in the sampling pass) and ``n_shingles`` shingles.

    A bitmap prefilter runs first if sets would be replicated more than ``max_copies`` times on average. All four
    settings bound memory use and shuffle size without affecting the result.
    """

    n_sets: int = 1_000
    n_mingling: int = 64
    n_shingles: int = 500_000
    max_copies: float = 4.0

    def needed(
        self,
        set_count_column: str,
        shingle_count_column: str,
        sets_per_block: Column | int,
    ) -> Column:
        """Return the number of blocks required for the given set and shingle counts."""
        return F.ceil(
            F.greatest(
                F.col(set_count_column) / sets_per_block,
                F.col(shingle_count_column) / self.n_shingles,
            )
        )


def assign_buckets(
    sets: DataFrame, percent: int, owner: str = "id"
) -> MaterializedTable:
    """Materialize bucket assignments that co-locate similar sets with different owners.

    Columns: ``id``, ``size``, ``home`` and ``centrality``, which increases with a set's mean overlap with all others.
    Shingles with only one ``owner`` cannot produce a match; every other shingle's bucket is its smallest owner. An
    assignment is pruned if too few shared shingles remain to match even the smallest set in the bucket.
    """
    owner_shingles = sets.select(
        F.col(owner).alias("owner"), F.explode("shingles").alias("shingle")
    )
    is_shared = "count(*) > 1" if owner == "id" else "min(owner) < max(owner)"
    shingle_stats = summarize(
        owner_shingles,
        ["shingle"],
        load="count(*)",
        home="min(owner)",
        is_shared=is_shared,
    )
    shared_shingles = materialize_lookup(
        shingle_stats.filter("is_shared").select(
            "shingle", "home", "load", F.col("load").alias("n_holders")
        )
    )
    postings = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    postings = skew_aware_join(
        postings, shared_shingles, "shingle", F.col("id"), "inner"
    )
    shingle_groups = postings.groupBy("id", "size", "n_holders", "home").count()
    set_window = Window.partitionBy("id")
    shingle_groups = shingle_groups.withColumns(
        {
            "n_from_here": F.sum("count").over(
                set_window.orderBy(F.desc("n_holders"), F.desc("home"))
            ),
            "centrality": F.sum(F.col("count") * F.col("n_holders")).over(set_window)
            / F.sqrt("size"),
        }
    )
    prefix = shingle_groups.filter(
        100 * F.col("n_from_here") >= percent * F.col("size")
    )
    assignments = summarize(
        prefix,
        ["id", "size", "home"],
        centrality="max(centrality)",
        reach="max(n_from_here)",
    )
    assignments = materialize(assignments)
    buckets = materialize_lookup(
        summarize(assignments, ["home"], load="count(*)", smallest="min(size)").filter(
            "load > 1"
        )
    )
    can_meet_threshold = (100 + percent) * F.col("reach") >= percent * (
        F.col("size") + F.col("smallest")
    )
    candidates = skew_aware_join(
        assignments, buckets, "home", F.col("id"), "inner"
    ).filter(can_meet_threshold)
    return measure(candidates.drop("reach", "smallest"))


def compute_bucket_stats(
    assignments: DataFrame, limits: BlockLimits
) -> MaterializedTable:
    """Materialize each bucket (``home``) with its sampling-pass ``n_blocks`` and its most central set, the ``anchor``."""
    bucket_stats = summarize(
        assignments,
        ["home"],
        load="count(*)",
        total="sum(size)",
        anchor="max(struct(centrality, id)).id",
    )
    n_blocks = limits.needed("load", "total", limits.n_mingling).alias("n_blocks")
    return materialize_lookup(
        bucket_stats.filter("load > 1").select("home", "load", "anchor", n_blocks)
    )


def assign_sampled_tiles(
    assignments: DataFrame, bucket_stats: MaterializedTable
) -> DataFrame:
    """Assign sets to at most two single-block tiles per bucket, enough to connect nearly all of any large cluster.

    Each bucket is partitioned into blocks twice with independent hashes, so a cluster's members link its blocks.
    The anchor is also replicated to every block of the first partitioning, to match copies that are similar only
    to their original.
    """
    n_blocks = F.col("n_blocks")
    joined = skew_aware_join(assignments, bucket_stats, "home", F.col("id"), "inner")
    first_block, second_block = (
        salt * n_blocks + F.pmod(F.xxhash64("id", F.lit(salt)), n_blocks)
        for salt in (0, 1)
    )
    block_ids = F.when(
        F.col("id") == F.col("anchor"), F.sequence(F.lit(0), n_blocks - 1)
    )
    block_ids = block_ids.when(n_blocks == 1, F.array(first_block)).otherwise(
        F.array(first_block, second_block)
    )
    tile_assignments = joined.select(
        "id", "size", "home", F.explode(block_ids).alias("block")
    )
    return tile_assignments.withColumns({"low": F.col("block"), "high": F.col("block")})


def assign_exhaustive_tiles(assignments: DataFrame, limits: BlockLimits) -> DataFrame:
    """Assign tiles so any two sets in a bucket share exactly one, unless both are in its largest component.

    That component's sets, identified by ``component_id``, get separate blocks, which are paired only with the
    blocks of sets outside the component.
    """
    component_stats = summarize(
        assignments, ["home", "component_id"], n="count(*)", total="sum(size)"
    )
    bucket_stats = summarize(
        component_stats,
        ["home"],
        load="sum(n)",
        total="sum(total)",
        main="max(struct(n, total, component_id))",
    )
    bucket_stats = bucket_stats.filter("main.n < load").selectExpr(
        "home",
        "load",
        f"if(main.n > {limits.n_mingling}, main.component_id, NULL) AS main_id",
        "if(main_id IS NULL, 0, main.n) AS n_main",
        "if(main_id IS NULL, 0, main.total) AS main_total",
        "load - n_main AS n_strays",
        "total - main_total AS stray_total",
    )
    # Size the largest component's blocks by the number of sets outside it. This spreads the work
    # without replicating more rows for those sets than for the component.
    main_block_size = F.least(
        F.greatest("n_strays", F.lit(limits.n_mingling)), F.lit(limits.n_sets)
    )
    n_low = limits.needed("n_strays", "stray_total", limits.n_sets)
    n_high = limits.needed("n_main", "main_total", main_block_size)
    bucket_stats = materialize_lookup(
        bucket_stats.select(
            "home", "load", "main_id", n_low.alias("n_low"), n_high.alias("n_high")
        )
    )
    tile_assignments = skew_aware_join(
        assignments, bucket_stats, "home", F.col("id"), "inner"
    ).selectExpr(
        "id",
        "size",
        "home",
        "if(component_id = main_id, n_low + pmod(xxhash64(id), n_high), pmod(xxhash64(id), n_low)) AS block",
        "explode(sequence(0L, if(component_id = main_id, n_low, n_low + n_high) - 1)) AS other",
    )
    return tile_assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")
