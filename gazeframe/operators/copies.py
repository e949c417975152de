"""Deduplicate rows of the tracker log without shuffling the full log.

A row is identified by its position in the log, so a set of rows can be stored as a bitmap with 64
positions per word. Bitwise OR ignores duplicates and supports map-side aggregation, which reduces
shuffle size about 64-fold regardless of how many duplicates a row has.
"""

from pyspark.sql import DataFrame

from gazeframe.operators.groups import (
    repartition_by_row_count,
    get_max_group_rows,
    measure,
    estimate_num_partitions,
)
from gazeframe.operators.tables import derive, over, summarize

POSITION_COLUMN = "sample_seq"
WORD_INDEX_SQL = f"shiftright({POSITION_COLUMN}, 6)"
BIT_MASK_SQL = f"shiftleft(1L, int({POSITION_COLUMN} & 63))"


def bitmap_agg_sql(condition: str = "true") -> str:
    """Return a SQL aggregate that builds the bitmap of the rows matching ``condition`` within one word."""
    return f"bit_or(IF({condition}, {BIT_MASK_SQL}, 0L))"


def count_distinct_sql(condition: str = "true") -> str:
    """Return a SQL aggregate that counts the distinct rows matching ``condition`` within one word."""
    return f"bit_count({bitmap_agg_sql(condition)})"


def build_position_bitmap(df: DataFrame) -> DataFrame:
    """Return one row per ``word``, with the ``bits`` of the positions present and ``n_rows`` including duplicates."""
    return summarize(
        derive(df, word=WORD_INDEX_SQL),
        ["word"],
        bits=bitmap_agg_sql(),
        n_rows="count(*)",
    )


def has_duplicate_skew(df: DataFrame, n_duplicates: int | None) -> bool:
    """Return whether this many duplicates of adjacent rows would overload a task in a shuffle by position."""
    return (n_duplicates or 0) > get_max_group_rows(df.sparkSession)


def filter_unseen_rows(
    df: DataFrame, bitmap: DataFrame, path: str | None = None
) -> DataFrame:
    """Deduplicate rows and drop those that have been seen before.

    ``bitmap`` is the result of ``build_position_bitmap`` plus a ``seen`` column of previously seen bits.
    The few words containing duplicates are materialized, at ``path`` if given. If they can be broadcast,
    only their rows are shuffled. Otherwise all rows are shuffled once, after a map-side deduplication
    if the duplicates are heavily skewed.
    """
    duplicate_counts = bitmap.selectExpr(
        "word", "seen", "n_rows - bit_count(bits & ~seen) AS n_repeats"
    )
    duplicate_words = measure(
        duplicate_counts.filter("n_repeats > 0"), path, most_repeats="max(n_repeats)"
    )
    seen = duplicate_words.as_lookup().drop("n_repeats")
    df = derive(df, word=WORD_INDEX_SQL)
    if not duplicate_words.fits_broadcast:
        deduplicated = deduplicate_for_join(
            df,
            "word",
            has_duplicate_skew(df, duplicate_words.facts["most_repeats"]),
            df.count(),
        )
        return (
            deduplicated.join(seen, "word", "left")
            .filter(f"coalesce(seen, 0) & {BIT_MASK_SQL} = 0")
            .drop("word", "seen")
        )
    unseen = (
        df.join(seen, "word")
        .filter(f"seen & {BIT_MASK_SQL} = 0")
        .dropDuplicates([POSITION_COLUMN])
    )
    return (
        df.join(seen, "word", "left_anti").unionByName(unseen.drop("seen")).drop("word")
    )


def deduplicate_for_join(
    df: DataFrame, block_col: str, is_skewed: bool, n_rows: int
) -> DataFrame:
    """Deduplicate about ``n_rows`` rows before a join on ``block_col``, which indexes short ranges of positions.

    Sorting by position makes duplicates adjacent, so tasks need no hash table. The join reuses both the shuffle
    and the sort. An extra shuffle, with map-side aggregation, is only used when ``is_skewed`` is set.
    """
    if is_skewed:
        deduplicated = df.dropDuplicates([block_col, POSITION_COLUMN])
        return (
            repartition_by_row_count(deduplicated, [block_col], n_rows)
            if estimate_num_partitions(df.sparkSession, n_rows) > 1
            else deduplicated
        )
    is_duplicate = f"{POSITION_COLUMN} = lag({POSITION_COLUMN}) {over([block_col], [POSITION_COLUMN])}"
    return (
        derive(repartition_by_row_count(df, [block_col], n_rows), _is_copy=is_duplicate)
        .filter("_is_copy IS NOT TRUE")
        .drop("_is_copy")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per log position."""
    return filter_unseen_rows(df, derive(build_position_bitmap(df), seen="0L"))
