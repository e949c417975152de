"""Distinguish near-duplicate remnants left by line deduplication from original texts that only quote a shared passage.

Once the lines that a near duplicate shares with its original are removed, the few edited lines that remain no
longer resemble the full original, so a similarity join would miss them. This module compares the two directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.columns import ascii_lower, let
from gazeframe.operators.groups import measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Removed lines totalling fewer bytes than this are site menus and notices, not evidence of duplication.
MIN_COPIED_BYTES = 250


def _hash_shingles(column: str) -> Column:
    """Return the distinct hashes of a text's word shingles. A text shorter than ``SHINGLE_WORDS`` is one shingle."""

    def compute_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, SHINGLE_WORDS))
            )
        )

    return let(
        F.regexp_extract_all(ascii_lower(F.col(column)), F.lit(r"\S+"), 0),
        compute_hashes,
    ).alias(column)


def find_near_duplicate_remnants(
    trimmed_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return each ``document`` that is a near duplicate of one of its ``keepers``, the originals in ``texts_df``.

    ``trimmed_df`` has the full ``text`` and the ``rest`` left after line deduplication. A document is a near
    duplicate if its text is similar to the original, or if most of its remaining shingles occur in the original.
    The join is skew-aware, so an original referenced by many documents is spread across tasks.
    """
    copied_df = trimmed_df.filter(
        F.octet_length("text") - F.octet_length("rest") >= MIN_COPIED_BYTES
    )
    candidates_df = materialize(
        copied_df.select(
            "document", "keepers", _hash_shingles("text"), _hash_shingles("rest")
        )
    )
    pairs_df = candidates_df.withColumn("keeper", F.explode("keepers"))
    key_counts = measure(
        pairs_df.groupBy("keeper").agg(F.count("*").alias("load"))
    ).as_lookup()
    originals = (
        texts_df.toDF("keeper", "original")
        .join(key_counts, "keeper")
        .dropDuplicates(["keeper"])
    )
    originals = materialize_lookup(
        originals.select("keeper", "load", _hash_shingles("original"))
    )
    n_shared, n_rest_shared = (
        F.size(F.array_intersect("original", column)) for column in ("text", "rest")
    )
    is_similar = (
        n_shared / (F.size("text") + F.size("original") - n_shared) >= MIN_SIMILARITY
    )
    joined_df = skew_aware_join(
        pairs_df, originals, "keeper", F.col("document"), "inner"
    )
    return (
        joined_df.filter(is_similar | (2 * n_rest_shared > F.size("rest")))
        .select("document")
        .distinct()
    )
