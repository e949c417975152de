"""Deduplicate rows by key without shuffling the rows whose key is unique."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import get_unique_column_name


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each non-NULL ``key`` with its row count as ``load``."""
    return (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("load"))
    )


def deduplicate_by_key(
    df: DataFrame, counts_df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. ``counts_df`` has the format returned by ``count_keys``.

    Only rows with a duplicate key are ranked, and each task shuffles only its own first row per key.
    """
    flag_column = get_unique_column_name(df, "is_repeated")
    rank_column = get_unique_column_name(df, "rank")
    duplicate_keys = materialize_lookup(
        counts_df.filter("load > 1").select(key, "load", F.lit(True).alias(flag_column))
    )
    if not duplicate_keys.n_rows:
        return df
    flagged_df = skew_aware_join(df, duplicate_keys, key, F.spark_partition_id())
    ranked_df = flagged_df.filter(flag_column).withColumn(
        rank_column, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return (
        flagged_df.filter(F.col(flag_column).isNull())
        .union(ranked_df.filter(F.col(rank_column) == 1).drop(rank_column))
        .drop(flag_column)
    )
