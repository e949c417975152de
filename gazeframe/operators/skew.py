"""Skew-aware lookup join that salts hot keys based on known per-key row counts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.tables import get_unique_column_name

# Ratio of the rows in an average shuffle partition to the rows in a hot key's salt bucket.
_SALT_BUCKETS_PER_PARTITION = 4


def materialize_lookup(lookup: DataFrame) -> MaterializedTable:
    """Materialize a lookup with one row per key, whose ``load`` column counts the rows that will join to that key."""
    return measure(lookup, total_load="coalesce(sum(load), 0)")


def skew_aware_join(
    df: DataFrame,
    lookup: MaterializedTable,
    join_keys: str | Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a table from ``materialize_lookup``, which is broadcast only if it is small.

    Otherwise each hot key gets salt buckets in proportion to its load, and its rows are distributed
    across them by the hash of ``salt_by``. A key is hot if it needs more than one bucket, so there are
    at most four hot keys per shuffle partition, and the hot key list can always be broadcast.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if lookup.fits_broadcast:
        return df.join(lookup.as_lookup().drop("load"), join_keys, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(
        lookup.facts["total_load"] / (_SALT_BUCKETS_PER_PARTITION * n_partitions), 1
    )
    salt_col = get_unique_column_name(df, "slot")
    n_buckets_col = get_unique_column_name(df, "n_slots")
    sized_lookup = lookup.df.withColumn(
        n_buckets_col, F.ceil(F.col("load") / rows_per_bucket)
    ).drop("load")
    hot_keys = F.broadcast(
        sized_lookup.filter(F.col(n_buckets_col) > 1).select(*join_keys, n_buckets_col)
    )
    # NULL keys never match, but without salting they would still be shuffled to a single task.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    n_buckets = F.when(has_null_key, n_partitions).otherwise(
        F.coalesce(n_buckets_col, F.lit(1))
    )
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), n_buckets)
    )
    salted_lookup = sized_lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(n_buckets_col) - 1))
    ).drop(n_buckets_col)
    return salted_df.join(
        salted_lookup.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col, n_buckets_col)
