"""Per-group sequences, statistics and lookups that stay exact under data skew.

A window or a shuffle join sends each group to a single task. That is the cheapest plan while
groups are small, and a bottleneck when, say, a tracker's default name assigns thousands of sessions
to one participant. Each operator here therefore has an equivalent skew-safe plan, which
distributes a group across many tasks. ``needs_splitting`` determines which plan a table requires.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gazeframe.functions.quoting import identifier, sql_identifiers
from gazeframe.operators.tables import derive, join_null_safe, over, summarize
from gazeframe.session import get_conf_bytes, run_concurrently
from gazeframe.sources.scratch import materialize, new_scratch_path

MAX_GROUP_ROWS_SETTING = "spark.gazeframe.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.sql.autoBroadcastJoinThreshold"
TASK_ROWS_SETTING = "spark.gazeframe.rowsPerTask"
_DEFAULT_MAX_ROWS = "500000"
_DEFAULT_TASK_ROWS = "1000000"

# Maximum salt buckets per key, and the number of consecutive values assigned to each bucket, round-robin.
_SLOTS = 4096
_SLOT_WIDTH = 256


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, _DEFAULT_MAX_ROWS))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that can be broadcast."""
    return get_conf_bytes(spark, BROADCAST_BYTES_SETTING)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for ``n_rows`` rows."""
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, sized for ``n_rows``: the row count of ``df``, or its row count once exploded.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count. Gaze data compresses
    so well that rows per task would grow without bound. A join or aggregation on these keys reuses the shuffle.
    """
    spark = df.sparkSession
    n_partitions = estimate_num_partitions(spark, n_rows)
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def exceeds_default_partitions(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` needs more partitions than Spark guarantees for a scan or a shuffle."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return estimate_num_partitions(spark, n_rows) > min(
        n_partitions, spark.sparkContext.defaultParallelism
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition large inputs before a high-cardinality aggregation. Smaller ones keep Spark's map-side combine."""
    return (
        repartition_by_row_count(df, keys, n_rows)
        if exceeds_default_partitions(df.sparkSession, n_rows)
        else df
    )


def repartition_and_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Join with partitions sized for ``n_rows``.

    Both sides are repartitioned, because Spark might otherwise adopt the other side's partitioning.
    """
    if not exceeds_default_partitions(rows.sparkSession, n_rows):
        return rows.join(other, list(keys), how)
    rows = repartition_by_row_count(rows, keys, n_rows)
    other = repartition_by_row_count(other, keys, n_rows)
    if how == "left_semi":
        # Spark would push a semi join below the repartition that sizes its tasks.
        other = other.select(*keys).distinct()
        how = "inner"
    return rows.join(other.hint("merge"), list(keys), how)


def needs_splitting(df: DataFrame, keys: Sequence[str], size: str = "count(*)") -> bool:
    """Return whether any group is too large for one task. This triggers a job, so ``df`` should be materialized.

    ``size`` is the SQL aggregate for a group's row count, or its row count once exploded.
    """
    max_group_size = summarize(df, keys, size=size).selectExpr("max(size)").first()[0]
    return (max_group_size or 0) > get_max_group_rows(df.sparkSession)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its row count and in-memory size, so that plans can use its actual size."""

    df: DataFrame
    n_rows: int
    n_bytes: int
    facts: Mapping[str, Any]

    def needs_splitting(self, keys: Sequence[str]) -> bool:
        """Return whether any group is too large for one task. Small tables skip the scan."""
        return self.n_rows > get_max_group_rows(
            self.df.sparkSession
        ) and needs_splitting(self.df, keys)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed table is within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.df.sparkSession)

    def as_lookup(self) -> DataFrame:
        """Return the table with a join hint: broadcast if it fits, otherwise sort-merge, which can spill.

        Without a hint, Spark would use file sizes and might broadcast the other side: raw gaze
        data is a hundred times larger in memory than on disk.
        """
        return self.df.hint("broadcast" if self.fits_broadcast else "merge")


def _row_size_sql(values: Iterable[tuple[str, DataType]]) -> str:
    """Build SQL for the size of a Spark row of these values: one word per field, plus variable-length data."""
    n_words, variable_sizes = 1, []
    for value, data_type in values:
        n_words += 1
        if isinstance(data_type, StringType | BinaryType):
            variable_sizes.append(f"coalesce(octet_length({value}), 0)")
        elif isinstance(data_type, StructType):
            variable_sizes.append(
                _row_size_sql(
                    (f"{value}.{identifier(f.name)}", f.dataType) for f in data_type
                )
            )
        elif isinstance(data_type, ArrayType):
            item_size = _row_size_sql([("item", data_type.elementType)])
            total_size = f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
            variable_sizes.append(
                f"greatest({total_size if 'item' in item_size else f'size({value}) * ({item_size})'}, 0)"
            )
    return " + ".join([f"{8 * n_words}L", *variable_sizes])


def measure(
    df: DataFrame, path: str | None = None, /, **facts: str
) -> MaterializedTable:
    """Materialize ``df``, collecting its size and the SQL aggregates ``facts`` in the same pass."""
    row_size = _row_size_sql(
        (identifier(field.name), field.dataType) for field in df.schema
    )
    facts = {"n_rows": "count(*)", "n_bytes": f"coalesce(sum({row_size}), 0)", **facts}
    observation = Observation()
    metric_exprs = (F.expr(f"{sql} AS {name}") for name, sql in facts.items())
    materialized = materialize(df.observe(observation, *metric_exprs), path)
    metrics = observation.get
    return MaterializedTable(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def materialize_parts(
    spark: SparkSession, parts: Sequence[Callable[[], DataFrame]], **totals: str
) -> MaterializedTable:
    """Build and materialize the parts of one table concurrently.

    The SQL aggregates ``totals`` are summed across the parts and returned in the table's ``facts``.
    """
    paths = [new_scratch_path(spark) for _ in parts]

    def write_part(build_part: Callable[[], DataFrame], path: str) -> MaterializedTable:
        return measure(build_part(), path, **totals)

    results = run_concurrently(
        spark, *(partial(write_part, *job) for job in zip(parts, paths, strict=True))
    )
    table = spark.read.schema(results[0].df.schema).parquet(*paths)
    facts = {name: sum(p.facts[name] or 0 for p in results) for name in totals}
    return MaterializedTable(
        table, sum(p.n_rows for p in results), sum(p.n_bytes for p in results), facts
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: str | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, using an inner, left, semi or anti join.

    ``salt_by`` names an integer column of ``rows`` that increases within a key. The key is then
    salted, and its lookup row is replicated only to the salt buckets that contain rows: one for
    a typical key and thousands for a hot key. ``rows`` is read twice in that case.
    If the row count ``n_rows`` is given, the join's partitions are sized for it.
    """
    if salt_by is None:
        return repartition_and_join(rows, lookup, keys, how, n_rows)
    salted = derive(
        rows, _slot=f"coalesce(pmod({salt_by} div {_SLOT_WIDTH}, {_SLOTS}), 0)"
    )
    salted_lookup = repartition_and_join(
        salted.select(*keys, "_slot").distinct(), lookup, keys, "inner", n_rows
    )
    return repartition_and_join(
        salted, salted_lookup, [*keys, "_slot"], how, n_rows
    ).drop("_slot")


def attach_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    /,
    salt_by: str | None = None,
    sized_for: int = 0,
    **aggregates: str,
) -> DataFrame:
    """Add group-level aggregates to every row. Each must be a single SQL aggregate call.

    With ``salt_by``, the aggregates are combined map-side and joined back with ``lookup_join``, using
    partitions sized for ``sized_for`` rows.
    """
    if salt_by is None:
        return derive(
            df,
            **{name: f"{agg_sql} {over(keys)}" for name, agg_sql in aggregates.items()},
        )
    # Struct comparison is field by field and null-safe, which matches window partitioning.
    rows = derive(materialize(df), _group=f"struct({sql_identifiers(keys)})")
    stats = summarize(rows, ["_group"], **aggregates)
    return lookup_join(rows, stats, ["_group"], "left", salt_by, sized_for).drop(
        "_group"
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Range-partition into numbered blocks of similar size. Materializing fixes the boundaries for all readers."""
    spark = df.sparkSession
    n_blocks = (
        [estimate_num_partitions(spark, n_rows)]
        if exceeds_default_partitions(spark, n_rows)
        else []
    )
    blocks = materialize(
        derive(
            df.repartitionByRange(*n_blocks, *keys, *order),
            _block="spark_partition_id()",
        )
    )
    return repartition_if_large(blocks, [*keys, "_block"], n_rows)


def _add_block_offsets(
    block_counts: DataFrame, blocks: DataFrame, keys: Sequence[str], out: str
) -> DataFrame:
    """Add the offset from preceding blocks to a running count that restarts in every block."""
    # Only a block's first group can start in an earlier block, so this broadcasts at most one row per partition.
    offsets = F.broadcast(
        blocks.filter("_carry != 0").select(*keys, "_block", "_carry")
    )
    joined = join_null_safe(block_counts, offsets, [*keys, "_block"], "left")
    return derive(joined, **{out: f"{out} + coalesce(_carry, 0)"}).drop(
        "_block", "_carry"
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str,
    amount: str = "1",
    split: bool = False,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group. By default, this is the row number."""
    if not split:
        window = over(keys, order, "ROWS UNBOUNDED PRECEDING")
        return derive(df, **{out: f"sum({amount}) {window}"})
    rows = _assign_range_blocks(df, keys, order)
    blocks = summarize(rows, [*keys, "_block"], total=f"sum({amount})")
    blocks = derive(blocks, _carry=f"sum(total) {over(keys, ['_block'])} - total")
    return _add_block_offsets(
        add_running_total(rows, [*keys, "_block"], order, out, amount),
        blocks,
        keys,
        out,
    )


def run_id(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    out: str,
    split: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Number each group's consecutive runs of equal ``values`` from 1: A, A, B, A gives 1, 1, 2, 3.

    With ``split``, the table is range-partitioned into blocks sized for ``n_rows``.
    """
    run_key = f"struct({sql_identifiers(values)})"
    if not split and list(values) == list(order[: len(values)]):
        return derive(df, **{out: f"bigint(dense_rank() {over(keys, values)})"})
    if not split:
        flagged = derive(
            df, _starts=f"int(NOT {run_key} <=> lag({run_key}) {over(keys, order)})"
        )
        return add_running_total(flagged, keys, order, out, "_starts").drop("_starts")
    block_runs = run_id(
        _assign_range_blocks(df, keys, order, n_rows),
        [*keys, "_block"],
        order,
        values,
        out,
    )
    block_window = over(keys, ["_block"])
    blocks = summarize(
        block_runs,
        [*keys, "_block"],
        n_runs=f"max({out})",
        opens_with=f"min_by({run_key}, {out})",
        closes_with=f"max_by({run_key}, {out})",
    )
    blocks = derive(
        blocks, n_new=f"n_runs - int(opens_with <=> lag(closes_with) {block_window})"
    )
    blocks = derive(blocks, _carry=f"sum(n_new) {block_window} - n_runs")
    return _add_block_offsets(block_runs, blocks, keys, out)


def nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: bool = False,
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: the previous and next non-NULL values."""
    directions = (("before", "lag", "max_by"), ("after", "lead", "min_by"))
    specs = {
        f"{column}_{suffix}": (column, shift, agg)
        for column in columns
        for suffix, shift, agg in directions
    }
    if not split:
        window = over(keys, order)
        exprs = {
            out: f"{shift}({column}) IGNORE NULLS {window}"
            for out, (column, shift, _) in specs.items()
        }
        return derive(df, **exprs)
    rows = _assign_range_blocks(df, keys, order)
    block_keys = [*keys, "_block"]
    sort_key = f"struct({sql_identifiers(order)})"
    boundary_aggs = {
        out: f"{agg}({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
        for out, (name, _, agg) in specs.items()
    }
    fill_exprs = {
        f"_{out}": f"{shift}({out}) IGNORE NULLS {over(keys, ['_block'])}"
        for out, (_, shift, _) in specs.items()
    }
    blocks = derive(summarize(rows, block_keys, **boundary_aggs), **fill_exprs).drop(
        *boundary_aggs
    )
    # Only a block's first and last groups can span other blocks, so this broadcasts at most two rows per partition.
    fill_values = F.broadcast(blocks.dropna(how="all", subset=list(fill_exprs)))
    joined = join_null_safe(
        nearest_values(rows, block_keys, order, columns),
        fill_values,
        block_keys,
        "left",
    )
    return derive(joined, **{out: f"coalesce({out}, _{out})" for out in specs}).drop(
        *fill_exprs
    )
