"""Sum fixed-length vectors over a DataFrame, the only distributed operation that model fitting needs."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of partial sums collected to the driver, regardless of the partition count.
MAX_PARTIAL_SUMS = 64

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array; NULL becomes NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_partitions(df: DataFrame, measure: BatchAggregator) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": pa.array([total], pa.list_(pa.float64()))})

    return df.mapInArrow(sum_batches, "total array<double>")


def _sum_rows(batch: pa.RecordBatch) -> np.ndarray:
    return as_matrix(batch["total"]).sum(axis=0)


def sum_over_batches(df: DataFrame, measure: BatchAggregator) -> np.ndarray | None:
    """Sum ``measure`` over the Arrow batches of a materialized DataFrame, or return ``None`` if it is empty."""
    partial_sums = _sum_partitions(df, measure)
    if df.rdd.getNumPartitions() > MAX_PARTIAL_SUMS:
        partial_sums = _sum_partitions(
            partial_sums.repartition(MAX_PARTIAL_SUMS), _sum_rows
        )
    batch_sums = [
        _sum_rows(batch)
        for batch in partial_sums.toArrow().to_batches()
        if batch.num_rows
    ]
    return sum(batch_sums) if batch_sums else None


def warm_up_python_workers(spark: SparkSession) -> None:
    """Run a trivial sum to start the Python workers, which takes seconds and can overlap with other work."""
    sum_over_batches(
        spark.range(1, numPartitions=1).selectExpr("array(0D) AS total"), _sum_rows
    )
