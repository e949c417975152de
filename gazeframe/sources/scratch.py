"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gazeframe.sources.files import make_transient_folder, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="gazeframe-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use as a default output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


_get_application_dir = cache(make_transient_folder)
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for files that are deleted by application exit."""
    scratch_dir = _scoped_scratch_dir.get() or _get_application_dir(
        spark, get_shared_dir(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so they don't accumulate across repeated runs."""
    with temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. By default, the files are kept until the application exits.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark accurate
    size statistics, so the table is broadcast in a join only if it is small enough. Long-running
    jobs can pass a reusable ``path`` to keep intermediate tables from accumulating.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
