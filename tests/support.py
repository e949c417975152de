"""Shared test helpers for querying raw tables with DuckDB and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gazeframe.operators.groups import BROADCAST_BYTES_SETTING, MAX_GROUP_ROWS_SETTING
from gazeframe.operators.tables import create_small_table
from gazeframe.plans import plain_sql
from gazeframe.plans.catalog import QUERIES
from gazeframe.sources.raw import SCHEMAS, table_path

# Force small test tables to use the query plans intended for large datasets.
LARGE_DATA_CONF = {MAX_GROUP_ROWS_SETTING: "20", BROADCAST_BYTES_SETTING: "-1"}


class ReferenceTables:
    """Reference SQL tables for a data directory, lazily materialized and cached in DuckDB."""

    def __init__(self, data_dir: str, *extra_sql_dirs: Path) -> None:
        self._db = duckdb.connect()
        self._pending = plain_sql.load_table_definitions(*extra_sql_dirs)
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            self._db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def _prepare(self, sql: str) -> None:
        for name in plain_sql.find_source_tables(sql):
            if definition := self._pending.pop(name, None):
                self._prepare(definition)
                self._db.execute(f"CREATE TABLE {name} AS\n{definition}")

    def query(self, sql: str) -> pa.Table:
        self._prepare(sql)
        return pa.table(self._db.sql(sql))

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return create_small_table(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with NULLs first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame | pa.Table, *keys: str) -> dict:
    """Collect rows as dictionaries indexed by key, asserting that keys are unique and no value is NaN."""
    rows = (df.toArrow() if isinstance(df, DataFrame) else df).to_pylist()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    assert not any(
        isinstance(v, float) and math.isnan(v) for row in rows for v in row.values()
    )
    return rows_by_key


def _sort_table(table: pa.Table) -> pa.Table:
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    keys = [pc.round(c, 7) if pa.types.is_floating(c.type) else c for c in columns]
    names = [str(i) for i in range(len(keys))]
    return table.take(
        pc.sort_indices(pa.table(keys, names), [(n, "ascending") for n in names])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            mismatches = ~np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, equal_nan=True
            )
            assert not mismatches.any(), (
                name,
                *(t.filter(mismatches)[:5].to_pylist() for t in (actual, expected)),
            )
        else:
            assert actual_col.equals(expected_col), name


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, pa.Table]:
    """Return query results by name. Queries run concurrently because a single query leaves cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = pool.map(lambda name: QUERIES[name](spark, data_dir).toArrow(), names)
        return dict(zip(names, tables, strict=True))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its jobs read from files, according to Spark task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling omitted columns with NULL."""
    return create_small_table(spark, rows, SCHEMAS[table_name])
