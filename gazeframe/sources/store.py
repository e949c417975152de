"""Storage for named stage tables: typed Parquet for downstream jobs, plus human-readable CSV exports."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gazeframe.session import run_concurrently
from gazeframe.sources import files
from gazeframe.sources.csv_files import write_csv
from gazeframe.sources.scratch import new_output_path

log = logging.getLogger(__name__)


class IncompleteTableError(FileNotFoundError):
    """Raised when a stage table is missing or its write never completed."""


class TableStore:
    """Writes each table to its own subdirectory, overwriting it on reruns.

    The store keeps a metadata file per table and never overwrites a path that has none. If ``folder``
    is omitted, it defaults to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_output_path(spark, "gazeframe-output")

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.folder}/{name}"

    def _note(self, name: str) -> str:
        return self.path(f"_tables/{name}.json")

    @contextmanager
    def _replacing(self, name: str, schema: StructType) -> Iterator[str]:
        """Mark a table as incomplete during a write, then record its schema on success."""
        path = self.path(name)
        metadata_path = self._note(name)
        if files.exists(self.spark, path) and not files.exists(
            self.spark, metadata_path
        ):
            raise FileExistsError(
                f"{path} is in the way, and was not written by this library"
            )
        files.write_note(self.spark, metadata_path, {})
        yield path
        files.write_note(self.spark, metadata_path, schema.jsonValue())
        log.info("wrote %s", path)

    def write(self, name: str, df: DataFrame, **parquet_options: str) -> DataFrame:
        """Write a table to Parquet and read it back, preserving its types and column metadata."""
        with self._replacing(name, df.schema) as path:
            df.write.options(**parquet_options).mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def export_csv(self, **tables: DataFrame) -> None:
        """Export tables to ``csv/<name>`` as CSV, with a header row and NA for NULL."""

        def export_table(name: str, df: DataFrame) -> None:
            with self._replacing(f"csv/{name}", df.schema) as path:
                write_csv(df, path, mode="overwrite")

        run_concurrently(
            self.spark, *(partial(export_table, *table) for table in tables.items())
        )

    def mark_outdated(self, names: Iterable[str]) -> None:
        """Mark tables and their CSV exports as incomplete until they are rewritten."""
        for metadata_path in (
            self._note(prefix + name) for name in names for prefix in ("", "csv/")
        ):
            if files.exists(self.spark, metadata_path):
                files.write_note(self.spark, metadata_path, {})

    def _schema(self, name: str) -> StructType | None:
        metadata = files.read_metadata(self.spark, self._note(name))
        return (
            StructType.fromJson(metadata)
            if metadata and files.exists(self.spark, self.path(name))
            else None
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists and is marked complete."""
        return self._schema(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema. Raise ``IncompleteTableError`` if it is missing or incomplete."""
        schema = self._schema(name)
        if schema is None:
            raise IncompleteTableError(f"{self.path(name)} holds no finished table")
        return self.spark.read.schema(schema).parquet(self.path(name))
