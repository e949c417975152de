"""File listing and JSON metadata helpers for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the path, size and modification time of every data file at or under ``paths``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files_df.selectExpr(digest_expr).first()[0]


def make_transient_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    path = f"{parent}/gazeframe-scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named directory under ``parent`` and delete it when the context exits."""
    path = make_transient_folder(spark, parent)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON metadata file. Return an empty dict if it is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if (
        not file_system.exists(hadoop_path)
        or not file_system.getFileStatus(hadoop_path).getLen()
    ):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
