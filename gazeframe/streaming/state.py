"""Persistent state for streaming jobs: a merge-on-read table and a bitmap-based sample deduplicator."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gazeframe.functions.quoting import literal
from gazeframe.operators.copies import (
    WORD_INDEX_SQL,
    bitmap_agg_sql,
    filter_unseen_rows,
    build_position_bitmap,
)
from gazeframe.operators.groups import measure
from gazeframe.operators.tables import append, derive, create_small_table, summarize
from gazeframe.sources import files

# Number of parts at one level that are compacted into a single part at the next level.
FAN_IN = 8

BatchId = int | str


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table partitioned by ``batch=<id>``, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return spark.read.schema(f"{schema}, batch bigint").parquet(path)
    return create_small_table(spark, [], f"{schema}, batch bigint")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its ``batch=<id>`` partition, overwriting any previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


class MergeOnReadTable:
    """A table stored as per-batch changes that ``merge`` combines at read time.

    ``merge`` must return the same result regardless of how rows were previously merged. Compaction is
    tiered, as in an LSM tree: a batch that would fill a level compacts it into one part at the next level.
    Most batches therefore write only their own rows, each row is rewritten once per level, and the batch
    count alone determines the active parts. A batch writes to an inactive directory and then commits by
    incrementing that count, so a failure at any point neither loses nor duplicates data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge

    def _note(self, n_batches: int) -> str:
        # Alternate between two commit files so that a partial write leaves the previous commit intact.
        return f"{self._folder}/committed-{n_batches % 2}.json"

    def _progress(self) -> dict[str, Any]:
        commits = (
            files.read_metadata(self._spark, self._note(slot)) for slot in (0, 1)
        )
        return max(
            filter(None, commits),
            key=lambda commit: commit["n_batches"],
            default={"n_batches": 0, "last": None},
        )

    def _parts(self, n_batches: int) -> list[str]:
        """Return the part directories that hold the first ``n_batches`` batches, newest first."""
        part_paths, level = [], 0
        while n_batches:
            n_batches, n_parts = divmod(n_batches, FAN_IN)
            part_paths += (
                f"{self._folder}/level-{level}/part-{part}"
                for part in reversed(range(n_parts))
            )
            level += 1
        return part_paths

    def _rows(self, part_paths: Sequence[str]) -> DataFrame:
        if not part_paths:
            return create_small_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*part_paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*StructType.fromDDL(self._schema).names)

    @property
    def n_batches(self) -> int:
        """The number of committed batches."""
        return self._progress()["n_batches"]

    def read(self) -> DataFrame:
        """Return a merged snapshot of the table. It stays valid until the second subsequent batch is written."""
        return self._merged(self._rows(self._parts(self.n_batches)))

    def changes_before(self, batch_id: BatchId) -> DataFrame:
        """Return all unmerged rows from before ``batch_id``, which must be the next or the last committed batch."""
        progress = self._progress()
        return self._rows(
            self._parts(progress["n_batches"] - (progress["last"] == batch_id))
        )

    def add(self, batch_id: BatchId, changes_df: DataFrame) -> None:
        """Write and commit a batch's changes. Replaying the last committed batch is a no-op."""
        progress = self._progress()
        if progress["last"] == batch_id:
            return
        n_batches = progress["n_batches"] + 1
        target_path, *retained_paths = self._parts(n_batches)
        paths_to_compact = [
            path for path in self._parts(n_batches - 1) if path not in retained_paths
        ]
        self._merged(append([self._rows(paths_to_compact), changes_df])).write.mode(
            "overwrite"
        ).parquet(target_path)
        files.write_note(
            self._spark,
            self._note(n_batches),
            {"n_batches": n_batches, "last": batch_id},
        )


def _merge_bitmaps(entries: DataFrame) -> DataFrame:
    # Sort by word index so that later batches can skip data outside their position range.
    return summarize(entries, ["word"], bits="bit_or(bits)").sortWithinPartitions(
        "word"
    )


class SampleDeduplicator:
    """Deduplicates tracker rows across batches using a persistent bitmap with one bit per row and no expiry.

    Each batch adds its own entries and looks up only those from earlier batches, within its own position
    range. Replaying a batch therefore returns the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._bitmaps = MergeOnReadTable(
            spark, folder, "word bigint, bits bigint", _merge_bitmaps
        )

    def _record(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's bitmaps and return them with ``seen``, the bits that earlier batches set in each word."""
        materialized = measure(
            entries, f"{self._folder}/last_batch", low="min(word)", high="max(word)"
        )
        self._bitmaps.add(batch_id, materialized.df)
        min_word, max_word = (
            literal(materialized.facts[bound]) for bound in ("low", "high")
        )
        previous_df = self._bitmaps.changes_before(batch_id).filter(
            f"word >= {min_word} AND word <= {max_word}"
        )
        seen_df = summarize(previous_df, ["word"], seen="bit_or(bits)")
        return materialized.df.join(seen_df, "word", "left").fillna(0, ["seen"])

    def unseen_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch and return its deduplicated rows, excluding any seen in earlier batches."""
        return filter_unseen_rows(
            batch_df,
            self._record(build_position_bitmap(batch_df), batch_id),
            f"{self._folder}/last_repeats",
        )

    def count_unseen(
        self,
        batch_df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        counts: Mapping[str, str],
        **extra_aggs: str,
    ) -> DataFrame:
        """Record a batch and count its distinct unseen rows directly from the bitmaps.

        Returns partial counts that the caller must sum by ``keys``. ``counts`` maps column names to conditions.
        ``extra_aggs`` are additional aggregates that must be insensitive to duplicates, such as min or max.
        """
        bitmap_aggs = {
            name: bitmap_agg_sql(condition) for name, condition in counts.items()
        }
        entries = summarize(
            derive(batch_df, word=WORD_INDEX_SQL),
            ["word", *keys],
            bits=bitmap_agg_sql(),
            **bitmap_aggs,
            **extra_aggs,
        )
        unseen_df = self._record(entries, batch_id).filter("bits & ~seen != 0")
        count_exprs = (f"bit_count({name} & ~seen) AS {name}" for name in counts)
        return unseen_df.selectExpr(*keys, *count_exprs, *extra_aggs)
