"""Incrementally update the tracked site's trial scores, rescoring only affected participants."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gazeframe.design import DEFAULT_THRESHOLDS, TRACKED, QualityThresholds
from gazeframe.functions.quoting import sql_literals
from gazeframe.functions.text import extract_name_field
from gazeframe.operators import gaze
from gazeframe.operators.groups import MaterializedTable, lookup_join, measure
from gazeframe.operators.tables import append, derive, summarize
from gazeframe.plans.exports import StudyDataset, combine_sites
from gazeframe.sources import files
from gazeframe.sources.scratch import materialize, short_lived_tables
from gazeframe.sources.store import TableStore
from gazeframe.streaming.state import MergeOnReadTable

log = logging.getLogger(__name__)

_TRIAL_COLUMNS = ("study_id", "trial_number", "trial_number_type", "trial_type")

# Maximum number of IDs to push down as a scan filter, which lets Parquet skip other participants' pages.
_MAX_PUSHDOWN_IDS = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Maximum number of archived files to read by explicit path. The tracker's default name can occur in every file.
MAX_NAMED_FILES = 10_000


def _get_latest_scores(trials: DataFrame) -> DataFrame:
    """Return each participant's rows from their latest ``scoring``, which always has a null-trial marker row."""
    latest_versions_df = summarize(trials, ["study_id"], scoring="max(scoring)")
    return lookup_join(
        trials,
        latest_versions_df,
        ["study_id", "scoring"],
        "left_semi",
        salt_by="trial_number",
    )


class TrialRescoringJob:
    """Rescores the participants affected by each incoming batch of tracker rows.

    A late-arriving row can shift a trial's start and renumber all later trials, so scores cannot be
    updated in place. Instead, raw rows are archived under ``folder``, sorted by participant, with a
    catalogue mapping participants to files. Affected participants are rescored from their full
    history, reading only the files that contain them. The other tables in ``data_dir`` are static.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._data_dir = data_dir
        self._gates = thresholds
        self._archive = TableStore(spark, f"{folder}/raw")
        self._catalogue = MergeOnReadTable(
            spark,
            f"{folder}/catalogue",
            "study_id string, file string",
            lambda entries_df: entries_df.distinct().sortWithinPartitions("study_id"),
        )
        schema = """study_id string, trial_number int, trial_number_type int, trial_type string,
                    n_samples bigint, n_lost bigint, n_target bigint, prop double, passes boolean,
                    scoring int"""
        self._trials = MergeOnReadTable(
            spark, f"{folder}/table", schema, _get_latest_scores
        )

    def _receive(self, batch_name: str, batch_df: DataFrame) -> MaterializedTable:
        """Idempotently archive and catalogue a batch, and return its distinct participant IDs."""
        if not self._archive.has(batch_name):
            keyed_df = derive(
                batch_df, study_id=extract_name_field("recording_name", 1)
            )
            self._archive.write(
                batch_name,
                keyed_df.sortWithinPartitions("study_id"),
                **_SMALL_PAGE_OPTIONS,
            )
        participant_files_df = self._archive.read(batch_name).selectExpr(
            "study_id", "_metadata.file_name AS file"
        )
        entries = measure(
            derive(
                participant_files_df.dropna().distinct(),
                file=f"concat('{batch_name}/', file)",
            )
        )
        self._catalogue.add(batch_name, entries.df)
        return measure(entries.df.select("study_id").distinct())

    def _rows_of(self, affected_ids: MaterializedTable, batch_name: str) -> DataFrame:
        """Return the batch's rows plus its participants' history, read from the files that contain them."""
        id_filter = "true"
        if affected_ids.n_rows <= _MAX_PUSHDOWN_IDS:
            id_filter = f"study_id IN ({sql_literals(row.study_id for row in affected_ids.df.collect())})"
        entries_df = self._catalogue.changes_before(batch_name).filter(
            f"{id_filter} AND NOT startswith(file, '{batch_name}/')"
        )
        file_paths = (
            entries_df.join(affected_ids.as_lookup(), "study_id", "left_semi")
            .select("file")
            .distinct()
        )
        batch_df = self._archive.read(batch_name)
        file_paths = measure(file_paths)
        return (
            batch_df.union(
                self._read_files(file_paths, batch_df.schema).filter(id_filter)
            )
            if file_paths.n_rows
            else batch_df
        )

    def _read_files(
        self, file_paths: MaterializedTable, schema: StructType
    ) -> DataFrame:
        """Read the given archived files, falling back to a full scan and semi join above ``MAX_NAMED_FILES``."""
        reader = self._spark.read.schema(schema)
        if file_paths.n_rows <= MAX_NAMED_FILES:
            return reader.parquet(
                *(self._archive.path(row.file) for row in file_paths.df.collect())
            )
        archive_df = derive(
            reader.parquet(self._archive.folder, recursiveFileLookup=True),
            file="_metadata.file_name",
        )
        # Spark includes a random ID in each file name, so the base name is unique across batches.
        file_names_df = derive(
            file_paths.as_lookup(), file="substring_index(file, '/', -1)"
        )
        return archive_df.join(file_names_df, "file", "left_semi").select(*schema.names)

    def _score(self, raw_df: DataFrame, participants_df: DataFrame) -> DataFrame:
        dataset = StudyDataset(self._spark, self._data_dir)
        samples_df = dataset.classify_log(
            raw_df, dataset.index_log(raw_df, only=participants_df)
        )
        in_window_df = gaze.filter_response_window(
            combine_sites({TRACKED: samples_df}), self._gates.window
        )
        return gaze.score_trials(
            gaze.count_looks(in_window_df, _TRIAL_COLUMNS), self._gates.max_loss
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply a named batch, skipping it if already committed. An interrupted batch is reprocessed."""
        if not re.fullmatch(r"[^\W_][\w.-]*", batch_name):
            raise ValueError(
                f"a delivery's name must be usable as a file name: {batch_name!r}"
            )
        commit_path = f"{self._folder}/applied/{batch_name}.json"
        if files.read_metadata(self._spark, commit_path):
            log.info("delivery %s has been applied already", batch_name)
            return
        with short_lived_tables(self._spark):
            affected_ids = self._receive(batch_name, batch_df)
            if affected_ids.n_rows:
                scores_df = materialize(
                    self._score(
                        self._rows_of(affected_ids, batch_name), affected_ids.df
                    )
                )
                # The null-trial marker row supersedes old scores even if the participant has no trials left.
                self._trials.add(
                    batch_name,
                    derive(
                        append([affected_ids.df, scores_df]),
                        scoring=str(self._trials.n_batches),
                    ),
                )
        files.write_note(
            self._spark, commit_path, {"n_participants": affected_ids.n_rows}
        )

    def result(self) -> DataFrame:
        """Return every trial with samples in the response window, with its counts and quality check result."""
        return self._trials.read().filter("trial_number IS NOT NULL").drop("scoring")
