"""Streaming jobs for the coded site's exports: hand-coded trials and inclusion decisions."""

from pyspark.sql import DataFrame, SparkSession

from gazeframe.design import DEFAULT_THRESHOLDS, QualityThresholds
from gazeframe.functions.text import recode
from gazeframe.operators import gaze, hand_coded
from gazeframe.operators.roster import get_latest_decisions
from gazeframe.operators.tables import derive, create_small_table, summarize
from gazeframe.plans.exports import StudyDataset
from gazeframe.session import run_concurrently
from gazeframe.sources.raw import SCHEMAS, read_table
from gazeframe.sources.store import TableStore
from gazeframe.streaming.deliveries import FileStreamJob
from gazeframe.streaming.state import MergeOnReadTable, read_batches, write_batch


class CodedTimeCourseJob(FileStreamJob):
    """Maintains the running proportion of target looking per trial type and time bin, over all coded rows.

    The study design fixes the number of bins, so the counts are bounded and fit in Spark's state store.
    """

    raw_table = "coded_trials"
    output_mode = "complete"
    _SCHEMA = """trial_type string, bin_start bigint, n_target bigint, n_distractor bigint,
                 n_lost bigint, prop double"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._store = TableStore(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        labeled_df = hand_coded.label_trial_type(
            hand_coded.drop_export_artifacts(stream_df)
        )
        samples_df = gaze.prepare_gaze(
            hand_coded.decode_looks(hand_coded.unpivot_frames(labeled_df))
        )
        return gaze.count_looks(gaze.bin_time(samples_df), ["trial_type", "bin_start"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        output_columns = (
            "trial_type",
            "bin_start",
            "n_target",
            "n_distractor",
            "n_lost",
            "prop",
        )
        self._store.write(
            "table", gaze.add_looking_proportion(batch_df).select(*output_columns)
        )

    def result(self) -> DataFrame:
        if self._store.has("table"):
            return self._store.read("table")
        return create_small_table(self.spark, [], self._SCHEMA)


class CodedTrialScoringJob(FileStreamJob):
    """Scores hand-coded trials as they arrive, keeping the coding with the highest line number per trial.

    The participant lists and trial orders in ``data_dir`` are assumed to be static.
    """

    raw_table = "coded_trials"
    _SCORES = "line_no, trial_type, n_target, n_usable, prop, passes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self._exports = StudyDataset(spark, data_dir)
        self._gates = thresholds
        self._strays = f"{folder}/lines_without_trial"
        schema = """study_id string, trial_number int, line_no bigint, trial_type string,
                    n_target int, n_usable int, prop double, passes boolean"""
        self._table = MergeOnReadTable(
            spark, f"{folder}/table", schema, self._keep_last
        )

    def _keep_last(self, codings_df: DataFrame) -> DataFrame:
        latest_df = summarize(
            codings_df,
            ["study_id", "trial_number"],
            last=f"max(struct({self._SCORES}))",
        )
        return latest_df.select("study_id", "trial_number", "last.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        included_ids_df = self._exports.coded_roster.select("study_id")
        orders_df = self._exports.table("trial_orders")

        def upsert_scores() -> None:
            counts_df = hand_coded.count_codes(batch_df, self._gates.window)
            count_columns = ("n_target", "n_distractor", "n_missing", "n_other")
            codings_df = derive(
                hand_coded.select_latest_codings(
                    counts_df, included_ids_df, orders_df, carry=count_columns
                ),
                n_usable="n_target + n_distractor",
                n_lost="n_missing + n_other",
                n_samples=" + ".join(count_columns),
            )
            self._table.add(
                batch_id, gaze.score_trials(codings_df, self._gates.max_loss)
            )

        def write_unmatched_rows() -> None:
            write_batch(self._exports.unplaced_lines(batch_df), self._strays, batch_id)

        run_concurrently(self.spark, upsert_scores, write_unmatched_rows)

    def result(self) -> DataFrame:
        return self._table.read()

    def lines_without_trial(self) -> DataFrame:
        """Return the full raw rows of included participants that match no trial in any trial order."""
        unmatched_df = read_batches(self.spark, self._strays, SCHEMAS[self.raw_table])
        return unmatched_df.drop("batch").distinct()


class InclusionStatusJob(FileStreamJob):
    """Maintains the latest inclusion decision for each participant on the master list in ``data_dir``."""

    raw_table = "keeper_decisions"

    def __init__(self, spark: SparkSession, folder: str, data_dir: str) -> None:
        super().__init__(spark, folder)
        schema = """study_id string, decision_id bigint, decided_at timestamp_ntz, keeper string,
                    reason string, status string, n_decisions bigint, listed boolean"""
        self._table = MergeOnReadTable(spark, f"{folder}/table", schema, self._decide)
        if not self._table.n_batches:
            subjects_df = read_table(spark, data_dir, "coded_subjects")
            self._table.add(
                "master list",
                subjects_df.selectExpr(
                    "study_id", "0L AS n_decisions", "true AS listed"
                ),
            )

    @staticmethod
    def _decide(decisions_df: DataFrame) -> DataFrame:
        status = recode("keeper", {"Y": "kept", "N": "excluded"}, default="undecided")
        return derive(
            get_latest_decisions(
                decisions_df, weight="n_decisions", listed="bool_or(listed)"
            ),
            status=status,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(batch_id, derive(batch_df, n_decisions="1L"))

    def result(self) -> DataFrame:
        return self._table.read().filter("listed").drop("listed")
