"""Data quality checks to run on the raw exports before analysis."""

from pyspark.sql import DataFrame, SparkSession

from gazeframe.functions.numbers import finite_or_null
from gazeframe.functions.quoting import sql_literals
from gazeframe.functions.text import extract_name_field
from gazeframe.operators import audits, gaze, hand_coded
from gazeframe.operators.copies import deduplicate_rows
from gazeframe.operators.groups import measure
from gazeframe.operators.tables import (
    append,
    derive,
    union_with_label,
    summarize,
    add_overall_level,
)
from gazeframe.operators.tracker import IS_SAMPLE
from gazeframe.plans.exports import StudyDataset
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore

PUPIL_PERCENTILES = (1, 25, 50, 75, 99)

# Bounds the relative rank error of approximate quantiles at 1 / 2000.
_QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def coded_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each hand-coded line's outcome. Unused lines are written in full to ``quarantined_lines``."""
    dataset = StudyDataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    lines = dataset.table("coded_trials")
    orders = dataset.table("trial_orders")
    outcomes = hand_coded.label_line_outcomes(
        lines, dataset.coded_roster, orders, dataset.chosen_lines.df
    )
    outcomes = store.write("coded_line_audit", outcomes)
    unused = outcomes.filter("fate != 'used'").select("line_no", "fate")
    store.write("quarantined_lines", lines.join(unused, "line_no"))
    return outcomes


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that would silently drop or duplicate rows when joining exports to lookup tables."""
    read_table = StudyDataset(spark, data_dir).table
    tracked = read_table("tracked_subjects")
    coded = read_table("coded_subjects")
    recordings = audits.count_log_rows_by_key(
        read_table("tracker_samples"), "recording_name"
    )
    recordings = materialize(
        derive(recordings, study_id=extract_name_field("key_value", 1))
    )
    included_subjects = audits.count_rows_by_key(
        tracked.filter("keeper = 1"), "study_id"
    )
    lines = audits.count_rows_by_key(
        hand_coded.drop_headers(read_table("coded_trials")), "sub_num"
    )
    scores = audits.count_rows_by_key(read_table("comprehension_scores"), "subj_id")
    decisions = audits.count_rows_by_key(read_table("keeper_decisions"), "study_id")
    subjects = audits.count_rows_by_key(coded, "study_id")
    recorded_ids = recordings.select("study_id").distinct()
    problems = {
        "recording_unlisted": audits.find_unmatched_keys(
            recordings, tracked, "study_id", on="study_id"
        ),
        "keeper_unrecorded": audits.find_unmatched_keys(
            included_subjects, recorded_ids, "study_id"
        ),
        "line_unlisted": audits.find_unmatched_keys(lines, coded, "study_id"),
        "score_unlisted": audits.find_unmatched_keys(scores, coded, "study_id"),
        "decision_unlisted": audits.find_unmatched_keys(decisions, coded, "study_id"),
        "subject_undecided": audits.find_unmatched_keys(
            subjects, decisions, "key_value"
        ),
        "score_repeated": scores.filter("n_rows > 1"),
    }
    return union_with_label("problem", problems)


def tracker_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tracker export's string and numeric columns: type, missing values, range and levels."""
    return audits.build_data_dictionary(
        StudyDataset(spark, data_dir).table("tracker_samples")
    )


def approx_pupil_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of raw pupil size per video and eye to detect brightness effects and outliers.

    Uses mergeable sketches, so data skew towards one video adds no extra cost.
    """
    tracker_log = StudyDataset(spark, data_dir).table("tracker_samples")
    eyes = ("left", "right")
    samples = derive(
        deduplicate_rows(tracker_log).filter(f"{IS_SAMPLE} AND media_name IS NOT NULL"),
        **{f"pupil_{eye}": finite_or_null(f"pupil_{eye}") for eye in eyes},
    )
    probabilities = sql_literals(percent / 100 for percent in PUPIL_PERCENTILES)
    quantile_exprs = (
        f"""struct('{eye}' AS eye, count(pupil_{eye}) AS n,
                   approx_percentile(pupil_{eye}, array({probabilities}), {_QUANTILE_ACCURACY}) AS sizes)"""
        for eye in eyes
    )
    return (
        summarize(samples, ["media_name"], eyes=f"array({', '.join(quantile_exprs)})")
        .selectExpr("media_name", "inline(eyes)")
        .selectExpr("*", "posexplode(sizes) AS (position, pupil_size)")
        .transform(
            derive, percent=f"array({sql_literals(PUPIL_PERCENTILES)})[position]"
        )
        .select("media_name", "eye", "percent", "n", "pupil_size")
    )


def approx_bin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participants and trials with usable gaze data per time bin, before quality filtering.

    Samples are counted exactly. Participants and trials are estimated with HyperLogLog sketches, so
    each task shuffles only one row per bin. The sketches are merged for the total across trial types.
    """
    valid_samples = gaze.bin_time(
        StudyDataset(spark, data_dir).gaze_samples().filter("NOT trackloss")
    )
    group_columns = ["site", "trial_type", "bin_start"]
    sketches_by_type = summarize(
        valid_samples,
        group_columns,
        n_samples="count(*)",
        participants=f"hll_sketch_agg(xxhash64(study_id), {_SKETCH_BITS})",
        trials=f"hll_sketch_agg(xxhash64(study_id, trial_number), {_SKETCH_BITS})",
    )
    return summarize(
        add_overall_level(sketches_by_type, "trial_type"),
        group_columns,
        n_samples="sum(n_samples)",
        n_participants="hll_sketch_estimate(hll_union_agg(participants))",
        n_trials="hll_sketch_estimate(hll_union_agg(trials))",
    )


def coder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute double-coding coverage and inter-coder agreement, overall and around eye movements.

    Returns one row per participant, plus a total row with a NULL ``study_id``.
    """
    dataset = StudyDataset(spark, data_dir)
    lines = dataset.table("coded_trials")
    pairs = measure(
        hand_coded.pair_codings(
            lines, dataset.coded_roster, dataset.table("trial_orders")
        )
    )
    trials = pairs.df.selectExpr(
        "study_id", "1L AS n_trials", "bigint(other_line IS NOT NULL) AS n_recoded"
    )
    counts = append(
        [trials, hand_coded.compare_codings(lines, pairs).drop("used_line")]
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]}
    per_participant = materialize(
        summarize(
            counts, ["study_id"], **sum_exprs, recoded_share="double(max(n_recoded))"
        )
    )
    return append(
        [
            per_participant,
            summarize(
                per_participant, [], **sum_exprs, recoded_share="avg(recoded_share)"
            ),
        ]
    ).selectExpr(
        "study_id",
        "n_trials",
        "n_recoded",
        "n_frames",
        "n_movement",
        "try_divide(n_agreeing, n_frames) AS agreement",
        "try_divide(n_movement_agreeing, n_movement) AS movement_agreement",
        "recoded_share",
    )
