"""Tests for streaming jobs with duplicates, late data and crashes. The input batches are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gazeframe import cli
from gazeframe.session import STATE_STORE_SETTING
from gazeframe.sources import files
from gazeframe.sources.raw import read_table
from gazeframe.streaming import coded_jobs, state, tracker_jobs
from gazeframe.streaming.onset_gaze import OnsetGazeJob
from gazeframe.streaming.refresh import TrialRescoringJob
from tests.support import (
    assert_same_table,
    make_df,
    collect_by_key,
    make_raw_df,
    count_rows_read,
    settings,
    collect_tuples,
)

START = datetime(2024, 3, 10, 2, 30, 4)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_before_checkpoint(monkeypatch, path_suffix):
    """Simulate one crash just before writing the checkpoint file whose path ends with `path_suffix`."""
    original_write = files.write_note

    def write_or_crash(spark, path, note):
        if path.endswith(path_suffix):
            monkeypatch.undo()
            raise SimulatedCrash
        original_write(spark, path, note)

    monkeypatch.setattr(files, "write_note", write_or_crash)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the input directory and processes the backlog with a new job."""
    batch_ids = count()

    def run(job_class, rows, *job_args):
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        df = make_raw_df(spark, job.raw_table, rows) if isinstance(rows, list) else rows
        df.coalesce(1).write.parquet(str(tmp_path / f"inbox/{next(batch_ids)}"))
        job.catch_up(str(tmp_path / "inbox"))
        return job

    return run


def sample(position, ms, **overrides):
    defaults = {
        "recording_name": "Study_S1_E1",
        "recording_start": START,
        "exported_at": START,
    }
    defaults |= {
        "media_name": "video",
        "gaze_point_x_adc_spx": 1.0,
        "gaze_point_y_adc_spx": 1.0,
    }
    return defaults | {"sample_seq": position, "recording_timestamp": ms, **overrides}


def add_up(rows):
    return rows.groupBy("key").sum("n").toDF("key", "n")


def make_counts_table(spark, table_dir):
    return state.MergeOnReadTable(spark, str(table_dir), "key int, n bigint", add_up)


def test_counts_exactly_once_after_crash_in_batch_or_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FAN_IN", 2)
    for batch_id in range(5):
        changes_df = make_df(spark, "key int, n bigint", (-1, 1), (batch_id, 5))
        rows_before = collect_tuples(make_counts_table(spark, tmp_path).read())
        commit_file = f"committed-{(batch_id + 1) % 2}.json"
        crash_before_checkpoint(pytest.MonkeyPatch(), commit_file)
        with pytest.raises(SimulatedCrash):
            make_counts_table(spark, tmp_path).add(batch_id, changes_df)
        files.write_note(spark, str(tmp_path / commit_file), {})
        assert collect_tuples(make_counts_table(spark, tmp_path).read()) == rows_before
        for _ in range(2):
            make_counts_table(spark, tmp_path).add(batch_id, changes_df)
        assert (
            collect_tuples(
                add_up(make_counts_table(spark, tmp_path).changes_before(batch_id))
            )
            == rows_before
        )
    assert collect_tuples(make_counts_table(spark, tmp_path).read()) == [
        (key, 5) for key in range(-1, 5)
    ]


def test_small_batches_are_compacted_without_scanning_history(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    single_row_df = make_df(spark, "key int, n bigint", (0, 1))
    table.add("history", spark.range(10_000).selectExpr("int(id) AS key", "1L AS n"))
    rows_read = [
        count_rows_read(spark, lambda: table.add(batch_id, single_row_df))
        for batch_id in range(state.FAN_IN + 1)
    ]
    assert sum(n_rows > 1 for n_rows in rows_read) == 1
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert collect_tuples(table.read().filter("n > 1")) == [(0, state.FAN_IN + 2)]


def test_deduplication_state_persists_across_compactions_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FAN_IN", 2)
    deduplicator = state.SampleDeduplicator(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 3, 3):
        df = spark.range(50 * (batch_id + 1)).toDF("sample_seq")
        assert collect_tuples(deduplicator.unseen_rows(df, batch_id)) == [
            (seq,) for seq in range(50 * batch_id, 50 * (batch_id + 1))
        ]


@pytest.mark.usefixtures("at_either_scale")
def test_ingests_each_row_exactly_once(deliver):
    late = sample(
        1,
        0,
        exported_at=START + timedelta(hours=24, seconds=1),
        studio_event="MovieStart",
    )
    on_time = sample(3, 20, exported_at=START + timedelta(hours=24))
    deliver(
        tracker_jobs.TrackerIngestionJob,
        [sample(2, 10), sample(2, 10), sample(900, 30)],
    )
    deliver(tracker_jobs.TrackerIngestionJob, [])
    job = deliver(
        tracker_jobs.TrackerIngestionJob, [sample(900, 30), late, late, on_time]
    )
    assert collect_tuples(job.result(), "sample_seq") == [(1,), (2,), (3,), (900,)]
    assert collect_tuples(job.recordings()) == [("Study_S1_E1", 4, 1, 1, 1, 900)]


def test_monitor_recovers_and_assigns_late_rows_to_event_time_window(
    spark, deliver, monkeypatch
):
    trackloss_row = sample(2, 5999, gaze_point_y_adc_spx=math.nan)
    marker = sample(4, 6001, studio_event="OperatorNote")
    # START falls in this time zone's daylight saving gap, so it isn't a valid local time.
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        deliver(tracker_jobs.TracklossMonitor, [sample(1, 0), sample(3, 6000), marker])
        crash_before_checkpoint(monkeypatch, "table/committed-0.json")
        with pytest.raises(StreamingQueryException):
            deliver(tracker_jobs.TracklossMonitor, [trackloss_row, sample(1, 0)])
        job = deliver(tracker_jobs.TracklossMonitor, [trackloss_row])
    rows_by_window = collect_by_key(job.result().drop("recording_name"), "window_start")
    assert sorted(tuple(row.values()) for row in rows_by_window.values()) == [
        (datetime(2024, 3, 10, 2, 30, 0), 2, 1, 0.5, True),
        (datetime(2024, 3, 10, 2, 30, 10), 1, 0, 0.0, False),
    ]


def test_cli_runs_streaming_job(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    make_raw_df(spark, "tracker_samples", [sample(1, 0)]).write.parquet(input_dir)
    with pytest.raises(SystemExit, match="data_dir"):
        cli.main(["stream", "video_looks", input_dir, job_dir])
    cli.main(["stream", "media_showings", input_dir, job_dir])
    assert "Study_S1_E1" in capsys.readouterr().out


def test_late_row_merges_two_playback_sessions(deliver):
    hour_ms = 3_600_000
    first_batch = [
        sample(1, 0),
        sample(2, 500),
        sample(4, 1001),
        sample(5, hour_ms - 1),
        sample(6, hour_ms),
    ]
    columns = ("first_ms", "last_ms", "n_samples", "n_both_eyes")
    job = deliver(
        tracker_jobs.MediaPlaybackJob, [*first_batch, sample(7, 700, media_name=None)]
    )
    assert collect_tuples(job.result(), *columns) == [
        (0, 500, 2, 0),
        (1001, 1001, 1, 0),
        (hour_ms - 1, hour_ms, 2, 0),
    ]
    job = deliver(
        tracker_jobs.MediaPlaybackJob,
        [sample(3, 700, pupil_left=4.0, pupil_right=4.0), first_batch[0]],
    )
    assert collect_tuples(job.result(), *columns) == [
        (0, 1001, 4, 1),
        (hour_ms - 1, hour_ms, 2, 0),
    ]


def movie_start_sample(position, ms, **overrides):
    return sample(position, ms, studio_event="MovieStart", **overrides)


def recording_timestamps(start_day, export_day=None):
    return {
        "recording_start": START + timedelta(start_day),
        "exported_at": START + timedelta(export_day or start_day),
    }


ONSET_RESULT_COLUMNS = (
    "marker_seq",
    "timely",
    "n_samples",
    "n_with_gaze",
    "first_sample_ms",
    "first_gaze_ms",
)


@pytest.fixture
def one_state_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.mark.usefixtures("one_state_partition")
def test_stream_join_matches_markers_and_samples_across_restarts(deliver, monkeypatch):
    trackloss_row = sample(3, 1500, gaze_point_x_adc_spx=None)
    other_recording_row = sample(90, 1600, recording_name="Study_S2_E1")
    first_batch = [
        sample(1, 1499),
        trackloss_row,
        sample(70, 2499),
        sample(71, 2500),
        other_recording_row,
        movie_start_sample(80, 9000),
    ]
    assert collect_tuples(
        deliver(OnsetGazeJob, first_batch).result(), *ONSET_RESULT_COLUMNS
    ) == [(80, True, 0, 0, None, None)]
    crash_before_checkpoint(monkeypatch, "table/committed-1.json")
    with pytest.raises(StreamingQueryException):
        deliver(OnsetGazeJob, [movie_start_sample(2, 1500), trackloss_row])
    job = deliver(
        OnsetGazeJob, [movie_start_sample(2, 1500), sample(81, 9017), sample(81, 9017)]
    )
    assert collect_tuples(job.result(), *ONSET_RESULT_COLUMNS) == [
        (2, True, 2, 1, 0, 999),
        (80, True, 1, 1, 17, 17),
    ]


@pytest.mark.usefixtures("one_state_partition")
def test_late_and_clock_skewed_rows_bypass_watermark(deliver, caplog):
    clock_skewed_rows = [
        movie_start_sample(10, 0, **recording_timestamps(900, 1)),
        sample(11, 5, **recording_timestamps(900, 1)),
    ]
    deliver(OnsetGazeJob, [movie_start_sample(1, 0), *clock_skewed_rows])
    newer_rows = [
        movie_start_sample(20, 0, **recording_timestamps(100)),
        sample(21, 9, **recording_timestamps(100)),
    ]
    deliver(OnsetGazeJob, [sample(3, 30, **recording_timestamps(0, 29)), *newer_rows])
    job = deliver(OnsetGazeJob, [sample(2, 10, **recording_timestamps(0, 101))])
    assert collect_tuples(job.result(), *ONSET_RESULT_COLUMNS) == [
        (1, True, 2, 2, 10, 10),
        (10, False, 1, 1, 5, 5),
        (20, True, 1, 1, 9, 9),
    ]
    assert "missed the join" not in caplog.text


@pytest.mark.usefixtures("one_state_partition")
def test_evicts_expired_state_and_logs_out_of_order_rows(
    spark, deliver, tmp_path, caplog
):
    old_rows = [
        movie_start_sample(0, 0),
        *(sample(position, position) for position in range(1, 500)),
    ]
    job = deliver(
        OnsetGazeJob,
        [
            *old_rows,
            movie_start_sample(600, 0, **recording_timestamps(40)),
            sample(601, 0, **recording_timestamps(40)),
        ],
    )
    make_raw_df(spark, job.raw_table, [sample(500, 500)]).write.parquet(
        str(tmp_path / "inbox/mislaid")
    )
    query = job.start(str(tmp_path / "inbox"))
    assert collect_tuples(job.follow(query), "marker_seq", "n_samples") == [
        (0, 499),
        (600, 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert "1 rows missed the join" in caplog.text


@pytest.mark.usefixtures("one_state_partition")
def test_state_store_holds_one_row_per_second_and_defaults_to_rocksdb(spark, tmp_path):
    job = OnsetGazeJob(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    first_seq = 2**40 - 175
    samples = [
        sample(first_seq + k, 10 * k, gaze_point_x_adc_spx=1.0 if k % 4 == 0 else None)
        for k in range(1000)
    ]
    make_raw_df(
        spark, job.raw_table, [*samples[::2], movie_start_sample(0, 1495), *samples]
    ).coalesce(1).write.parquet(input_dir)
    with settings(spark, {STATE_STORE_SETTING: ""}):
        spark.conf.unset(STATE_STORE_SETTING)
        query = job.start(input_dir)
        assert spark.conf.get(STATE_STORE_SETTING, None) is None
        assert collect_tuples(job.follow(query), *ONSET_RESULT_COLUMNS) == [
            (0, True, 100, 25, 5, 25)
        ]
    (join_state,) = query.lastProgress.stateOperators
    # Ten one-second buckets (one split where the high bits of sample_seq change), plus the marker in two buckets.
    assert join_state.numRowsTotal == 11 + 2
    assert "rocksdbSstFileSize" in join_state.customMetrics


def split_into_overlapping_batches(rows, key):
    """Split rows by key hash, ignoring their order, into two batches that share about a third of the rows."""
    return [
        rows.filter(f"pmod(hash({key}), 3) != {excluded_bucket}")
        for excluded_bucket in (0, 1)
    ]


def test_coded_time_course_updates_incrementally(deliver):
    header = {"line_no": 1, "sub_num": "Sub Num", "f_0": "0"}
    deliver(
        coded_jobs.CodedTimeCourseJob,
        [header, {"line_no": 2, "f_m33": "1", "f_m100": "0.5"}],
    )
    job = deliver(
        coded_jobs.CodedTimeCourseJob, [{"line_no": 3, "f_m33": "1", "f_m67": "0"}]
    )
    curve = {row[:2]: row[2:] for row in collect_tuples(job.result())}
    assert len(curve) == 79
    assert curve["Single", -100] == (2, 1, 3, 2 / 3)
    assert curve["Single", 0] == (0, 0, 6, None)


def test_late_arriving_older_decision_only_updates_count(
    deliver, tiny_study, tiny_plain
):
    first_id, *other_ids = tiny_plain["coded_subjects"]["study_id"].to_pylist()
    decision = {
        "decision_id": 1,
        "study_id": first_id,
        "keeper": "Y",
        "decided_at": START,
    }
    deliver(
        coded_jobs.InclusionStatusJob,
        [decision, decision | {"decision_id": 2, "study_id": "?"}],
        tiny_study,
    )
    older_decision = {
        "decision_id": 3,
        "keeper": "N",
        "reason": "ill",
        "decided_at": START - timedelta(days=1),
    }
    status_by_id = collect_by_key(
        deliver(
            coded_jobs.InclusionStatusJob, [decision | older_decision], tiny_study
        ).result(),
        "study_id",
    )
    assert status_by_id.pop(first_id) == decision | {
        "reason": None,
        "status": "kept",
        "n_decisions": 2,
    }
    assert {
        study_id: (row["status"], row["n_decisions"])
        for study_id, row in status_by_id.items()
    } == dict.fromkeys(other_ids, ("undecided", 0))


def test_incremental_rescoring_matches_single_batch_when_file_limit_is_exceeded(
    spark, tiny_study, tmp_path, monkeypatch
):
    samples_df = read_table(spark, tiny_study, "tracker_samples")
    batch_job, incremental_job = (
        TrialRescoringJob(spark, str(tmp_path / name), tiny_study)
        for name in ("at once", "piecemeal")
    )
    batch_job.apply("all", samples_df)
    monkeypatch.setattr("gazeframe.streaming.refresh.MAX_NAMED_FILES", 0)
    for batch_id, batch_df in enumerate(
        split_into_overlapping_batches(samples_df, "sample_seq div 50")
    ):
        incremental_job.apply(f"export-{batch_id}", batch_df)
    assert batch_job.result().count()
    assert_same_table(incremental_job.result(), batch_job.result())
