"""Tests for stage tables, the shared directory, schema validation, the full pipeline and the CLI."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gazeframe import cli
from gazeframe.plans import full_run
from gazeframe.plans.catalog import QUERIES
from gazeframe.session import run_concurrently
from gazeframe.sources import files, scratch
from gazeframe.sources.csv_files import read_csv
from gazeframe.sources.raw import SchemaError, table_path
from gazeframe.sources.store import TableStore, IncompleteTableError
from tests.support import assert_same_table, collect_by_key, collect_tuples


def mock_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_cluster_requires_configured_shared_dir():
    assert (
        scratch.get_shared_dir(mock_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(mock_cluster_session(None))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_dir(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )


def test_write_overwrites_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(5))
    store.write("numbers", spark.range(2))
    assert collect_tuples(store.read("numbers")) == [(0,), (1,)]
    with pytest.raises(FileExistsError):
        store.write("mine.txt", spark.range(2))
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_failed_write_leaves_no_readable_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(5))
    with pytest.raises(Exception, match="disk on fire"):
        store.write(
            "numbers",
            spark.range(5).selectExpr("IF(id < 4, id, raise_error('disk on fire')) id"),
        )
    with pytest.raises(IncompleteTableError):
        store.read("numbers")


@pytest.mark.parametrize("content", ["", '{"basis": "cut o'])
def test_truncated_metadata_reads_as_empty(spark, tmp_path, content):
    (tmp_path / "note.json").write_text(content)
    assert files.read_metadata(spark, str(tmp_path / "note.json")) == {}


@pytest.fixture
def own_copy(tiny_study, tmp_path):
    return str(
        shutil.copytree(tiny_study, tmp_path / "raw", copy_function=shutil.copyfile)
    )


def test_schema_mismatch_fails_run_before_any_write(spark, own_copy, tmp_path):
    pairs_path, orders_path = (
        table_path(own_copy, name) for name in ("picture_pairs", "trial_orders")
    )
    pq.write_table(pq.read_table(pairs_path).drop_columns("distractor"), pairs_path)
    table = pq.read_table(orders_path)
    pq.write_table(
        table.set_column(4, "trial_number", table["trial_number"].cast("string")),
        orders_path,
    )
    with pytest.raises(
        SchemaError, match="distractor .* is missing.*trial_number .* is string"
    ):
        full_run.full_study_run(spark, own_copy, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def spy_on_stages(monkeypatch, stop_in=None, dry=False):
    """Record which stages run, optionally crashing stage `stop_in` after it writes all its tables."""
    executed_stages = []

    def wrap_stage(stage):
        def run(job):
            executed_stages.append(stage.name)
            if dry:
                job.store.write_all(
                    **dict.fromkeys(stage.tables[:1], job.store.spark.range(1))
                )
            else:
                stage.run(job)
            if stage.name == stop_in:
                raise SimulatedCrash

        table_overrides = {"details": stage.tables[:1], "summaries": ()} if dry else {}
        return replace(stage, run=run, **table_overrides)

    monkeypatch.undo()
    monkeypatch.setattr(full_run, "STAGES", tuple(map(wrap_stage, full_run.STAGES)))
    return executed_stages


@pytest.fixture(scope="module")
def resumed_run(spark, tiny_study, tmp_path_factory):
    """Crash the pipeline in its third stage, then restart it and return the results."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("run")))
    with pytest.MonkeyPatch.context() as monkeypatch:
        spy_on_stages(monkeypatch, stop_in="growth")
        with pytest.raises(SimulatedCrash):
            full_run.full_study_run(spark, tiny_study, store.folder)
        executed_stages = spy_on_stages(monkeypatch)
        listing = collect_by_key(
            full_run.full_study_run(spark, tiny_study, store.folder), "table_name"
        )
    return SimpleNamespace(store=store, ran=executed_stages, listing=listing)


def test_restart_resumes_from_incomplete_stage(resumed_run):
    assert resumed_run.ran == ["growth", "pupil", "figures"]


SIDE_TABLE_QUERIES = {
    "invalid_aoi_boxes": "FROM invalid_aoi_boxes",
    "tracked_exclusions": "SELECT reason, n_tracked AS n FROM exclusion_counts WHERE n > 0",
    "coded_exclusions": "SELECT reason, n_coded AS n FROM exclusion_counts WHERE n > 0",
    "lines_without_trial": """
        SELECT c.* FROM coded_trials c JOIN coded_line_audit USING (line_no) WHERE fate = 'no_trial'""",
    "ingest_tracker": """
        SELECT sample_seq, edu_years, vocab_total, lang_mix
        FROM ingest_tracker JOIN tracked_roster USING (study_id)""",
    "trial_target_looking": "FROM trial_target_looking",
    "pupil_trial_counts": "FROM pupil_trial_counts",
    "pupil_epoch_samples": "SELECT epoch, sample_seq, dilation FROM pupil_epoch_samples",
    "pupil_plot_samples": """
        SELECT 'article' AS epoch, sample_seq, time_from_article AS epoch_time
        FROM pupil_corrected_samples WHERE time_from_article BETWEEN 0 AND 2500
        UNION ALL
        SELECT 'noun', sample_seq, time_from_zero - 3000
        FROM pupil_corrected_samples WHERE time_from_zero BETWEEN 2500 AND 4998""",
    "participant_points": """
        SELECT site, study_id, trial_type, prop, avg(prop) OVER kind AS mean,
               stddev_samp(prop) OVER kind AS sd, min(prop) OVER kind AS min_value
        FROM looking_time_analysis WINDOW kind AS (PARTITION BY trial_type)""",
}


def test_summaries_are_exported_as_csv(spark, resumed_run):
    roster_df = resumed_run.store.read("analysed_roster")
    exported_df = read_csv(
        spark, resumed_run.store.path("csv/analysed_roster"), dict(roster_df.dtypes)
    )
    assert_same_table(exported_df, roster_df)


def test_report_from_stored_tables_matches_direct_query(
    spark, tiny_study, resumed_run, tmp_path
):
    cli.main(["report", tiny_study, resumed_run.store.folder, str(tmp_path)])
    exported_df = read_csv(spark, str(tmp_path / "csv/report_inline_statistics"))
    assert_same_table(
        exported_df, QUERIES["report_inline_statistics"](spark, tiny_study)
    )


def test_reruns_only_stale_stages(spark, own_copy, tmp_path, monkeypatch):
    def run_and_list_stages(*options):
        executed_stages = spy_on_stages(monkeypatch, dry=True)
        cli.main(["run", own_copy, str(tmp_path / "out"), *options])
        return executed_stages

    assert len(run_and_list_stages()) == 5
    assert run_and_list_stages() == []
    files.write_note(
        spark, str(tmp_path / "out/_tables/pupil_corrected_samples.json"), {}
    )
    assert run_and_list_stages() == ["pupil", "figures"]
    assert run_and_list_stages("--bin-ms", "50") == [
        "looking",
        "growth",
        "pupil",
        "figures",
    ]
    assert run_and_list_stages("--bin-ms", "50") == []
    fixes_path = table_path(own_copy, "media_fixes")
    pq.write_table(pq.read_table(fixes_path)[:1], fixes_path)
    assert len(run_and_list_stages()) == 5


def test_detects_modified_part_file_with_unchanged_size(
    spark, own_copy, tmp_path, monkeypatch
):
    table_dir = Path(table_path(str(tmp_path / "split"), "tracked_subjects"))
    shutil.copytree(
        own_copy, table_dir.parent, ignore=shutil.ignore_patterns(table_dir.name)
    )
    table_dir.parent.chmod(0o755)
    table_dir.mkdir()
    subjects = pq.read_table(table_path(own_copy, "tracked_subjects"))
    monkeypatch.setattr(full_run, "STAGES", full_run.STAGES[:1])

    def rewrite_and_run(keeper_flag):
        keeper_flags = pa.array([keeper_flag] + [1] * (len(subjects) - 1), pa.int32())
        corrected = subjects.set_column(
            subjects.column_names.index("keeper"), "keeper", keeper_flags
        )
        pq.write_table(
            corrected,
            table_dir / "part-0.parquet",
            compression="none",
            use_dictionary=False,
        )
        run = full_run.run_study(spark, str(table_dir.parent), str(tmp_path / "out"))
        return (table_dir / "part-0.parquet").stat().st_size, run.store.read(
            "tracked_roster"
        ).count()

    file_size, roster_count = rewrite_and_run(1)
    assert rewrite_and_run(0) == (file_size, roster_count - 1)


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.short_lived_tables(spark):
        dfs = run_concurrently(
            spark, *[lambda: scratch.materialize(spark.range(3))] * 2
        )
        paths = [path for df in dfs for path in df.inputFiles()]
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)


def test_cli_lists_every_query(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES) + len(cli.STREAMS)
