"""End-to-end pipeline tests with custom settings, the lab's CSV files, and skewed data."""

import json

import duckdb
import pytest

from gazeframe import cli
from gazeframe.design import QualityThresholds, Settings
from gazeframe.plans import full_run
from gazeframe.sources import csv_files, lab_files
from gazeframe.sources.raw import SCHEMAS, SchemaError, read_table, table_path
from gazeframe.sources.store import TableStore
from tests.support import assert_same_table, collect_by_key, settings

SETTINGS = Settings(
    QualityThresholds(window_start=367, window_end=2500, max_loss=0.4, min_trials=3),
    bin_ms=50,
)

CURVES_SQL = """
    WITH windowed AS (FROM combined_gaze_samples WHERE time_from_noun BETWEEN 367 AND 2499),
    passing AS (
        SELECT site, study_id, trial_number, trial_type, avg(target_look::INT) AS prop
        FROM windowed GROUP BY ALL HAVING avg(trackloss::INT) <= 0.4),
    analysed AS (
        FROM passing WINDOW own AS (PARTITION BY site, study_id)
        QUALIFY least(count_if(trial_type = 'Mixed') OVER own, count_if(trial_type = 'Single') OVER own) >= 3),
    bins AS (
        SELECT site, study_id, trial_number, trial_type, time_from_noun // 50 * 50 AS bin_start,
               avg(target_look::INT) AS prop
        FROM windowed SEMI JOIN analysed USING (site, study_id, trial_number) GROUP BY ALL),
    people AS (
        SELECT site, trial_type, count(*) AS n_participants, avg(prop) AS window_prop
        FROM (SELECT site, study_id, trial_type, avg(prop) AS prop FROM analysed GROUP BY ALL) GROUP BY ALL)
    SELECT site, trial_type, bin_start, count(*) AS n, avg(prop) AS observed,
           stddev(prop) / sqrt(count(*)) AS se, n_participants, window_prop
    FROM bins JOIN people USING (site, trial_type) WHERE prop IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def configured(spark, tiny_study, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("configured")))
    return store, full_run.configured_study_run(spark, tiny_study, store.folder)


@pytest.fixture
def sheets(spark, tiny_study, tmp_path):
    sheets_dir = str(tmp_path / "sheets")
    for name in lab_files.SHEETS:
        df = read_table(spark, tiny_study, name)
        path = lab_files.sheet_path(sheets_dir, name)
        if name == "coded_trials":
            lab_files.write_coded_export(df, path)
        else:
            df = df.select(df.columns[::-1]).withColumnsRenamed(
                {"subj_id": "Subj ID", "comp_e": "CompE"}
            )
            csv_files.write_csv(df, path, null="", encoding=csv_files.UTF_8_BOM)
    return sheets_dir


@pytest.mark.parametrize(
    "options", ["--bin-ms 0", "--window 500 400", "--max-loss 1.5", "--min-trials 0"]
)
def test_invalid_settings_fail_before_writing_output(
    spark, tiny_study, tmp_path, options
):
    with pytest.raises(SystemExit, match="must"):
        cli.main(["run", tiny_study, str(tmp_path / "out"), *options.split()])
    assert not (tmp_path / "out").exists()


def test_csv_and_parquet_inputs_produce_same_tables(
    spark, tiny_study, sheets, configured, tmp_path, monkeypatch
):
    run = full_run.run_study(spark, tiny_study, str(tmp_path / "out"), SETTINGS, sheets)
    for stage in full_run.STAGES:
        for name in stage.tables:
            assert_same_table(run.store.read(name), configured[0].read(name))
    outcomes = collect_by_key(full_run.participant_outcomes(run), "site", "study_id")
    assert {key for key, row in outcomes.items() if row["analysed"]} == {
        key
        for key, row in outcomes.items()
        if row["kept"] and row["prop_mixed"] is not None
    }

    all_excluded_df = read_table(spark, tiny_study, "tracked_subjects").replace(
        1, 0, "keeper"
    )
    csv_files.write_csv(
        all_excluded_df,
        lab_files.sheet_path(sheets, "tracked_subjects"),
        mode="overwrite",
    )
    monkeypatch.setattr(full_run, "STAGES", full_run.STAGES[:1])
    full_run.run_study(spark, tiny_study, run.store.folder, SETTINGS, sheets)
    assert run.store.read("tracked_roster").isEmpty()


def test_missing_sheets_and_columns_are_reported_before_any_stage_runs(
    spark, tiny_study, tmp_path
):
    (tmp_path / "picture_pairs.csv").write_text("Target\nDog\n")
    with pytest.raises(
        SchemaError,
        match=r"aoi_boxes\.csv cannot be read.*pairs\.csv lacks the column distractor",
    ):
        full_run.run_study(
            spark, tiny_study, str(tmp_path / "out"), sheets_dir=str(tmp_path)
        )
    assert not (tmp_path / "out").exists()


def test_read_sheet_preserves_literal_na_id(spark, tmp_path):
    (tmp_path / "comprehension_scores.csv").write_text(
        "CompS,Subj ID,CompE\nNA,NA,\n2.5, 7 ,n/a\n"
    )
    scores = lab_files.read_sheet(spark, str(tmp_path), "comprehension_scores")
    assert scores.collect() == [("NA", None, None), (" 7 ", None, 2.5)]
