"""Large inputs must get more tasks rather than larger ones, and still give the same results."""

import re
from collections import Counter
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gazeframe.design import DEFAULT_THRESHOLDS
from gazeframe.operators import tracker
from gazeframe.operators.copies import deduplicate_for_join
from gazeframe.operators.groups import (
    BROADCAST_BYTES_SETTING,
    MAX_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    lookup_join,
)
from gazeframe.plans.catalog import QUERIES
from gazeframe.plans.growth import GrowthCurveAnalysis, build_growth_analysis
from gazeframe.plans.growth_models import PUBLISHED_MODELS
from gazeframe.plans.looking import BinnedLookingAnalysis
from gazeframe.sources.store import TableStore
from tests.support import (
    assert_same_table,
    make_df,
    make_raw_df,
    settings,
    collect_tuples,
)

# Makes even the smallest sample study too large to broadcast or to fit in the session's shuffle partitions.
SMALL_TASK_CONF = {
    TASK_ROWS_SETTING: "1000",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.shuffle.partitions": "1",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_nonempty_partitions(df):
    return len(
        {row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()}
    )


def max_partition_rows(df):
    return max(
        Counter(
            row["task"]
            for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def make_binned_looking(spark, study_id_expr):
    """Build 400 trials of ten bins each. ``study_id_expr`` is SQL that maps ``trial_number`` to a participant ID."""
    trials = spark.range(4000).selectExpr(
        "int(id div 10 * 64) AS trial_number",
        f"{DEFAULT_THRESHOLDS.window_start} + id % 10 * 100 AS time_from_noun",
    )
    samples = trials.selectExpr(
        "*",
        f"IF(({study_id_expr}) % 2 = 0, 'tracked', 'coded') AS site",
        f"string({study_id_expr}) AS study_id",
        "IF(trial_number % 128 = 0, 'Single', 'Mixed') AS trial_type",
        "trial_number AS trial_number_type",
        "'Otter' AS target",
        "false AS trackloss",
        "true AS target_look",
        "false AS distractor_look",
    )
    covariates = (
        "'dom' AS study_lang_dom",
        "12 AS edu_years",
        "90D AS vocab_total",
        "3 AS lang_mix",
    )
    return BinnedLookingAnalysis.from_samples(
        samples, samples.selectExpr("site", "study_id", *covariates).distinct()
    )


def make_alternating_segments(spark, study_id_expr, step):
    """Build run segments from 600 samples, ``step`` apart in ``sample_seq``, that alternate between two videos."""
    log = spark.range(600).selectExpr(
        f"id * {step} AS sample_seq",
        f"concat('Study_', {study_id_expr}, '_E1') AS recording_name",
        "IF(id % 2 = 0, 'Otter_EngSingle_L.wmv', 'Heron_EngMixed_R.wmv') AS media_name",
        "id AS recording_timestamp",
        "string(NULL) AS studio_event",
    )
    return tracker.build_run_segments(log, make_raw_df(spark, "media_fixes", []))


class Run(NamedTuple):
    result: pa.Table
    plans: str

    def has_unsized_shuffle(self, *keys):
        """Return whether a shuffle on at least these keys uses the session's default partition count."""
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*)\), ENSURE_REQUIREMENTS", self.plans
        )
        assert shuffles
        return any(
            set(keys) <= set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles
        )


@pytest.fixture(scope="module")
def crowded(spark, tiny_study):
    """Return a query runner that applies ``SMALL_TASK_CONF`` and captures the plans of the result and every write."""

    @cache
    def run_query(name):
        plans = []
        original_write = DataFrameWriter.parquet

        def write_spy(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            original_write(writer, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, settings(spark, SMALL_TASK_CONF):
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            result = QUERIES[name](spark, tiny_study)
            plans.append(get_executed_plan(result))
            return Run(result.toArrow(), "\n".join(plans))

    return run_query


@pytest.fixture
def largest_writes(spark, monkeypatch):
    """Record the maximum number of rows written by a single task for each Parquet write."""
    max_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **kwargs):
        original_write(writer, path, **kwargs)
        rows_per_file = Counter(
            spark.read.parquet(path).select(F.input_file_name()).collect()
        )
        max_row_counts.append(max(rows_per_file.values(), default=0))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return max_row_counts


@pytest.mark.parametrize("flooded", [False, True])
def test_deduplicate_for_join_keeps_one_row_per_sample_seq(spark, flooded):
    unique_rows = [
        (None, None, "unplaced"),
        (-1, -3, "early"),
        (0, 1, None),
        (0, 2, "b"),
        (1, 64, "b"),
    ]
    df = make_df(
        spark,
        "word bigint, sample_seq bigint, note string",
        *unique_rows,
        *unique_rows[:1:-1],
        unique_rows[2],
    )
    assert collect_tuples(deduplicate_for_join(df, "word", flooded, 9)) == unique_rows


@pytest.mark.parametrize("salt_by", [None, "id"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_repartitions_and_handles_null_and_duplicate_keys(
    spark, how, salt_by
):
    df = spark.range(4000).selectExpr("nullif(id % 100, 7) AS who", "id")
    lookup = spark.range(90).selectExpr("nullif(id % 80, 3) AS who", "id AS effect")
    with settings(spark, SMALL_TASK_CONF):
        joined = lookup_join(df, lookup, ["who"], how, salt_by, n_rows=4000)
        assert count_nonempty_partitions(joined) >= 4
        assert_same_table(joined, df.join(lookup, "who", how))


def test_scan_path_variant_shuffles_are_explicitly_sized(crowded):
    assert not crowded("scan_path_families").has_unsized_shuffle("midway")
    assert not crowded("scan_path_families").has_unsized_shuffle("text", "other")


def test_logistic_model_aggregation_shuffles_are_explicitly_sized(crowded):
    run = crowded("growth_binomial_models")
    assert not run.has_unsized_shuffle("study_id", "poly1")
    assert not re.search(r"ENSURE_REQUIREMENTS.*\n.*partial_sum\(_n_obs", run.plans)


def test_model_table_is_repartitioned_and_preserves_factor_metadata(spark, tiny_study):
    with settings(spark, SMALL_TASK_CONF):
        table = build_growth_analysis(spark, tiny_study).table
        assert count_nonempty_partitions(table) > 1
    assert table.schema["type_c"].metadata["factor"] == "trial_type"
    assert table.schema["dom_c"].metadata["factor"] == "study_lang_dom"


def test_imputations_are_repartitioned_before_pivoting(crowded):
    plans = crowded("growth_imputed_covariates").plans
    assert re.search(
        r"partial_max\(if \(\(imputation.*\n.*Exchange .*REPARTITION_BY", plans
    )


@pytest.mark.parametrize("stored", [False, True])
def test_model_table_splits_participant_with_few_trials_but_many_bins_across_partitions(
    spark, stored
):
    with settings(spark, {**SMALL_TASK_CONF, MAX_GROUP_ROWS_SETTING: "1000"}):
        looking = make_binned_looking(spark, "0")
        store = TableStore(spark)
        if stored:
            for name in ("binned_proportions", "trial_proportions", "analysed_roster"):
                store.write(name, getattr(looking, name))
        table = (
            GrowthCurveAnalysis.from_store(store)
            if stored
            else GrowthCurveAnalysis.from_looking(looking)
        ).table
        assert max_partition_rows(table) < 2000
        assert table.filter("edu_years = 12").count() == table.count() == 4000


def test_trial_filtering_scales_partitions_with_bin_count(spark):
    with settings(spark, SMALL_TASK_CONF):
        bins = make_binned_looking(spark, "trial_number div 512").target_bins
        assert max_partition_rows(bins) < 2000
        assert bins.count() == 4000


@pytest.mark.parametrize("salt_by", [None, "id"])
def test_large_semi_join_repartitions_without_adding_or_deduplicating_rows(
    spark, salt_by
):
    df = spark.range(4000).selectExpr("nullif(id % 100, 7) AS who", "id % 3000 AS id")
    lookup = spark.range(90).selectExpr("nullif(id % 80, 3) AS who", "id AS effect")
    with settings(spark, SMALL_TASK_CONF):
        matched = lookup_join(df, lookup, ["who"], "left_semi", salt_by, n_rows=4000)
        assert get_executed_plan(matched).index("Join") < get_executed_plan(
            matched
        ).index("Exchange")
        assert max_partition_rows(matched) < 2000
        assert_same_table(matched, df.join(lookup, "who", "left_semi"))


def test_trial_indexing_scales_partitions_with_segment_count(spark):
    roster = spark.range(60).selectExpr("string(id) AS study_id")
    with settings(spark, SMALL_TASK_CONF):
        index = tracker.index_trials(
            make_alternating_segments(spark, "id div 10", 256), roster
        )
        assert max_partition_rows(index) < 200
        actual = collect_tuples(
            index, "trial_start", "trial_number", "trial_number_type"
        )
    assert actual == [(k, k % 10 + 1, k % 10 // 2 + 1) for k in range(600)]


def test_trial_indexing_splits_skewed_participant_into_bounded_blocks(
    spark, largest_writes
):
    with settings(spark, {**SMALL_TASK_CONF, MAX_GROUP_ROWS_SETTING: "100"}):
        segments = make_alternating_segments(spark, "'S1'", 256 * 64)
        largest_writes.clear()
        index = tracker.index_trials(
            segments, make_df(spark, "study_id string", ("S1",))
        )
        assert max(*largest_writes, max_partition_rows(index)) < 300
        actual = collect_tuples(
            index, "trial_start", "trial_number", "trial_number_type"
        )
    assert actual == [(k, k + 1, k // 2 + 1) for k in range(600)]


def test_participant_sums_join_covariates_in_bounded_partitions(spark, largest_writes):
    with settings(spark, SMALL_TASK_CONF):
        growth = GrowthCurveAnalysis.from_looking(
            make_binned_looking(spark, "trial_number div 512")
        )
        rows = growth.fit({"base": PUBLISHED_MODELS["base"]}).fits["base"].rows
    assert (rows.n_obs, rows.n_participants) == (4000, 50)
    assert largest_writes[-1] < 25


def test_large_salted_lookup_join_does_not_broadcast(spark):
    df = spark.range(4000).selectExpr("id % 100 AS who", "id")
    lookup = spark.range(90).selectExpr("id AS who", "id AS effect")
    with settings(spark, {**SMALL_TASK_CONF, BROADCAST_BYTES_SETTING: "10m"}):
        joined = lookup_join(df, lookup, ["who"], "left", "id", n_rows=4000)
        assert "Broadcast" not in get_executed_plan(joined)
        assert_same_table(joined, df.join(lookup, "who", "left"))


def test_fitting_nested_models_splits_skewed_participant_across_write_tasks(
    spark, largest_writes
):
    with settings(spark, {**SMALL_TASK_CONF, MAX_GROUP_ROWS_SETTING: "1000"}):
        growth = GrowthCurveAnalysis.from_looking(
            make_binned_looking(spark, "greatest(trial_number div 512, 39)")
        )
        rows = growth.fit(PUBLISHED_MODELS, with_parents=True).fits["base"].rows
    assert (rows.n_obs, rows.n_participants) == (4000, 11)
    assert max(largest_writes) < 2000
