"""Test both execution plans of each per-group operator against a plain Python reference."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from gazeframe.operators import groups
from gazeframe.operators.copies import deduplicate_rows
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import complete, add_overall_level
from tests.support import make_df, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed towards one key, with runs long enough to cross block boundaries."""
    rng, label, records = random.Random(1), "a", []
    for position in range(-500, 2500):
        if rng.random() < 0.01 or 100 < position < 700:
            label = rng.choice(["a", "b", None])
        records.append(
            (
                rng.choice(["hot"] * 6 + ["cold", None]),
                position,
                label,
                rng.randint(-2, 5),
            )
        )
    return records


@pytest.fixture(scope="module")
def table(spark, rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    return make_df(
        spark, "key string, position bigint, label string, amount int", *shuffled
    )


def group_rows_by_key(rows):
    return [[row for row in rows if row[0] == key] for key in ("hot", "cold", None)]


@pytest.mark.parametrize("split", [False, True])
def test_run_ids_match_reference(spark, rows, table, split):
    expected = [
        (row[1], run_id)
        for group in group_rows_by_key(rows)
        for run_id, (_, run) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    with settings(spark, NO_COALESCE_CONF):
        runs_df = groups.run_id(table, ["key"], ["position"], ["label"], "run", split)
        assert collect_tuples(runs_df, "position", "run") == sorted(expected)
    assert runs_df.columns == [*table.columns, "run"]


@pytest.mark.parametrize("split", [False, True])
def test_running_totals_match_reference(spark, rows, table, split):
    expected = [
        (row[1], total)
        for group in group_rows_by_key(rows)
        for row, total in zip(group, accumulate(row[3] for row in group), strict=True)
    ]
    with settings(spark, NO_COALESCE_CONF):
        totals_df = groups.add_running_total(
            table, ["key"], ["position"], "total", "amount", split
        )
        assert collect_tuples(totals_df, "position", "total") == sorted(expected)


@pytest.mark.parametrize("salt_by", [None, "position"])
def test_group_stats_are_attached_to_every_row(rows, table, salt_by):
    expected = [
        (row[1], len(group)) for group in group_rows_by_key(rows) for row in group
    ]
    stats_df = groups.attach_group_stats(table, ["key"], salt_by, size="count(*)")
    assert collect_tuples(stats_df, "position", "size") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    lookup_df = make_df(spark, "key string, value int", ("hot", 1), ("unused", 2))
    salted_df = groups.lookup_join(table, lookup_df, ["key"], how, salt_by="position")
    assert collect_tuples(salted_df) == collect_tuples(
        table.join(lookup_df, "key", how)
    )


def test_needs_splitting_only_when_group_exceeds_row_limit(spark, rows, table):
    stats = groups.measure(table, highest="max(position)")
    assert (stats.n_rows, stats.facts) == (3000, {"highest": 2499})
    max_group_size = max(Counter(row[0] for row in rows).values())
    for limit, expected in ((max_group_size - 1, True), (max_group_size, False)):
        with settings(spark, {groups.MAX_GROUP_ROWS_SETTING: str(limit)}):
            assert stats.needs_splitting(["key"]) is expected


def test_fits_broadcast_respects_size_thresholds(spark, table):
    stats = groups.measure(table)
    assert stats.fits_broadcast
    with settings(spark, {groups.BROADCAST_BYTES_SETTING: str(stats.n_bytes - 1)}):
        assert not stats.fits_broadcast
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not stats.fits_broadcast


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    wide_df = spark.range(20).selectExpr(
        "array(struct(repeat('x', 1000000))) AS nested"
    )
    assert not groups.measure(wide_df).fits_broadcast


def test_skew_aware_join_distributes_hot_key_and_nulls_across_partitions(spark):
    rows = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        rows.dropna()
        .groupBy("key")
        .agg(F.count("*").alias("load"), (F.col("key") + 1).alias("value"))
    )
    with settings(
        spark,
        {groups.BROADCAST_BYTES_SETTING: "-1", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = skew_aware_join(
            rows, materialize_lookup(lookup_df), "key", F.col("id")
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(9000))
    assert all(
        row.value == (None if row.key is None else row.key + 1) for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 2500


def test_measure_handles_empty_table(table):
    assert groups.measure(table.filter("false")).n_rows == 0


def test_removes_duplicates_across_full_bigint_range(spark):
    positions = [-(2**63), -65, -64, -1, 0, 63, 64, 1000, 2**63 - 1]
    with_duplicates = [*positions, -1, -1, 63, 2**63 - 1]
    df = make_df(
        spark, "sample_seq bigint, text string", *((p, str(p)) for p in with_duplicates)
    )
    assert collect_tuples(deduplicate_rows(df)) == [(p, str(p)) for p in positions]


@pytest.mark.parametrize(("max_rows", "map_side"), [("50", True), ("500", False)])
def test_heavily_duplicated_rows_are_deduplicated_map_side(
    spark, capsys, max_rows, map_side
):
    with_duplicates = [(5,)] * 200 + [(6,), (100,), (100,)]
    df = make_df(spark, "sample_seq bigint", *with_duplicates)
    with settings(
        spark,
        {groups.MAX_GROUP_ROWS_SETTING: max_rows, groups.BROADCAST_BYTES_SETTING: "-1"},
    ):
        deduplicated_df = deduplicate_rows(df)
        deduplicated_df.explain()
        assert collect_tuples(deduplicated_df) == [(5,), (6,), (100,)]
    assert ("REPARTITION" not in capsys.readouterr().out) is map_side


def test_missing_combinations_are_filled_in(spark):
    counts_df = add_overall_level(
        make_df(spark, "site string, n bigint, mean double", ("a", 2, 0.5)), "site"
    )
    filled_df = complete(counts_df, {"site": ["a", "b", "all"]}, zeros=["n"])
    assert collect_tuples(filled_df) == [("a", 2, 0.5), ("all", 2, 0.5), ("b", 0, None)]
