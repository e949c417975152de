"""Tests for the edit-distance join and scan paths against brute-force and hand-computed results."""

import random
from collections import Counter
from hashlib import md5
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from gazeframe.design import GazeColumns
from gazeframe.operators import gaze
from gazeframe.operators.edit_distance import (
    edit_distance_join,
    cluster_by_edit_distance,
)
from gazeframe.operators.scan_paths import (
    compare_scan_path_clusters,
    cluster_scan_paths,
    encode_scan_paths,
)
from tests.support import make_df, collect_by_key, collect_tuples

COLS = GazeColumns(participant=("child",))


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def random_strings(n):
    rng = random.Random(n)
    return Counter(
        "".join(rng.choices("TD-", (5, 3, 1), k=rng.randrange(9))) for _ in range(n)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    texts = list(random_strings(120))
    strings_df = make_df(spark, "text string", (None,), *zip(texts))
    pairs = (
        (left, right, reference_edit_distance(left, right))
        for left, right in product(texts, repeat=2)
    )
    assert "" in texts
    assert collect_tuples(edit_distance_join(strings_df, "TD-", max_edits)) == sorted(
        p for p in pairs if p[2] <= max_edits
    )


def test_edit_distance_join_rejects_characters_outside_alphabet(spark):
    with pytest.raises(SparkRuntimeException, match="letters other than TD"):
        edit_distance_join(make_df(spark, "text string", ("TXD",)), "TD", 2).collect()


@pytest.mark.usefixtures("at_either_scale")
def test_clusters_match_sequential_greedy_clustering(spark):
    counts, centres = random_strings(300), []
    for text in sorted(
        counts,
        key=lambda text: (counts[text], md5(text.encode()).hexdigest()),
        reverse=True,
    ):
        if all(reference_edit_distance(text, centre) > 2 for centre in centres):
            centres.append(text)

    def build_expected_row(text):
        centre = min(centres, key=lambda centre: reference_edit_distance(text, centre))
        n_similar = sum(
            n
            for other, n in counts.items()
            if reference_edit_distance(text, other) <= 2
        )
        return (
            text,
            counts[text],
            n_similar,
            centre,
            reference_edit_distance(text, centre),
        )

    clusters_df = cluster_by_edit_distance(
        make_df(spark, "text string, n bigint", *counts.items()), "TD-", 2
    )
    assert collect_tuples(clusters_df) == sorted(map(build_expected_row, counts))


@pytest.mark.usefixtures("at_either_scale")
def test_progressively_later_shifts_do_not_chain_into_one_cluster(spark):
    paths = ["D" * k + "T" * (7 - k) for k in range(8) for _ in range(2 ** (7 - k))] + [
        None
    ]
    rows = (("a", trial_number, path) for trial_number, path in enumerate(paths))
    trials_df = make_df(
        spark, "child string, trial_number int, scan_path string", *rows
    )
    rows_by_trial = collect_by_key(
        cluster_scan_paths(trials_df, cols=COLS), "trial_number"
    )
    assert len(rows_by_trial) == len(paths)
    assert {row["typical_path"] for row in rows_by_trial.values()} == {
        "TTTTTTT",
        "DDDTTTT",
        "DDDDDDT",
        None,
    }
    assert list(rows_by_trial[paths.index("DDTTTTT")].values())[2:] == [
        "DDTTTTT",
        32,
        248,
        "DDDTTTT",
        1,
    ]


def test_bin_label_requires_majority_of_all_samples(spark):
    looks_by_time = {-80: "TTD", -1: "TD", 0: "D--", 199: "DD-"}
    rows = [
        (1, time, look == "-", look == "T", look == "D")
        for time, looks in looks_by_time.items()
        for look in looks
    ]
    schema = "trial_number int, time_from_noun bigint, trackloss boolean, target_look boolean, distractor_look boolean"
    trials_df = gaze.count_looks_with_bins(
        make_df(spark, schema, *rows), ["trial_number"], 50
    )
    assert collect_tuples(
        encode_scan_paths(trials_df, (-80, 200), 50), "scan_path"
    ) == [("T----D",)]
    with pytest.raises(ValueError, match="different letters"):
        encode_scan_paths(trials_df, cols=GazeColumns(aois=("target", "twin")))


@pytest.mark.usefixtures("at_either_scale")
def test_participant_with_no_trials_in_cluster_has_zero_proportion(spark):
    paths_by_type = {
        "Mixed": {"a": "TD", "b": "T", "unpaired": "D"},
        "Single": {"a": "T", "b": "TT"},
    }
    rows = (
        (child, trial_type, path)
        for trial_type, by_child in paths_by_type.items()
        for child in by_child
        for path in by_child[child]
    )
    trials_df = make_df(
        spark, "child string, trial_type string, typical_path string", *rows
    )
    assert collect_tuples(compare_scan_path_clusters(trials_df, COLS)) == [
        ("D", 1, 1, 0.25, 0.0, 0.25, 0.25),
        ("T", 5, 2, 0.75, 1.0, -0.25, 0.25),
    ]
    assert collect_tuples(
        compare_scan_path_clusters(trials_df.filter("child = 'a'"), COLS), "se"
    ) == [(None,), (None,)]


def test_empty_input_produces_no_clusters(spark):
    trials_df = make_df(
        spark, "child string, trial_number int, trial_type string, scan_path string"
    )
    assert (
        compare_scan_path_clusters(
            cluster_scan_paths(trials_df, cols=COLS), COLS
        ).count()
        == 0
    )
