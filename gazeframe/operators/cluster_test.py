"""Cluster-based permutation test for when two conditions differ over time (Maris and Oostenveld 2007).

Flipping the sign of a participant's differences leaves their squares unchanged, so a permutation's
t statistics can be derived from one signed sum per bin. Executors compute these sums for all
permutations at once and return only the permutations-by-bins matrix.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gazeframe.functions.distributions import f_quantile
from gazeframe.functions.quoting import sql_identifiers
from gazeframe.operators.reduction import as_matrix, sum_over_batches
from gazeframe.operators.t_tests import t_test_one_sample
from gazeframe.operators.tables import create_small_table, summarize
from gazeframe.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enough permutations to keep the standard error of a p-value below 0.004.
N_PERMUTATIONS = 20_000
ALPHA = 0.05

_PARTICIPANT_BATCH_SIZE = 256
_MASS_TOLERANCE = 1e-9
_VARIANCE_TOLERANCE = 1e-13


def _compute_sign_flip_sums(batch: pa.RecordBatch, n_permutations: int) -> np.ndarray:
    """Sum the sign-flipped differences per permutation and bin. Signs are seeded by the participant key alone."""
    differences = as_matrix(batch["differences"])
    seeds = batch["seed"].to_numpy().view(np.uint64).tolist()
    sums = np.zeros((n_permutations, differences.shape[1]))
    for start in range(0, len(seeds), _PARTICIPANT_BATCH_SIZE):
        chunk = slice(start, start + _PARTICIPANT_BATCH_SIZE)
        flips = [
            np.random.default_rng(seed).integers(2, size=n_permutations, dtype=bool)
            for seed in seeds[chunk]
        ]
        sums += np.where(flips, -1.0, 1.0).T @ differences[chunk]
    return sums.ravel()


def _compute_max_cluster_masses(
    sums: np.ndarray, tests: Sequence[dict], bin_ms: int, alpha: float
) -> np.ndarray:
    """Return the maximum absolute cluster mass of each permutation."""
    mass = np.zeros(len(sums))
    max_mass = np.zeros(len(sums))
    prev_bin_start = None
    for bin_sums, test in zip(sums.T, tests, strict=True):
        n, t = test["n_pairs"], np.zeros(len(sums))
        if n > 1:
            sum_sq_dev = test["squares"] - bin_sums**2 / n
            has_variance = sum_sq_dev > _VARIANCE_TOLERANCE * max(
                test["squares"], _VARIANCE_TOLERANCE
            )
            t[has_variance] = bin_sums[has_variance] / np.sqrt(
                sum_sq_dev[has_variance] * n / (n - 1)
            )
            t[np.abs(t) <= math.sqrt(f_quantile(1 - alpha, 1, n - 1))] = 0
        extends_cluster = (mass * t > 0) & (
            prev_bin_start == test["bin_start"] - bin_ms
        )
        mass = np.where(extends_cluster, mass + t, t)
        prev_bin_start = test["bin_start"]
        max_mass = np.maximum(max_mass, np.abs(mass))
    return max_mass


def _find_clusters(
    tests: Sequence[dict], bin_ms: int, alpha: float
) -> list[list[dict]]:
    """Group adjacent significant bins whose t statistics have the same sign into clusters."""
    clusters: list[list[dict]] = []
    for test in tests:
        if test["p"] is None or test["p"] >= alpha:
            continue
        prev_test = clusters[-1][-1] if clusters else None
        if (
            prev_test
            and prev_test["bin_start"] + bin_ms == test["bin_start"]
            and prev_test["t"] * test["t"] > 0
        ):
            clusters[-1].append(test)
        else:
            clusters.append([test])
    return clusters


def cluster_permutation_test(
    differences: DataFrame,
    participant_keys: Sequence[str],
    bin_ms: int,
    alpha: float = ALPHA,
    n_permutations: int = N_PERMUTATIONS,
) -> DataFrame:
    """Test a ``difference`` in proportions per participant and ``bin_start``, over a window of fixed bins.

    Returns a paired t-test for each bin. Bins in a cluster also get ``cluster_start``, ``cluster_mass``
    (the summed t statistic) and ``cluster_p`` (the fraction of permutations with any cluster of at least
    that absolute mass). The result is independent of row order and partitioning.
    """
    materialized = materialize(differences.filter("difference IS NOT NULL"))
    per_bin = t_test_one_sample(
        materialized,
        "difference",
        by=["bin_start"],
        scale="1",
        squares="sum(pow(difference, 2))",
    )
    tests = (
        per_bin.withColumnRenamed("n", "n_pairs")
        .toArrow()
        .sort_by("bin_start")
        .to_pylist()
    )
    if clusters := _find_clusters(tests, bin_ms, alpha):
        bin_aggs = ", ".join(
            f"sum(IF(bin_start = {test['bin_start']}, difference, 0))" for test in tests
        )
        seed = f"xxhash64({sql_identifiers(participant_keys)})"
        per_participant = summarize(
            materialized, participant_keys, differences=f"array({bin_aggs})", seed=seed
        )
        sums = sum_over_batches(
            materialize(per_participant),
            lambda batch: _compute_sign_flip_sums(batch, n_permutations),
        )
        null_distribution = _compute_max_cluster_masses(
            sums.reshape(n_permutations, -1), tests, bin_ms, alpha
        )
        for cluster in clusters:
            mass = sum(test["t"] for test in cluster)
            p = float(np.mean(null_distribution >= abs(mass) - _MASS_TOLERANCE))
            for test in cluster:
                test.update(
                    cluster_start=cluster[0]["bin_start"],
                    cluster_mass=mass,
                    cluster_p=p,
                )
    schema = """bin_start bigint, n_pairs bigint, estimate double, t double, p double,
                cluster_start bigint, cluster_mass double, cluster_p double"""
    return create_small_table(differences.sparkSession, tests, schema)
