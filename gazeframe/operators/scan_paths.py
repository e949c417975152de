"""Encode trials as scan path strings and cluster them by edit distance.

Looking proportions ignore the order of looks: a child who finds the target late scores like one who leaves it
early. A *scan path* preserves the order, with one letter per time bin, so an edit is one bin spent elsewhere or a
gaze shift that occurs one bin earlier or later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.design import (
    BIN_MS,
    DEFAULT_THRESHOLDS,
    DEFAULT_GAZE_COLUMNS,
    GazeColumns,
)
from gazeframe.functions.quoting import identifier, literal
from gazeframe.operators.edit_distance import cluster_by_edit_distance
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import derive, summarize
from gazeframe.sources.scratch import materialize

MAX_EDITS = 2

# Symbol for a bin in which no area of interest (AOI) has a majority of the samples.
AWAY_SYMBOL = "-"


def _get_aoi_initials(cols: GazeColumns) -> dict[str, str]:
    aoi_by_initial = {aoi[0].upper(): aoi for aoi in cols.aois}
    if len(aoi_by_initial) < len(cols.aois):
        raise ValueError(
            "scan paths need areas whose names begin with different letters"
        )
    return aoi_by_initial


def encode_scan_paths(
    trials: DataFrame,
    window: tuple[int, int] = DEFAULT_THRESHOLDS.window,
    bin_ms: int = BIN_MS,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Add a ``scan_path``, such as ``DDDD-TTTTTTTTTTT``, to the result of ``gaze.count_looks_with_bins``.

    Each bin in the window is encoded as the initial of the AOI with more than half of its samples, counting
    track loss in the total. All other bins, including empty ones, are encoded as ``AWAY_SYMBOL``.
    """
    first_ms = window[0] // bin_ms * bin_ms
    last_ms = window[1] - 1
    majority_cases = (
        f"WHEN 2 * b.n_{aoi} > b.n_samples THEN {literal(initial)}"
        for initial, aoi in _get_aoi_initials(cols).items()
    )
    symbol_sql = f"get(transform(filter(bins, b -> b.bin_start = start), b -> CASE {' '.join(majority_cases)} END), 0)"
    symbols_sql = (
        f"transform(sequence({first_ms}, {last_ms}, {bin_ms}), start -> {symbol_sql})"
    )
    return derive(
        trials, scan_path=f"array_join({symbols_sql}, '', {literal(AWAY_SYMBOL)})"
    )


def cluster_scan_paths(
    trials: DataFrame,
    max_edits: int = MAX_EDITS,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Cluster materialized trials by ``scan_path``, adding ``typical_path`` and ``edits_from_typical``.

    ``n_same`` counts the trials with the same path and ``n_similar`` those within ``max_edits``, including the
    trial itself. Only distinct paths are compared, so the cost does not depend on path frequency. Trials
    without a path are retained, with NULLs in the added columns.
    """
    path_counts = materialize(
        summarize(trials, ["scan_path"], n="count(*)").toDF("text", "n")
    )
    clusters = cluster_by_edit_distance(
        path_counts, "".join([*_get_aoi_initials(cols), AWAY_SYMBOL]), max_edits
    )
    cluster_cols = ("n_same", "n_similar", "typical_path", "edits_from_typical")
    lookup = materialize_lookup(
        derive(clusters.toDF("scan_path", *cluster_cols), load="n_same")
    )
    return skew_aware_join(
        trials, lookup, "scan_path", F.struct(*cols.trial_key)
    ).select(*trials.columns, *cluster_cols)


def compare_scan_path_clusters(
    trials: DataFrame, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Return trial and participant counts and the mean share of each condition's trials per ``typical_path``.

    ``difference`` is the first condition's share minus the second's, with its ``se`` over participants. Only
    participants with trials in both conditions are included; those with no trials in a cluster have shares
    of 0. These zeros do not affect the sums, so no cross join of participants and clusters is needed.
    """
    first, second = (level.lower() for level in cols.conditions)
    count_aggs = {
        level.lower(): f"count_if({cols.condition} = {literal(level)})"
        for level in cols.conditions
    }
    cluster_counts = materialize(
        summarize(
            trials,
            [*cols.participant, "typical_path"],
            n_trials="count(*)",
            **count_aggs,
        )
    )
    total_aggs = {
        f"all_{level}": f"nullif(sum({identifier(level)}), 0)" for level in count_aggs
    }
    participant_totals = materialize_lookup(
        summarize(
            cluster_counts, cols.participant, load="count(*)", **total_aggs
        ).dropna()
    )
    shares = {
        f"share_{level}": f"{identifier(level)} / {identifier(f'all_{level}')}"
        for level in count_aggs
    }
    share_diff = f"({shares[f'share_{first}']} - {shares[f'share_{second}']})"
    n = f"double({participant_totals.n_rows})"
    return summarize(
        skew_aware_join(
            cluster_counts,
            participant_totals,
            cols.participant,
            F.col("typical_path"),
            "inner",
        ),
        ["typical_path"],
        n_trials="sum(n_trials)",
        n_participants="count(*)",
        **{name: f"sum({share}) / {n}" for name, share in shares.items()},
        difference=f"sum({share_diff}) / {n}",
        # Combine the variance among the cluster's participants with that between them and the implicit zeros.
        se=f"""sqrt(try_divide(count(*) * (var_pop({share_diff}) + pow(avg({share_diff}), 2) * (1 - count(*) / {n})),
                               {n} * ({n} - 1)))""",
    )
