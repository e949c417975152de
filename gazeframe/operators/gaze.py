"""Data quality filters and looking proportions.

Samples are aggregated to counts per trial or time bin as early as possible. The filters and all
proportions then operate on those counts, which are additive across any coarser grouping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.design import (
    BIN_MS,
    DEFAULT_THRESHOLDS,
    DEFAULT_GAZE_COLUMNS,
    GazeColumns,
)
from gazeframe.functions.numbers import floor_to
from gazeframe.functions.quoting import identifier, literal
from gazeframe.operators.groups import lookup_join
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import derive, summarize

# If a trial's first sample is at least this late, the gaze location at noun onset is unknown.
MAX_START_MS = 100


def prepare_gaze(
    samples: DataFrame,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
    non_aoi_missing: bool = True,
) -> DataFrame:
    """Set the look columns to NULL for trackloss samples. By default, looks outside all AOIs count as trackloss."""
    look_cols = [f"{aoi}_look" for aoi in cols.aois]
    is_lost = f"coalesce(boolean({cols.trackloss}), true)"
    if non_aoi_missing:
        any_look = " OR ".join(f"boolean({look_col})" for look_col in look_cols)
        is_lost = f"({is_lost} OR NOT coalesce({any_look}, false))"
    flagged = derive(samples, **{cols.trackloss: is_lost})
    masked_looks = {
        look_col: f"IF({cols.trackloss}, NULL, boolean({look_col}))"
        for look_col in look_cols
    }
    return derive(flagged, **masked_looks)


def filter_response_window(
    samples: DataFrame,
    window: tuple[int, int] = DEFAULT_THRESHOLDS.window,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Keep the samples from the window's start (inclusive) to its end (exclusive)."""
    start, end = window
    return samples.filter(f"{cols.time} >= {start} AND {cols.time} < {end}")


def bin_time(
    samples: DataFrame, bin_ms: int = BIN_MS, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Add ``bin_start``, the sample's time rounded down to a multiple of ``bin_ms``."""
    return derive(samples, bin_start=floor_to(cols.time, bin_ms))


def _get_count_columns(cols: GazeColumns) -> list[str]:
    return ["n_samples", "n_lost", *(f"n_{aoi}" for aoi in cols.aois)]


def count_looks(
    samples: DataFrame, keys: Sequence[str], cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Count prepared samples per group: ``n_samples``, ``n_lost`` and ``n_<aoi>`` for each AOI."""
    look_aggs = {f"n_{aoi}": f"count_if({aoi}_look)" for aoi in cols.aois}
    return summarize(
        samples,
        keys,
        n_samples="count(*)",
        n_lost=f"count_if({cols.trackloss})",
        **look_aggs,
    )


def add_up_looks(
    counts: DataFrame, keys: Sequence[str], cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Roll up the result of ``count_looks`` to a coarser grouping."""
    return summarize(
        counts, keys, **{name: f"sum({name})" for name in _get_count_columns(cols)}
    )


def count_looks_with_bins(
    samples: DataFrame,
    keys: Sequence[str],
    bin_ms: int = BIN_MS,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Count samples like ``count_looks``, adding a ``bins`` array of the same counts per ``bin_start``.

    The samples must be filtered to a time window, which bounds the array's length.
    """
    bin_counts = count_looks(
        bin_time(samples, bin_ms, cols), [*keys, "bin_start"], cols
    )
    total_aggs = {name: f"sum({name})" for name in _get_count_columns(cols)}
    return summarize(
        bin_counts,
        keys,
        bins=f"collect_list(struct(bin_start, {', '.join(total_aggs)}))",
        **total_aggs,
    )


def add_looking_proportion(
    counts: DataFrame, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Add ``prop``, the proportion of valid samples in the first AOI, or NULL if there are no valid samples."""
    return derive(counts, prop=f"try_divide(n_{cols.aois[0]}, n_samples - n_lost)")


def score_trials(
    counts: DataFrame,
    max_loss: float | str = DEFAULT_THRESHOLDS.max_loss,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Add each trial's ``prop``, its trackloss rate ``loss`` and whether it ``passes`` the threshold.

    ``max_loss`` is a number or a column name.
    """
    threshold = max_loss if isinstance(max_loss, str) else literal(max_loss)
    loss = "n_lost / n_samples"
    return derive(
        add_looking_proportion(counts, cols), loss=loss, passes=f"{loss} <= {threshold}"
    )


def score_participants(
    trials: DataFrame, cols: GazeColumns = DEFAULT_GAZE_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate scored trials to one row per participant.

    ``trackloss`` pools the samples of all trials. ``n_<condition>`` counts the passing trials, and
    ``prop_<condition>`` is the unweighted mean of their proportions. Condition names are lowercased.
    """
    condition_aggs = {}
    for level in cols.conditions:
        is_included = f"passes AND {cols.condition} = {literal(level)}"
        condition_aggs[f"n_{level.lower()}"] = f"count_if({is_included})"
        condition_aggs[f"prop_{level.lower()}"] = f"avg(IF({is_included}, prop, NULL))"
    totals = summarize(
        trials,
        [*by, *cols.participant],
        n_trials="count(*)",
        n_passing="count_if(passes)",
        n_samples="sum(n_samples)",
        n_lost="sum(n_lost)",
        **condition_aggs,
    )
    return derive(totals, trackloss="n_lost / n_samples")


def flag_eligible(
    participants: DataFrame,
    min_trials: int | str = DEFAULT_THRESHOLDS.min_trials,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Add ``eligible``, true if the participant has at least ``min_trials`` passing trials in every condition.

    ``min_trials`` is a number or a column name.
    """
    predicates = (
        f"{identifier('n_' + level.lower())} >= {min_trials}"
        for level in cols.conditions
    )
    return derive(participants, eligible=" AND ".join(predicates))


def unpivot_conditions(
    participants: DataFrame, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Unpivot scored participants to one row per participant and condition, with ``n_trials`` and ``prop``."""
    stack_args = ", ".join(
        f"{literal(level)}, {identifier('n_' + name)}, {identifier('prop_' + name)}"
        for level, name in ((level, level.lower()) for level in cols.conditions)
    )
    stack_sql = f"stack({len(cols.conditions)}, {stack_args}) AS ({cols.condition}, n_trials, prop)"
    return participants.selectExpr(*cols.participant, stack_sql)


def filter_analysed_trials(
    trials: DataFrame,
    participants: DataFrame,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
    split: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Keep the passing trials of eligible participants. Set ``split`` to salt the join for skewed participants.

    ``n_rows`` determines the join's partition count. Pass the number of trials, or of the bins nested in them.
    """
    eligible = participants.filter("eligible").select(*cols.participant)
    salt_by = cols.trial if split else None
    return lookup_join(
        trials.filter("passes"),
        eligible,
        cols.participant,
        "left_semi",
        salt_by,
        n_rows,
    )


def filter_samples_by_trials(
    samples: DataFrame, trials: DataFrame, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Keep the samples belonging to ``trials``, using ``n_samples`` to decide how widely to split a skewed trial."""
    trial_lookup = materialize_lookup(
        trials.selectExpr(*cols.trial_key, "n_samples AS load")
    )
    return skew_aware_join(
        samples, trial_lookup, cols.trial_key, F.col(cols.time), "left_semi"
    )


def find_first_shifts(
    samples: DataFrame,
    keys: Sequence[str],
    max_start_ms: int = MAX_START_MS,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
    **extra_aggs: str,
) -> DataFrame:
    """Find each trial's first gaze shift: the starting AOI, when gaze leaves it, and when it reaches the other AOI.

    ``start_look`` is 'away' if the earliest samples conflict or occur at ``max_start_ms`` or later.
    ``direct`` is true if gaze never returned to the starting AOI between leaving and arriving. It is NULL,
    as are ``latency_ms`` and ``arrival_ms``, if there is no starting AOI or no arrival. The samples must be
    filtered to a time window, which bounds the collected sets of timestamps. ``extra_aggs`` are additional
    aggregate expressions to include in the result.
    """
    first_aoi, second_aoi = cols.aois
    state = f"""CASE WHEN {first_aoi}_look AND NOT {second_aoi}_look THEN {literal(first_aoi)}
                     WHEN {second_aoi}_look AND NOT {first_aoi}_look THEN {literal(second_aoi)} ELSE 'away' END"""
    look_time_aggs = {
        f"on_{aoi}": f"collect_set(IF(state = {literal(aoi)}, {cols.time}, NULL))"
        for aoi in cols.aois
    }
    trials = summarize(
        derive(samples, state=state),
        keys,
        **look_time_aggs,
        first_away=f"min(IF(state = 'away', {cols.time}, NULL))",
        opening=f"min(struct({cols.time} AS ms, state))",
        **extra_aggs,
    )
    starts_on_first = f"opening.state = {literal(first_aoi)}"
    trials = derive(
        trials,
        stays=f"IF({starts_on_first}, on_{first_aoi}, on_{second_aoi})",
        arrives=f"array_min(IF({starts_on_first}, on_{second_aoi}, on_{first_aoi}))",
    )
    trials = derive(trials, leaves="least(arrives, first_away)")
    is_start_ambiguous = f"leaves <=> opening.ms OR opening.ms >= {max_start_ms}"
    has_shift = "start_look != 'away' AND arrives IS NOT NULL"
    return derive(
        trials, start_look=f"IF({is_start_ambiguous}, 'away', opening.state)"
    ).selectExpr(
        *keys,
        "start_look",
        f"IF({has_shift}, leaves, NULL) AS latency_ms",
        f"IF({has_shift}, arrives, NULL) AS arrival_ms",
        f"IF({has_shift}, NOT exists(stays, ms -> ms > leaves AND ms < arrives), NULL) AS direct",
        *extra_aggs,
    )


def add_proportion_transforms(
    df: DataFrame, hits_col: str, total_col: str
) -> DataFrame:
    """Add ``prop`` and its transforms for modelling, all NULL where ``total_col`` is 0.

    ``elog`` is the empirical logit, ``weight`` its inverse variance and ``arcsine`` the arcsine square
    root transform. ``logit_adjusted`` first clamps 0 and 1 inward by half the smallest distance between
    either bound and any other proportion in the table. ``df`` is scanned twice.
    """
    smoothed_hits = f"({hits_col} + 0.5D)"
    smoothed_misses = f"({total_col} - {hits_col} + 0.5D)"
    proportions = derive(df, prop=f"try_divide({hits_col}, {total_col})")
    margin = proportions.filter("prop > 0 AND prop < 1").selectExpr(
        "min(least(prop, 1 - prop)) / 2"
    )
    clamped = "least(greatest(prop, margin), 1 - margin)"
    return derive(
        derive(proportions, margin=margin.scalar()),
        elog=f"IF({total_col} > 0, ln({smoothed_hits} / {smoothed_misses}), NULL)",
        weight=f"IF({total_col} > 0, 1 / (1 / {smoothed_hits} + 1 / {smoothed_misses}), NULL)",
        logit_adjusted=f"IF({total_col} > 0 AND margin > 0, ln({clamped} / (1 - {clamped})), NULL)",
        arcsine="asin(sqrt(prop))",
    ).drop("margin")


def compute_aoi_proportions(
    counts: DataFrame, keys: Sequence[str], cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Return one row per group and ``aoi``, with the looking proportion and its transforms."""
    stack_args = ", ".join(f"{literal(aoi)}, n_{aoi}" for aoi in cols.aois)
    unpivoted = counts.selectExpr(
        *keys,
        f"stack({len(cols.aois)}, {stack_args}) AS (aoi, samples_in_aoi)",
        "n_samples - n_lost AS samples_total",
    )
    return add_proportion_transforms(unpivoted, "samples_in_aoi", "samples_total")


def get_score_columns(level: str, n_per_condition: int) -> list[str]:
    """Return the column names that ``pivot_scores`` produces for one condition."""
    return [f"{level.lower()}_{ordinal}" for ordinal in range(1, n_per_condition + 1)]


def pivot_scores(
    trials: DataFrame,
    ordinal_col: str,
    n_per_condition: int,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
) -> DataFrame:
    """Pivot ``prop`` to one column per condition and ordinal, with NULL for dropped trials.

    ``n_extra`` counts the trials beyond the design's ``n_per_condition``, which have no column.
    """
    pivot_aggs = {
        name: f"max(IF({cols.condition} = {literal(level)} AND {ordinal_col} = {ordinal}, prop, NULL))"
        for level in cols.conditions
        for ordinal, name in enumerate(
            get_score_columns(level, n_per_condition), start=1
        )
    }
    n_extra_sql = f"count_if({ordinal_col} > {n_per_condition})"
    return summarize(trials, cols.participant, **pivot_aggs, n_extra=n_extra_sql)
