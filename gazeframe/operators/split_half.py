"""Split-half reliability over many random splits (Parsons, Kruijt and Fox 2019).

Unlike an ICC, it also applies to the condition differences used in covariate analyses. Adjacent trials in a
session are paired, and each split randomly assigns one trial per pair to each half. This balances the halves
for size and fatigue, and no task needs all of a participant's trials.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.design import DEFAULT_GAZE_COLUMNS, GazeColumns
from gazeframe.functions.quoting import sql_identifiers, literal
from gazeframe.operators.groups import add_running_total
from gazeframe.operators.regression import fit_simple_regression
from gazeframe.operators.tables import derive, summarize

N_SPLITS = 200


def assign_random_halves(
    trials: DataFrame,
    value: str,
    n_splits: int = N_SPLITS,
    cols: GazeColumns = DEFAULT_GAZE_COLUMNS,
    lopsided: bool = False,
) -> DataFrame:
    """Replicate each trial that has a ``value`` once per ``split`` and assign it to ``half`` 0 or 1.

    The assignment depends only on the trial keys. Set ``lopsided`` to handle skew from participants with many trials.
    """
    if n_splits < 1:
        raise ValueError("n_splits must be at least 1")
    partition_keys = [*cols.participant, cols.condition]
    scored_trials = trials.select(*partition_keys, cols.trial, value).dropna(
        subset=[value]
    )
    numbered_trials = add_running_total(
        scored_trials, partition_keys, [cols.trial], "_number", split=lopsided
    )
    pair_hash = (
        f"xxhash64({sql_identifiers(partition_keys)}, (_number + 1) div 2, split)"
    )
    replicated_trials = derive(
        numbered_trials, split=f"explode(sequence(1, {n_splits}))"
    )
    return derive(replicated_trials, half=f"int(({pair_hash} ^ _number) & 1)").drop(
        "_number"
    )


def score_halves(
    assigned_trials: DataFrame, value: str, cols: GazeColumns = DEFAULT_GAZE_COLUMNS
) -> DataFrame:
    """Compute the means ``one_half`` and ``other_half`` per participant, ``split`` and ``measure``.

    The measures are the individual conditions and the first condition minus each of the others.
    """
    half_means = {
        level: [
            f"avg(IF({cols.condition} = {literal(level)} AND half = {half}, {value}, NULL))"
            for half in (0, 1)
        ]
        for level in cols.conditions
    }
    first, *others = cols.conditions
    for other in others:
        half_means[f"{first} - {other}"] = [
            f"{a} - {b}"
            for a, b in zip(half_means[first], half_means[other], strict=True)
        ]
    score_structs = (
        f"struct({literal(measure)} AS measure, {a} AS one_half, {b} AS other_half)"
        for measure, (a, b) in half_means.items()
    )
    scores = summarize(
        assigned_trials,
        [*cols.participant, "split"],
        scores=f"array({', '.join(score_structs)})",
    )
    return scores.selectExpr(*cols.participant, "split", "inline(scores)")


def correlate_halves(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean split-half ``correlation`` and Spearman-Brown ``reliability`` per ``measure``.

    ``split_low`` and ``split_high`` bound the central 95% of the splits' reliabilities. The correction uses the
    absolute correlation in its denominator to stay within [-1, 1]. Participants with an empty half are excluded,
    as are measures with no data. ``n_splits`` counts the splits in which both halves have nonzero variance.
    """

    def apply_spearman_brown(correlation: str) -> str:
        return f"2 * {correlation} / (1 + abs({correlation}))"

    return summarize(
        fit_simple_regression(
            scores, "one_half", "other_half", [*by, "measure", "split"]
        ),
        [*by, "measure"],
        n_participants="max(n)",
        n_splits="count(correlation)",
        reliability=apply_spearman_brown("avg(correlation)"),
        split_low=apply_spearman_brown("percentile(correlation, 0.025)"),
        split_high=apply_spearman_brown("percentile(correlation, 0.975)"),
        correlation="avg(correlation)",
    )
