"""Survival analysis of right-censored trials: Kaplan-Meier curves and Cox hazard ratios.

A table of *spells* has one row per trial: ``time_ms`` is the event or censoring time, and ``ended`` is true if
the event occurred. Spells are first counted per time, map-side. Times must be integer milliseconds within a
bounded window, which limits the size of the aggregate regardless of the number of trials.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import derive, over, summarize

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"

# The bound covers any finite estimate from counts that fit in a long; the step count reaches double precision.
_MAX_LOG_RATIO = 100
_BISECTION_STEPS = 64


def _at_risk_sql(exit_count: str, keys: Sequence[str]) -> str:
    return f"sum({exit_count}) {over(keys)} - sum({exit_count}) {over(keys, ['time_ms'], _CUMULATIVE_FRAME)} + ({exit_count})"


def kaplan_meier(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_at_risk``, ``n_events``, ``n_censored``, ``survival`` and Greenwood's ``se`` per group and time.

    A spell is still at risk at its censoring time. ``se`` is NULL where survival is 0.
    """
    counts_by_time = summarize(
        spells,
        [*keys, "time_ms"],
        n_events="count_if(ended)",
        n_censored="count_if(NOT ended)",
    )
    cumulative_window = over(keys, ["time_ms"], _CUMULATIVE_FRAME)
    curves = derive(
        derive(counts_by_time, n_at_risk=_at_risk_sql("n_events + n_censored", keys)),
        survival=f"IF(n_events = n_at_risk, 0D, exp(sum(log1p(-n_events / n_at_risk)) {cumulative_window}))",
        spread=f"sum(try_divide(n_events / n_at_risk, n_at_risk - n_events)) {cumulative_window}",
    )
    se = "IF(n_events < n_at_risk, survival * sqrt(spread), NULL) AS se"
    return curves.selectExpr(
        *keys, "time_ms", "n_at_risk", "n_events", "n_censored", "survival", se
    )


def _treated_probability_sql(risk_set: str, log_ratio: str) -> str:
    """Return SQL for the probability that an event in a risk set occurs in the treated arm."""
    return f"{risk_set}.treated * exp({log_ratio}) / ({risk_set}.treated * exp({log_ratio}) + {risk_set}.control)"


def _build_risk_sets(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count exiting spells (``load``) and each arm's ``events`` and spells ``at_risk`` per group and time."""
    counts_by_time = summarize(
        spells,
        [*keys, "time_ms"],
        load="count(*)",
        n_treated="sum(treated)",
        events="named_struct('treated', count_if(ended AND treated = 1), 'control', count_if(ended AND treated = 0))",
    )
    treated_at_risk = _at_risk_sql("n_treated", keys)
    control_at_risk = _at_risk_sql("load - n_treated", keys)
    return derive(
        counts_by_time,
        at_risk=f"named_struct('treated', {treated_at_risk}, 'control', {control_at_risk})",
    ).drop("n_treated")


def _add_log_hazard_ratio(risk_sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the ``log_hazard_ratio`` that maximizes the partial likelihood, dropping groups with no finite maximum.

    A finite maximum requires an event in each arm while the other is at risk. The score function then has one root.
    """
    groups = summarize(
        risk_sets,
        by,
        sets=f"collect_list(struct({', '.join(risk_sets.drop(*by).columns)}))",
        has_peak="""bool_or(events.treated > 0 AND at_risk.control > 0)
                    AND bool_or(events.control > 0 AND at_risk.treated > 0)""",
    )
    expected_events = f"(s.events.treated + s.events.control) * {_treated_probability_sql('s.at_risk', 'guess')}"
    score = f"aggregate(sets, 0D, (total, s) -> total + (s.events.treated - {expected_events}))"
    bisection_step = (
        f"(guess, i) -> guess + sign({score}) * {_MAX_LOG_RATIO} / pow(2, i)"
    )
    root = f"aggregate(sequence(1, {_BISECTION_STEPS}), 0D, {bisection_step})"
    estimates = groups.filter("has_peak").selectExpr(
        *by, "sets", f"explode(array({root})) AS log_hazard_ratio"
    )
    return estimates.selectExpr(*by, "log_hazard_ratio", "inline(sets)")


def estimate_hazard_ratios(
    spells: DataFrame,
    is_treated: str,
    by: Sequence[str],
    strata: Sequence[str],
    cluster_keys: Sequence[str],
) -> DataFrame:
    """Estimate the Cox ``log_hazard_ratio`` of spells matching the SQL predicate ``is_treated``, per ``by`` group.

    Each stratum has its own baseline hazard, and ties use Breslow's method. ``log_hazard_se`` is the sandwich
    estimate from score residuals summed by ``cluster_keys`` (Lin and Wei 1989, JASA 84). Groups without a
    unique finite estimate are omitted. ``spells`` is read twice, and its keys must not be NULL.
    """
    keys = [*by, *strata]
    spells = derive(spells, treated=f"int({is_treated})")
    fitted_df = derive(
        _add_log_hazard_ratio(_build_risk_sets(spells, keys), by),
        share=_treated_probability_sql("at_risk", "log_hazard_ratio"),
        n_events="events.treated + events.control",
        hazard="(events.treated + events.control) / (at_risk.treated * exp(log_hazard_ratio) + at_risk.control)",
    )
    cumulative_window = over(keys, ["time_ms"], _CUMULATIVE_FRAME)
    baseline_hazards = fitted_df.selectExpr(
        *keys,
        "time_ms",
        "load",
        "log_hazard_ratio",
        "share",
        f"sum(hazard) {cumulative_window} AS hazard_so_far",
        f"sum(hazard * share) {cumulative_window} AS treated_hazard_so_far",
        f"sum(n_events * share * (1 - share)) {over(by)} AS information",
    )
    joined_df = skew_aware_join(
        spells,
        materialize_lookup(baseline_hazards),
        [*keys, "time_ms"],
        F.struct(*cluster_keys),
        "inner",
    )
    expected_score = "exp(log_hazard_ratio * treated) * (treated * hazard_so_far - treated_hazard_so_far)"
    fit_cols = [*by, "log_hazard_ratio", "information"]
    score_residual = f"IF(ended, treated - share, 0) - {expected_score}"
    cluster_scores = summarize(
        joined_df,
        list(dict.fromkeys([*fit_cols, *cluster_keys])),
        score=f"sum({score_residual})",
    )
    return summarize(
        cluster_scores, fit_cols, log_hazard_se="sqrt(sum(score * score)) / information"
    ).drop("information")
