"""Participant rosters: inclusion, exclusion reasons and language background."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.numbers import finite_or_null, try_parse_number
from gazeframe.functions.quoting import literal
from gazeframe.functions.text import recode
from gazeframe.operators.tables import derive, union_with_label, summarize

# Both sites' rosters share these columns; '_o' stands for the language other than English.
ROSTER_COLUMNS = (
    "study_id",
    "gender",
    "age_years",
    "study_language",
    "prof_eng",
    "prof_o",
    "aoa_en",
    "aoa_o",
    "child_dom_lang",
    "study_lang_dom",
    "vocab_dom",
    "vocab_non_dom",
    "vocab_total",
    "lang_mix",
    "edu_years",
    "ethnicity",
)

# Study language for each presentation order at the coded site.
ORDER_LANGUAGES = {"E1": "English", "E2": "English", "S1": "Spanish", "S2": "Spanish"}


def dominant_language(*criteria: Mapping[str, str]) -> Column:
    """Return the language with the higher score on the first criterion where the scores differ.

    Each criterion maps both languages to their score columns. A tie or a missing score falls
    through to the next criterion; the result is NULL if none remain.
    """
    cases = []
    for criterion in criteria:
        (language_a, score_a), (language_b, score_b) = criterion.items()
        cases.append(f"WHEN {score_a} > {score_b} THEN {literal(language_a)}")
        cases.append(f"WHEN {score_a} < {score_b} THEN {literal(language_b)}")
    return F.expr(f"CASE {' '.join(cases)} END")


def vocabulary_by_dominance(
    df: DataFrame, vocabularies: Mapping[str, str]
) -> DataFrame:
    """Derive ``vocab_dom`` and ``vocab_non_dom`` from two languages' vocabulary columns."""
    (language_a, vocab_a), (language_b, vocab_b) = vocabularies.items()

    def build_case_sql(value_if_a: str, value_if_b: str) -> str:
        return f"""double(CASE child_dom_lang WHEN {literal(language_a)} THEN {value_if_a}
                                              WHEN {literal(language_b)} THEN {value_if_b} END)"""

    return derive(
        df,
        vocab_dom=build_case_sql(vocab_a, vocab_b),
        vocab_non_dom=build_case_sql(vocab_b, vocab_a),
    )


def language_match(unknown: str | None = None) -> Column:
    """Return 'dom' if the study and dominant languages match, 'non' if not, or ``unknown`` if either is NULL."""
    return recode(
        "study_language = child_dom_lang", {True: "dom", False: "non"}, unknown
    )


def build_tracked_roster(subjects: DataFrame) -> DataFrame:
    """Return the tracked site's included participants. This site treats unknown dominance as 'non'."""
    return (
        derive(
            subjects.filter("keeper = 1"),
            age_years=finite_or_null("age_years"),
            prof_eng=finite_or_null("prof_eng"),
            prof_o=finite_or_null("prof_fr"),
            aoa_o="aoa_fr",
            study_lang_dom=language_match(unknown="non"),
            vocab_total="double(vocab_total)",
        )
        .transform(
            vocabulary_by_dominance, {"English": "vocab_eng", "French": "vocab_fr"}
        )
        .select(*ROSTER_COLUMNS)
    )


def get_latest_decisions(
    decisions: DataFrame, weight: str = "1", **extra_aggs: str
) -> DataFrame:
    """Return each participant's latest decision, breaking ties by the highest ``decision_id``.

    ``n_decisions`` sums ``weight``, so that pre-aggregated rows can be merged.
    ``extra_aggs`` are additional SQL aggregates.
    """
    return summarize(
        decisions,
        ["study_id"],
        latest="max(struct(decided_at, decision_id, keeper, reason))",
        n_decisions=f"sum({weight})",
        **extra_aggs,
    ).select("study_id", "latest.*", "n_decisions", *extra_aggs)


def build_coded_roster(
    subjects: DataFrame, scores: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the coded site's included participants from its master list, score sheet and decision log.

    Duplicate score sheet entries resolve to the highest score in each language. Dominance is
    based on comprehension, falling back to vocabulary when those scores are tied or missing.
    """
    included_df = get_latest_decisions(decisions).filter("keeper = 'Y'")
    best_scores = summarize(
        scores.withColumnRenamed("subj_id", "study_id"),
        ["study_id"],
        prof_eng=F.max(finite_or_null("comp_e")),
        prof_o=F.max(finite_or_null("comp_s")),
    )
    comprehension_cols = {"English": "prof_eng", "Spanish": "prof_o"}
    vocabulary_cols = {"English": "words_eng", "Spanish": "words_sp"}
    roster = derive(
        subjects.join(included_df, "study_id", "left_semi").join(
            best_scores, "study_id", "left"
        ),
        gender=recode("gender", {"F": "female"}, default="male"),
        age_years=finite_or_null("age_years"),
        study_language=recode("order_code", ORDER_LANGUAGES),
        aoa_en="age_exp_e",
        aoa_o="age_exp_s",
        words_eng=try_parse_number("vocab_eng"),
        words_sp=try_parse_number("vocab_sp"),
    )
    return (
        derive(
            roster,
            child_dom_lang=dominant_language(comprehension_cols, vocabulary_cols),
        )
        .transform(vocabulary_by_dominance, vocabulary_cols)
        .transform(
            derive, study_lang_dom=language_match(), vocab_total="words_eng + words_sp"
        )
        .select(*ROSTER_COLUMNS)
    )


def tracked_exclusions(subjects: DataFrame) -> DataFrame:
    """Count the tracked site's excluded participants per reason as ``n``, ignoring pilots."""
    excluded_df = subjects.filter("study_group = 'main' AND keeper = 0")
    return summarize(derive(excluded_df, reason="exclusion"), ["reason"], n="count(*)")


def coded_exclusions(subjects: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count currently excluded participants on the coded site's master list per reason as ``n``."""
    excluded_df = get_latest_decisions(decisions).filter("keeper = 'N'")
    return summarize(
        excluded_df.join(subjects, "study_id", "left_semi"), ["reason"], n="count(*)"
    )


def merge_site_counts(counts_by_site: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Pivot the sites' counts ``n`` into ``n_<site>`` columns and sum them as ``n_total``.

    A key missing from a site gets a count of 0 there. NULL keys are grouped together across sites.
    """
    site_aggs = {
        f"n_{site}": f"sum(IF(site = {literal(site)}, n, 0))" for site in counts_by_site
    }
    return summarize(
        union_with_label("site", counts_by_site), [key], **site_aggs, n_total="sum(n)"
    )
