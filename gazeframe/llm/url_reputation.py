"""URL filtering by explicit rules, falling back to host reputation.

Reputation is a hierarchical empirical Bayes model. A host's bad-page rate has a beta prior centred on
the rest of its registered domain. A domain's prior is centred on the rest of its public suffix, and a
suffix's prior on the overall crawl. The shrinkage strength at each level is estimated from the data.
A host is blocked only if the lower bound of its posterior exceeds the threshold, so a few bad pages
are not enough to block a host whose domain and suffix have a good reputation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.urls import SuffixRules, extract_domain_and_suffix, split_url
from gazeframe.operators.groups import MaterializedTable, measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of gambling, pharmacy and loan spam sites.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "viagra",
)

# Bounds on the prior strength, as a pseudo-count of pages.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationRules:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` by ``z`` standard errors."""

    max_bad_rate: float = 0.4
    z: float = 1.645
    suffixes: SuffixRules = SuffixRules()


def has_spam_host(url: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Check whether a URL's host contains a spam keyword as a whole word. This catches spam with fluent text."""
    return F.arrays_overlap(
        F.split(split_url(url)[0], "[^a-z]+"), F.lit(list(spam_words))
    )


def _aggregate_host_counts(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(
        F.count("*").alias("load"),
        F.sum("n_rated").alias("n_rated"),
        F.sum("n_bad").alias("n_bad"),
    )


def _apply_shrinkage(groups: DataFrame, key: str) -> MaterializedTable:
    """Replace the parent's posterior (``alpha``, ``beta``) with each group's own posterior.

    The prior mean excludes the group's own pages to avoid double counting. The prior strength is
    estimated by the method of moments: given an intra-group correlation of ``1 / (strength + 1)``,
    a group's expected squared Pearson residual is ``1 + (n - 1) * correlation``. The strength is
    capped at the sample size behind the prior mean, so an unlabelled crawl blocks nothing.
    """
    n = F.col("n_rated")
    n_bad = F.col("n_bad")
    mean = F.col("prior_mean")
    n_rest = F.col("alpha") + F.col("beta") - n
    rest_bad_rate = (F.col("alpha") - n_bad) / n_rest
    groups = groups.withColumn(
        "prior_mean", F.least(F.greatest(rest_bad_rate, F.lit(0.001)), F.lit(0.999))
    )
    overdispersion = F.when(
        n > 1, (n_bad - n * mean) ** 2 / (n * mean * (1 - mean)) - 1
    )
    materialized = measure(
        groups.withColumn("excess", overdispersion),
        correlation="coalesce(sum(excess) / sum(if(n_rated > 1, n_rated - 1, NULL)), 0)",
    )
    correlation = max(materialized.facts["correlation"], 1 / (_MAX_STRENGTH + 1))
    strength = F.least(F.lit(max(1 / correlation - 1, _MIN_STRENGTH)), n_rest)
    alpha = strength * mean + n_bad
    beta = strength * (1 - mean) + n - n_bad
    return materialize_lookup(
        materialized.df.select(
            key, "load", n, n_bad, alpha.alias("alpha"), beta.alias("beta")
        )
    )


def compute_host_posteriors(
    pages: DataFrame, suffixes: SuffixRules = SuffixRules()
) -> MaterializedTable:
    """Compute the beta posterior (``alpha``, ``beta``) of each ``host`` from the nullable boolean ``bad`` column."""
    domain, suffix = extract_domain_and_suffix(F.col("host"), suffixes)
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("load"),
        F.count("bad").alias("n_rated"),
        F.count_if("bad").alias("n_bad"),
    )
    hosts = measure(
        hosts.withColumns({"domain": domain, "suffix": suffix}),
        alpha="coalesce(sum(n_bad), 0) + 1D",
        beta="coalesce(sum(n_rated - n_bad), 0) + 1D",
    )
    domains = materialize(_aggregate_host_counts(hosts.df, "domain", "suffix"))
    global_posterior = {name: F.lit(value) for name, value in hosts.facts.items()}
    by_suffix = _apply_shrinkage(
        _aggregate_host_counts(domains, "suffix").withColumns(global_posterior),
        "suffix",
    )

    def shrink_level(
        parents: MaterializedTable, parent_key: str, groups: DataFrame, key: str
    ) -> MaterializedTable:
        group_counts = groups.select(
            key, parent_key, F.struct("load", "n_rated", "n_bad").alias("own")
        )
        joined = skew_aware_join(group_counts, parents, parent_key, F.col(key))
        return _apply_shrinkage(joined.select(key, "own.*", "alpha", "beta"), key)

    return shrink_level(
        shrink_level(by_suffix, "suffix", domains, "domain"), "domain", hosts.df, "host"
    )


def beta_lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Return the Wilson approximation of the beta quantile ``z`` standard errors below the mean."""
    n = alpha + beta
    return (alpha + z**2 / 2 - z * F.sqrt(alpha * beta / n + z**2 / 4)) / (n + z**2)


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    reputation: ReputationRules = ReputationRules(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked. ``is_bad`` is the page label, or NULL if unlabelled.

    Returns only the id and these columns: ``host``, ``path``, ``rule`` (the longest match, with ties going
    to the first listed, or NULL if none matches), ``verdict``, and the host's ``n_rated``, ``n_bad``,
    posterior ``bad_rate`` and ``bad_rate_lower``. An unlabelled host inherits its domain's reputation.

    URLs that are NULL or lack ``://`` get an empty host and path, and share one reputation. URLs and the
    inputs of ``is_bad``, such as very long HTML, are read once, in full, before any shuffle. Duplicate rows
    and rows with NULL ids are all counted and returned. All other input columns are dropped, whatever
    their names. Empty input produces an empty result.
    """
    host, path = split_url(text_or_empty(url_column))
    urls = materialize(
        pages.select(
            F.col(id_column).alias("id"),
            host.alias("host"),
            path.alias("path"),
            is_bad.alias("bad"),
        )
    )
    scored = skew_aware_join(
        urls,
        compute_host_posteriors(urls, reputation.suffixes),
        "host",
        F.struct("id", "path"),
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    lower_bound = beta_lower_bound(alpha, beta, reputation.z)
    rule = _match_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(lower_bound > reputation.max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "n_rated",
        "n_bad",
        (alpha / (alpha + beta)).alias("bad_rate"),
        lower_bound.alias("bad_rate_lower"),
    )
