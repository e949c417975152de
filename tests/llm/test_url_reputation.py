"""Tests for URL reputation scoring. All URLs and pages are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gazeframe.llm import queries
from gazeframe.llm.url_reputation import classify_urls, beta_lower_bound
from gazeframe.llm.urls import SuffixRules, extract_domain_and_suffix
from tests.llm.support import (
    NO_BROADCAST_CONF,
    assert_no_python_udfs,
    collect_sorted,
    with_colliding_columns,
)
from tests.support import settings


def score_urls(spark, labelled_urls, rules=()):
    rows = [(i, *row) for i, row in enumerate(labelled_urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    return collect_sorted(
        classify_urls(with_colliding_columns(pages), F.col("bad"), rules), "page_id"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "x" * 500_000
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/#a": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "x://É.org/fr/\ny://z": ("É.org", "/fr/\ny://z", "org/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        f"://net{long_path}": ("net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[1:5]
        for row in score_urls(spark, [(url, None) for url in cases], queries.URL_RULES)
    ] == [*cases.values()]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages = spark.createDataFrame(
        [(None, "http://a.test/")] * 2, "page_id long, url string"
    )
    assert [
        (row.page_id, row.n_rated)
        for row in classify_urls(pages, F.lit(False)).collect()
    ] == [(None, 2)] * 2
    assert score_urls(spark, []) == []


def test_extracts_domain_and_suffix(spark):
    cases = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "me@www.example.com.:8080": ("example.com", "com"),
        "192.0.2.1": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
        "www.school.co.id": ("school.co.id", "co.id"),
        "www.co.test": ("co.test", "test"),
        "docs.someone.github.io": ("someone.github.io", "github.io"),
        "github.io": ("github.io", "github.io"),
        "a.b.c.kobe.jp": ("b.c.kobe.jp", "c.kobe.jp"),
        "www.city.kobe.jp": ("city.kobe.jp", "kobe.jp"),
        "a.shop.any.ck": ("shop.any.ck", "any.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(host,) for host in cases], "host string")
    assert hosts.select(*extract_domain_and_suffix(F.col("host"))).collect() == [
        *cases.values()
    ]


def test_custom_suffix_list_replaces_default_rules(spark, tmp_path):
    suffix_list = (
        "// made up\n\ntest\n*.deep.test  a note\n!own.deep.test\nbücher.test\n"
    )
    (tmp_path / "list.dat").write_text(suffix_list, "utf-8")
    rules = SuffixRules.from_list(spark, str(tmp_path / "list.dat"))
    cases = {
        "a.b.c.deep.test": "b.c.deep.test",
        "a.own.deep.test": "own.deep.test",
        "a.b.bücher.test": "b.bücher.test",
        "a.b.xn--bcher-kva.test": "b.xn--bcher-kva.test",
        "school.co.id": "co.id",
    }
    hosts = spark.createDataFrame([(host,) for host in cases], "host string")
    assert [
        row[0]
        for row in hosts.select(
            *extract_domain_and_suffix(F.col("host"), rules)
        ).collect()
    ] == [*cases.values()]


def reference_posteriors(crawl):
    """Compute each host's Beta posterior (alpha, beta) hierarchically: global, suffix, domain, then host."""
    labels = [bad for _, bad in crawl if bad is not None]
    posteriors = {
        host: (sum(labels) + 1, len(labels) - sum(labels) + 1) for host, _ in crawl
    }
    for depth in (1, 2, 99):
        host_to_group = {
            host: ".".join(host.split(".")[-depth:]) for host in posteriors
        }
        n = Counter(host_to_group[host] for host, bad in crawl if bad is not None)
        n_bad = Counter(host_to_group[host] for host, bad in crawl if bad)
        parents = {group: posteriors[host] for host, group in host_to_group.items()}
        n_rest = {g: alpha + beta - n[g] for g, (alpha, beta) in parents.items()}
        mean = {
            g: min(max((alpha - n_bad[g]) / n_rest[g], 0.001), 0.999)
            for g, (alpha, _) in parents.items()
        }
        eligible_groups = [g for g in parents if n[g] > 1]
        excess = sum(
            (n_bad[g] - n[g] * mean[g]) ** 2 / (n[g] * mean[g] * (1 - mean[g])) - 1
            for g in eligible_groups
        )
        correlation = max(excess / sum(n[g] - 1 for g in eligible_groups), 1 / 1001)
        for host, g in host_to_group.items():
            prior_strength = min(max(1 / correlation - 1, 1), n_rest[g])
            posteriors[host] = (
                prior_strength * mean[g] + n_bad[g],
                prior_strength * (1 - mean[g]) + n[g] - n_bad[g],
            )
    return posteriors


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_posteriors_and_verdicts_match_reference(spark, conf):
    rng, crawl = random.Random(34), []
    for suffix in range(5):
        suffix_rate = rng.uniform(0.1, 0.6)
        for domain in range(rng.randint(1, 8)):
            domain_rate = rng.betavariate(6 * suffix_rate, 6 * (1 - suffix_rate))
            for host in range(rng.randint(1, 6)):
                rate = rng.betavariate(20 * domain_rate, 20 * (1 - domain_rate))
                labels = (
                    rng.random() < rate if rng.random() < 0.8 else None
                    for _ in range(rng.choice([1, 3, 60]))
                )
                crawl += [
                    (f"h{host}.d{domain}.test{suffix}", label) for label in labels
                ]
    with settings(spark, conf):
        rows = score_urls(spark, [(f"http://{host}/", bad) for host, bad in crawl])
    posteriors, z = reference_posteriors(crawl), 1.645
    for row, (host, _) in zip(rows, crawl, strict=True):
        n, rate = sum(posteriors[host]), posteriors[host][0] / sum(posteriors[host])
        bound = (
            rate
            + z * z / (2 * n)
            - z * math.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
        ) / (1 + z * z / n)
        assert (row.bad_rate, row.bad_rate_lower) == pytest.approx(
            (rate, bound), rel=1e-9
        )
        assert row.verdict == ("block" if bound > 0.4 else "allow")
    assert {row.verdict for row in rows} == {"allow", "block"}


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_small_samples_shrink_to_domain_prior_and_large_samples_override_it(
    spark, conf
):
    rng = random.Random(11)
    rates = {
        "spam.test": 0.9,
        "fine.test": 0.05,
        "nice.test": 0.05,
        "calm.example": 0.05,
    }
    crawl = [
        (f"h{i % 300}.{domain}", rng.random() < rate)
        for domain, rate in rates.items()
        for i in range(6000)
    ]
    crawl += [
        ("new.spam.test", None),
        ("new.fine.test", None),
        ("unlucky.fine.test", True),
    ]
    crawl += [("hacked.fine.test", True)] * 40 + [("honest.spam.test", False)] * 40
    with settings(spark, conf):
        hosts = {
            row.host: row
            for row in score_urls(
                spark, [(f"http://{host}/", bad) for host, bad in crawl]
            )
        }
    blocked = {host for host, row in hosts.items() if row.verdict == "block"}
    assert blocked == {f"h{i}.spam.test" for i in range(300)} | {
        "new.spam.test",
        "hacked.fine.test",
    }
    assert hosts["new.fine.test"].bad_rate < hosts["unlucky.fine.test"].bad_rate < 0.4
    assert (hosts["hacked.fine.test"].n_rated, hosts["hacked.fine.test"].n_bad) == (
        40,
        40,
    )


@pytest.mark.parametrize(("alpha", "beta"), [(3.0, 3.0), (20.0, 5.0), (8.0, 90.0)])
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    bound = (
        spark.range(1)
        .select(beta_lower_bound(F.lit(alpha), F.lit(beta), 1.645))
        .first()[0]
    )
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05),
        abs=0.035,
    )


def test_reputation_blocks_only_spam_hosts_in_sample_crawl(spark, study, corpus):
    classified_df = queries.url_filter(spark, study)
    rows = collect_sorted(classified_df, "page_id")
    assert_no_python_udfs(classified_df)
    assert [row.page_id for row in rows] == [
        page["page_id"] for page in corpus["pages"]
    ]
    blocked = {row.host for row in rows if row.rule is None and row.verdict == "block"}
    assert blocked and all(re.search("casino|bets|pills", host) for host in blocked)
