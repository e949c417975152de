"""URL parsing: extract the host and path, and a host's registered domain and public suffix."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gazeframe.llm.columns import ascii_lower

# Second-level labels under which country-code TLDs commonly register domains, as in co.id or gob.mx.
COUNTRY_REGISTRIES = (
    "ac",
    "co",
    "com",
    "ed",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "govt",
    "gv",
    "ltd",
    "mil",
    "ne",
    "net",
    "nom",
    "or",
    "org",
    "plc",
    "sch",
)

# Rules in Public Suffix List syntax: other registries, wildcards with their exceptions, and
# hosting platforms whose subdomains have different owners.
SUFFIX_RULES = (
    "asn.au",
    "id.au",
    "gc.ca",
    "qc.ca",
    "on.ca",
    "bc.ca",
    "asso.fr",
    "my.id",
    "web.id",
    "biz.id",
    "firm.in",
    "gen.in",
    "ad.jp",
    "gr.jp",
    "lg.jp",
    "pe.kr",
    "re.kr",
    "school.nz",
    "waw.pl",
    "in.th",
    "gen.tr",
    "idv.tw",
    "in.ua",
    "kiev.ua",
    "me.uk",
    "nhs.uk",
    "police.uk",
    "*.bd",
    "*.ck",
    "!www.ck",
    "*.er",
    "*.fk",
    "*.jm",
    "*.kh",
    "*.mm",
    "*.np",
    "*.pg",
    "*.nom.br",
    "*.sch.uk",
    "*.kawasaki.jp",
    "!city.kawasaki.jp",
    "*.kitakyushu.jp",
    "!city.kitakyushu.jp",
    "*.kobe.jp",
    "!city.kobe.jp",
    "*.nagoya.jp",
    "!city.nagoya.jp",
    "*.sapporo.jp",
    "!city.sapporo.jp",
    "*.sendai.jp",
    "!city.sendai.jp",
    "*.yokohama.jp",
    "!city.yokohama.jp",
    "*.compute.amazonaws.com",
    "s3.amazonaws.com",
    "appspot.com",
    "azurewebsites.net",
    "bitbucket.io",
    "blogspot.com",
    "cloudfront.net",
    "duckdns.org",
    "dyndns.org",
    "eu.org",
    "firebaseapp.com",
    "fly.dev",
    "github.io",
    "githubusercontent.com",
    "gitlab.io",
    "herokuapp.com",
    "myshopify.com",
    "netlify.app",
    "onrender.com",
    "pages.dev",
    "readthedocs.io",
    "uk.com",
    "us.com",
    "vercel.app",
    "web.app",
    "webflow.io",
    "wixsite.com",
    "workers.dev",
)


@dataclass(frozen=True)
class SuffixRules:
    """Rules for determining a host's public suffix. Every top-level domain is a public suffix.

    A plain rule names a suffix, ``*.name`` matches any label directly before ``name``, and ``!name`` exempts a
    domain from a wildcard. Exceptions take precedence; otherwise the longest matching rule applies. Each label
    in ``country_registries`` forms a suffix with any two-letter TLD.
    """

    rules: Sequence[str] = SUFFIX_RULES
    country_registries: Sequence[str] = COUNTRY_REGISTRIES

    @classmethod
    def from_list(cls, spark: SparkSession, path: str) -> Self:
        """Load the rules of a Public Suffix List file in both Unicode and Punycode, without the built-in defaults."""
        lines = (row.value.split() for row in spark.read.text(path).collect())
        rules = [
            line[0].lower() for line in lines if line and not line[0].startswith("//")
        ]
        return cls(tuple(dict.fromkeys([*rules, *map(_to_punycode, rules)])), ())

    def n_labels(self, hostname: Column) -> Column:
        """Return the number of labels in a hostname's public suffix."""
        suffix_groups = defaultdict(list)
        for rule in self.rules:
            marker = rule[0] if rule[0] in "*!" else ""
            suffix = rule.lstrip("*!.")
            suffix_groups[marker, suffix.count(".") + 1].append(suffix)
        n_host_labels = (
            F.length(hostname) - F.length(F.replace(hostname, F.lit("."))) + 1
        )
        country_registry = F.regexp_extract(
            F.substring_index(hostname, ".", -2), r"^([^.]+)\.[a-z]{2}\z", 1
        )
        match_lengths = [
            F.lit(1),
            F.when(country_registry.isin(*self.country_registries), 2),
        ]
        exception_lengths = []
        for (marker, length), suffixes in sorted(suffix_groups.items(), reverse=True):
            is_match = F.substring_index(hostname, ".", -length).isin(suffixes)
            if marker == "!":
                exception_lengths.append(F.when(is_match, length - 1))
            else:
                match_lengths.append(
                    F.when(
                        is_match, F.least(F.lit(length + len(marker)), n_host_labels)
                    )
                )
        return F.coalesce(*exception_lengths, F.greatest(*match_lengths))


def _to_punycode(rule: str) -> str:
    labels = rule.split(".")
    return ".".join(
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in labels
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host, including any userinfo and port, and the path. Both are empty without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(
        url, pattern, 2
    )


def extract_domain_and_suffix(
    host: Column, suffixes: SuffixRules = SuffixRules()
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix.

    A host that is itself a public suffix is also its own domain.
    """
    hostname = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]+)\z")
    n_labels = suffixes.n_labels(hostname)

    def get_last_labels(n: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -n)

    return (
        F.when(is_ip_address, hostname).otherwise(get_last_labels(n_labels + 1)),
        F.when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
    )
