"""Filtering pages by the reputation of their hosts, with built-in functions only.

A host's rate of bad pages has a beta prior that is centred on the other hosts of its registered domain. That
estimate is in turn shrunk towards the other domains of the suffix, and this one towards the other suffixes. How
strongly each level is shrunk is estimated from how much its members differ (empirical Bayes).
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import total
from shelfcast.llm.rows import look_up, with_fields
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize, materialize_with_cleanup

ALLOW, BLOCK = "allow", "block"

# Common public suffixes of two labels; any other host's suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its posterior mean, less ``n_deviations`` standard deviations, is above ``max_bad_rate``.

    ``prior_pages`` bounds the estimated strength of each prior, in pages.
    """

    max_bad_rate: float = 0.5
    n_deviations: float = 1.645
    prior_pages: tuple[float, float] = (2.0, 200.0)
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def split_url(url: Column) -> Column:
    """A struct of ``host``, with A-Z in lower case, and ``path``. Both are empty for null or without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    host, path = (
        coalesce(regexp_extract(url, parts, group), lit("")) for group in (1, 2)
    )
    return struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    settings: ReputationSettings = ReputationSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the host's ``bad_rate`` and ``bad_rate_bound``, ``rule`` and ``verdict`` to each page.

    ``is_bad`` is a page's label, or null if it has none; :mod:`~shelfcast.llm.page_outcomes` learns one. ``rules``
    overrule the reputation: they map a host and the start of a path, as in ``example.com/en/``, to a verdict. A rule
    also covers subdomains, and the longest one that fits wins; of two equally long, the one listed first.

    A host without labels is judged by its prior, and without any labels nothing is blocked. Null and malformed
    URLs together count as one host with an empty name. Repeated rows each count. Columns with the names of the
    results are replaced and all others stay, and an empty table stays empty.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = split_url(column_named(url_col))
    outcomes = pages.select(
        _normalise_host(url["host"]).alias("site"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    reputation = materialize_with_cleanup(
        pages.sparkSession, lambda: _compute_site_reputation(outcomes, settings)
    )
    rated = look_up(
        with_fields(pages, url), _normalise_host(col("host")), reputation, "site"
    )

    by_reputation = when(
        col("bad_rate_bound") > settings.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    verdict = (
        when(isnull("rule"), by_reputation)
        .when(col("rule").isin(blocking), BLOCK)
        .otherwise(ALLOW)
    )
    fitting = [
        when(_matches_rule(rule), rule) for rule in sorted(rules, key=len, reverse=True)
    ]
    return rated.withColumn(
        "rule", coalesce(*fitting, lit(None).cast("string"))
    ).withColumn("verdict", verdict)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
        slash + path
    )


def _normalise_host(host: Column) -> Column:
    """A host without user name, port and final dot, none of which should give it a fresh reputation."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(:\d*)?\z", "")


def _compute_site_reputation(
    outcomes: DataFrame, settings: ReputationSettings
) -> DataFrame:
    """``bad_rate`` and ``bad_rate_bound`` of every ``site``, handing priors down from suffixes to sites."""
    has_long_suffix = substring_index("site", ".", -2).isin(
        *settings.two_label_suffixes
    )
    is_address = col("site").rlike(r"^([\d.]+|\[.*\])$")

    def last_labels(count: int) -> Column:
        longer, shorter = (substring_index("site", ".", -n) for n in (count + 1, count))
        return (
            when(is_address, col("site"))
            .when(has_long_suffix, longer)
            .otherwise(shorter)
        )

    sites = materialize(
        outcomes.groupBy("site")
        .agg(F.count("is_bad").alias("n"), count_if("is_bad").alias("n_bad"))
        .withColumns({"suffix": last_labels(1), "domain": last_labels(2)})
    )

    def tallies(*keys: str) -> DataFrame:
        return sites.groupBy(*keys).agg(
            total("n").alias("n"), total("n_bad").alias("n_bad")
        )

    # Above the suffixes stands a uniform prior.
    n, n_bad = tallies().first()
    members = tallies("suffix").withColumns(
        {"alpha": lit(n_bad + 1.0), "beta": lit(n - n_bad + 1.0)}
    )
    for parent, level in (("suffix", "domain"), ("domain", "site")):
        parents = _update_posteriors(members, settings).select(parent, "alpha", "beta")
        members = materialize(lookup_join(tallies(parent, level), parents, [parent]))

    weight = col("alpha") + col("beta")
    mean = col("alpha") / weight
    bound = greatest(
        mean - settings.n_deviations * sqrt(mean * (1 - mean) / (weight + 1)), lit(0.0)
    )
    return _update_posteriors(members, settings).select(
        "site", mean.alias("bad_rate"), bound.alias("bad_rate_bound")
    )


def _update_posteriors(members: DataFrame, settings: ReputationSettings) -> DataFrame:
    """Replace ``alpha`` and ``beta``, the posterior of each member's parent, by the member's own.

    The member's pages are first taken out of its parent, so that they do not count twice. The prior's strength
    comes from the beta-binomial variance of a rate, ``p(1 - p) * (1 / n + (1 - 1 / n) / (strength + 1))``.
    """
    n, n_bad = col("n"), col("n_bad")
    prior = (col("alpha") - n_bad) / (col("alpha") + col("beta") - n)
    variance = prior * (1 - prior)
    moments = members.filter(n > 1).agg(
        total((n_bad / n - prior) ** 2 - variance / n), total(variance * (1 - 1 / n))
    )
    beyond_chance, possible = moments.first()
    weakest, strongest = settings.prior_pages
    estimate = (
        possible / beyond_chance - 1
        if beyond_chance > 0
        else strongest if possible else weakest
    )
    strength = min(max(estimate, weakest), strongest)
    return members.withColumns(
        {"alpha": strength * prior + n_bad, "beta": strength * (1 - prior) + n - n_bad}
    )
