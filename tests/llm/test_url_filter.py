"""Test URL filtering. All URLs and pages are synthetic."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.page_outcomes import fit_outcome_model, extract_visible_text
from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_filter import ReputationSettings, filter_urls
from shelfcast.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    add_conflicting_columns,
)

PAGE_SCHEMA = "url string, is_bad boolean"


def make_site_rows(host, n_bad, n_good):
    return [
        (f"https://{host}/", is_bad)
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark, configure):
    configure(MAX_BROADCAST_BYTES_KEY, 0)
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "http://Shop.EXAMPLE.com/en/A?x=/es/#y",
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://net/fr/\nline", "net", "/fr/\nline", "net/fr/", "block"),
        ("http://İÄ.net/es", "İÄ.net", "/es", None, "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        make_documents_df(spark, [(case[0], None) for case in cases], PAGE_SCHEMA)
    )
    verdicts_df = filter_urls(pages_df, col("is_bad"), URL_RULES)
    assert set(verdicts_df.columns) >= set(pages_df.columns)
    actual = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "site", "salt", "n_pieces"
    ).collect()
    assert sort_rows(actual) == sort_rows((*case, *["extra"] * 3) for case in cases)


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark, forbid_python_tasks):
    rows = [
        page
        for n in range(6)
        for page in make_site_rows(f"h{n}.farm.co.uk", 29, 1)
        + make_site_rows(f"h{n}.paper.co.uk", 1, 29)
    ]
    rows += [
        page for n in range(8) for page in make_site_rows(f"www.shop{n}.org", n % 2, 20)
    ]
    rows += (
        make_site_rows("new.farm.co.uk", 0, 0)
        + make_site_rows("new.paper.co.uk", 1, 0)
        + make_site_rows("unknown.example", 0, 0)
    )
    rows += (
        make_site_rows("lone.org", 40, 2)
        + make_site_rows("me@LONE.org.:8080", 0, 0)
        + make_site_rows("spam.com", 40, 0)
    )
    verdicts = filter_urls(
        make_documents_df(spark, rows, PAGE_SCHEMA), col("is_bad"), URL_RULES
    ).collect()
    assert len(verdicts) == len(rows)
    farm_hosts = {
        f"{name}.farm.co.uk" for name in ("new", *(f"h{n}" for n in range(6)))
    }
    assert {row.host for row in verdicts if row.verdict == "block"} == farm_hosts | {
        "lone.org",
        "me@lone.org.:8080",
    }


def test_posterior_matches_manual_calculation(spark):
    rows = (
        make_site_rows("a.x.org", 3, 1)
        + make_site_rows("b.x.org", 2, 0)
        + make_site_rows("y.org", 0, 4)
        + make_site_rows("z.net", 1, 5)
    )
    settings = ReputationSettings(prior_pages=(2, 2))
    row = (
        filter_urls(
            make_documents_df(spark, rows, PAGE_SCHEMA), col("is_bad"), None, settings
        )
        .filter("host = 'a.x.org'")
        .first()
    )
    suffix_prior = (1 + 1) / (6 + 2)
    domain_prior = (0 + 2 * suffix_prior) / (4 + 2)
    host_prior = (2 + 2 * domain_prior) / (2 + 2)
    rate = (3 + 2 * host_prior) / (4 + 2)
    assert (row.bad_rate, row.bad_rate_bound) == pytest.approx(
        (rate, rate - 1.645 * (rate * (1 - rate) / 7) ** 0.5)
    )


def test_posteriors_and_prior_strengths_match_python_reference(spark):
    rng, outcomes = random.Random(3), {}
    for suffix in "abcde":
        suffix_rate = rng.uniform(0.2, 0.6)
        for domain in range(4):
            domain_rate = suffix_rate + rng.uniform(-0.2, 0.2)
            for host in range(3):
                rate = domain_rate + rng.uniform(-0.2, 0.2)
                outcomes[f"h{host}", f"d{domain}", suffix] = [
                    rng.random() < rate for _ in range(rng.randint(1, 40))
                ]

    all_outcomes = sum(outcomes.values(), [])
    posteriors = {(): (sum(all_outcomes) + 1, len(all_outcomes) + 2)}
    for depth in (1, 2, 3):
        groups = defaultdict(list)
        for name, pages in outcomes.items():
            groups[name[-depth:]] += pages
        priors, excess_variance, max_excess_variance = {}, 0, 0
        for name, pages in groups.items():
            (n_bad, n), (bad_weight, weight) = (sum(pages), len(pages)), posteriors[
                name[1:]
            ]
            priors[name] = prior = (bad_weight - n_bad) / (weight - n)
            excess_variance += (
                (n_bad / n - prior) ** 2 - prior * (1 - prior) / n if n > 1 else 0
            )
            max_excess_variance += prior * (1 - prior) * (1 - 1 / n)
        strength = max_excess_variance / excess_variance - 1
        assert 2 < strength < 200
        posteriors = {
            name: (strength * priors[name] + sum(p), strength + len(p))
            for name, p in groups.items()
        }

    rows = [
        (f"http://{'.'.join(name)}/", is_bad)
        for name, pages in outcomes.items()
        for is_bad in pages
    ]
    for row in filter_urls(
        make_documents_df(spark, rows, PAGE_SCHEMA), col("is_bad")
    ).collect():
        bad_weight, weight = posteriors[tuple(row.host.split("."))]
        rate = bad_weight / weight
        lower_bound = max(rate - 1.645 * math.sqrt(rate * (1 - rate) / (weight + 1)), 0)
        assert (row.bad_rate, row.bad_rate_bound) == pytest.approx((rate, lower_bound))
        assert row.verdict == ("block" if lower_bound > 0.5 else "allow")


def test_outcome_model_classifies_pages_by_visible_text(spark, forbid_python_tasks):
    rows = [
        (n, f"{random_text(n, 20)} {['Glorp', '$$$', 'tea'][min(n % 10, 2)]}", None)
        for n in range(398)
    ]
    labels = [(n, int(n % 10 > 1)) for n in range(398)] + [(None, 0), (9001, None)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    labels = make_documents_df(spark, labels, "doc_id long, quality int")
    model = fit_outcome_model(
        add_conflicting_columns(docs_df), add_conflicting_columns(labels)
    )
    base_rate = 81 / 400
    assert model.log_odds.keys() == {"glorp", "$$$", "tea"}
    assert model.log_odds["glorp"] == pytest.approx(
        math.log((40 + base_rate) / base_rate)
    )

    cases = {
        "<p>Visit our GLORP.</p>": True,
        "<p>buy$$$ now</p>": True,
        '<script>glorp("</p>")</script><a href="glorp">Tea &amp; glorps</a>': False,
        "<p> </p>": None,
        None: None,
    }
    pages_df = make_documents_df(spark, zip(cases), "html string")
    text = extract_visible_text(col("html"))
    assert dict(pages_df.select("html", model.is_bad(text)).collect()) == cases
    assert pages_df.filter(
        fit_outcome_model(docs_df, labels.limit(0)).is_bad(text)
    ).isEmpty()


def test_empty_input_returns_no_verdicts(spark):
    assert (
        filter_urls(make_documents_df(spark, [], PAGE_SCHEMA), col("is_bad")).collect()
        == []
    )
