"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm.queries import URL_RULES
from quarterbook.llm.url_filter import compute_host_reputation, classify_urls
from tests.comparing import assert_rows
from tests.llm.corpus import table, with_conflicting_columns


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        table(spark, zip(urls, urls), url=pa.string(), host=pa.string())
    )


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/{page}", page < num_bad)
        for host, (num_bad, num_pages) in host_counts.items()
        for page in range(num_pages)
    ]
    edge_cases = [
        (None, True),
        ("no address", True),
        ("https://unlabelled.test/", None),
    ]
    return table(spark, rows + edge_cases, url=pa.string(), bad=pa.bool_())


def test_applies_rules_and_parses_edge_case_urls_without_outcomes(spark):
    cases = [
        (
            "http://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("ftp://com/de/a://b/\nc", "com", "/de/a://b/\nc", "com/de/", "block"),
        ("http://É.com#/fr/", "É.com", "", None, "allow"),
        (
            "://" + "a." * 5000 + "com/fr/",
            "a." * 5000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified = classify_urls(
        make_pages_df(spark, [c[0] for c in cases]),
        make_outcomes_df(spark, {}),
        URL_RULES,
    )
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)
    assert "Python" not in classified._jdf.queryExecution().executedPlan().toString()


def test_hosts_inherit_prior_from_domain_and_suffix(spark):
    host_counts = {
        f"h{h}.good{d}.test": (1 + h, 20) for d in range(20) for h in range(4)
    }
    host_counts |= {f"h{h}.spam.co.uk": (19, 20) for h in range(6)}
    host_counts |= {f"h{h}.fine{d}.co.uk": (0, 20) for d in range(4) for h in range(3)}
    host_counts |= {f"www.site{d}.invalid": (20, 20) for d in range(30)}
    host_counts |= {"unlucky.good0.test": (1, 1), "rogue.good1.test": (900, 1000)}
    expected_verdicts = {
        "new.spam.co.uk": "block",
        "user@H0.spam.co.uk.:8080": "block",
        "new.fine0.co.uk": "allow",
        "unheard-of.invalid": "block",
        "unheard-of.test": "allow",
        "unlucky.good0.test": "allow",
        "rogue.good1.test": "block",
        "new.good1.test": "allow",
        "192.0.2.1": "allow",
    }
    pages = make_pages_df(spark, [f"http://{host}/" for host in expected_verdicts])
    classified = classify_urls(pages, make_outcomes_df(spark, host_counts)).collect()
    assert {row.url[7:-1]: row.verdict for row in classified} == expected_verdicts
    assert all(
        0 <= row.bad_rate_bound <= row.bad_rate <= 1 and row.row == "mine"
        for row in classified
    )


def test_estimated_posterior_approximates_posterior_under_true_prior(spark):
    rng = np.random.default_rng(3)
    strength = 6
    mean = 0.3
    num_pages = 8
    rates = rng.beta(strength * mean, strength * (1 - mean), 1500)
    bad_counts = {
        f"h{i}.one.test": rng.binomial(num_pages, rate) for i, rate in enumerate(rates)
    }
    outcomes = make_outcomes_df(
        spark, {host: (count, num_pages) for host, count in bad_counts.items()}
    )
    for row in compute_host_reputation(
        table(spark, zip(bad_counts), host=pa.string()), outcomes
    ).collect():
        expected = (strength * mean + bad_counts[row.host]) / (strength + num_pages)
        assert row.bad_rate == pytest.approx(expected, abs=0.04)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {"a.test": (1, 1)})
    ).isEmpty()
