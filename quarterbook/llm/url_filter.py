"""URL filtering with manual allow/block rules and empirical-Bayes host reputation.

A host's bad-page rate has a beta prior centred on its registered domain's rate, a domain's on its
suffix's, and a suffix's on the global rate. The prior strength is estimated per level from the
labelled pages by the method of moments (Kleinman, "Proportions with Extraneous Variance", 1973).
Hosts with few labels therefore shrink towards their parent's rate, while hosts with many rely on
their own. Only DataFrame expressions are used; pages are partially aggregated before any shuffle.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    when,
)

from quarterbook.llm.frames import stored, flatten_row
from quarterbook.llm.native_text import lower_ascii
from quarterbook.operators.skew import join_aggregate

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "co.nz",
    "co.jp",
    "co.kr",
    "co.in",
    "co.za",
    "com.ar",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "blogspot.com",
)

_LEVELS = ("host", "domain", "suffix", "root")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Prior strength as a page pseudo-count: minimum, fallback when there are too few siblings, maximum.
_LEAST_STRENGTH = 1.0
_UNKNOWN_STRENGTH = 10.0
_GREATEST_STRENGTH = 1000.0


class Rule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class _Level(NamedTuple):
    """Page counts per key and the prior strength, in pages, for one level of the host hierarchy."""

    name: str
    tallies: DataFrame
    strength: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ``""``."""
    return lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return regexp_replace(host, r"^.*@|\.?(:\d*)?\z", "")


def _with_ancestors(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``root``. An IP address is a domain with an empty suffix."""
    host = col("host")
    suffix_pattern = "|".join([*map(re.escape, long_suffixes), "[^.]*"])
    is_ip_address = host.rlike(r"^\[|^[0-9.]+\z")
    longest_suffix = regexp_extract(host, rf"(^|\.)({suffix_pattern})\z", 2)
    with_suffix = hosts.withColumn(
        "suffix", when(is_ip_address, "").otherwise(longest_suffix)
    )
    num_labels = size(split("suffix", r"\.")) + 1
    domain = call_function("substring_index", host, lit("."), -num_labels)
    return with_suffix.withColumns(
        {"domain": when(is_ip_address, host).otherwise(domain), "root": lit("")}
    )


def _estimate_prior_strength(page_counts: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength (alpha + beta) from the overdispersion among siblings.

    Each key's weight saturates with its page count, so that one very large host cannot dominate.
    """
    n, rate = col("n"), col("bad") / col("n")
    weight = n / (n + _UNKNOWN_STRENGTH)
    total_weight = F.sum(weight)
    parent_stats = page_counts.groupBy(parent_col).agg(
        (count("*") - 1).alias("siblings"),
        (total_weight - F.sum(weight**2) / total_weight).alias("size"),
        (F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / total_weight).alias(
            "between"
        ),
        (F.sum(weight / n) - F.sum(weight**2 / n) / total_weight).alias("chance"),
        F.sum(weight * rate * (1 - rate)).alias("within"),
        F.sum(weight * (1 - 1 / n)).alias("repeats"),
    )
    totals = parent_stats.agg(*map(F.sum, parent_stats.columns[1:])).first()
    between_dof, effective_size, between_ss, sampling_factor, within_ss, within_dof = (
        totals
    )
    if not between_dof or within_dof < 1:
        return _UNKNOWN_STRENGTH
    page_variance = within_ss / within_dof
    sibling_variance = (between_ss - sampling_factor * page_variance) / effective_size
    if sibling_variance * _GREATEST_STRENGTH <= page_variance:
        return _GREATEST_STRENGTH
    return max(page_variance / sibling_variance, _LEAST_STRENGTH)


def _effective_page_weight(strength: float) -> Column:
    """Return a page's weight in its parent's counts, which decreases as more pages share its key."""
    return (strength + 1) / (strength + col("n"))


def _fit(
    outcomes: DataFrame, long_suffixes: Sequence[str]
) -> tuple[list[_Level], float, float]:
    """Return the fitted levels, suffix to host, and the root's effective bad and total counts."""
    labelled = outcomes.select(
        _normalize_host(extract_host(col("url"))).alias("host"),
        col("bad").cast("boolean").cast("double"),
    ).filter("host <> '' AND bad IS NOT NULL")
    count_exprs = count("*").cast("double").alias("n"), F.sum("bad").alias("bad")
    page_counts = _with_ancestors(
        labelled.groupBy("host").agg(*count_exprs), long_suffixes
    )
    levels = []
    for depth, name in enumerate(_LEVELS[:-1], 1):
        page_counts = stored(page_counts, f"{name}-tallies")
        strength = _estimate_prior_strength(page_counts, _LEVELS[depth])
        levels.insert(0, _Level(name, page_counts.select(name, "n", "bad"), strength))
        weighted_sums = [
            F.sum(_effective_page_weight(strength) * col(column)).alias(column)
            for column in ("n", "bad")
        ]
        page_counts = page_counts.groupBy(*_LEVELS[depth:]).agg(*weighted_sums)
    bad, n = page_counts.agg(F.sum("bad"), F.sum("n")).first()
    return levels, bad or 0.0, n or 0.0


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` per ``host``.

    The rate exceeds the bound with the given confidence, using a normal approximation to the
    posterior. ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. At each
    level, a key's own pages are excluded from its prior to avoid double counting.
    """
    levels, bad, n = _fit(outcomes, long_suffixes)
    estimates = _with_ancestors(hosts.select("host"), long_suffixes).withColumns(
        {"alpha": lit(bad + 0.5), "total": lit(n + 1.0)}
    )
    for level in levels:
        with_counts = join_aggregate(
            estimates, level.tallies, [level.name], "left"
        ).fillna(0.0, ["n", "bad"])
        own_bad, own_n = (
            _effective_page_weight(level.strength) * col(column)
            for column in ("bad", "n")
        )
        prior_mean = (col("alpha") - own_bad) / (col("total") - own_n)
        posterior = {
            "alpha": level.strength * prior_mean + col("bad"),
            "total": level.strength + col("n"),
        }
        estimates = with_counts.withColumns(posterior).drop("n", "bad")
    mean = col("alpha") / col("total")
    margin = NormalDist().inv_cdf(confidence) * sqrt(
        mean * (1 - mean) / (col("total") + 1)
    )
    lower_bound = greatest(nanvl(mean - margin, mean), lit(0.0))
    return estimates.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    dotted_host = concat(lit("."), col("host"))
    path = col("path")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW)
        )
    ]
    return coalesce(*match_exprs, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign each page's ``url`` a ``verdict`` by matching rule, falling back to host reputation.

    A host is blocked if the lower bound on its bad-page rate exceeds ``max_bad_rate``; see
    ``compute_host_reputation``. All rows, including duplicates, are returned with ``host``,
    ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``, overwriting existing
    columns with those names.

    A null URL, or one without ``://``, gets an empty host and path and is scored as an unseen host.
    Outcomes without a host or label are ignored, and outcomes are not deduplicated. If ``outcomes``
    is empty, only rules can block. If ``pages`` is empty, the result is empty.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = col("url")
    parsed = pages.select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).withColumn("site", _normalize_host(col("host")))
    hosts = parsed.select(col("site").alias("host")).distinct()
    reputation = compute_host_reputation(hosts, outcomes, confidence, long_suffixes)
    scored = join_aggregate(
        parsed, stored(reputation.withColumnRenamed("host", "site"), "hosts"), ["site"]
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fitting.rule"),
        "verdict": coalesce("fitting.verdict", reputation_verdict),
        "bad_rate": col("bad_rate"),
        "bad_rate_bound": col("bad_rate_bound"),
    }
    return flatten_row(
        scored.withColumn("fitting", _match_longest_rule(rules)), output_columns
    )
