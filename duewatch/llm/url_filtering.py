"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical-Bayes estimate of a host's bad-page rate. Labelled pages update a
beta prior centred on the host's registered domain, whose own prior is centred on its public
suffix. Estimates for hosts with few labels therefore shrink towards related hosts. Only built-in
functions are used, and pages are counted per host before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.llm.columns import (
    let_bind,
    lower_ascii,
    pack_passthrough_columns,
    unpack_with_results,
)
from duewatch.llm.quality import apply_rules, calibrate_rules, measure_quality
from duewatch.operators.joins import broadcast_if_small, lookup_join
from duewatch.sources.files import materialize, materialize_narrow

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes: registries first, then shared hosting providers, where each
# subdomain has a different owner. Every top-level domain is also treated as a suffix.
MULTI_LABEL_SUFFIXES = (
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
    "com.co",
    "com.mx",
    "com.tr",
    "edu.co",
    "gov.co",
    "gov.uk",
    "org.uk",
    "appspot.com",
    "azurewebsites.net",
    "blogspot.com",
    "cloudfront.net",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "readthedocs.io",
    "vercel.app",
    "web.app",
    "wordpress.com",
)

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, in pages. The minimum is used when it cannot be estimated.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 200.0


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive ``(url, bad)`` labels from visible text, for pages that have no manual review.

    A page is bad if its visible text fails the quality rules. Thresholds are calibrated on the
    ``docs`` that have ``labels``, pooled across languages because a page's language is unknown.
    Near-empty pages are labelled bad, and pages with null ``html`` are skipped.
    """
    labelled_docs = docs.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    calibration = calibrate_rules(measure_quality(labelled_docs, stratum="0"), labels)
    page_texts = pages.filter("html IS NOT NULL").selectExpr(
        "url AS doc_id", f"regexp_replace(html, {literal(_MARKUP)}, ' ') AS text"
    )
    quality_results = apply_rules(measure_quality(page_texts, stratum="0"), calibration)
    return quality_results.selectExpr("doc_id AS url", "NOT kept AS bad")


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate reputation per ``site`` (host without userinfo or port) from ``(url, bad)`` outcomes.

    ``bad_rate`` is the posterior mean of the site's bad-page rate, and ``bad_rate_floor`` is its
    lower credible bound at the given ``confidence``. Every row with a non-null ``bad`` counts as
    a page. Rows with a null ``bad`` only ensure that their site appears in the output.
    """
    counts = (
        outcomes.groupBy(*aliased_columns(site=_normalize_host(_extract_host("url"))))
        .agg(*aliased_columns(pages="double(count(bad))", bad="double(count_if(bad))"))
        .filter("site <> ''")
    )
    sites = _with_posteriors(_with_domain_and_suffix(counts, suffixes), _LEVELS)
    lower_bound = beta_lower_bound(
        "bad_rate * mass", "(1 - bad_rate) * mass", confidence
    )
    return sites.select(
        *reversed(_LEVELS),
        "pages",
        "bad",
        "bad_rate",
        *aliased_columns(bad_rate_floor=lower_bound),
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_floor``.

    The longest rule matching a row's ``url`` takes precedence, with ties broken by rule order.
    If no rule matches, a host is blocked when ``bad_rate_floor`` exceeds ``max_bad_rate``. A null
    URL, or one without ``://``, has an empty host and path and no reputation, and is allowed.
    Existing columns with these names are overwritten, and duplicate rows are preserved.
    """
    unlabelled_urls = pages.selectExpr("url", "boolean(NULL) AS bad")
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled_urls), confidence, suffixes
    )
    reputation = materialize_narrow(
        reputation.select("site", "bad_rate", "bad_rate_floor")
    )
    path = "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '')"
    parsed = pack_passthrough_columns(
        pages, f"{_extract_host('url')} AS host", f"{path} AS path"
    ).select(
        "*",
        *aliased_columns(
            site=_normalize_host("host"), fitting=_longest_matching_rule(rules)
        ),
    )
    reputation_verdict = (
        f"if(bad_rate_floor > {literal(max_bad_rate)}, '{BLOCK}', '{ALLOW}')"
    )
    classified = lookup_join(parsed, reputation, ["site"]).select(
        "*",
        *aliased_columns(
            rule="fitting.rule",
            verdict=f"coalesce(fitting.verdict, {reputation_verdict})",
        ),
    )
    return unpack_with_results(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def beta_lower_bound(alpha: str, beta: str, confidence: float) -> str:
    """Build a SQL expression for the ``1 - confidence`` quantile of a beta distribution.

    Uses formula 26.5.22 of Abramowitz and Stegun, which requires shape parameters of at least 1.
    Smaller values are handled conservatively, so they can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    skew = (z * z - 3) / 6
    h = "(2 / (1 / (2 * a - 1) + 1 / (2 * b - 1)))"
    w = (
        f"{literal(z)} * sqrt({h} + {literal(skew)}) / {h}"
        f" - (1 / (2 * b - 1) - 1 / (2 * a - 1)) * ({literal(skew + 5 / 6)} - 2 / (3 * {h}))"
    )
    return let_bind(
        f"if(a < 1, 0D, a / (a + b * exp(2 * ({w}))))",
        a=alpha,
        b=f"greatest({beta}, 1D)",
    )


def _extract_host(url: str) -> str:
    return lower_ascii(f"coalesce(regexp_extract({url}, '://([^/?#]*)', 1), '')")


def _normalize_host(host: str) -> str:
    return f"regexp_replace({host}, {literal(r'^.*@|\.?(:[0-9]*+)?$')}, '')"


def _longest_matching_rule(rules: Sequence[Rule]) -> str:
    cases = (
        f"WHEN endswith('.' || host, {literal('.' + host)}) AND startswith(path, {literal(path)})"
        f" THEN struct({literal(host + path)} AS rule, {literal(verdict)} AS verdict)"
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    null_struct = "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"
    return f"CASE {' '.join(cases)} END" if rules else null_struct


def _with_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``suffix`` and ``domain``. An IP address is its own domain and has an empty suffix."""

    def last_labels(num_labels: str) -> str:
        return f"substring_index(site, '.', -({num_labels}))"

    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    is_suffix = f"n = 1 OR {sql_in(last_labels('n'), suffixes)}"
    num_suffix_labels = (
        f"array_max(filter(sequence(1, {max_labels}), n -> {is_suffix}))"
    )
    is_ip_address = f"site RLIKE {literal(r'^([0-9.]+|\[.*\])$')}"
    return sites.select(
        "*",
        *aliased_columns(
            suffix=f"if({is_ip_address}, '', {last_labels(num_suffix_labels)})",
            domain=f"if({is_ip_address}, site, {last_labels(f'{num_suffix_labels} + 1')})",
        ),
    )


def _with_posteriors(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each group's beta posterior: mean ``bad_rate`` and concentration ``mass``, in pages.

    A group's contribution to its parent is capped by the prior strength, so a very large host
    cannot dominate its domain. The group's own prior excludes that contribution to avoid
    double counting.
    """
    counts = materialize(counts)
    parent_levels = levels[:-1]
    strength = literal(_estimate_prior_strength(counts, parent_levels))
    weighted = counts.selectExpr(
        "*", f"({strength} + 1) / ({strength} + pages) AS weight"
    )
    parent_counts = weighted.groupBy(*parent_levels).agg(
        *aliased_columns(
            pages="coalesce(sum(weight * pages), 0D)",
            bad="coalesce(sum(weight * bad), 0D)",
        )
    )
    if parent_levels:
        parent_posteriors = _with_posteriors(parent_counts, parent_levels).selectExpr(
            *parent_levels, "bad_rate * mass AS bad_above", "mass AS mass_above"
        )
        with_parent_stats = lookup_join(weighted, parent_posteriors, parent_levels)
    else:
        total_pages, total_bad = parent_counts.first()
        with_parent_stats = weighted.select(
            "*",
            *aliased_columns(
                bad_above=literal(total_bad + 0.5), mass_above=literal(total_pages + 1)
            ),
        )
    prior_mean = "(bad_above - weight * bad) / (mass_above - weight * pages)"
    mass = f"({strength} + pages)"
    return with_parent_stats.select(
        *counts.columns,
        *aliased_columns(
            bad_rate=f"({strength} * {prior_mean} + bad) / {mass}", mass=mass
        ),
    )


def _estimate_prior_strength(counts: DataFrame, parent_levels: Sequence[str]) -> float:
    """Estimate the prior strength, in pages, by ANOVA over groups that share a parent."""
    parent_stats = (
        counts.filter("pages > 0")
        .groupBy(*parent_levels)
        .agg(
            *aliased_columns(
                groups="count(*)",
                pages="sum(pages)",
                bad="sum(bad)",
                explained="sum(bad * bad / pages)",
                squares="sum(pages * pages)",
            )
        )
    )
    strength = let_bind(
        "if(between <= within, double('inf'), try_divide(typical * within, between - within))",
        between="try_divide(sum(explained - bad * bad / pages), sum(groups - 1))",
        within="try_divide(sum(bad - explained), sum(pages - groups))",
        typical="try_divide(sum(pages - squares / pages), sum(groups - 1))",
    )
    [estimate] = parent_stats.selectExpr(strength).first()
    return min(max(estimate or 0.0, _MIN_STRENGTH), _MAX_STRENGTH)
