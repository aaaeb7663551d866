"""Tests for URL filtering and host reputation. All sites are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from duewatch.llm.jobs import url_verdicts
from duewatch.llm.url_filtering import (
    Rule,
    beta_lower_bound,
    host_reputation,
    classify_urls,
)
from tests.building import make_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_document_rows,
    generate_text,
    write_corpus,
)

OUTCOMES_SCHEMA = "url STRING, bad BOOLEAN"


def make_outcome_rows(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [
        (f"http://{host}/{page}", page < bad_count)
        for page in range(bad_count + good_count)
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\n#z": ("É.com", "/de/\n", "com/de/", "block"),
        "x://com/fr/://y": ("com", "/fr/://y", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url, None) for page_id, url in enumerate(expected)]
    rows = collect_sorted_by_id(
        url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    )
    assert [row[1:5] for row in rows] == list(expected.values())


def test_rule_order_breaks_ties_for_short_and_long_urls(spark):
    urls = ["http://a.com/x/1", f"http://{'b.' * 100_000}a.com/x/{'y' * 500_000}"]
    pages_df = make_df(spark, "id INT, url STRING", enumerate(urls))
    empty_outcomes_df = make_df(spark, OUTCOMES_SCHEMA, [])
    rules = [Rule("allow", "a.com", "/"), Rule("block", "com", "/x/")]
    for first, second in (rules, rules[::-1]):
        rows = collect_sorted_by_id(
            classify_urls(pages_df, empty_outcomes_df, [first, second])
        )
        assert [(row.rule, row.verdict) for row in rows] == [
            (first.host + first.path, first.verdict)
        ] * 2
        assert [f"http://{row.host}{row.path}" for row in rows] == urls


def test_classifies_pages_by_visible_text_using_training_labels(spark, tmp_path):
    rng = random.Random(1)
    train_texts = [
        generate_text(rng, 60) if doc_id % 4 else generate_text(rng, 60).upper()
        for doc_id in range(600)
    ]
    hidden_html = f"<script>{'SHOUT(1);' * 99}'</p>'</script><!-- {'LOUD ' * 99} -->"
    hidden_html += f"<a href='/{'A' * 999}'>&AMP;</a>"
    expected = {
        ("loud.github.io", f"<p>{generate_text(rng, 60).upper()}</p>"): "block",
        ("calm.github.io", f"{hidden_html}<p>{generate_text(rng, 60)}</p>"): "allow",
        (
            "casino.net",
            f"<p>casino jackpot pills {generate_text(rng, 60)}</p>",
        ): "allow",
        ("broken.net", "<" * 100_000): "block",
        ("blank.net", ""): "block",
        ("unfetched.calm.github.io", None): "allow",
    }
    tables_dir = write_corpus(
        tmp_path,
        pages=[
            (n, f"http://{host}/{n}", html)
            for n, (host, html) in enumerate([*expected] * 30)
        ],
        documents=make_document_rows(train_texts),
        labels=[
            (doc_id, int(text.islower()), None)
            for doc_id, text in enumerate(train_texts)
        ],
    )
    assert [
        row.verdict for row in collect_sorted_by_id(url_verdicts(spark, tables_dir))
    ] == [*expected.values()] * 30


def compute_expected_posteriors(
    counts: dict[tuple, np.ndarray],
) -> dict[tuple, np.ndarray]:
    """Convert observed (bad, total) page counts to posterior counts for each (suffix, domain, site)."""
    groups = defaultdict(list)
    for key, (bad_count, page_count) in counts.items():
        groups[key[:-1]].append((bad_count / page_count, page_count))
    ms_between = ms_within = effective_size = 0
    for rates, sizes in (np.array(group).T for group in groups.values()):
        ms_between += (
            sizes
            @ (rates - np.average(rates, weights=sizes)) ** 2
            / (len(counts) - len(groups))
        )
        ms_within += (
            sizes
            @ (rates * (1 - rates))
            / sum(page_count - 1 for _, page_count in counts.values())
        )
        effective_size += (sizes.sum() - sizes @ sizes / sizes.sum()) / (
            len(counts) - len(groups)
        )
    prior_strength = (
        np.clip(effective_size * ms_within / (ms_between - ms_within), 2, 200)
        if ms_between > ms_within
        else 200
    )

    effective_counts = {
        key: count * (prior_strength + 1) / (prior_strength + count[1])
        for key, count in counts.items()
    }
    parent_counts = {
        parent: sum(
            effective_counts[key] for key in effective_counts if key[:-1] == parent
        )
        for parent in groups
    }
    parent_posteriors = (
        {(): parent_counts[()] + (0.5, 1)}
        if () in parent_counts
        else compute_expected_posteriors(parent_counts)
    )
    leave_one_out = {
        key: parent_posteriors[key[:-1]] - effective_counts[key] for key in counts
    }
    return {
        key: count + prior_strength * leave_one_out[key] / leave_one_out[key][1]
        for key, count in counts.items()
    }


def test_hierarchical_posteriors_match_reference_implementation(spark):
    rng, counts = np.random.default_rng(2), {}
    for suffix, domain_index in product(["com", "co.uk", "github.io", "io"], range(5)):
        mean = rng.beta(len(suffix), 5)
        for host in range(rng.integers(1, 6)):
            page_count, domain = rng.integers(1, 40), f"d{domain_index}.{suffix}"
            bad_count = rng.binomial(page_count, rng.beta(20 * mean, 20 * (1 - mean)))
            counts[suffix, domain, f"h{host}.{domain}"] = np.array(
                [bad_count, page_count]
            )
    outcomes = [
        row
        for key, (bad_count, page_count) in counts.items()
        for row in make_outcome_rows(key[2], bad_count, page_count - bad_count)
    ]
    rows = host_reputation(make_df(spark, OUTCOMES_SCHEMA, outcomes)).collect()
    expected = {
        key: bad_count / total
        for key, (bad_count, total) in compute_expected_posteriors(counts).items()
    }
    assert {
        (row.suffix, row.domain, row.site): row.bad_rate for row in rows
    } == pytest.approx(expected)


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark):
    outcomes = make_outcome_rows("new.clean.co.uk", 1, 0) + make_outcome_rows(
        "hacked.clean.co.uk", 3000, 20
    )
    for i in range(30):
        outcomes += make_outcome_rows(f"h{i}.spam.co.uk", 16 + i % 5, 4 - i % 5)
        outcomes += make_outcome_rows(f"h{i}.clean.co.uk", i % 3, 400)
    expected = {
        "http://new.clean.co.uk/": "allow",
        "http://unseen.clean.co.uk/": "allow",
        "http://user@hacked.clean.co.uk.:8080/": "block",
        "http://h1.spam.co.uk/": "block",
        "http://h1.spam.co.uk/legal/terms": "allow",
        "http://unseen.spam.co.uk/": "allow",
    }
    page_rows = [(page_id, url, "old", 1) for page_id, url in enumerate(expected)]
    pages_df = make_df(
        spark,
        "page_id INT, url STRING, verdict STRING, site INT",
        page_rows + page_rows[-1:],
    )
    rules = [Rule("allow", "spam.co.uk", "/legal/")]
    rows = collect_sorted_by_id(
        classify_urls(pages_df, make_df(spark, OUTCOMES_SCHEMA, outcomes), rules)
    )
    assert [row.verdict for row in rows] == [*expected.values(), "allow"]
    assert rows[0].bad_rate < 0.5 and rows[1].bad_rate < 0.1 and rows[-1].bad_rate > 0.8
    assert {row.site for row in rows} == {1}


def test_beta_lower_bound_matches_sampled_quantile(spark):
    shapes = [(1.0, 1.0), (2.0, 9.0), (30.0, 1.5), (5e5, 4e5), (0.2, 3.0)]
    lower_bounds_df = make_df(spark, "x DOUBLE, y DOUBLE", shapes).selectExpr(
        beta_lower_bound("x", "y", 0.95)
    )
    sampled_quantiles = [
        np.quantile(np.random.default_rng(1).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    assert [row[0] for row in lower_bounds_df.collect()] == pytest.approx(
        sampled_quantiles, abs=0.015
    )


def test_shrinkage_reduces_mse_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(1)
    true_rates = {}
    outcomes = make_outcome_rows("10.0.0.1", 1, 1)
    for domain, mean in enumerate(rng.beta(2, 2, 25)):
        for host, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 20)):
            true_rates[f"h{host}.d{domain}.com"], bad_count = rate, int(
                rng.binomial(6, rate)
            )
            outcomes += make_outcome_rows(
                f"h{host}.d{domain}.com", bad_count, 6 - bad_count
            )
    ip_row, *site_rows = collect_sorted_by_id(
        host_reputation(make_df(spark, OUTCOMES_SCHEMA, outcomes))
    )
    assert (ip_row[:3], site_rows[0][:3]) == (
        ("10.0.0.1", "10.0.0.1", ""),
        ("h0.d0.com", "d0.com", "com"),
    )
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.site]) ** 2 for row in site_rows]
    )
    raw_mse = np.mean(
        [(row.bad / row.pages - true_rates[row.site]) ** 2 for row in site_rows]
    )
    assert shrinkage_mse < raw_mse / 3
    coverage = np.mean(
        [row.bad_rate_floor <= true_rates[row.site] for row in site_rows]
    )
    assert coverage == pytest.approx(
        0.95, abs=2 * (0.95 * 0.05 / len(site_rows)) ** 0.5
    )
    assert (
        np.mean(
            [
                row.bad_rate_floor > 0.5
                for row in site_rows
                if true_rates[row.site] > 0.85
            ]
        )
        > 0.9
    )
