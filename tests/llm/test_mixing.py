from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from duewatch.llm import mixing
from duewatch.llm.jobs import source_mix
from duewatch.llm.mixing import apply_mix, plan_mix
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    split_words,
    write_corpus,
)


def compute_expected_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    allocation: dict = {}
    while remaining := [
        source for source in sizes if source not in allocation and weights.get(source)
    ]:
        rate = (budget * sum(sizes.values()) - sum(allocation.values())) / sum(
            weights[s] for s in remaining
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining
            if rate * weights[s] > max_epochs * sizes[s]
        }
        allocation |= capped or {source: rate * weights[source] for source in remaining}
    return {source: allocation.get(source, 0) for source in sizes}


def test_production_mix_meets_source_targets(spark, tmp_path):
    rng = random.Random(1)
    sources = (
        ["Zeta"] * 20
        + ["alpha"] * 900
        + ["empty"] * 2
        + ["é"] * 300
        + ["😀"] * 90
        + [None] * 200
    )
    texts = [
        None if source == "empty" else "w " * rng.randrange(40) for source in sources
    ]
    texts[-len(EDGE_CASE_TEXTS) :] = EDGE_CASE_TEXTS
    docs = [
        (n, text, None, source, None)
        for n, (text, source) in enumerate(zip(texts, sources))
    ]
    rows = collect_sorted_by_id(
        source_mix(spark, write_corpus(tmp_path, documents=docs))
    )

    assert [row.size for row in rows] == [len(split_words(text)) for text in texts]
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_allocation(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), 1.5, 2
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=20)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_duplicate_rows_count_separately_and_long_text_is_not_truncated(
    spark, tmp_path
):
    docs = [(n, "w " * 10, None, "a", None) for n in range(100)] * 2
    docs.append((100, "w " * 500_000, None, "b", None))
    *duplicate_rows, long_row = collect_sorted_by_id(
        source_mix(spark, write_corpus(tmp_path, documents=docs))
    )
    assert {row[1:5] for row in duplicate_rows} == {(10, 2000, 4000, 20)} and len(
        duplicate_rows
    ) == 200
    assert long_row[1:5] == (500_000, 500_000, 749_000, 500_000)


def test_histogram_cutoff_matches_full_sort_and_smaller_budget_selects_subset(
    spark, monkeypatch
):
    # Use coarse buckets so that every refinement pass has many documents to split.
    monkeypatch.setattr(mixing, "_OPEN_BITS", (62, 60, 57, 0))
    rng = random.Random(2)
    rows = [(n, rng.choice("aaaabc"), rng.randint(1, 500), "kept") for n in range(3000)]
    docs_df = make_df(
        spark, "doc_id BIGINT, source STRING, size BIGINT, seed STRING", rows
    )
    weights_df = make_df(
        spark, "source STRING, weight INT", [("a", 1), ("b", 1), ("b", 1), ("gone", 9)]
    )
    plan = plan_mix(
        docs_df.repartition(5), weights_df, [0.2, 0.9], max_epochs=2.5, seed=7
    )

    mixes = []
    for budget in (0.2, 0.9):
        mixed_df = apply_mix(docs_df, plan, budget).selectExpr(
            "*", "xxhash64(7L, doc_id) AS hash"
        )
        mixes.append(sorted(mixed_df.collect(), key=lambda row: row.hash % 2**64))
        sizes = {row.source: row.source_size for row in mixes[-1]}
        for source, target in compute_expected_allocation(
            sizes, {"a": 1, "b": 2}, budget, 2.5
        ).items():
            source_rows = [row for row in mixes[-1] if row.source == source]
            running_totals = accumulate(
                [row.size for row in source_rows] * 3, initial=0
            )
            min_error = min(abs(total - round(target)) for total in running_totals)
            assert (
                abs(sum(row.size * row.copies for row in source_rows) - round(target))
                == min_error
            )
    assert all(
        small.copies <= large.copies for small, large in zip(*mixes, strict=True)
    )
    assert {row.seed for row in mixes[0]} == {"kept"}
