from __future__ import annotations

import math
import operator

import numpy as np
import pytest

from duewatch.llm.hard_negatives import (
    BandedVectors,
    count_indexed_bands,
    mine_hard_negatives,
    threshold_join,
)
from duewatch.llm.jobs import mine_production_negatives, read_table
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows, get_sample_tables_dir
from tests.plans import iter_executed_nodes, get_metric

VECTORS_SCHEMA = "vec_id BIGINT, label INT, vector ARRAY<BIGINT>"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>"


def compute_expected_triples(
    rows: list[tuple],
    anchor_stride: int,
    max_positives: int,
    max_negatives: int,
    min_percent: int,
) -> list:
    triples = []
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = (
            (sum(map(operator.mul, anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        candidates = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == anchor_label
        ][:max_positives]:
            negatives = [
                (vec_id, positive_score, score)
                for score, vec_id, label in candidates
                if label != anchor_label
                and min_percent * positive_score <= 100 * score <= 100 * positive_score
            ][:max_negatives]
            triples += [
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(negatives, 1)
            ]
    return sort_rows(triples)


def quantise_embeddings(rows: list[tuple]) -> list[tuple]:
    return [
        (vec_id, label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in rows
        if None not in (label, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]


def test_sample_embedding_triples_match_brute_force(spark):
    embeddings_df = read_table(spark, get_sample_tables_dir("sf0.1"), "embeddings")
    triples_df = mine_production_negatives(embeddings_df)
    assert [dtype for _, dtype in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    expected = compute_expected_triples(
        quantise_embeddings(
            collect_sorted_rows(embeddings_df, "vec_id", "label", "embedding")
        ),
        100,
        5,
        5,
        80,
    )
    assert len(expected) > 400 and collect_sorted_rows(triples_df) == expected


@pytest.mark.parametrize("magnitude", [3, 2**29])
def test_handles_ties_duplicates_rare_labels_and_ragged_vectors_across_blocks(
    spark, magnitude
):
    rng = np.random.default_rng(1)
    values = rng.integers(-magnitude, magnitude + 1, (400, 20)) * (
        rng.random((400, 20)) < 0.4
    )
    values[::3] = values[0]
    values[10] = 0
    labels = np.minimum(rng.geometric(0.4, 400), 12).tolist()
    rows = [
        (n, labels[n], values[n, : 20 if n % 11 else n % 20].tolist())
        for n in range(400)
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows + rows[:50]).selectExpr(
        "*", "1 AS score", "2 AS windows"
    )
    triples_df = mine_hard_negatives(
        vectors_df, "vec_id % 5 = 0", 3, 4, min_percent=60, values_per_block=1000
    )
    assert collect_sorted_rows(triples_df) == compute_expected_triples(
        rows, 5, 3, 4, 60
    )


def test_later_rounds_prune_with_earlier_scores_and_preserve_ties(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 4, (6000, 8)).tolist()
    labels = rng.integers(0, 3, 6000).tolist()
    rows = [(n, labels[n] if n % 2000 else 9, values[n]) for n in range(6000)]
    triples_df = mine_hard_negatives(
        make_df(spark, VECTORS_SCHEMA, rows), "vec_id % 200 = 0", values_per_block=600
    )
    expected = compute_expected_triples(rows, 200, 5, 5, 80)
    assert collect_sorted_rows(triples_df) == expected
    # Without the earlier scores, each shard in the last round would return nearly as many rows as the final result.
    cogroup_nodes = [
        node
        for node in iter_executed_nodes(triples_df)
        if "CoGroups" in node.nodeName()
    ]
    assert (
        0
        < sum(get_metric(node, "pythonNumRowsReceived") for node in cogroup_nodes)
        < 8 * len(expected)
    )


def test_invalid_rows_are_ignored_and_score_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1.0]),
        (1, 1, [100 / 256]),
        (2, 1, [-1.0]),
        (3, 1, [0.0]),
        (4, 2, []),
    ]
    rows += [(10 + n, 2, [n / 256]) for n in (79, 80, 100, 101)]
    rows += [
        (200 + n, 2, [0.35, invalid_value])
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [(300, None, [0.35]), (400, 2, None), (None, 2, [0.35])]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "'x' AS vector"
    )
    assert collect_sorted_rows(mine_production_negatives(embeddings_df)) == [
        (0, 1, 1, 110, 25600, 25600),
        (0, 1, 2, 90, 25600, 20480),
        (0, 3, 1, 4, 0, 0),
    ]
    assert mine_production_negatives(embeddings_df.limit(0)).collect() == []


def test_bounds_prune_dimensions_and_pairs_without_losing_matches():
    values = np.floor(32 * np.random.default_rng(2).normal(size=(3000, 64)))
    values *= np.linspace(2, 1, 64).round()
    candidates = BandedVectors.of(values)
    anchors = BandedVectors.of(values[:40])
    thresholds = (0.45 * anchors.remaining[0] ** 2).astype(np.int64)
    assert (
        count_indexed_bands(anchors, thresholds, candidates.remaining[0].max()).mean()
        < 7.5
    )

    unpruned_counts = []

    def is_eligible(anchor: int, indices: np.ndarray) -> np.ndarray:
        unpruned_counts.append(len(indices))
        return np.ones(len(indices), bool)

    for anchor, (indices, scores) in enumerate(
        threshold_join(anchors, thresholds, candidates, is_eligible)
    ):
        exact_scores = values @ values[anchor]
        assert (
            sorted(indices)
            == np.flatnonzero(exact_scores >= thresholds[anchor]).tolist()
        )
        assert scores.tolist() == sorted(exact_scores[indices], reverse=True)
    assert sum(unpruned_counts) < 0.02 * 40 * 3000
