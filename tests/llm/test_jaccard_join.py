from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from duewatch.llm import jaccard_join as join
from duewatch.llm.jaccard_join import jaccard_join
from duewatch.llm.jobs import near_duplicates
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_ascii,
    make_document_rows,
    generate_text,
    split_words,
    write_corpus,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], shingle_size: int, min_percent: int
) -> list[tuple]:
    def make_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [make_shingles(split_words(lower_ascii(text))) for text in texts]
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 100 * len(a & b) >= min_percent * (len(a) + len(b) - len(a & b)):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            link_counts,
            strict=True,
        )
    )


def make_corpus() -> list[str | None]:
    """Build exact duplicates, near-duplicates around the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  two",
        "one two one",
        *[generate_text(rng, 30)] * 40,
    ]
    for length, cluster_size in [(150, 120), (60, 15), (400, 15), (9000, 3)]:
        original = generate_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, length // 45))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 300).split()
    boilerplate = generate_text(rng, 100)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randrange(30), 4) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def test_join_matches_brute_force(spark, tmp_path):
    result_df = near_duplicates(
        spark, write_corpus(tmp_path, documents=make_document_rows(make_corpus()))
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(
        make_corpus(), 3, 90
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_cluster_into_groups_preserves_links(spark, monkeypatch, count_links):
    monkeypatch.setattr(join, "_GROUP_MEMBERS", 9)
    monkeypatch.setattr(join, "_FAMILY_MEMBERS", 3)
    result_df = jaccard_join(documents(spark, make_corpus()), count_links=count_links)
    assert collect_sorted_rows(result_df) == [
        row[: 3 + count_links]
        for row in brute_force_jaccard_clusters(make_corpus(), 5, 80)
    ]


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    open_groups, pair_counts = join._open_groups, []

    def spy_open_groups(matrix_df, candidates_df, threshold):
        pair_counts.append(
            candidates_df.filter("one <> two").select("one", "two").distinct().count()
        )
        return open_groups(matrix_df, candidates_df, threshold)

    monkeypatch.setattr(join, "_GROUP_MEMBERS", 20)
    monkeypatch.setattr(join, "_open_groups", spy_open_groups)
    base_text = generate_text(random.Random(1), 100)
    result_df = jaccard_join(
        documents(spark, (f"{base_text} visitor {n}" for n in range(4000)))
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(pair_counts) <= 4000 / 20


def test_link_counting_group_comparisons_scale_linearly_with_cluster_size(
    spark, tmp_path, monkeypatch
):
    open_groups, pair_counts = join._open_groups, []

    def spy_open_groups(matrix_df, candidates_df, threshold):
        group_counts = Counter(row.party for row in matrix_df.select("party").collect())
        pairs = {
            frozenset(pair)
            for pair in candidates_df.filter("one <> two")
            .select("one", "two")
            .collect()
        }
        pair_counts[-1] += sum(
            group_counts[left] * group_counts[right] for left, right in pairs
        )
        return open_groups(matrix_df, candidates_df, threshold)

    monkeypatch.setattr(join, "_GROUP_MEMBERS", 10)
    monkeypatch.setattr(join, "_open_groups", spy_open_groups)
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    # Replace a random word in each copy so no shingle is common to all. A few copies are near the threshold.
    texts = [
        replace_random_words(rng, base_text, edits) for edits in [2, 2, 3, *[1] * 797]
    ]
    for cluster_size in (400, 800):
        pair_counts.append(0)
        tables_dir = write_corpus(
            tmp_path / str(cluster_size),
            documents=make_document_rows(texts[:cluster_size]),
        )
        assert collect_sorted_rows(
            near_duplicates(spark, tables_dir)
        ) == brute_force_jaccard_clusters(texts[:cluster_size], 3, 90)
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] < 80 * 79 / 2 / 5


def test_candidate_pairs_for_skewed_token_are_spread_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    matrix_df = spark.range(200).selectExpr(
        "id AS party", "array(-1L, id) AS long_prefix", "array(-1L) AS short_prefix"
    )
    rows = collect_sorted_rows(
        join._all_candidate_pairs(matrix_df).selectExpr(
            "one", "two", "spark_partition_id()"
        )
    )
    assert len({row[:2] for row in rows}) == len(rows) == 200 * 200
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "a b c"),
        (None, "a b c d e"),
    ]
    docs_df = make_df(spark, "doc_id INT, text STRING", rows).selectExpr(
        "*", "0 AS size", "0 AS tokens"
    )
    expected = [(1, 5, 1, 1), (2, 4, 1, 1), (3, 3, 3, 0), (None, 5, None, 0)]
    assert (
        collect_sorted_rows(jaccard_join(docs_df, shingle_words=1, count_links=True))
        == expected
    )
