from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from duewatch.llm import word_automaton
from duewatch.llm.decontamination import find_contamination
from duewatch.llm.jobs import benchmark_overlap
from tests.building import make_df
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    make_document_rows,
    generate_text,
    sha256,
    write_corpus,
)
from tests.plans import iter_executed_nodes

RNG = random.Random(1)
BENCHMARK_ITEMS = [
    (item_id, generate_text(RNG, RNG.choice([1, 3, 9, 10, 11, 25]), 300))
    for item_id in range(1, 25)
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[5],
    (100, BENCHMARK_ITEMS[6][1]),
    (30, None),
    (31, "?!"),
    (32, "ÉCOLE école"),
    (33, "one one"),
]


def generate_contaminated_text() -> str:
    text = ""
    for _ in range(3):
        excerpt = RNG.choice(BENCHMARK_ITEMS[:24])[1].split()[
            RNG.randrange(3) : RNG.randrange(30)
        ]
        separator = RNG.choice([" ", ",\n", "_"])
        text += f"{generate_text(RNG, RNG.randrange(3))} {separator.join(excerpt)} "
    return RNG.choice([text, text.upper()])


TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_contaminated_text() for _ in range(150)),
    " ".join(generate_contaminated_text() for _ in range(500)),
]


def overlap(text: str | None) -> tuple[int, int, list[str]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngrams = {
            item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1))
        } - {()}
        length = min(len(item_words), 10)
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    tables_dir = write_corpus(
        tmp_path, documents=make_document_rows(TEXTS), benchmark=BENCHMARK_ITEMS
    )
    expected = [
        (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for n_words, n_hit, item_ids in map(overlap, TEXTS)
    ]
    assert [
        row[1:6] for row in collect_sorted_by_id(benchmark_overlap(spark, tables_dir))
    ] == expected


def compute_expected_overlap(
    items: list[tuple], texts: list[str], window: int
) -> list[tuple]:
    """Compute benchmark overlap for already normalised texts by indexing all their word n-grams."""
    matches = [(set(), set()) for _ in texts]
    ngram_index = defaultdict(list)
    for (hit_positions, item_ids), words in zip(
        matches, map(str.split, texts), strict=True
    ):
        for length in range(1, window + 1):
            for start in range(len(words) - length + 1):
                ngram_index[tuple(words[start : start + length])].append(
                    (hit_positions, item_ids, range(start, start + length))
                )
    for item_id, words in (
        (item_id, tuple(item_text.split())) for item_id, item_text in items
    ):
        for start in range(max(len(words) - window + 1, 1)):
            for hit_positions, item_ids, positions in ngram_index.get(
                words[start : start + window], ()
            ):
                hit_positions.update(positions)
                item_ids.add(str(item_id))
    return [
        (len(text.split()), len(hit_positions), sorted(item_ids))
        for text, (hit_positions, item_ids) in zip(texts, matches, strict=True)
    ]


def test_sharded_automaton_matches_unsharded(spark, monkeypatch):
    docs = documents(spark, TEXTS).union(documents(spark, TEXTS))
    benchmark = make_df(spark, CORPUS_SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    unsharded_rows = collect_sorted_by_id(find_contamination(docs, benchmark))
    monkeypatch.setattr(word_automaton, "_STATES_PER_SHARD", 400)
    sharded_rows = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert sharded_rows == unsharded_rows
    assert [(row.n_words, row.n_hit, row.items) for row in sharded_rows[::2]] == list(
        map(overlap, TEXTS)
    )


@pytest.mark.parametrize("window", [1, 6])
def test_failure_links_find_overlapping_and_nested_ngrams(spark, window):
    rng = random.Random(window)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 9))))
        for item_id in range(25)
    ]
    texts = [
        " ".join(rng.choices("aaabbbcccd", k=rng.randrange(120))) for _ in range(200)
    ]
    benchmark = make_df(spark, CORPUS_SCHEMAS["benchmark"], items)
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark, window=window)
    )
    assert [
        (row.n_words, row.n_hit, row.items) for row in rows
    ] == compute_expected_overlap(items, texts, window)


def test_large_benchmark_uses_single_scan_without_shuffle(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = generate_text(rng, 20_000).split()
    items = [
        (item_id, " ".join(rng.choices(vocabulary, k=60))) for item_id in range(50_000)
    ]
    excerpts = (
        rng.choice(items)[1].split()[rng.randrange(55) :][: rng.randrange(25)]
        for _ in range(300)
    )
    texts = [
        " ".join([generate_text(rng, 20), *excerpt, generate_text(rng, 5)])
        for excerpt in excerpts
    ]
    result = benchmark_overlap(
        spark,
        write_corpus(tmp_path, documents=make_document_rows(texts), benchmark=items),
    )
    expected = [
        (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)))
        for n_words, n_hit, item_ids in compute_expected_overlap(items, texts, 10)
    ]
    assert [row[1:5] for row in collect_sorted_by_id(result)] == expected and sum(
        row[1] > 0 for row in expected
    ) > 100
    node_names = [node.nodeName().split()[0] for node in iter_executed_nodes(result)]
    assert (
        node_names.count("Scan"),
        node_names.count("ArrowEvalPython"),
        node_names.count("Exchange"),
    ) == (1, 1, 0)


def test_question_and_answer_spans_map_to_original_text(spark):
    items = [
        ("q1", "What is the tallest tree?", "A redwood"),
        (None, "Año nuevo", None),
    ]
    benchmark = make_df(spark, "item_id STRING, question STRING, answer STRING", items)
    texts = [
        "é",
        "😀 Quiz: WHAT  is -- the tallest\ntree?! ... a REDWOOD.",
        "Feliz año, nuevo. A",
        "redwood",
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS scans", "2 AS n_hit")
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark, ["question", "answer"], window=4)
    )
    passages = [
        [row.text[span.start : span.stop] for span in row.spans] for row in rows
    ]
    assert passages == [
        [],
        ["WHAT  is -- the tallest\ntree", "a REDWOOD"],
        ["año, nuevo"],
        [],
    ]
    assert [(row.scans, row.n_hit, row.items) for row in rows[1:3]] == [
        (1, 7, ["q1"]),
        (1, 2, []),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([None, "?"], BENCHMARK_ITEMS), (["one", ""], [(1, None), (2, "")])],
)
def test_no_hits_when_documents_or_benchmark_have_no_words(spark, texts, items):
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), make_df(spark, CORPUS_SCHEMAS["benchmark"], items)
        )
    )
    assert [(row.n_hit, row.spans, row.items) for row in rows] == [(0, [], [])] * len(
        texts
    )
