from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from duewatch.llm import lexical_search
from duewatch.llm.jobs import benchmark_search, read_table
from duewatch.llm.lexical_search import Bm25Params, rank_documents
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows, get_sample_tables_dir
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_expected_ranking(
    docs: list[tuple], queries: list[tuple], top_k: int = 10, k1: int = 8, b: int = 90
) -> list:
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, terms in term_counts for term in terms)
    num_docs = len(term_counts)
    total_length = sum(terms.total() for _, terms in term_counts)
    length_norms = [
        k1 * (100 - b + b * terms.total() * num_docs // total_length)
        for _, terms in term_counts
    ]
    terms_by_query = defaultdict(set)
    for item_id, text in queries:
        terms_by_query[item_id].update(extract_terms(text))

    def score(query_terms: set[str], terms: Counter, length_norm: int) -> int:
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
            for term in query_terms & terms.keys()
        )

    ranking = []
    for item_id, query_terms in terms_by_query.items():
        scored = (
            (-score(query_terms, terms, length_norm), doc_id)
            for (doc_id, terms), length_norm in zip(term_counts, length_norms)
        )
        top_hits = sorted(
            entry for entry in scored if entry[0] < 0 and entry[1] is not None
        )[:top_k]
        ranking += [
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_hits, 1)
        ]
    return sort_rows(ranking)


def test_sample_corpus_ranking_matches_brute_force(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, tables_dir, "documents"), "doc_id", "text"
    )
    queries = collect_sorted_rows(
        read_table(spark, tables_dir, "benchmark"), "item_id", "text"
    )
    ranked_df = benchmark_search(spark, tables_dir)
    assert (
        ranked_df.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert collect_sorted_rows(ranked_df) == compute_expected_ranking(docs, queries)


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, rng.randrange(60), 200) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
    ]
    texts += ["Tied, tied; TIED"] * 80
    docs = [*enumerate(texts), (3, texts[3]), (None, "tied " * 9), (-5, "one_two")]
    queries = [(item_id, generate_text(rng, 8, 200)) for item_id in range(10)]
    queries += [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (30, "tied"),
        (0, texts[3]),
        (None, "two"),
        (31, "nowhere"),
    ]
    rng.shuffle(docs)
    docs_df = make_df(spark, "doc_id INT, text STRING", docs).selectExpr(
        "*", "1 AS score", "2 AS item_id"
    )
    queries_df = make_df(spark, CORPUS_SCHEMAS["benchmark"], queries).selectExpr(
        "*", "1 AS term", "2 AS doc_id"
    )
    ranked_df = rank_documents(
        docs_df.repartition(3), queries_df, top=4, weighting=Bm25Params(12, 75)
    )
    assert collect_sorted_rows(ranked_df) == compute_expected_ranking(
        docs, queries, 4, 12, 75
    )


def test_ranks_multiple_query_batches_with_common_and_rare_terms(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)]
    queries = [
        (item_id, " ".join(rng.sample(vocabulary, 100))) for item_id in range(1000)
    ]
    assert (
        len(queries) > lexical_search._ITEMS_AT_ONCE
        and len(vocabulary) > lexical_search._COMMON_TERMS
    )
    ranked_df = rank_documents(
        documents(spark, texts).coalesce(1),
        make_df(spark, CORPUS_SCHEMAS["benchmark"], queries),
    )
    assert collect_sorted_rows(ranked_df) == compute_expected_ranking(
        list(enumerate(texts)), queries
    )


def test_scores_block_in_batches_when_postings_exceed_limit(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(1000)]
    texts = [
        " ".join(rng.sample(vocabulary, 700)) if doc_id % 9 else ""
        for doc_id in range(200)
    ]
    queries = [
        (item_id, " ".join(rng.sample(vocabulary, 500))) for item_id in range(200)
    ]
    query_freqs = Counter(term for _, text in queries for term in text.split())
    rare_term_freqs = dict(query_freqs.most_common()[lexical_search._COMMON_TERMS :])
    num_postings = sum(
        rare_term_freqs.get(term, 0) for text in texts for term in text.split()
    )
    assert num_postings > 2 * lexical_search._MAX_POSTINGS_PER_BATCH
    ranked_df = rank_documents(
        documents(spark, texts).coalesce(1),
        make_df(spark, CORPUS_SCHEMAS["benchmark"], queries),
    )
    assert collect_sorted_rows(ranked_df) == compute_expected_ranking(
        list(enumerate(texts)), queries
    )


def test_top_k_buffer_stays_bounded_with_many_ties():
    accumulator = lexical_search._TopKAccumulator(items=3, top=2)
    buffer_sizes = []
    for ids in np.split(np.arange(10_000)[::-1], 2500):
        accumulator.offer(ids, np.tile([7, 0, 9], (len(ids), 1)))
        buffer_sizes.append(sum(entries.shape[1] for entries in accumulator._entries))
    assert max(buffer_sizes) <= 12
    assert accumulator.settle().T.tolist() == [
        [0, 0, 7],
        [0, 1, 7],
        [2, 0, 9],
        [2, 1, 9],
    ]


def test_only_whole_terms_match(spark):
    docs_df = documents(spark, ["cat", "cats concat caté", "a-CAT.cat", "ca", "t"])
    ranked_df = rank_documents(
        docs_df, make_df(spark, "item_id STRING, text STRING", [("q", "Cat?")])
    )
    assert sorted(row.doc_id for row in ranked_df.collect()) == [0, 2]


def test_ranking_is_unchanged_when_queries_exceed_lexicon_size_limit(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 40, 300) for _ in range(60)]
    queries = [(item_id, generate_text(rng, 12, 300)) for item_id in range(8)]
    queries_df = make_df(spark, CORPUS_SCHEMAS["benchmark"], queries)
    ranked_df = rank_documents(
        documents(spark, texts), queries_df, lexicon_bytes=16_000
    )
    assert (
        ranked_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        > 1
    )
    assert collect_sorted_rows(ranked_df) == compute_expected_ranking(
        list(enumerate(texts)), queries
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    docs_df = documents(spark, ["one"])
    queries_df = make_df(spark, CORPUS_SCHEMAS["benchmark"], [(1, "one")])
    assert rank_documents(docs_df.limit(0), queries_df).collect() == []
    assert rank_documents(docs_df, queries_df.limit(0)).collect() == []
