from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from duewatch.llm import hash_arrays, language_model
from duewatch.llm.jobs import language_model_scores
from duewatch.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    make_document_rows,
    generate_text,
    split_words,
    write_corpus,
)

START, END = object(), object()


def tokenise(text: str | None) -> list:
    return [*split_words(lower_ascii(text)), END]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using dicts keyed by word tuples."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenise(text)
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.chance(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        total_discount = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + total_discount * lower_order_prob
        ) / sum(next_counts.values())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.ngrams(text))


def make_corpus() -> list[str | None]:
    rng = random.Random(1)
    phrases = [generate_text(rng, 4, 900) for _ in range(3000)]
    samples = (
        [phrases[int(3000 ** rng.random()) - 1] for _ in range(rng.randrange(9))]
        for _ in range(400)
    )
    return [*map(" ".join, samples), *EDGE_CASE_TEXTS]


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_text(
    spark, tmp_path
):
    texts = make_corpus()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    train_texts = [
        text
        for text, is_held_out in zip(texts, held_out_mask, strict=True)
        if not is_held_out
    ]
    rows = collect_sorted_by_id(
        language_model_scores(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )

    reference = ReferenceKneserNeyModel(train_texts, 3)
    unigram_counts = Counter(t for text in train_texts for t in tokenise(text))
    for row, text, is_held_out in zip(rows, texts, held_out_mask, strict=True):
        counts = [unigram_counts[token] for token in tokenise(text)]
        add_one_score = sum(
            math.log10((c + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for c in counts
        )
        assert row[1:5] == (
            is_held_out,
            len(counts),
            sum(map(bool, counts)),
            unigram_counts.total(),
        )
        assert row[5:7] == pytest.approx(
            (add_one_score, reference.score(text)), rel=1e-9
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 4096), (4, 4096), (3, 3)])
def test_reloaded_model_matches_reference_across_orders_shards_and_blocks(
    spark, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(language_model, "_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "_SHARD_TEXT_BYTES", 5000)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 3000)
    texts = make_corpus()
    model_dir = str(tmp_path / "a model")
    LanguageModel.train(documents(spark, texts[60:]), order, model_dir)
    eval_df = documents(spark, texts[:120]).selectExpr(
        "*", "'old' AS score", "'kept' AS scores"
    )
    rows = collect_sorted_by_id(LanguageModel.load(model_dir).score(eval_df))
    reference = ReferenceKneserNeyModel(texts[60:], order)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts[:120])), rel=1e-9
    )
    assert {row.scores for row in rows} == {"kept"}
    with pytest.raises(FileExistsError):
        LanguageModel.train(eval_df, order, model_dir)


def test_models_on_unmounted_storage_are_memory_mapped_from_local_copies(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda location: False)
    eval_texts = make_corpus()[:30]
    for name, texts in {
        "first": make_corpus()[:300],
        "second": make_corpus()[100:],
    }.items():
        model = LanguageModel.train(documents(spark, texts), 2, str(tmp_path / name))
        scored_df = model.score(documents(spark, eval_texts))
        expected = list(map(ReferenceKneserNeyModel(texts, 2).score, eval_texts))
        assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
            expected, rel=1e-9
        )
        assert sum(model.name in file for file in spark.sparkContext.listFiles) == 2


def test_uses_one_task_per_shard_and_bounds_mmap_cache(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_KEPT_MAPS", 3)
    table = hash_arrays.ShardedCountTable(str(tmp_path), shards=10, width=1, fan_out=4)
    keys = np.unique(
        np.random.default_rng(1).integers(2**hash_arrays.KEY_BITS, size=500)
    )
    counts = 2**24 - np.arange(len(keys))[:, None]
    packets_df = spark.createDataFrame(
        pa.Table.from_batches([table.packets(keys, counts)] * 3)
    )
    partition_ids_df = table.save(
        packets_df,
        lambda _: pa.record_batch({"n": [TaskContext.get().partitionId()]}),
        "n LONG",
    )
    assert sorted(row.n for row in partition_ids_df.collect()) == list(range(10))
    # The sums exceed the range in which float32 represents integers exactly.
    assert (table.look_up(keys) == 3 * counts).all() and not table.look_up(
        keys + 1
    ).any()
    assert len(table._mapped) == 3


def test_packet_count_per_block_does_not_grow_with_shard_count():
    keys = np.unique(
        np.random.default_rng(1).integers(2**hash_arrays.KEY_BITS, size=100_000)
    )
    for shards in (64, 125_000, 12_500_000):
        table = hash_arrays.ShardedCountTable("unused", shards, width=1, fan_out=64)
        assert len(table.packets(keys, np.ones((len(keys), 1)))) == 64


def test_tiny_corpus_falls_back_to_fixed_discounts(spark):
    model = LanguageModel.train(documents(spark, ["a", "A"]), order=2)
    # Each context has one next token, seen twice. Unigram probability is 1/4 + 1/6 if known, otherwise 1/6.
    known_prob, unknown_prob = 5 / 12, 1 / 6
    expected = [
        (0.5 + known_prob / 2) ** 2,
        known_prob / 2,
        unknown_prob / 2 * known_prob,
    ]
    rows = collect_sorted_by_id(model.score(documents(spark, ["a", None, "b"])))
    assert [10**row.score for row in rows] == pytest.approx(expected)


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = LanguageModel.train(documents(spark, []), order=2)
    [row] = model.score(documents(spark, ["word " * 200_000])).collect()
    assert (row.n_tokens, row.n_known, row.score, row.perplexity) == (200_001, 0, 0, 1)
