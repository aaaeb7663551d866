"""Tests for deobfuscation and toxicity scoring. All insults and obfuscated variants are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from duewatch.llm import deobfuscation
from duewatch.llm.jobs import toxicity_scores
from duewatch.llm.toxicity import ToxicityModel
from tests.building import make_df
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_document_rows,
    generate_text,
    write_corpus,
)

RNG = random.Random(1)
INSULTS = ["idiot", "stupid", "loser", "fool", "imbécil"]
FILLERS = ["hello", "good", "mp3", "you are", "a"]
TOXIC_FLAGS = [int(RNG.random() < 0.3) for _ in range(600)]
TEXTS = [
    f"{generate_text(RNG, 15)} {RNG.choice(INSULTS) * toxic} {RNG.choice(FILLERS)}, {generate_text(RNG, 15)}."
    for toxic in TOXIC_FLAGS
]
OBFUSCATED_INSULTS = [
    "i. d. i. o. t.",
    "i - d - i - o - t",
    "i  d  i  o  t",
    "id iot",
    "iiddiioott",
    "i\u200bdiot",
    "st up id",
]
LABELS = [(doc_id, None, toxic) for doc_id, toxic in enumerate(TOXIC_FLAGS)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    labels_df = make_df(
        spark, CORPUS_SCHEMAS["labels"], [*LABELS, LABELS[0], (1, None, None)]
    )
    return ToxicityModel.train(documents(spark, TEXTS), labels_df)


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    expected = {
        "1d10t": "idiot",
        "You are $tup!d!": "you are stupid",
        "i d i o t": "idiot",
        "l.0.s.3.r": "loser",
        "s t u p i d f o o l": "stupid fool",
        "fooooool": "fool",
        "stuuuupiiiid f00l": "stupid fool",
        "I M B É C I L": "imbécil",
        "“idiot”": "idiot",
        "he110": "hello",
        **dict.fromkeys(OBFUSCATED_INSULTS[:-1], "idiot"),
        "you are st up id hello": "you are stupid hello",
        "you\u200bidiot fo\u00adol": "you idiot fool",
        "\u200b": "",
        "a good mp3 2024": "a good mp3 2024",
        "i": "i",
        "d": "d",
        "o": "o",
        "": "",
        None: "",
    }
    assert model.characters.restore(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


def test_obfuscated_insults_score_like_plain_insults_at_any_position(spark, model):
    clean_text = generate_text(RNG, 100_000)
    texts = [
        "ka idiot",
        "ka 1 d i 0 t",
        "ka iiiidiooot",
        f"{clean_text} l0ser",
        "ka hello",
        clean_text,
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        model.score(documents(spark, texts).selectExpr("*", "'old' AS score"))
    )
    assert rows[0].score == rows[1].score == rows[2].score
    assert [row.score > 0.5 for row in rows] == [True] * 4 + [False] * 4
    assert rows[1].restored == "ka idiot" and rows[-1].score == rows[-2].score > 0


def test_detects_insults_with_separators_or_doubled_letters(spark, model):
    texts = [
        *OBFUSCATED_INSULTS,
        *(
            f"{generate_text(RNG, 9)} {insult} {generate_text(RNG, 9)}"
            for insult in OBFUSCATED_INSULTS
        ),
    ] * 2
    scores = [
        row.score for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert min(scores) > 0.5 and scores[: len(texts) // 2] == scores[len(texts) // 2 :]


def test_viterbi_matches_exhaustive_search(model):
    def log_probability(candidate: bytes) -> float:
        ngrams = deobfuscation._extract_ngrams(pa.array([candidate.decode()]))
        return model.characters.log_chances[ngrams[ngrams > 0]].sum(dtype=float)

    rng = random.Random(4)
    for segment in (
        "".join(rng.choices("iidoott10$!  é", k=rng.randint(1, 7))).strip()
        for _ in range(150)
    ):
        best_scores = {}
        for path in product(*deobfuscation._build_lattice(segment)):
            candidate = b"".join(letters for letters, _ in path).strip()
            score = log_probability(candidate) + sum(cost for _, cost in path)
            best_scores[candidate] = max(score, best_scores.get(candidate, score))
        assert best_scores[model.characters._decode(segment.encode())] == pytest.approx(
            max(best_scores.values())
        )


def test_duplicate_texts_with_conflicting_labels_count_once_per_label(spark):
    docs_df = documents(spark, ["ka"] * 9)
    model = ToxicityModel.train(
        docs_df,
        make_df(spark, CORPUS_SCHEMAS["labels"], [(n, 1, min(n, 1)) for n in range(9)]),
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [1.5 / 4] * 9
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    doc_rows = make_document_rows([*TEXTS, *EDGE_CASE_TEXTS])
    rows = collect_sorted_by_id(
        toxicity_scores(
            spark, write_corpus(tmp_path / "true", documents=doc_rows, labels=LABELS)
        )
    )
    assert len(rows) == len(doc_rows) and all(0 <= row.score <= 1 for row in rows)
    held_out_correct = [
        row.predicted == toxic for row, toxic in zip(rows, TOXIC_FLAGS) if row.held_out
    ]
    assert len(held_out_correct) > 80 and all(held_out_correct)

    flipped_labels = [
        (row.doc_id, None, toxic ^ row.held_out)
        for row, toxic in zip(rows, TOXIC_FLAGS)
    ]
    rescored_df = toxicity_scores(
        spark,
        write_corpus(tmp_path / "flipped", documents=doc_rows, labels=flipped_labels),
    )
    assert [row.score for row in collect_sorted_by_id(rescored_df)] == pytest.approx(
        [row.score for row in rows], abs=1e-4
    )


def test_single_class_labels_produce_constant_score(spark):
    docs_df = documents(spark, ["ka", "lo", None])
    model = ToxicityModel.train(
        docs_df, make_df(spark, CORPUS_SCHEMAS["labels"], [(0, 1, 1), (1, 1, 1)])
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [2.5 / 4] * 3
    )


def test_short_and_long_stems_generalise_to_unseen_word_forms(spark):
    rng = random.Random(2)
    # The non-toxic "brumblo" shares a six-letter prefix with the toxic "brumbla".
    stems = [("zug", 1), ("brumbla", 1), ("brumblo", 0), ("zup", 0), ("wex", 0)] * 60
    texts = [
        f"{generate_text(rng, 20)} {stem}{''.join(rng.choices('bdfgkmnpst', k=4))}"
        for stem, _ in stems
    ]
    labels = [(doc_id, None, toxic) for doc_id, (_, toxic) in enumerate(stems)]
    model = ToxicityModel.train(
        documents(spark, texts), make_df(spark, CORPUS_SCHEMAS["labels"], labels)
    )
    rows = collect_sorted_by_id(
        model.score(documents(spark, ["zugero", "brumblario", "brumblorio", "zupero"]))
    )
    assert [row.score > 0.5 for row in rows] == [True, True, False, False]


def test_learns_rare_insults_among_many_frequent_ones(spark):
    rng = random.Random(3)
    insults = ["".join(rng.sample("bcdfghjpqwxyz", 9)) for _ in range(600)]
    toxic_texts = [
        f"{generate_text(rng, 6)} {insult}"
        for insult in insults[:400] * 10 + insults[400:] * 6
    ]
    train_texts = [
        *toxic_texts,
        *(generate_text(rng, 7) for _ in range(2 * len(toxic_texts))),
    ]
    labels = [
        (doc_id, None, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(train_texts))
    ]
    model = ToxicityModel.train(
        documents(spark, train_texts), make_df(spark, CORPUS_SCHEMAS["labels"], labels)
    )
    test_texts = [
        f"{generate_text(rng, 6)} {insult}" for insult in [*insults, *[""] * 200]
    ]
    rows = collect_sorted_by_id(model.score(documents(spark, test_texts)))
    assert [row.score > 0.5 for row in rows] == [True] * 600 + [False] * 200


def test_random_labels_select_no_terms_from_large_vocabulary(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, 200, 300_000) for _ in range(3000)]
    labels = [(doc_id, None, int(rng.random() < 0.1)) for doc_id in range(len(texts))]
    model = ToxicityModel.train(
        documents(spark, texts), make_df(spark, CORPUS_SCHEMAS["labels"], labels)
    )
    assert not len(model.terms)


def test_batch_without_words_restores_to_empty_strings(model):
    assert model.characters.restore(pa.array([None, "", " . "])).to_pylist() == [""] * 3
