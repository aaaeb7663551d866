"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from duewatch.llm.jobs import personal_data_scan
from duewatch.llm.personal_data import find_disclosing_terms, sanitise
from duewatch.operators import joins
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_document_rows,
    generate_text,
    summarise_spans,
    write_corpus,
)
from tests.plans import iter_executed_nodes, get_metric


def find_expected_pii(text: str) -> dict[str, list[re.Match]]:
    def get_reversed_digits(match: re.Match) -> list[int]:
        return [int(char) for char in reversed(match[0]) if char.isdigit()]

    def is_luhn_valid(match: re.Match) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(get_reversed_digits(match))
            )
            % 10
            == 0
        )

    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return {
        "email": list(emails),
        "ip": [m for m in ip_addresses if max(map(int, m[0].split("."))) <= 255],
        "card": [
            m
            for m in cards
            if 12 <= len(get_reversed_digits(m)) <= 19 and is_luhn_valid(m)
        ],
        "phone": [m for m in phones if 9 <= len(get_reversed_digits(m)) <= 15],
    }


def hash_disclosure_keys(spark, disclosures: dict[str, float]) -> dict[int, float]:
    words_df = make_df(
        spark, "word STRING, disclosure DOUBLE", list(disclosures.items())
    )
    return dict(words_df.selectExpr("xxhash64(word)", "disclosure").collect())


def test_detected_pii_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@.. -+(_😀",
        "ab",
        "b.c",
        "255.",
        "256.",
        "0001.",
        "7",
        "4242",
        "42424242",
        "+1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "10.0.0.1 é " * 10_000,
    ]
    rows = collect_sorted_by_id(
        personal_data_scan(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert [row[1:6] for row in rows] == [
        summarise_spans(find_expected_pii(t or "")) for t in texts
    ]
    assert all(sum(row[col_index] for row in rows) > 10 for col_index in range(1, 5))


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(spark):
    texts = ["7" * 300_000, "1 " * 150_000, "a@b" + ".c" * 150_000]
    empty_terms_df = make_df(spark, "term BIGINT, disclosure DOUBLE", [])
    rows = collect_sorted_by_id(sanitise(documents(spark, texts), empty_terms_df))
    assert [row.spans for row in rows] == [[], [], [(0, 300_003, "email")]]


@pytest.mark.parametrize("broadcast_terms", [1_000_000, 0])
def test_redacts_terms_by_disclosure_score(spark, monkeypatch, broadcast_terms):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_terms)
    texts = [
        "the Zorva of Quillby: zv@mail.example",
        "ask the zorva at ZV@mail.example in quillby",
        "zv@mail.example is the Quillby zorva",
        "the road to Quillby",
        *["the one rare sentence with 10.1.2.3"] * 5,
        None,
        *["the filler"] * 89,
    ]
    docs_df = documents(spark, texts).selectExpr("*", "1 AS term", "2 AS spans")
    terms_df = find_disclosing_terms(docs_df).cache()
    # The email address appears in 3 of the 4 documents containing "quillby", and in 3 of 99 overall.
    partial_disclosure = 1 + math.log2(3 / 4) / math.log2(99 / 3)
    words = "zorva zv mail example one rare sentence with 10 1 2 3"
    full_disclosures = dict.fromkeys(words.split(), 1.0)
    assert dict(terms_df.collect()) == pytest.approx(
        hash_disclosure_keys(spark, {"quillby": partial_disclosure, **full_disclosures})
    )
    rows = collect_sorted_by_id(sanitise(docs_df, terms_df))
    assert [row.sanitised for row in rows] == [
        "the  of [NAME]: [EMAIL]",
        "ask the  at [EMAIL] in [WORD]",
        "[EMAIL] is the [NAME] ",
        "the road to [NAME]",
        *["the     [IP]"] * 5,
        *texts[9:],
    ]
    assert (rows[3].term, rows[3].spans) == (1, [(12, 19, "generalised")])


def test_removes_name_exclusive_to_email_and_generalises_shared_name(spark):
    texts = [
        "ask Zorva zorva@mail.example in Quillby",
        "the road to Quillby",
        *["ask in"] * 2000,
    ]
    docs_df = documents(spark, texts)
    rows = collect_sorted_by_id(sanitise(docs_df, find_disclosing_terms(docs_df)))
    # One of the two documents with "quillby" contains the email address, so it scores 1 - 1 / log2(2002) = 0.909.
    expected = ["ask  [EMAIL] in [NAME]", "the road to [NAME]", *texts[2:]]
    assert [row.sanitised for row in rows] == expected
    # The name inside the email address must not get its own span, which would determine the replacement for both.
    assert rows[0].spans == [
        (4, 9, "removed"),
        (10, 28, "email"),
        (32, 39, "generalised"),
    ]


def test_redacts_name_regardless_of_distance_from_email(spark, tmp_path):
    body = "we write to you about the bill that is due"
    letters = [
        f"Dear Zorva, {body} 10.0.0.{i} {body} zv@mail.example" for i in range(3)
    ]
    texts = [*letters, *[f"Dear you, {body}"] * 20]
    rows = collect_sorted_by_id(
        personal_data_scan(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert [row.spans for row in rows] == [
        "removed:5:10,ip:55:63,email:107:122"
    ] * 3 + [""] * 20


def test_redacts_name_in_repeated_signature_despite_isolated_mention(spark, tmp_path):
    texts = [
        *["Regards, Zorva zv@mail.example"] * 1000,
        "ask Zorva",
        *["Regards"] * 1000,
    ]
    rows = collect_sorted_by_id(
        personal_data_scan(
            spark, write_corpus(tmp_path, documents=make_document_rows(texts))
        )
    )
    expected = ["removed:9:14,email:15:30"] * 1000 + ["removed:4:9"] + [""] * 1000
    assert [row.spans for row in rows] == expected


@pytest.mark.parametrize("percent", [100, 99, 50, 33])
def test_preserves_ordinary_words_with_common_footer_email(spark, percent):
    rng = random.Random(percent)
    bodies = [generate_text(rng, 60, 100_000) for _ in range(400)]
    texts = [
        body + " info@site.example" * (n % 100 < percent)
        for n, body in enumerate(bodies)
    ]
    docs_df = documents(spark, texts)
    sanitised = [
        row.sanitised
        for row in collect_sorted_by_id(
            sanitise(docs_df, find_disclosing_terms(docs_df))
        )
    ]
    assert sanitised == [text.replace("info@site.example", "[EMAIL]") for text in texts]


def test_distinguishes_injected_names_from_surrounding_rare_words(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(20, 200), 1_000_000) for _ in range(1500)]
    names = []
    for person in range(90):
        # People mentioned only once get an email address that contains their name.
        name, mentions = f"zorva{person}", 1 + person % 3
        email = f"{name if mentions == 1 else f'p{person}'}@mail.example"
        for doc_id in rng.sample(range(len(texts)), mentions):
            texts[doc_id] = f"{name} {texts[doc_id]} {email}"
        names += [name] * mentions
    docs_df = documents(spark, texts)
    rows = sanitise(docs_df, find_disclosing_terms(docs_df)).collect()
    redacted_counts = Counter(
        row.text[start:end]
        for row in rows
        for start, end, kind in row.spans
        if kind != "email"
    )
    assert (
        redacted_counts >= Counter(names) and len(names) > 0.9 * redacted_counts.total()
    )


@pytest.mark.parametrize(("broadcast_terms", "copies"), [(1_000_000, 0), (0, 1)])
def test_text_is_shuffled_at_most_once(
    spark, tmp_path, monkeypatch, configure, broadcast_terms, copies
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_terms)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        "Zorva zorva@mail.example",
        *(generate_text(random.Random(n), 2000) for n in range(50)),
    ]
    scanned_df = personal_data_scan(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert collect_sorted_by_id(scanned_df)[0].spans == "removed:0:5,email:6:24"
    exchanges = (
        node
        for node in iter_executed_nodes(scanned_df)
        if node.nodeName() == "Exchange"
    )
    shuffle_bytes = sum(get_metric(node, "dataSize") for node in exchanges)
    assert shuffle_bytes / sum(map(len, texts)) == pytest.approx(copies, abs=0.05)


def compute_expected_disclosures(
    texts: list[str], min_disclosure: float
) -> dict[str, float]:
    """Compute disclosure scores by brute force, comparing the document sets of every entity-term pair."""
    terms_by_doc = [set(re.findall(r"\w+", text)) for text in texts]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    entity_terms_by_doc = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for term in terms_by_doc[doc_id]:
            docs_by_term[term].add(doc_id)
        for match in find_expected_pii(text)["email"]:
            docs_by_entity[match[0]].add(doc_id)
            entity_terms_by_doc[doc_id].update(re.findall(r"\w+", match[0]))

    def count_distinct_texts(doc_ids: set[int]) -> int:
        return len({texts[doc_id] for doc_id in doc_ids})

    entity_doc_sets = set(map(frozenset, docs_by_entity.values()))
    pairs = {}
    for entity_docs, (term, term_docs) in product(
        entity_doc_sets, docs_by_term.items()
    ):
        lift = (
            len(entity_docs & term_docs)
            * len(texts)
            / len(entity_docs)
            / len(term_docs)
        )
        if (
            lift
            and (
                score := math.log2(lift)
                / max(math.log2(len(texts) / len(entity_docs)), 1)
            )
            >= min_disclosure
        ):
            pairs[entity_docs, term] = score, (
                len(entity_docs),
                len(term_docs),
                count_distinct_texts(entity_docs & term_docs),
            )
    pair_histogram = Counter(counts for _, counts in pairs.values())
    entity_histogram = Counter(map(len, entity_doc_sets))
    unpaired_histogram = Counter(
        len(docs_by_term[term])
        for term in docs_by_term.keys() - {term for _, term in pairs}
    )

    disclosures = {}
    for (entity_docs, term), (score, counts) in pairs.items():
        shared_docs = entity_docs & docs_by_term[term]
        observed_rate = len(shared_docs) / len(docs_by_term[term])
        postings_fraction = sum(
            len(terms_by_doc[doc_id]) for doc_id in entity_docs
        ) / sum(map(len, terms_by_doc))
        expected_rate = min(
            max(postings_fraction, count_distinct_texts(entity_docs) / len(set(texts))),
            observed_rate,
        )
        kl_divergence = sum(
            p * math.log(p / q)
            for p, q in (
                (observed_rate, expected_rate),
                (1 - observed_rate, 1 - expected_rate),
            )
            if p
        )
        p_value_bound = entity_histogram[len(entity_docs)] * math.exp(
            -count_distinct_texts(shared_docs) / observed_rate * kl_divergence
        )
        if not all(term in entity_terms_by_doc[doc_id] for doc_id in shared_docs):
            score *= (
                1
                - unpaired_histogram[counts[1]]
                * p_value_bound
                / (1 - p_value_bound)
                / pair_histogram[counts]
                if p_value_bound < 1
                else 0
            )
        if score >= disclosures.get(term, min_disclosure):
            disclosures[term] = score
    return disclosures


@pytest.mark.parametrize("least", [0.6, 0.9])
def test_disclosure_scores_match_brute_force(spark, least):
    rng = random.Random(2)
    people = [f"name{i} p{i}@mail.example" for i in range(40)]
    texts = [
        " ".join(
            [
                generate_text(rng, 20),
                *rng.sample(people, rng.choice([0, 0, 0, 1, 3])),
                generate_text(rng, 20),
            ]
        )
        for _ in range(200)
    ]
    mailing_list = " ".join(f"name{i} list{i}@mail.example" for i in range(20, 70))
    texts += [
        *texts[:30],
        mailing_list,
        mailing_list,
        "name1 list20@mail.example",
        None,
    ]
    expected = compute_expected_disclosures([text or "" for text in texts], least)
    terms_df = find_disclosing_terms(documents(spark, texts), min_disclosure=least)
    assert dict(terms_df.collect()) == pytest.approx(
        hash_disclosure_keys(spark, expected)
    )
    assert sum(least < disclosure < 0.999 for disclosure in expected.values()) > 3
