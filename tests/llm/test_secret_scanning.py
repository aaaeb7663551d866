"""Tests for secret scanning and redaction. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from duewatch.llm.jobs import secret_scan
from duewatch.llm.secret_scanning import (
    ALLOW_LIST,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_document_rows,
    summarise_spans,
    write_corpus,
)

FAKE_SECRET = "q8Zr4TnW1vXk7LbP0sYd3HfJ"


def find_expected_secrets(text: str) -> dict[str, list[re.Match]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }


def test_known_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"=: \"'\n😀é",
        "token",
        "API_key",
        "paſſword",
        "AKIA",
        "7QX2B9ZK",
        "0a1b2c3d4e5f",
        "abc",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "a" * 23,
        "a" * 24,
        "secret=abcdef 😀 " * 20_000,
    ]
    rows = collect_sorted_by_id(
        secret_scan(spark, write_corpus(tmp_path, documents=make_document_rows(texts)))
    )
    assert [row[1:5] for row in rows] == [
        summarise_spans(find_expected_secrets(t or "")) for t in texts
    ]
    assert rows[-2].spans == "hex:0:24"


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 40)))
        for _ in range(150)
    ]
    entropy_df = documents(spark, texts).selectExpr(
        "doc_id", f"{max_window_entropy('text', 'abcdef', 8)} AS bits"
    )
    expected = [
        max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None)
        for text in texts
    ]
    assert [row.bits for row in collect_sorted_by_id(entropy_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_random_keys_and_ignores_benign_strings(spark):
    rng = random.Random(3)
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    padded_secret = "z" * 300 + FAKE_SECRET + "z" * 300
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "getPublicKeyFromBuildWorkspace",
        "parseHTTPResponseWithXMLBody",
        "convertUTF8ToBase64String",
        "libx264-x86_64-linux-gnu-backup",
        "wiki/2023_FIFA_U20_World_Cup_qualifying",
        "/usr/local/share/fixtures/v2/backup-2031",
        "3f2b8c1e-9d4a-4b7e-a6c5-0e1d2f3a4b5c",
        "sha256-" + FAKE_SECRET,
        "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY",
        "4929173650284716",
        "ab12" * 4 + "Z" * 30,
    ]
    spans = [
        row.spans
        for row in collect_sorted_by_id(
            find_secrets(documents(spark, [*benign_texts, padded_secret, *keys]))
        )
    ]
    assert spans[: len(benign_texts) + 1] == [[]] * len(benign_texts) + [
        [(0, len(padded_secret), "entropy")]
    ]
    assert sum(map(bool, spans[len(benign_texts) + 1 :])) >= 0.97 * len(keys)


def test_allow_listed_segment_does_not_exempt_adjacent_key(spark):
    templates = [
        "https://h.io/example/{}",
        "https://h.io/{}/example/page",
        "hooks/v2/team_7/{}==",
        "my_placeholder-{}",
    ]
    redacted_df = redact_secrets(
        find_secrets(
            documents(spark, [template.format(FAKE_SECRET) for template in templates])
        )
    )
    assert [row.redacted for row in collect_sorted_by_id(redacted_df)] == [
        "https://h.io/example/[SECRET]",
        "https://h.[SECRET]/example/page",
        "hooks/v2/team_7/[SECRET]",
        "my_placeholder-[SECRET]",
    ]


@pytest.mark.parametrize("signs", ["", "+/", "-_"])
def test_allow_list_causes_few_false_negatives(spark, signs):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + signs, k=32))
        for _ in range(2000)
    ]
    redacted_texts = [
        row.redacted
        for row in redact_secrets(find_secrets(documents(spark, keys))).collect()
    ]
    assert redacted_texts.count("[SECRET]") >= 0.97 * len(keys)


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(spark):
    texts = ["ab-" * 100_000, "aB1-" * 20_000, "Word" * 100_000, "-" * 50_000]
    assert [row.spans for row in find_secrets(documents(spark, texts)).collect()] == [
        []
    ] * len(texts)


def test_allow_list_suppresses_only_entropy_findings(spark):
    docs_df = documents(spark, [f"use {FAKE_SECRET}", f"token={FAKE_SECRET}"])
    rows = collect_sorted_by_id(
        find_secrets(docs_df, allow_list=[*ALLOW_LIST, FAKE_SECRET])
    )
    assert [row.spans for row in rows] == [[], [(0, 30, "assign")]]


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    rows = [(1, f"😀 token={FAKE_SECRET}\ufeff é {FAKE_SECRET}", "x", 7)] * 2 + [
        (2, None, "x", 8),
        (3, "", "x", 9),
    ]
    docs_df = make_df(spark, "doc_id INT, text STRING, Spans STRING, found INT", rows)
    redacted_df = redact_secrets(find_secrets(docs_df))
    assert redacted_df.columns == ["doc_id", "text", "found", "spans", "redacted"]
    expected = [(7, "😀 [SECRET]\ufeff é [SECRET]")] * 2 + [(8, None), (9, "")]
    assert [
        (row.found, row.redacted) for row in collect_sorted_by_id(redacted_df)
    ] == expected
