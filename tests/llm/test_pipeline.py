"""The credential in these tests is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from duewatch.llm import jobs
from duewatch.sources.files import materialize
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows, get_sample_tables_dir
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    make_document_rows,
    generate_text,
    write_corpus,
)

JOBS = [
    jobs.secret_scan,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.benchmark_overlap,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.quality_verdicts,
    jobs.personal_data_scan,
    jobs.url_verdicts,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = (
    "aside",
    "kept",
    "component_id",
    "n_hit",
    "spans",
    "redacted",
    "copies",
    "size",
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    question = generate_text(rng, 15)
    clean_text = generate_text(rng, 80)
    texts = [
        "too short",
        None,
        original,
        original,
        replace_random_words(rng, original, 2),
        f"{generate_text(rng, 80)} {question.upper()}!",
        f"{clean_text} password=hunter2hunter2",
        *(generate_text(rng, 80) for _ in range(40)),
    ]
    rows = [
        (n, text, None, f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    tables_dir = write_corpus(tmp_path, benchmark=[(1, question)])
    docs_df = make_df(spark, CORPUS_SCHEMAS["documents"], rows + rows[-1:])
    docs_df = docs_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS)
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        assert docs_df.columns in (input_columns, [*input_columns, "epoch"])
        stage_outputs.append(collect_sorted_by_id(docs_df))
    assert [[row.doc_id for row in rows] for rows in stage_outputs[:4]] == [
        [*range(2, 47), 46],
        [2, *range(5, 47)],
        [2, *range(6, 47)],
        [2, *range(6, 47)],
    ]
    assert stage_outputs[3][1][1:5] == (
        f"{clean_text} [SECRET]",
        None,
        "s0",
        len(clean_text) + 9,
    )
    assert stage_outputs[3][2:] == stage_outputs[2][2:]
    assert {row[name] for row in stage_outputs[4] for name in CONFLICTING_COLUMNS} == {
        "own"
    }

    # The budget (150% of 3,481 words) is split 5:2, with a tolerance of half a document.
    word_counts = Counter()
    for row in stage_outputs[4]:
        word_counts[row.source] += len(row.text.split())
    assert (
        abs(word_counts["s0"] - 3729.6) <= 40 and abs(word_counts["s1"] - 1491.9) <= 40
    )


def test_later_stages_preserve_edge_case_texts(spark, tmp_path):
    tables_dir = write_corpus(tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS))
    docs_df = jobs.read_table(spark, tables_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert collect_sorted_by_id(
            stage(spark, docs_df, tables_dir)
        ) == collect_sorted_by_id(docs_df)


def test_mix_preserves_edge_case_texts_and_existing_epoch_columns(spark, tmp_path):
    tables_dir = write_corpus(tmp_path, documents=make_document_rows(EDGE_CASE_TEXTS))
    docs_df = jobs.read_table(spark, tables_dir, "documents").selectExpr(
        "*", "'own' AS Epoch", "7 AS mix_epoch"
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, tables_dir)
    assert mixed_df.columns == [*docs_df.columns, "mix_mix_epoch"]
    assert collect_sorted_by_id(
        mixed_df.filter("mix_mix_epoch = 1").drop("mix_mix_epoch")
    ) == collect_sorted_by_id(docs_df)


def test_filters_rows_by_text_despite_duplicate_or_null_ids(spark, tmp_path):
    rng = random.Random(2)
    first, second, third = (generate_text(rng, 80) for _ in range(3))
    valid_rows = [(1, first), (None, second), (None, third)]
    rows = [
        *valid_rows,
        (None, third),
        (1, "too short"),
        (None, "too short"),
        (None, None),
    ]
    tables_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    filtered_df = corpus_pipeline.drop_low_quality(
        spark, jobs.read_table(spark, tables_dir, "documents"), tables_dir
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [*valid_rows, (None, third)]
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, materialize(filtered_df), tables_dir
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        valid_rows
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    input_counts = []

    def halve_rows(spark, docs_df, tables_dir):
        input_counts.append(docs_df.count())
        fail_condition = f"{len(input_counts) == 2} AND doc_id = 3"
        return docs_df.filter(
            f"if({fail_condition}, raise_error('stop'), doc_id < {input_counts[-1] // 2})"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    tables_dir = write_corpus(tmp_path, documents=make_document_rows("abcdefgh"))
    argv = ["--tables", tables_dir, "--output", str(tmp_path / "out")]
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert input_counts == [8, 4, 4]
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 2 rows\n"


def test_sample_corpus_output_has_no_duplicates_short_texts_or_secrets(spark):
    mixed_df = corpus_pipeline.run(spark, get_sample_tables_dir("sf0.001"))
    texts = [row.text for row in mixed_df.filter("epoch = 1").collect()]
    assert len(texts) == len(set(texts)) > 80
    assert all(len(text.split()) >= 50 and "AKIA" not in text for text in texts)


def test_empty_tables_return_empty_results(spark, tmp_path):
    tables_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(lambda job: job(spark, tables_dir).collect(), JOBS)) == [
            []
        ] * len(JOBS)
