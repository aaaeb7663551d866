"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other columns pass
through. All columns are nullable, and an empty input produces an empty output.

Usage: ``python corpus_pipeline.py --tables /data/corpus --output /data/mix``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.llm.decontamination import find_contamination
from duewatch.llm.jaccard_join import keep_first_copies
from duewatch.llm.jobs import MIX_BUDGET, plan_production_mix, read_table
from duewatch.llm.mixing import apply_mix, compute_document_sizes
from duewatch.llm.quality import filter_by_quality
from duewatch.llm.secret_scanning import find_secrets, redact_secrets
from duewatch.operators.columns import project
from duewatch.session import build_session
from duewatch.sources.files import materialize
from duewatch.sources.outputs import is_published, publish, read_latest


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality rules calibrated on ``labels``, dropping null and empty texts."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    return keep_first_copies(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram from a ``benchmark`` item, or a shorter item in full."""
    scanned_df = find_contamination(
        pack_passthrough_columns(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_with_results(scanned_df.filter("n_hit = 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for documents whose text changed."""
    redacted_df = redact_secrets(
        find_secrets(pack_passthrough_columns(docs, "text"))
    ).selectExpr(
        "aside",
        "redacted",
        "if(redacted <=> text, aside.n_chars, length(redacted)) AS n_chars",
    )
    unpacked_df = unpack_with_results(
        redacted_df.withColumnRenamed("redacted", "text"), "text", "n_chars"
    )
    return project(unpacked_df, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the mix plan, returning one row per copy with a 1-based ``epoch``.

    An existing ``epoch`` column is preserved; the new column is prefixed with ``mix_`` until its
    name is unique.
    """
    epoch_col = "epoch"
    while epoch_col in map(str.lower, docs.columns):
        epoch_col = f"mix_{epoch_col}"
    mix_plan = plan_production_mix(compute_document_sizes(docs))
    sampled_df = apply_mix(
        pack_passthrough_columns(docs, "doc_id", "source"), mix_plan, MIX_BUDGET
    ).filter("copies > 0")
    return unpack_with_results(
        sampled_df.withColumn(epoch_col, F.expr("explode(sequence(1, copies))")),
        epoch_col,
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumably(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpointing to ``<output_dir>/<stage>``, and return their outputs by name.

    Stages with published output are skipped, so repeating the call resumes an interrupted run.
    Use a different ``output_dir`` when the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not is_published(spark, stage_dir):
            publish(stage(spark, docs, sf_dir), stage_dir)
        docs = results[name] = read_latest(spark, stage_dir)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    for name, docs in run_resumably(build_session(), args.tables, args.output).items():
        print(f"{name}: {docs.count()} rows")


if __name__ == "__main__":
    main()
