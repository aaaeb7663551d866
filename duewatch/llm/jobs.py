"""Jobs that run each corpus operator on its full table with production parameters.

Tables are read from ``<tables_dir>/<name>.parquet``. Each job returns its operator's results as flat
columns, with digests for comparing runs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.expressions import literal, aliased_columns
from duewatch.llm import mixing, personal_data, quality, secret_scanning
from duewatch.llm.decontamination import find_contamination
from duewatch.llm.hard_negatives import mine_hard_negatives, quantise
from duewatch.llm.jaccard_join import jaccard_join
from duewatch.llm.language_model import LanguageModel
from duewatch.llm.lexical_search import rank_documents
from duewatch.llm.spans import Pattern, format_spans
from duewatch.llm.token_store import Encoder, TokenStore, token_checksum
from duewatch.llm.toxicity import ToxicityModel
from duewatch.llm.url_filtering import ALLOW, BLOCK, Rule, classify_urls, label_pages
from duewatch.sources.files import escape_glob, create_temp_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(escape_glob(f"{tables_dir}/{name}.parquet"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each document for credentials in known formats and for high-entropy strings."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = secret_scanning.find_secrets(docs)
    return _build_span_report(
        scanned, secret_scanning.KNOWN_FORMATS, [secret_scanning.HIGH_ENTROPY]
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. One fifth of the labels are held out from training."""
    holdout_condition = "crc32(string(doc_id)) % 5 = 0"
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(f"NOT {holdout_condition}")
    scored = ToxicityModel.train(docs, labels).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{holdout_condition} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a trigram model. One seventh of the documents are held out from training."""
    docs = read_table(spark, tables_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(string(doc_id)) % 7 = 2 AS held_out"
    )
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return model.score(docs).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"bigint({model.orders[0].tokens}) AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, using ten-word windows."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, tables_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        f"{format_spans('spans', ['benchmark'])} AS spans",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words that the production mix samples from each document."""
    sizes = mixing.compute_document_sizes(read_table(spark, tables_dir, "documents"))
    return mixing.apply_mix(sizes, plan_production_mix(sizes), MIX_BUDGET).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "source"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count, using three-word shingles and a 0.9 threshold."""
    docs = read_table(spark, tables_dir, "documents")
    return jaccard_join(docs, shingle_words=3, threshold=0.9, count_links=True)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each document against the base and calibrated quality rules."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each document for personal identifiers and for terms that disclose any identifier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sanitised = personal_data.sanitise(docs, personal_data.find_disclosing_terms(docs))
    inferred_kinds = [personal_data.GENERALISED, personal_data.REMOVED]
    return _build_span_report(
        sanitised, personal_data.IDENTIFIER_PATTERNS, inferred_kinds
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to the quality of its host's pages."""
    pages, docs, labels = (
        read_table(spark, tables_dir, name) for name in ("pages", "documents", "labels")
    )
    page_labels = label_pages(pages, docs, labels)
    return classify_urls(pages.select("page_id", "url"), page_labels, URL_RULES).drop(
        "url"
    )


def tokenised_documents(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token ids, then read them back and return each one's offset, length and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        read_table(spark, tables_dir, "documents"),
        output_dir or create_temp_folder(spark, "tokens"),
        Encoder(tokenizer_path, END_OF_DOCUMENT, by_word=True),
        metadata=("lang", "source"),
    )
    checksum = token_checksum("tokens").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, top=10)


def mine_production_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector and its five positives, mine five hard negatives within 80% of their score."""
    vectors = quantise(embeddings, scale=256)
    return mine_hard_negatives(
        vectors, "vec_id % 100 = 0", positives=5, negatives=5, min_percent=80
    )


def plan_production_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights of 5, 2, 1, a budget of 1.5 times the corpus and at most 2 epochs."""
    weights = mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS)
    return mixing.plan_mix(sizes, weights, [MIX_BUDGET], MIX_MAX_EPOCHS)


def _build_span_report(
    docs: DataFrame, patterns: Sequence[Pattern], inferred_kinds: Sequence[str]
) -> DataFrame:
    """Report span counts per pattern, a digest of the pattern spans, and a list of pattern and inferred spans."""
    kinds = [pattern.kind for pattern in patterns]
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = {literal(kind)})))"
        for kind in kinds
    }
    digest_expr = f"sha2({format_spans('spans', kinds)}, 256)"
    return docs.select(
        "doc_id",
        *aliased_columns(
            **count_exprs,
            base_sha256=digest_expr,
            spans=format_spans("spans", [*kinds, *inferred_kinds]),
        ),
    )
