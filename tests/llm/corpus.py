"""Build small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tests.building import make_arrow_table, make_df

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two",
    "no\u00a0break \u2003 em\x85next \x1c İSTANBUL ÉCOLE école",
    "😀 \ufeff😀😀 a\x00b a\x00 a",
    "x" * 5000 + " " + "x" * 5001,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    syllables = "ka lo mi ne ru sa te vo an el".split()
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], **values: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **values} for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with several partitions.

    Spark would otherwise evaluate it as a local relation, without its usual optimisations.
    """
    return make_df(
        spark, CORPUS_SCHEMAS["documents"], make_document_rows(texts)
    ).repartition(3)


def write_corpus(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part_index in range(3):
            arrow_table = make_arrow_table(
                StructType.fromDDL(ddl), tables.get(name, [])[part_index::3]
            )
            pq.write_table(arrow_table, table_dir / f"part-{part_index}.parquet")
    return str(folder)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows, sorted by their first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def summarise_spans(matches_by_kind: dict[str, list[re.Match]]) -> tuple:
    """Return the match count per kind and a digest of all spans, ordered by start, then kind."""
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, matches) in enumerate(matches_by_kind.items())
        for match in matches
    )
    return (
        *map(len, matches_by_kind.values()),
        sha256(",".join(entry for *_, entry in spans)),
    )
