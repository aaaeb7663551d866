"""Mix sources to target weights by thresholds on a hash of the document id.

A source gives all its documents for each whole epoch of its target, and once more those whose
hash lies below its threshold. Histograms of words by hash bucket locate the threshold, so
documents are never sorted or gathered by source. A smaller budget's mix is part of a larger one's.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, sql_literals, aliased_columns
from duewatch.llm.columns import (
    WORD_PATTERN,
    regex_matches,
    pack_passthrough_columns,
    unpack_with_results,
)
from duewatch.operators.joins import null_safe_join, lookup_join
from duewatch.operators.ordering import ascending, add_global_row_number
from duewatch.sources.files import materialize

_POSITION = "shiftrightunsigned(xxhash64(seed, doc_id), 2)"
# The bits of a position that are still open before and after each histogram. The last histogram
# has a bucket per document, but sees only one in 16 million of a source's documents.
_OPEN_BITS = (62, 50, 38, 0)
_TARGET = ["source", "budget", "seed", "source_size", "target"]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, 0 for a null text, saved in shared storage."""
    words = regex_matches("coalesce(text, '')", WORD_PATTERN)
    return materialize(
        docs.selectExpr("doc_id", "source", f"bigint(size({words})) AS size")
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Deal a repeating pattern of weights to the sources by code point, with null last."""
    sources = add_global_row_number(
        sizes.select("source").distinct(), ascending("source"), "number"
    )
    weight = (
        f"array({sql_literals(map(float, pattern))})[(number - 1) % {len(pattern)}]"
    )
    return sources.selectExpr("source", f"{weight} AS weight")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """A row per source and budget: ``source_size``, ``target``, ``epochs`` and ``threshold``.

    A budget is a multiple of all words, shared by ``weights`` of ``(source, weight)``. A target
    stops at ``max_epochs`` times its source's size, and the excess goes to the other sources.
    The words taken miss a target by at most half a document. Null is a source like any other.
    Repeated weights add up, and a source without a positive weight or without words gives nothing.
    """
    sizes = sizes.select("doc_id", "source", "size")
    targets = materialize(_allocate_targets(sizes, weights, budgets, max_epochs, seed))
    boundaries = targets.selectExpr(
        "source",
        "budget",
        "seed",
        "0L AS bucket",
        "try_mod(words, source_size) AS missing",
    ).filter("missing > 0")
    for open_before, open_after in pairwise(_OPEN_BITS):
        boundaries = materialize(
            _refine_boundaries(sizes, boundaries, open_before, open_after)
        )
    thresholds = boundaries.selectExpr(
        "source", "budget", "bucket + int(2 * missing >= size) AS threshold"
    )
    return lookup_join(targets, thresholds, ["source", "budget"]).selectExpr(
        *_TARGET,
        "words DIV greatest(source_size, 1) AS epochs",
        "coalesce(threshold, 0) AS threshold",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add ``source_size``, ``target`` and the ``copies`` of each row that a planned budget takes.

    They replace columns of those names. Rows of one source with the same ``doc_id`` are taken
    together, and a source that the plan does not know is not taken.
    """
    chosen = materialize(plan.filter(f"budget = {literal(float(budget))}"))
    mixed = lookup_join(
        pack_passthrough_columns(docs, "doc_id", "source"), chosen, ["source"]
    ).selectExpr("*", f"coalesce(epochs + int({_POSITION} < threshold), 0) AS copies")
    return unpack_with_results(mixed, "source_size", "target", "copies")


def _allocate_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Share out each budget in one step. The windows see one row per source.

    Sources fill up in the order of their limit per weight. Supposing that those before a source
    are full gives a lower bound on the words per weight, and the greatest bound is the true rate.
    """
    totals = sizes.groupBy("source").agg(*aliased_columns(source_size="sum(size)"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*aliased_columns(weight="double(sum(weight))"))
    )
    in_order = "PARTITION BY budget ORDER BY try_divide(most, weight) NULLS LAST, source ROWS BETWEEN"
    spent = f"sum(most) OVER ({in_order} UNBOUNDED PRECEDING AND CURRENT ROW) - most"
    served = (
        f"sum(weight) OVER ({in_order} UNBOUNDED PRECEDING AND CURRENT ROW) - weight"
    )
    overall = "OVER (PARTITION BY budget)"
    rate = (
        f"try_divide(budget * sum(source_size) {overall} - ({spent}),"
        f" sum(weight) {overall} - ({served}))"
    )
    return (
        lookup_join(totals, weights, ["source"])
        .selectExpr(
            "source",
            "source_size",
            "coalesce(weight, 0D) AS weight",
            f"if(weight > 0, source_size * {literal(float(max_epochs))}, 0D) AS most",
            f"bigint({seed}) AS seed",
            f"explode(array({sql_literals(sorted(set(map(float, budgets))))})) AS budget",
        )
        .selectExpr("*", f"{rate} AS rate")
        .selectExpr(
            "*",
            f"least(most, weight * max(if(weight > 0, rate, 0D)) {overall}) AS target",
        )
        .selectExpr(*_TARGET, "bigint(rint(target)) AS words")
    )


def _refine_boundaries(
    sizes: DataFrame, boundaries: DataFrame, open_before: int, open_after: int
) -> DataFrame:
    """Split each boundary bucket, and keep the part in which the missing words are reached."""
    below = "sum(size) OVER (PARTITION BY source, budget ORDER BY bucket) - size"
    return (
        null_safe_join(sizes, boundaries.drop("size"), ["source"], "inner")
        .filter(f"shiftright({_POSITION}, {open_before}) = bucket")
        .groupBy(
            "source",
            "budget",
            "seed",
            "missing",
            *aliased_columns(bucket=f"shiftright({_POSITION}, {open_after})"),
        )
        .agg(*aliased_columns(size="sum(size)"))
        .selectExpr(
            "source",
            "budget",
            "seed",
            "bucket",
            "size",
            f"missing - ({below}) AS missing",
        )
        .filter("missing >= 0 AND missing < size")
    )
