"""Quality rules whose cutoffs come with a guarantee on the good documents they reject.

The procedure is Learn then Test (Angelopoulos et al., 2021). A third of the labelled texts
proposes a cutoff per stratum and rule. The others are the holdout, on which an exact binomial test
decides how far each stratum's cutoffs must be loosened. Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, sql_literals, aliased_columns
from duewatch.llm.columns import (
    WORD_PATTERN,
    array_sum,
    let_bind,
    regex_matches,
    pack_passthrough_columns,
    unpack_with_results,
)
from duewatch.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from duewatch.sources.files import materialize, materialize_narrow

# Each rule is a share from 0 to 1, of which more is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

# The factors by which a stratum may loosen the proposed cutoffs, and the grid that those lie on.
_SLACK_FACTORS = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0)
_GRID_STEPS = 200
# A proposed cutoff must catch over so many bad texts for each good one that it rejects, and for
# one more, so that a stray bad text makes no rule.
_FALSE_REJECTION_COST = 4
_TERMS_PER_BLOCK = 512
_STRATUM_KEY = ["stratum"]
_CUTOFF_RATIOS = (
    f"struct({rule} / cutoffs['{rule}'] AS excess, '{rule}' AS rule)" for rule in RULES
)
_WORST_RULE = f"greatest({', '.join(_CUTOFF_RATIOS)})"


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure, calibrate by language and apply, with the default limits."""
    measures = measure_quality(docs)
    return apply_rules(measures, calibrate_rules(measures, labels))


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns and their repeats.

    Each row goes by its own text and language, even if its id is null or shared with another.
    """
    rejected = evaluate_quality(docs, labels).filter("NOT kept")
    keys = rejected.selectExpr(
        "doc_id", "xxhash64(stratum, fingerprint) AS content"
    ).distinct()
    rows = pack_passthrough_columns(
        docs, "doc_id", "xxhash64(lang, xxhash64(coalesce(text, ''))) AS content"
    )
    kept = null_safe_join(
        rows, broadcast_if_small(materialize_narrow(keys)), keys.columns, "left_anti"
    )
    return unpack_with_results(kept)


def measure_quality(
    docs: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """The counts that the rules read, a row for each row of ``docs``, saved in shared storage.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words``
    the words inside three-word windows that occur more than once. ``base_failed`` marks texts
    that are too short or too repetitive whatever the labels say, null and empty ones among them.
    ``stratum`` is an expression; other columns than ``doc_id`` and ``text`` are not carried over.
    """
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    texts = docs.selectExpr(
        "doc_id", f"{stratum} AS stratum", "coalesce(text, '') AS text"
    )
    split = texts.select(
        "*", *aliased_columns(words=regex_matches("text", WORD_PATTERN), lines=lines)
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_chars("[#*$%&|<>]"),
        "n_capitals": _count_chars(r"\p{Lu}"),
        "n_digits": _count_chars("[0-9]"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": array_sum(
            "transform(repeats, (place, i) -> least(3, place - get(repeats, i - 1)))"
        ),
    }
    measured = _with_repeated_trigrams(split).selectExpr(
        "doc_id",
        "stratum",
        "xxhash64(text) AS fingerprint",
        *(f"bigint({count}) AS {name}" for name, count in counts.items()),
    )
    failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return materialize(measured.select("*", *aliased_columns(base_failed=failed)))


def calibrate_rules(
    measures: DataFrame,
    labels: DataFrame,
    max_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose cutoffs from ``labels``, whose ``quality`` is 1 for good documents and 0 for bad.

    With the given confidence, in all strata at once, the rules together reject at most
    ``max_rejection`` of the good texts that pass the base rules. The error is split over the
    strata (Bonferroni). Slacks need no split: they are nested, so their tests form a fixed sequence.

    Returns each ``stratum`` with its ``cutoffs`` by rule, and the evidence: the good texts in the
    ``holdout``, how many are ``rejected``, and the ``p_value``. A stratum with too few labels to
    prove the bound gets no row. Null is a stratum like any other, null labels are ignored, and
    copies of a text count once.
    """
    labelled = materialize_narrow(
        measures.filter("NOT base_failed")
        .join(
            labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct(),
            "doc_id",
        )
        .select("stratum", "fingerprint", "quality", *aliased_columns(**RULES))
        .distinct()
    )
    proposes = "pmod(fingerprint, 3) = 0"
    proposals = materialize(_propose_cutoffs(labelled.filter(proposes)))
    level = (1 - confidence) / max(proposals.count(), 1)
    proven = (
        null_safe_join(
            labelled.filter(f"NOT {proposes} AND quality = 1"),
            proposals,
            _STRATUM_KEY,
            "inner",
        )
        .selectExpr("stratum", f"{_WORST_RULE}.excess AS excess")
        .selectExpr("*", f"explode(array({sql_literals(_SLACK_FACTORS)})) AS slack")
        .groupBy("stratum", "slack")
        .agg(*aliased_columns(holdout="count(*)", rejected="count_if(excess > slack)"))
        .select(
            "*",
            *aliased_columns(
                p_value=binomial_cdf("rejected", "holdout", max_rejection)
            ),
        )
        .filter(f"p_value <= {literal(level)}")
        .groupBy("stratum")
        .agg(
            *aliased_columns(strictest="min(struct(slack, holdout, rejected, p_value))")
        )
    )
    loosened = "transform_values(cutoffs, (rule, cutoff) -> cutoff * strictest.slack)"
    return materialize_narrow(
        lookup_join(proven, proposals, _STRATUM_KEY)
        .select("stratum", *aliased_columns(cutoffs=loosened), "strictest.*")
        .drop("slack")
    )


def apply_rules(measures: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``failed_rule``, the rule furthest beyond its stratum's cutoff if any is, and ``kept``.

    A share equal to its cutoff passes. Only the base rules apply in a stratum without cutoffs.
    """
    failed_rule = let_bind("if(worst.excess > 1, worst.rule, NULL)", worst=_WORST_RULE)
    return (
        lookup_join(measures, calibration.select("stratum", "cutoffs"), _STRATUM_KEY)
        .select("*", *aliased_columns(**RULES))
        .select(*measures.columns, *aliased_columns(failed_rule=failed_rule))
        .select("*", *aliased_columns(kept="NOT base_failed AND failed_rule IS NULL"))
    )


def binomial_cdf(successes: str, trials: str, chance: float) -> str:
    """The exact probability of at most so many successes.

    Each term follows from the one before. They are summed as logarithms, which cannot underflow,
    and in blocks, so that no array is as long as the count.
    """
    first = f"{trials} * {literal(math.log1p(-chance))}"
    odds = literal(chance / (1 - chance))
    step = let_bind(
        "struct(term, greatest(sums.total, term) + log1p(exp(-abs(sums.total - term))))",
        term=f"sums.term + ln(({trials} - k + 1) / k * {odds})",
    )
    heads = (
        f"if({successes} = 0, array(), sequence(1L, {successes}, {_TERMS_PER_BLOCK}))"
    )
    counts = f"sequence(head, least(head + {_TERMS_PER_BLOCK - 1}, {successes}))"
    block = f"(earlier, head) -> aggregate({counts}, earlier, (sums, k) -> {step})"
    start = f"struct({first} AS term, {first} AS total)"
    return f"aggregate({heads}, {start}, {block}, sums -> least(exp(sums.total), 1D))"


def _count_chars(character: str) -> str:
    return f"length(array_join({regex_matches('text', character + '+')}, ''))"


def _with_repeated_trigrams(split: DataFrame) -> DataFrame:
    """Add ``repeats``, the places in ``words`` of the three-word windows that have a twin."""
    hashes = "transform(places, i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
    has_twins = "size(array_distinct(hashes)) < size(hashes)"
    is_twin = "one.hashes = get(ranked, i - 1).hashes OR one.hashes = get(ranked, i + 1).hashes"
    return (
        split.selectExpr(
            "*", "if(size(words) < 3, array(), sequence(0, size(words) - 3)) AS places"
        )
        .selectExpr("*", f"{hashes} AS hashes")
        .selectExpr(
            "*",
            f"if({has_twins}, sort_array(arrays_zip(hashes, places)), array()) AS ranked",
        )
        .selectExpr(
            "*", f"sort_array(filter(ranked, (one, i) -> {is_twin}).places) AS repeats"
        )
    )


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Per stratum, each rule that does more good than harm, cut in the middle of its best gap.

    Good texts differ between strata, so each has its own. Bad ones are scarce and much alike, so
    they are pooled, and weighed by the stratum's share of the good ones.
    """
    steps = ", ".join(f"'{rule}', ceil({rule} * {_GRID_STEPS})" for rule in RULES)
    texts = labelled.selectExpr("*", f"stack({len(RULES)}, {steps}) AS (rule, step)")
    histograms = materialize_narrow(
        texts.groupBy("stratum", "quality", "rule", "step").count()
    )
    good = histograms.filter("quality = 1")
    bad = (
        histograms.filter("quality = 0")
        .groupBy("rule", "step")
        .agg(*aliased_columns(bad="sum(count)"))
    )
    gains = (
        good.groupBy("stratum", "rule")
        .agg(*aliased_columns(good="sum(count)"))
        .selectExpr("*", "good / sum(good) OVER (PARTITION BY rule) AS share")
        .join(bad, "rule")
        .selectExpr("stratum", "rule", "step", "share * bad AS gain")
    )
    downwards = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
    return (
        gains.union(
            good.selectExpr(
                "stratum", "rule", "step", f"-{_FALSE_REJECTION_COST} * count"
            )
        )
        .groupBy("stratum", "rule", "step")
        .agg(*aliased_columns(gain="sum(gain)"))
        .selectExpr(
            "*",
            f"sum(gain) {downwards} AS total",
            f"greatest((step - 1 + lead(step, 1, 0) {downwards}) / 2, 0.5D) AS middle",
        )
        .filter(f"total > {_FALSE_REJECTION_COST} AND step > 0")
        .groupBy("stratum", "rule")
        .agg(
            *aliased_columns(
                cutoff=f"max(struct(total, middle)).middle / {_GRID_STEPS}"
            )
        )
        .groupBy("stratum")
        .agg(
            *aliased_columns(
                cutoffs="map_from_entries(sort_array(collect_list(struct(rule, cutoff))))"
            )
        )
    )
