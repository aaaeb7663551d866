"""Infer the non-payment reason from collector notes with a naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.operators.joins import lookup_join, lookup_join_salted
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

_SMOOTHING = 0.1
# Tokenise into case-folded words, dropping digits as noise.
_WORDS_SQL = r"regexp_extract_all(lower(upper(note)), r'[\p{L}\p{M}]+', 0)"
_TERMS_SQL = """explode(array_distinct(transform(words, word -> xxhash64(word))
    || transform(words, (word, i) -> xxhash64(word, get(words, i + 1))))) AS term"""
# Sum weights as fixed-point integers so that summation order cannot flip a near tie.
_FIXED_POINT_SCALE = 1_000_000


def classify_notes(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Predict a reason for each note logged this month, training on earlier labelled notes.

    The model is a table of unigram and bigram counts by reason, so it scales to any number of
    classes. Notes with only out-of-vocabulary words fall back to the most frequent reason.
    """
    is_training = f"logged_at < TIMESTAMP_NTZ {literal(str(settings.month_start))}"
    notes_df = contacts.filter("note IS NOT NULL").distinct()
    columns = ("debtor_id", "logged_at", "note", "reason")
    train_df = materialize(
        notes_df.filter(f"{is_training} AND reason <> ''").select(
            "reason", *aliased_columns(words=_WORDS_SQL)
        )
    )
    holdout_df = notes_df.filter(f"NOT {is_training}").select(
        *columns, *aliased_columns(words=_WORDS_SQL)
    )
    holdout_df = materialize(
        holdout_df.selectExpr("*", "sha2(array_join(words, ' '), 256) AS wording")
    )
    predictions_df = _predict_reasons(
        holdout_df.select("wording", "words").distinct(), train_df
    )
    majority_class_df = (
        train_df.groupBy("reason")
        .count()
        .selectExpr("min(struct(-count, reason)).reason")
    )
    return lookup_join(holdout_df, predictions_df, ["wording"]).select(
        *columns,
        F.coalesce("likeliest", majority_class_df.scalar()).alias("predicted_reason"),
    )


def _predict_reasons(documents_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each document's most probable reason among those that share a term with it."""
    term_counts_df = materialize(
        train_df.selectExpr("reason", _TERMS_SQL).groupBy("reason", "term").count()
    )
    vocabulary_df = term_counts_df.select("term").distinct()
    unseen_term_weight = (
        f"-log1p(sum(count) / {_SMOOTHING} / {max(vocabulary_df.count(), 1)})"
    )
    class_stats_df = term_counts_df.groupBy("reason").agg(
        *aliased_columns(per_term=unseen_term_weight)
    )
    class_stats_df = class_stats_df.join(
        train_df.groupBy("reason").agg(*aliased_columns(prior="ln(count(*))")), "reason"
    )

    doc_terms_df = documents_df.selectExpr("wording", _TERMS_SQL)
    in_vocab_counts_df = (
        doc_terms_df.join(vocabulary_df, "term", "left_semi")
        .groupBy("wording")
        .agg(*aliased_columns(known="count(*)"))
    )
    term_scores_df = (
        lookup_join_salted(
            doc_terms_df, term_counts_df, ["term"], measured=term_counts_df
        )
        .groupBy("wording", "reason")
        .agg(
            *aliased_columns(
                evidence=f"sum(bigint(log1p(count / {_SMOOTHING}) * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}"
            )
        )
    )
    return (
        lookup_join(
            term_scores_df.filter("reason IS NOT NULL"), class_stats_df, ["reason"]
        )
        .join(in_vocab_counts_df, "wording")
        .groupBy("wording")
        .agg(
            *aliased_columns(
                likeliest="min(struct(-(prior + known * per_term + evidence), reason)).reason"
            )
        )
    )


def learn_reason_from_note(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the non-payment reason from the collector's free-text note."""
    return classify_notes(Tables(spark, tables_dir).read("contacts"), settings)
