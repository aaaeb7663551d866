"""Contact log preparation: deduplication, string parsing and response lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.functions.parsing import date_value, id_value, promise_date_value
from duewatch.operators.distinct import deduplicate_by_key
from duewatch.operators.joins import lookup_join

_COLUMN_PARSERS = {
    "member_id": (id_value, "debtor_id"),
    "contact_day": (date_value, "contact_date"),
    "promise_day": (promise_date_value, "promise_date"),
}


def deduplicate_attempts(contacts: DataFrame) -> DataFrame:
    """Deduplicate the contact log for jobs that count attempts but do not read notes.

    Long notes account for most of the log's size, so they are replaced with a SHA-256 of the full
    text before the shuffle. Shuffling on all columns avoids skew from a catch-all debtor id.
    """
    return _with_note_key(contacts).distinct()


def deduplicate_attempts_by_debtor(contacts: DataFrame) -> DataFrame:
    """Like ``deduplicate_attempts``, but grouping by ``debtor_id`` and ``_piece`` needs no further shuffle.

    Only hot debtor ids have multiple ``_piece`` values, and replayed rows are deduplicated map-side.
    """
    return deduplicate_by_key(_with_note_key(contacts), "debtor_id")


def _with_note_key(contacts: DataFrame) -> DataFrame:
    if "note" not in contacts.columns:
        return contacts
    note_key = F.expr("if(octet_length(note) < 64, note, sha2(note, 256))")
    return contacts.withColumn("note_key", note_key).drop("note")


def add_parsed_columns(contacts: DataFrame, *columns: str) -> DataFrame:
    """Add parsed ``member_id``, ``contact_day`` and ``promise_day``, or only the given columns.

    Unparseable values become null. The columns are emitted by a single-row generator, because
    with a projection Spark would inline the parsing into every downstream filter.
    """
    parsers = {name: _COLUMN_PARSERS[name] for name in columns or _COLUMN_PARSERS}
    parsed_cols = (
        parse(source_col).alias(name) for name, (parse, source_col) in parsers.items()
    )
    return contacts.select("*", F.inline(F.array(F.struct(*parsed_cols))))


def rank_responses(attempts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Add each response's rank and flags. Duplicate response mappings duplicate the attempt."""
    return lookup_join(attempts, response_map, ["response"])


def flag_outcomes(attempts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Add ``is_reached``, ``is_direct`` and ``is_agreed`` without duplicating attempts.

    A flag is true if any mapping row for the response sets it, and false otherwise.
    """
    flag_sources = {
        "is_reached": "contacted",
        "is_direct": "direct_contact",
        "is_agreed": "effective",
    }
    outcomes = response_map.groupBy("response").agg(
        *aliased_columns(
            **{flag: f"bool_or({column} = 1)" for flag, column in flag_sources.items()}
        )
    )
    return lookup_join(attempts, outcomes, ["response"]).fillna(
        False, list(flag_sources)
    )


def attempts_per_day(contacts: DataFrame) -> DataFrame:
    """Count deduplicated ``attempts`` and ``promises`` per valid member id and contact day."""
    return (
        add_parsed_columns(deduplicate_attempts(contacts))
        .filter("member_id IS NOT NULL AND contact_day IS NOT NULL")
        .groupBy("member_id", "contact_day")
        .agg(*aliased_columns(attempts="count(*)", promises="count(promise_day)"))
    )
