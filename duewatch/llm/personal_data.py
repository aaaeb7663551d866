"""Sanitise texts: hide personal identifiers, and the terms that would give them away.

Following Sánchez and Batet (C-sanitized, 2016), a term discloses the share ``PMI(entity, term) /
IC(entity)`` of an entity's information, where both come from document counts over the corpus.
A surname that occurs only in documents with one e-mail address discloses all of it, so hiding
the address alone would be of no use. Only built-in functions are used.

Counts mislead in two ways, and the estimate allows for both. An address in every footer has no
information, so no share of it may be taken for much. And any rare word is tied to whatever its
few documents hold, so a share is discounted by the chance that it is a coincidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import literal, aliased_columns
from duewatch.llm.columns import (
    array_sum,
    let_bind,
    regex_matches,
    pack_passthrough_columns,
    unpack_with_results,
)
from duewatch.llm.spans import (
    EMPTY_SPANS,
    Pattern,
    split_at_spans,
    matching_spans,
    merge_spans,
    pattern_spans,
    replaced,
)
from duewatch.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import materialize, materialize_narrow

GENERALISED, REMOVED = "generalised", "removed"

_DIGITS_SQL = "regexp_replace(found, '[^0-9]', '')"
_LUHN_SUM_SQL = array_sum(
    f"transform(split(reverse({_DIGITS_SQL}), ''), (digit, i) ->"
    " if(i % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)]))"
)
# Look-behinds and possessive repeats change no match. They keep long runs of such characters
# from taking quadratic time or overflowing the stack.
IDENTIFIER_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(found, '[.]'), part -> try_cast(part AS INT) <= 255)",
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"{_DIGITS_SQL} RLIKE '^.{{12,19}}$' AND {_LUHN_SUM_SQL} % 10 = 0",
    ),
    Pattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS_SQL} RLIKE '^.{{9,15}}$'"
    ),
)

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A term's PMI is measured against so many bits at least: those of an entity in half the documents.
_MIN_INFORMATION = 1


def find_disclosing_terms(
    docs: DataFrame,
    identifiers: Sequence[Pattern] = IDENTIFIER_PATTERNS,
    min_disclosure: float = 0.9,
) -> DataFrame:
    """The terms that disclose at least ``min_disclosure`` of some identifier in the corpus.

    Returns ``term``, a hash of the word in lower case, with its greatest ``disclosure``. A term
    co-occurs with an identifier in every document that has both, however far apart, and the
    threshold alone decides. Every row counts as a document, null texts and repeats included.
    Near copies pass for independent evidence, so they are best removed first.
    """
    texts = docs.selectExpr("coalesce(text, '') AS text")
    documents, different = texts.selectExpr(
        "count(*)", "count(DISTINCT xxhash64(text))"
    ).first()
    least = literal(min_disclosure)

    def share(together: str) -> str:
        information = f"log2({documents} / with_entity)"
        return f"({information} + log2({together} / with_term)) / greatest({information}, {_MIN_INFORMATION})"

    with shuffle_cleanup(docs.sparkSession):
        holders = materialize(_build_identifier_docs(texts, identifiers))
        terms = materialize(
            _explode_terms(texts)
            .groupBy("term")
            .agg(*aliased_columns(with_term="count(*)"))
        )
        [postings] = terms.selectExpr("greatest(sum(with_term), 1)").first()
        mentions = materialize_narrow(
            _entity_mentions(holders, max(different, 1), postings)
        )
        held = holders.selectExpr(
            "holder", "explode(terms) AS term", "false AS is_part"
        ).union(holders.selectExpr("holder", "explode(parts)", "true"))
        pairs = materialize_narrow(
            null_safe_join(
                null_safe_join(held, terms, ["term"], "inner"),
                mentions,
                ["holder"],
                "inner",
            )
            # A pair shares at most the entity's documents, which rules out common terms uncounted.
            .filter(f"{share('least(with_entity, with_term)')} >= {least}")
            .groupBy("entity", "with_entity", "peers", "reach", "term", "with_term")
            .agg(
                *aliased_columns(
                    together="sum(copies)",
                    texts="count(*)",
                    is_part="bool_and(is_part)",
                )
            )
            .select("*", *aliased_columns(share=share("together")))
            .filter(f"share >= {least}")
        )
    return (
        _with_false_discovery_rate(pairs, terms)
        .groupBy("term")
        .agg(*aliased_columns(disclosure="max(share * (1 - coincidence))"))
        .filter(f"disclosure >= {least}")
    )


def sanitise(
    docs: DataFrame,
    terms: DataFrame,
    identifiers: Sequence[Pattern] = IDENTIFIER_PATTERNS,
    remove_from: float = 0.99,
) -> DataFrame:
    """Add the ``spans`` of personal data in each row's ``text``, and the ``sanitised`` text.

    An identifier is replaced by its kind, such as ``[EMAIL]``. Any of the ``revealing_terms`` is
    generalised to ``[NAME]``, ``[NUMBER]`` or ``[WORD]`` wherever it occurs outside identifiers,
    or removed if its disclosure reaches ``remove_from``. A null text has no spans and stays null.
    The results replace columns of their names, and repeated rows stay repeated.
    """
    action = f"if(disclosure >= {literal(remove_from)}, '{REMOVED}', '{GENERALISED}')"
    actions = materialize_narrow(terms.selectExpr("term", f"{action} AS action"))
    fingerprint = "xxhash64(text) AS fingerprint"
    present = (
        _explode_terms(docs.selectExpr("text", fingerprint))
        .join(broadcast_if_small(actions), "term")
        .select("fingerprint", "term", "action")
        .distinct()
    )
    # While revealing terms are few, no text is shuffled. Otherwise each is, once.
    by_text = (
        broadcast_if_small(materialize_narrow(present))
        .groupBy("fingerprint")
        .agg(
            *aliased_columns(
                actions="map_from_entries(collect_list(struct(term, action)))"
            )
        )
    )
    term_spans = let_bind(
        matching_spans("blanked", _TERM_PATTERN, "actions[xxhash64(lower(found))]"),
        blanked=replaced("text", "direct", "space(length(found))"),
    )
    substitute = (
        f"CASE WHEN kind = '{REMOVED}' THEN ''"
        f" WHEN kind <> '{GENERALISED}' THEN '[' || upper(kind) || ']'"
        f" WHEN found RLIKE {literal(r'^\p{Lu}')} THEN '[NAME]'"
        f" WHEN found RLIKE {literal(r'^\p{N}')} THEN '[NUMBER]' ELSE '[WORD]' END"
    )
    found = (
        lookup_join(
            pack_passthrough_columns(docs, fingerprint), by_text, ["fingerprint"]
        )
        .selectExpr("*", "aside.text AS original", "coalesce(aside.text, '') AS text")
        .selectExpr(
            "*",
            f"{pattern_spans('text', identifiers)} AS direct",
            f"if(actions IS NULL, {EMPTY_SPANS}, {term_spans}) AS indirect",
        )
        .selectExpr("*", "sort_array(direct || indirect) AS spans")
        .selectExpr("*", f"{replaced('original', 'spans', substitute)} AS sanitised")
    )
    return unpack_with_results(found, "spans", "sanitised")


def _build_identifier_docs(
    texts: DataFrame, identifiers: Sequence[Pattern]
) -> DataFrame:
    """Each text with an identifier, once for its ``copies``: its ``entities``, the terms that are
    ``parts`` of them, and its other ``terms``.

    All are hashes, like the row's key ``holder``, so no personal data is copied to shared storage.
    """
    entity = "xxhash64(span.kind, translate(lower(written[i]), ' ()-', ''))"
    hashes = let_bind(
        f"struct(array_distinct(transform(spans, (span, i) -> {entity})) AS entities,"
        " array_intersect(words, inside) AS parts, array_except(words, inside) AS terms)",
        written=f"filter({split_at_spans('text', 'spans')}, (piece, i) -> i % 2 = 1)",
        words=_term_hashes("text"),
        inside=_term_hashes("array_join(written, ' ')"),
    )
    return (
        texts.selectExpr("text", f"{pattern_spans('text', identifiers)} AS spans")
        .selectExpr("text", f"{merge_spans('spans')} AS spans")
        .selectExpr(
            "xxhash64(text) AS holder",
            f"inline(if(size(spans) = 0, NULL, array({hashes})))",
        )
        .groupBy("holder", "entities", "parts", "terms")
        .agg(*aliased_columns(copies="count(*)"))
    )


def _entity_mentions(holders: DataFrame, texts: int, postings: int) -> DataFrame:
    """Each ``holder`` once for every ``entity`` in it, with the documents ``with_entity``.

    ``peers`` counts the entities that are as frequent. ``reach`` is the chance that a word falls
    into the entity's documents: their share of the corpus's postings or of its different texts.

    Entities that are in the same documents are disclosed alike, so one stands for them all. A
    list of addresses then costs its length, and not its addresses times its words.
    """
    mentions = holders.selectExpr(
        "holder",
        "copies",
        "size(parts) + size(terms) AS length",
        "explode(entities) AS entity",
    )
    reach = f"greatest(sum(copies * length) / {postings}, count(*) / {texts})"
    entities = (
        mentions.groupBy("entity")
        .agg(
            *aliased_columns(
                with_entity="sum(copies)", holders="bit_xor(holder)", reach=reach
            )
        )
        .groupBy("with_entity", "holders", "reach")
        .agg(*aliased_columns(entity="min(entity)"))
        .drop("holders")
    )
    peers = entities.groupBy("with_entity").agg(*aliased_columns(peers="count(*)"))
    described = lookup_join(entities, peers, ["with_entity"])
    return null_safe_join(mentions.drop("length"), described, ["entity"], "inner")


def _with_false_discovery_rate(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``coincidence``: of the pairs with the same counts, the share that chance explains.

    ``luck`` is the Chernoff bound on an unrelated term meeting one of the entity's peers in so many
    different texts. The terms of that frequency which are tied to nothing show how many were
    lucky (Storey, 2002). A term that is a part of the identifier is not there by chance.
    """
    tied = pairs.select("term", "with_term").distinct().selectExpr("with_term", "-1")
    every = terms.selectExpr("with_term", "1 AS change")
    untied = (
        every.union(tied)
        .groupBy("with_term")
        .agg(*aliased_columns(untied="sum(change)"))
    )
    counts = ["with_entity", "with_term", "texts"]
    alike = lookup_join(
        pairs.groupBy(*counts).agg(*aliased_columns(alike="count(*)")),
        untied,
        ["with_term"],
    )
    coincidence = let_bind(
        "CASE WHEN is_part THEN 0D WHEN luck >= 1 THEN 1D"
        " ELSE least(untied * luck / (1 - luck) / alike, 1D) END",
        met="together / with_term",
        due="least(reach, met)",
        missed="if(met = 1, 0D, (1 / met - 1) * ln((1 - due) / (1 - met)))",
        luck="peers * exp(texts * (ln(due / met) + missed))",
    )
    return lookup_join(pairs, alike, counts).select(
        "*", *aliased_columns(coincidence=coincidence)
    )


def _distinct_words(text: str) -> str:
    return f"array_distinct({regex_matches(f'lower({text})', _TERM_PATTERN)})"


def _term_hashes(text: str) -> str:
    return f"transform({_distinct_words(text)}, word -> xxhash64(word))"


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Each row once for every different ``term`` in its text."""
    words = texts.selectExpr("*", f"explode({_distinct_words('text')}) AS word")
    return words.withColumn("term", F.xxhash64("word"))
