"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li et al., VLDB 2021).

Similar documents are partitioned into groups of bounded size, and each group stores the union of
its members' shingles (tokens). A document's overlap with that union is an upper bound on its overlap
with any member, so only documents whose bound reaches the threshold are verified against the group.

Three filters keep the matrix sparse without dropping any link (a pair that meets the threshold):

1. Deduplication: documents with identical sets are represented by one of them.
2. Unique-token pruning: a set with too many tokens that occur in no other set cannot have a link.
3. Prefix filtering: linked sets share one of their rarest tokens (Xiao et al., 2008), so only
   groups that share one are compared.

Document pairs are never emitted: comparing two groups produces at most one row per member.
A very large cluster of near duplicates (a ``family``) is first connected through a few representative
groups. Its groups then need no pairwise comparison, so its cost is linear rather than quadratic in
its size. Its links are counted in bulk where the cluster's common tokens prove that they all exist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.llm.batches import (
    combine,
    mix64,
    sorted_unique,
    split_words,
    make_text_udf,
)
from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.operators.components import connected_components
from duewatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    lookup_join,
    lookup_join_salted,
)
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import materialize, materialize_narrow

# Approximate limits on members and tokens per group, which keep its matrices to a few megabytes.
_GROUP_MEMBERS, _GROUP_TOKENS = 512, 2**18
# Components with fewer sets than this are not worth regrouping as a family.
_FAMILY_MEMBERS = 64
_TOKENS_PER_PRODUCT = 4096
_PROBE_MARGIN = Fraction(3, 20)


class _SetGroup(NamedTuple):
    """One row of the token-group matrix. ``holders`` has a membership bitmap for each token in ``union``."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    holders: np.ndarray


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in
    its connected component. ``count_links`` adds ``n_links``, the number of directly linked
    documents; this requires comparing a family's outlying sets with all of its groups.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one
    without words, has no shingles and no links. Each ``doc_id`` must identify one text; duplicate
    rows count once, and rows with a null id have no links. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select("doc_id", "text")
    with shuffle_cleanup(docs.sparkSession):
        summaries = materialize(_summarise_sets(texts, shingle_words, least))
        sets = materialize_narrow(_deduplicate_sets(summaries))
        candidates = materialize_narrow(_filter_candidate_sets(sets, summaries, least))
        shingled = materialize(_add_tokens(candidates, texts, shingle_words))
        members = materialize(_keep_shared_tokens(shingled, least))
        components = materialize_narrow(
            _summarise_components(sets, _find_links(members, least, count_links))
        )
    doc_digests = summaries.select("doc_id", "size", "digest").distinct()
    return lookup_join(doc_digests, components, ["digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def keep_first_copies(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum id in each ``jaccard_join`` component.

    Rows with a null id have no links, so one is kept per distinct text. Texts are shuffled only if
    the input has repeated ids, or if there are too many near duplicates to broadcast their ids.
    """
    duplicates = jaccard_join(docs, shingle_words, threshold).filter(
        "doc_id <> component_id"
    )
    duplicates = broadcast_if_small(materialize_narrow(duplicates.select("doc_id")))
    deduplicated = pack_passthrough_columns(
        docs, "doc_id", "sha2(text, 256) AS digest"
    ).join(duplicates, "doc_id", "left_anti")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["doc_id", "digest"])
    return unpack_with_results(deduplicated)


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    hashes = words.hashes()
    counts = np.diff(words.first)
    words_remaining = np.repeat(words.first[1:], counts) - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = combine(
            shingles, np.roll(hashes, -offset) * (words_remaining > offset)
        )
    shingles = mix64(shingles).view(np.int64)
    stops = words.first[:-1] + np.maximum(counts - shingle_words + 1, counts > 0)
    return [
        sorted_unique(shingles[start:stop])
        for start, stop in zip(words.first[:-1], stops, strict=True)
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))


def _summarise_sets(texts: DataFrame, shingle_words: int, least: Fraction) -> DataFrame:
    """Compute each set's ``size``, ``digest`` and ``probes``, a sample of its tokens from a fixed hash range.

    The sampling rate exceeds the fraction of unique tokens that a linked set may have by a margin,
    because even an original text shares many of its shingles with other texts by chance.
    """
    max_probe_hash = int(min(1 - least + _PROBE_MARGIN, 1) * (2**64 - 1)) - 2**63

    def summarise(block: pa.Array) -> pa.Array:
        sets = _compute_shingle_sets(block, shingle_words)
        columns = {
            "size": [len(tokens) for tokens in sets],
            "digest": [hashlib.sha256(tokens).digest()[:16] for tokens in sets],
            "probes": _to_list_array(
                [
                    tokens[: tokens.searchsorted(max_probe_hash, "right")]
                    for tokens in sets
                ]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    summary_udf = make_text_udf(
        summarise, "STRUCT<size: BIGINT, digest: BINARY, probes: ARRAY<BIGINT>>"
    )
    return texts.select("doc_id", summary_udf("text").alias("outline")).selectExpr(
        "doc_id",
        "outline.size",
        "if(outline.size > 0 AND doc_id IS NOT NULL, outline.digest, NULL) AS digest",
        "outline.probes",
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its minimum ``doc_id`` and its number of ``copies``."""
    return (
        summaries.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(*aliased_columns(doc_id="min(doc_id)", copies="count(DISTINCT doc_id)"))
    )


def _filter_candidate_sets(
    sets: DataFrame, summaries: DataFrame, least: Fraction
) -> DataFrame:
    """Prune sets whose probes alone contain too many unique tokens to reach the threshold.

    This eliminates most sets in a corpus while shuffling only a small fraction of their tokens.
    The remaining candidates have all their tokens counted in a later step.
    """
    unique_token_counts = (
        summaries.join(broadcast_if_small(sets.select("doc_id")), "doc_id", "left_semi")
        .selectExpr("doc_id", "explode(probes) AS token")
        .groupBy("token")
        .agg(*aliased_columns(holders="count(*)", doc_id="min(doc_id)"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(*aliased_columns(own="count(*)"))
    )
    return (
        sets.join(unique_token_counts, "doc_id", "left")
        .filter(f"size - coalesce(own, 0) >= {_size_fraction_sql(least)}")
        .select("doc_id", "size", "copies")
    )


def _add_tokens(sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    shingle_udf = make_text_udf(
        lambda block: _to_list_array(_compute_shingle_sets(block, shingle_words)),
        "ARRAY<BIGINT>",
    )
    candidate_texts = texts.join(broadcast_if_small(sets), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    return candidate_texts.withColumn("tokens", shingle_udf("text")).drop("text")


def _keep_shared_tokens(shingled: DataFrame, least: Fraction) -> DataFrame:
    """Keep each set's ``tokens`` that also occur in another set, rarest first, and add its ``anchor``.

    The anchor is the grouping key: the minimum token whose frequency is near the set's median. Near
    duplicates usually share it, and neither their edits nor common boilerplate can be selected.
    """
    postings = shingled.selectExpr("doc_id", "explode(tokens) AS token")
    shared_tokens = (
        postings.groupBy("token")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    near_median_sql = (
        "filter(ranked, one -> 2 * one.holders >= median AND one.holders <= 2 * median)"
    )
    return (
        null_safe_join(postings, shared_tokens, ["token"], "inner")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(ranked="sort_array(collect_list(struct(holders, token)))")
        )
        .join(shingled.drop("tokens"), "doc_id")
        .filter(f"size(ranked) >= {_size_fraction_sql(least)}")
        .selectExpr("*", "ranked[size(ranked) DIV 2].holders AS median")
        .select(
            "doc_id",
            "size",
            "copies",
            *aliased_columns(
                tokens="ranked.token", anchor=f"array_min({near_median_sql}.token)"
            ),
            F.lit(None).cast("bigint").alias("family"),
        )
    )


def _find_links(members: DataFrame, least: Fraction, count_links: bool) -> DataFrame:
    """Return ``_open_groups`` rows for all links if ``count_links``, else enough to give the same components."""
    skewed_anchors = materialize(_find_skewed_anchors(members))
    if skewed_anchors.isEmpty():
        return _find_cross_party_links(members, skewed_anchors, least)

    skewed_members = members.join(skewed_anchors, "anchor", "left_semi")
    matrix = materialize(
        _build_token_group_matrix(skewed_members, skewed_anchors, least)
    )
    known_links = materialize_narrow(
        _open_groups(matrix, _min_party_candidate_pairs(matrix), least)
    )
    families = _find_components(known_links).filter(f"members >= {_FAMILY_MEMBERS}")
    if count_links:
        families = materialize_narrow(
            _find_cliques(materialize(skewed_members.join(families, "doc_id")), least)
        )
        known_links = families.selectExpr(
            "doc_id AS node", "component_id AS other", "links"
        )
    regrouped = materialize(
        members.join(
            families.select("doc_id", "component_id"), "doc_id", "left"
        ).withColumns(
            {
                "family": F.col("component_id"),
                "anchor": F.coalesce("component_id", "anchor"),
            }
        )
    )
    return known_links.union(
        _find_cross_party_links(
            regrouped, materialize(_find_skewed_anchors(regrouped)), least
        )
    )


def _find_cross_party_links(
    members: DataFrame, skewed_anchors: DataFrame, least: Fraction
) -> DataFrame:
    """Find all links except those within a ``family``, which are already known."""
    matrix = materialize(_build_token_group_matrix(members, skewed_anchors, least))
    return materialize_narrow(_open_groups(matrix, _all_candidate_pairs(matrix), least))


def _find_cliques(family_members: DataFrame, least: Fraction) -> DataFrame:
    """Find the sets in each family that provably form a clique, and count each set's ``links`` within it.

    A family's core is the tokens that occur in most of its sets. Two sets with ``a`` and ``b`` core
    tokens overlap in at least ``a + b - core``. Both this bound and the overlap required for a link
    are sums of one term per set, so all sets whose own term is large enough are pairwise linked.
    """
    postings = family_members.selectExpr(
        "component_id",
        "members",
        "doc_id",
        "size",
        "copies",
        "explode(tokens) AS token",
    )
    core_tokens = materialize_narrow(
        postings.groupBy("component_id", "members", "token")
        .count()
        .filter("2 * count > members")
        .select("component_id", "token")
    )
    core_overlaps = (
        null_safe_join(postings, core_tokens, core_tokens.columns, "left_semi")
        .groupBy("component_id", "doc_id", "size", "copies")
        .agg(*aliased_columns(held="count(*)"))
    )
    core_sizes = core_tokens.groupBy("component_id").agg(
        *aliased_columns(core="count(*)")
    )
    clique_condition = f"(2 * held - core) * {least.numerator + least.denominator} >= size * {2 * least.numerator}"
    clique_members = materialize_narrow(
        lookup_join(core_overlaps, core_sizes, ["component_id"]).filter(
            clique_condition
        )
    )
    totals = clique_members.groupBy("component_id").agg(
        *aliased_columns(first="min(doc_id)", documents="sum(copies)")
    )
    return (
        lookup_join(clique_members, totals, ["component_id"])
        .selectExpr("doc_id", "first AS component_id", "documents - copies AS links")
        .filter("links > 0")
    )


def _find_skewed_anchors(members: DataFrame) -> DataFrame:
    """Return the anchors whose sets exceed one group's capacity, with the number of ``groups`` needed."""
    load_sql = f"greatest(size(tokens) / {_GROUP_TOKENS}, 1 / {_GROUP_MEMBERS})"
    return (
        members.groupBy("anchor")
        .agg(*aliased_columns(groups=f"ceil(sum({load_sql}))"))
        .filter("groups > 1")
    )


def _build_token_group_matrix(
    members: DataFrame, skewed_anchors: DataFrame, least: Fraction
) -> DataFrame:
    """Build one row per group of sets sharing an anchor. ``party`` is the group's id, or its family's if it has one.

    For any two linked sets, the ``short_prefix`` of the smaller intersects the ``long_prefix`` of the other.
    """

    def prefix_sql(min_overlap: Fraction) -> str:
        length = (
            f"int(greatest(size(tokens) - {_size_fraction_sql(min_overlap)} + 1, 0))"
        )
        return f"array_distinct(flatten(collect_list(slice(tokens, 1, {length}))))"

    return (
        lookup_join(members, skewed_anchors, ["anchor"])
        .groupBy("anchor", "family", F.expr("pmod(xxhash64(doc_id), groups)"))
        .agg(
            *aliased_columns(
                party="coalesce(family, min(doc_id))",
                members="collect_list(struct(doc_id, size, copies, tokens))",
                long_prefix=prefix_sql(least),
                short_prefix=prefix_sql(2 * least / (1 + least)),
            )
        )
        .withColumn("matrix", _make_matrix_udf()("members.tokens"))
        .selectExpr(
            "party",
            "family",
            "long_prefix",
            "short_prefix",
            "struct(members.doc_id, members.size, members.copies, matrix.*) AS content",
        )
    )


def _make_matrix_udf() -> Callable[..., Column]:
    @F.arrow_udf("STRUCT<tokens: ARRAY<BIGINT>, holders: BINARY>")
    def build_matrices(groups: pa.Array) -> pa.Array:
        unions, bitmaps = [], []
        for group in groups:
            sets = group.values
            union, token_indices = np.unique(
                sets.flatten().to_numpy(), return_inverse=True
            )
            member_indices = np.repeat(
                np.arange(len(sets)), sets.value_lengths().to_numpy()
            )
            bits = np.zeros((len(union), (len(sets) + 7) // 8), np.uint8)
            np.add.at(
                bits,
                (token_indices, member_indices // 8),
                (128 >> member_indices % 8).astype(np.uint8),
            )
            unions.append(union)
            bitmaps.append(bits.tobytes())
        return pa.record_batch(
            {"tokens": _to_list_array(unions), "holders": bitmaps}
        ).to_struct_array()

    return build_matrices


def _all_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Return the pairs of ``party`` ids, ``one`` and ``two``, whose prefixes intersect.

    The join is salted because a frequent token has little input but produces many pairs.
    """
    long_prefixes = matrix.selectExpr(
        "party AS one", "explode(long_prefix) AS token"
    ).distinct()
    short_prefixes = matrix.selectExpr(
        "party AS two", "explode(short_prefix) AS token"
    ).distinct()
    return lookup_join_salted(
        long_prefixes, short_prefixes, ["token"], measured=short_prefixes
    ).filter("two IS NOT NULL")


def _min_party_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Pair each ``party`` with the minimum ``party`` id for each of its prefix tokens."""
    prefixes = matrix.selectExpr("party AS one", "explode(long_prefix) AS token")
    return lookup_join(
        prefixes,
        prefixes.groupBy("token").agg(*aliased_columns(two="min(one)")),
        ["token"],
    )


def _open_groups(matrix: DataFrame, parties: DataFrame, least: Fraction) -> DataFrame:
    """Compare the groups of each candidate pair in ``parties``, and each group outside a family with itself.

    Each comparison returns one row per linked set: its id (``node``), a set that the comparison's
    links connect it to (``other``), and the number of documents it links to there (``links``).
    """
    group_pairs = (
        parties.filter("one <> two")
        .selectExpr("least(one, two) AS hosts", "greatest(one, two) AS guests")
        .distinct()
        .join(matrix.selectExpr("party AS guests", "content AS guest"), "guests")
        .join(matrix.selectExpr("party AS hosts", "content AS host"), "hosts")
        .select("guest", "host")
        .union(
            matrix.filter("family IS NULL AND size(content.doc_id) > 1").select(
                "content", "content"
            )
        )
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*map(_decode_groups, batch.columns), strict=True)
            links = np.hstack(
                [_verify_candidate_pair(left, right, least) for left, right in pairs]
            )
            yield pa.record_batch(list(links), ["node", "other", "links"])

    return group_pairs.mapInArrow(
        verify_pairs, "node BIGINT, other BIGINT, links BIGINT"
    )


def _decode_groups(contents: pa.StructArray) -> Iterator[_SetGroup]:
    def iter_arrays(list_array: pa.ListArray) -> Iterator[np.ndarray]:
        values = list_array.values.to_numpy().astype(np.int64, copy=False)
        return (
            values[start:stop]
            for start, stop in pairwise(list_array.offsets.to_pylist())
        )

    *list_columns, bitmaps = contents.flatten()
    for *fields, union, bits in zip(
        *map(iter_arrays, list_columns), bitmaps, strict=True
    ):
        yield _SetGroup(
            *fields,
            union,
            np.frombuffer(bits.as_buffer(), np.uint8).reshape(len(union), -1),
        )


def _verify_candidate_pair(
    left: _SetGroup, right: _SetGroup, least: Fraction
) -> np.ndarray:
    """Return the ``node``, ``other`` and ``links`` columns of ``_open_groups`` for one pair of groups."""
    _, left_shared, right_shared = np.intersect1d(
        left.union, right.union, True, return_indices=True
    )

    def unpack_bitmaps(
        group: _SetGroup, token_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(token_indices), _TOKENS_PER_PRODUCT):
            packed = group.holders[token_indices[start : start + _TOKENS_PER_PRODUCT]]
            yield np.unpackbits(packed, axis=1, count=len(group.ids))

    def find_candidates(group: _SetGroup, token_indices: np.ndarray) -> np.ndarray:
        upper_bounds = sum(
            bits.sum(axis=0, dtype=np.int64)
            for bits in unpack_bitmaps(group, token_indices)
        )
        return np.flatnonzero(
            upper_bounds * least.denominator >= group.sizes * least.numerator
        )

    left_candidates = find_candidates(left, left_shared)
    right_candidates = find_candidates(right, right_shared)
    if not (len(left_candidates) and len(right_candidates)):
        return np.empty((3, 0), np.int64)
    overlaps = sum(
        (
            left_bits[:, left_candidates].T.astype(np.float32)
            @ right_bits[:, right_candidates].astype(np.float32)
        ).astype(np.int64)
        for left_bits, right_bits in zip(
            unpack_bitmaps(left, left_shared),
            unpack_bitmaps(right, right_shared),
            strict=True,
        )
    )
    union_sizes = (
        left.sizes[left_candidates, None] + right.sizes[right_candidates] - overlaps
    )
    adjacency = overlaps * least.denominator >= union_sizes * least.numerator
    left_ids = left.ids[left_candidates]
    right_ids = right.ids[right_candidates]
    left_labels, right_labels = _propagate_min_ids(adjacency, left_ids, right_ids)
    adjacency &= left_ids[:, None] != right_ids
    result = np.array(
        [left_ids, left_labels, adjacency @ right.copies[right_candidates]]
    )
    if left.ids[0] != right.ids[0]:
        result = np.hstack(
            [
                result,
                [right_ids, right_labels, left.copies[left_candidates] @ adjacency],
            ]
        )
    return result[:, result[2] > 0]


def _propagate_min_ids(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the minimum id in its component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], sentinel).min(axis=0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, sentinel).min(axis=1)
        )
        if (updated_rows == rows).all():
            return rows, columns
        rows = updated_rows


def _find_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its component's minimum id and number of ``members``."""
    edges = links.filter("node <> other").select("node", "other").distinct()
    labels = materialize_narrow(connected_components(edges))
    totals = labels.groupBy("component").agg(
        *aliased_columns(component_id="min(node)", members="count(*)")
    )
    return lookup_join(labels, totals, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )


def _summarise_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` by ``digest`` for sets that have a duplicate or a link."""
    link_counts = links.groupBy(*aliased_columns(doc_id="node")).agg(
        *aliased_columns(links="sum(links)")
    )
    return (
        sets.join(_find_components(links).join(link_counts, "doc_id"), "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component_id, doc_id) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )


def _size_fraction_sql(share: Fraction) -> str:
    """Return SQL for ``ceil(size * share)`` using integer arithmetic."""
    return f"((size * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"
