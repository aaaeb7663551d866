"""Mine hard negatives: vectors with a different label that score just below an anchor's positives.

The search is an exact threshold join based on L2AP (Anastasiu and Karypis, 2014):

1. Only a prefix of each anchor's dimensions is added to an inverted index. The suffix is omitted
   once its norm shows that it cannot reach the anchor's threshold on its own.
2. Rows accumulate partial scores from the index. A pair is pruned if the product of its two
   suffix norms cannot lift it to the threshold, and only the remaining pairs are scored in full.
3. Thresholds start high, and are lowered for anchors whose score windows are not yet full.

Anchors are hash-partitioned by id into blocks and rows into shards, and each block is cogrouped
with each shard. A frequent label or vector therefore causes no skew, and a task returns only a few
rows per window regardless of ties. Shards are searched in rounds of increasing size, and the
results of each round set the thresholds for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duewatch.functions.expressions import aliased_columns
from duewatch.llm.batches import expand_ranges
from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.operators.ordering import ascending, descending, top_n_per_group
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import materialize

_INT64_MAX = 2**63 - 1
_SCORE_WINDOW_TYPE = "STRUCT<positive_id: BIGINT, floor: BIGINT, ceiling: BIGINT>"
_CANDIDATE_SCHEMA = (
    "anchor_id BIGINT, positive_id BIGINT, ceiling BIGINT, vec_id BIGINT, score BIGINT"
)

# How far below the best possible score each pass sets the threshold, as a fraction of that score.
_THRESHOLD_DROPS = (0.1, 0.4, 0.7, 0.85, 1.0)
# Number of adjacent dimensions that share a posting list, so accumulation is a matrix product.
_DIMS_PER_BAND = 8
_MAX_PAIRS_PER_BATCH = 500_000
# Each round multiplies the total number of shards searched by this factor.
_ROUND_GROWTH_FACTOR = 8
# Below this many anchors per block, shuffling a shard would cost more than searching it.
_MIN_ANCHORS = 128


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Add a ``vector`` column: each component of ``embedding`` times ``scale``, rounded down.

    The result is null if the embedding is null or has a null or non-finite component.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector_expr = (
        f"if({is_finite}, transform(embedding, x -> floor({scale} * double(x))), NULL)"
    )
    return unpack_with_results(
        pack_passthrough_columns(embeddings, f"{vector_expr} AS vector"), "vector"
    )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: str = "true",
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    values_per_block: int = 1_000_000,
) -> DataFrame:
    """Build contrastive training triplets from rows with ``vec_id``, ``label`` and an integer ``vector``.

    Anchors are the rows that satisfy the ``is_anchor`` condition. Rows are ranked by descending
    inner product with the anchor, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. Each positive is paired with the top-ranked rows of
    other labels that score between ``min_percent`` and 100 percent of its own score, so a positive
    that scores below 0 has no negatives.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores.

    Rows with a null id, label, vector or component are dropped, and empty input gives empty output.
    Rows are deduplicated by id, keeping the smallest (label, vector). Shorter vectors are zero-padded.
    Other columns are ignored. Fails if the vector norms are large enough that a score might
    overflow 64 bits.

    Each task holds about ``values_per_block`` anchor components and as many row components.
    """
    is_valid = "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    with shuffle_cleanup(df.sparkSession):
        vectors = materialize(
            df.filter(is_valid)
            .groupBy("vec_id")
            .agg(
                *aliased_columns(
                    row="min(struct(label, vector))", is_anchor=f"bool_or({is_anchor})"
                )
            )
            .selectExpr("bigint(vec_id) AS vec_id", "row.*", "is_anchor")
        )
        grid = _SearchGrid.over(vectors, values_per_block)
        anchors = vectors.filter("is_anchor")

        unbounded_window = f"array(CAST(struct(NULL, -{_INT64_MAX}, {_INT64_MAX}) AS {_SCORE_WINDOW_TYPE})) AS windows"
        top_positives = grid.fill_windows(
            anchors.selectExpr("*", unbounded_window), positives, same_label=True
        )
        floor_expr = f"bigint(ceil(CAST(score AS DECIMAL(19)) * {min_percent} / 100))"
        window_expr = (
            f"CAST(struct(vec_id, {floor_expr}, score) AS {_SCORE_WINDOW_TYPE})"
        )
        windows = top_positives.groupBy("anchor_id").agg(
            *aliased_columns(windows=f"collect_list({window_expr})")
        )
        queries = materialize(
            anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
        )
    return grid.fill_windows(queries, negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "ceiling AS positive_score",
        "score AS negative_score",
    )


class _SearchGrid(NamedTuple):
    """The rows to search, the anchor count, and the block and shard counts that bound task size."""

    rows: DataFrame
    anchors: int
    blocks: int
    shards: int

    @classmethod
    def over(cls, df: DataFrame, values_per_block: int) -> _SearchGrid:
        num_dims = "greatest(max(size(vector)), 1)"
        partition_counts = (
            f"greatest(ceil({count_expr} * {num_dims} / {values_per_block}), 1)"
            for count_expr in ("count_if(is_anchor)", "count(*)")
        )
        return cls(df, *df.selectExpr("count_if(is_anchor)", *partition_counts).first())

    def fill_windows(
        self, anchors: DataFrame, top_k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``top_k`` highest-scoring rows within each of an anchor's score ``windows``.

        The first round searches one shard. Once a window is full, its k-th score is a lower bound,
        so later rounds need only a single pass at that threshold and return few rows.
        """
        shard_range = range(1)
        best = _select_top_candidates(
            self._meet(anchors, shard_range, top_k, same_label, _THRESHOLD_DROPS), top_k
        )
        while shard_range.stop < self.shards:
            shard_range = range(
                shard_range.stop,
                min(_ROUND_GROWTH_FACTOR * shard_range.stop, self.shards),
            )
            best = materialize(best)
            candidates = self._meet(
                _narrow_windows(anchors, best, top_k),
                shard_range,
                top_k,
                same_label,
                drops=(),
            )
            best = _select_top_candidates(
                candidates.unionByName(best.drop("rank")), top_k
            )
        return best

    def _meet(
        self,
        anchors: DataFrame,
        shard_range: range,
        top_k: int,
        same_label: bool,
        drops: Sequence[float],
    ) -> DataFrame:
        def partition_and_replicate(
            df: DataFrame,
            hash_col: str,
            num_partitions: int,
            replica_col: str,
            replica_ids: range,
            *extra_cols: str,
        ) -> DataFrame:
            # Both sides derive from the same table, so alias the columns to disambiguate them.
            return df.selectExpr(
                f"pmod(xxhash64(vec_id), {num_partitions}L) AS {hash_col}",
                f"explode(sequence({replica_ids[0]}L, {replica_ids[-1]}L)) AS {replica_col}",
                *(
                    f"{name} AS {name}"
                    for name in ("vec_id", "label", "vector", *extra_cols)
                ),
            )

        # Use smaller blocks in rounds with few shards, so every core gets several block-shard pairs.
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            self.blocks,
            min(4 * num_cores // len(shard_range), self.anchors // _MIN_ANCHORS),
        )
        blocks = partition_and_replicate(
            anchors, "block", num_blocks, "shard", shard_range, "windows"
        ).groupBy("block", "shard")
        shards = (
            partition_and_replicate(
                self.rows, "shard", self.shards, "block", range(num_blocks)
            )
            .filter(f"shard BETWEEN {shard_range[0]} AND {shard_range[-1]}")
            .groupBy("block", "shard")
        )
        return blocks.cogroup(shards).applyInArrow(
            lambda block, shard: _search_shard(block, shard, top_k, same_label, drops),
            _CANDIDATE_SCHEMA,
        )


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    sort_order = [*descending("score"), *ascending("vec_id")]
    return top_n_per_group(
        candidates, ["anchor_id", "positive_id"], sort_order, top_k, "rank"
    )


def _narrow_windows(anchors: DataFrame, best: DataFrame, top_k: int) -> DataFrame:
    """Raise each full window's floor to its k-th score, inclusive because a smaller id wins a tie."""
    full_windows = (
        best.filter(f"rank = {top_k}")
        .groupBy(*aliased_columns(vec_id="anchor_id"))
        .agg(*aliased_columns(reached="collect_list(struct(positive_id, score))"))
    )
    kth_score = (
        "get(filter(reached, own -> own.positive_id <=> each.positive_id), 0).score"
    )
    window_expr = f"CAST(struct(each.positive_id, coalesce({kth_score}, each.floor), each.ceiling) AS {_SCORE_WINDOW_TYPE})"
    return anchors.join(full_windows, "vec_id", "left").selectExpr(
        "vec_id",
        "label",
        "vector",
        f"transform(windows, each -> {window_expr}) AS windows",
    )


class BandedVectors(NamedTuple):
    """A matrix of row vectors. ``remaining[b]`` holds their suffix norms from band ``b`` onwards."""

    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BandedVectors:
        band_squares = np.add.reduceat(
            np.square(values, dtype=float), range(0, values.shape[1], _DIMS_PER_BAND), 1
        )
        suffix_sums = np.cumsum(np.pad(band_squares.T, [(0, 1), (0, 0)])[::-1], axis=0)[
            ::-1
        ]
        # Inflate the norms slightly so rounding error never puts a bound below the exact score.
        return cls(values, np.ascontiguousarray(np.sqrt(suffix_sums) * (1 + 1e-9)))

    def take(self, indices: np.ndarray | slice) -> BandedVectors:
        return BandedVectors(self.values[indices], self.remaining[:, indices])


def count_indexed_bands(
    anchors: BandedVectors, thresholds: np.ndarray, max_row_norm: float
) -> np.ndarray:
    """Count the leading bands to index per anchor so that its suffix alone cannot reach the threshold."""
    return np.count_nonzero(anchors.remaining[:-1] * max_row_norm >= thresholds, axis=0)


def threshold_join(
    anchors: BandedVectors,
    thresholds: np.ndarray,
    rows: BandedVectors,
    is_eligible: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor, yield the indices and scores of eligible rows that reach its threshold, best first.

    ``is_eligible`` is called only on the rows that were not pruned by the anchor's upper bounds.
    """
    batch_size = max(_MAX_PAIRS_PER_BATCH // len(rows.values), 1)
    for start in range(0, len(thresholds), batch_size):
        batch = anchors.take(slice(start, start + batch_size))
        batch_thresholds = thresholds[start : start + batch_size]
        band_counts = count_indexed_bands(
            batch, batch_thresholds, rows.remaining[0].max()
        )
        partial_scores = np.zeros(
            (len(batch_thresholds), len(rows.values)), rows.values.dtype
        )
        for band in range(band_counts.max()):
            dims = slice(band * _DIMS_PER_BAND, (band + 1) * _DIMS_PER_BAND)
            postings = np.flatnonzero(
                (band_counts > band) & batch.values[:, dims].any(axis=1)
            )
            partial_scores[postings] += (
                batch.values[postings, dims] @ rows.values[:, dims].T
            )

        for anchor, (band, threshold) in enumerate(
            zip(band_counts, batch_thresholds, strict=True)
        ):
            upper_bounds = (
                partial_scores[anchor]
                + batch.remaining[band, anchor] * rows.remaining[band]
            )
            row_idx = np.flatnonzero(upper_bounds >= threshold - 1e-9 * abs(threshold))
            row_idx = row_idx[is_eligible(start + anchor, row_idx)]
            suffix_scores = (
                rows.values[row_idx, band * _DIMS_PER_BAND :]
                @ batch.values[anchor, band * _DIMS_PER_BAND :]
            )
            scores = (partial_scores[anchor, row_idx] + suffix_scores).astype(np.int64)
            order = np.argsort(-scores, kind="stable")[
                : np.count_nonzero(scores >= threshold)
            ]
            yield row_idx[order], scores[order]


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    top_k: int,
    same_label: bool,
    drops: Sequence[float],
) -> pa.Table:
    """Return a shard's ``top_k`` rows for every score window in a block of anchors."""
    shard = shard.sort_by("vec_id")
    windows = block["windows"].combine_chunks()
    matches = (
        _fill_windows(block, shard, top_k, same_label, drops)
        if len(block) and len(shard)
        else ()
    )
    window_idx, row_idx, scores = np.fromiter(matches, np.dtype((np.int64, 3))).T
    return pa.table(
        {
            "anchor_id": block["vec_id"].take(
                windows.value_parent_indices().take(window_idx)
            ),
            **{
                name: windows.flatten().field(name).take(window_idx)
                for name in ("positive_id", "ceiling")
            },
            "vec_id": shard["vec_id"].take(row_idx),
            "score": scores,
        }
    )


def _fill_windows(
    block: pa.Table,
    shard: pa.Table,
    top_k: int,
    same_label: bool,
    drops: Sequence[float],
) -> Iterator[tuple[int, int, int]]:
    """Lower thresholds until the windows are full, yielding (window index, row index, score) per match."""
    anchors, rows = _align_vectors(block["vector"], shard["vector"])
    anchor_ids = block["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    labels = pa.concat_arrays(
        [*block["label"].chunks, *shard["label"].chunks]
    ).dictionary_encode()
    anchor_labels, row_labels = np.split(labels.indices.to_numpy(), [len(block)])
    same_label_counts = np.bincount(row_labels, minlength=len(labels.dictionary))[
        anchor_labels
    ]
    eligible_counts = (
        same_label_counts - np.isin(anchor_ids, row_ids)
        if same_label
        else len(shard) - same_label_counts
    )

    windows = block["windows"].combine_chunks()
    window_offsets = np.append(0, np.cumsum(windows.value_lengths()))
    floors, ceilings = (
        windows.flatten().field(name).to_numpy() for name in ("floor", "ceiling")
    )
    min_thresholds = np.minimum.reduceat(floors, window_offsets[:-1])
    score_bounds = anchors.remaining[0] * rows.remaining[0].max()
    max_thresholds = np.minimum(
        np.minimum.reduceat(ceilings, window_offsets[:-1]), score_bounds
    )
    pending = np.flatnonzero(eligible_counts)

    def is_eligible(pending_idx: int, row_idx: np.ndarray) -> np.ndarray:
        anchor = pending[pending_idx]
        label_matches = row_labels[row_idx] == anchor_labels[anchor]
        return (label_matches == same_label) & (row_ids[row_idx] != anchor_ids[anchor])

    threshold_schedule = (
        np.maximum(((1 - drop) * max_thresholds).astype(np.int64), min_thresholds)
        for drop in drops
    )
    for thresholds in (*threshold_schedule, min_thresholds):
        joined = threshold_join(
            anchors.take(pending), thresholds[pending], rows, is_eligible
        )
        still_pending = []
        for anchor, (row_idx, scores) in zip(pending, joined, strict=True):
            anchor_windows = np.arange(
                window_offsets[anchor], window_offsets[anchor + 1]
            )
            starts = np.searchsorted(-scores, -ceilings[anchor_windows])
            stops = np.searchsorted(-scores, -floors[anchor_windows], "right").clip(
                starts, starts + top_k
            )
            is_full = stops - starts == min(top_k, eligible_counts[anchor])
            if (is_full | (thresholds[anchor] <= floors[anchor_windows])).all():
                window_idx, match_idx = expand_ranges(starts, stops)
                yield from zip(
                    anchor_windows[window_idx],
                    row_idx[match_idx],
                    scores[match_idx],
                    strict=True,
                )
            else:
                still_pending.append(anchor)
        pending = np.array(still_pending, np.int64)


def _align_vectors(
    anchors: pa.ChunkedArray, rows: pa.ChunkedArray
) -> tuple[BandedVectors, BandedVectors]:
    """Zero-pad both sides, order dimensions by descending weight, and use a dtype that keeps scores exact."""
    lengths = [pc.list_value_length(side).to_numpy() for side in (anchors, rows)]
    num_dims = max(1, *map(np.max, lengths))
    matrices = [
        np.zeros((len(side_lengths), num_dims), np.int64) for side_lengths in lengths
    ]
    for matrix, side_lengths, side in zip(
        matrices, lengths, (anchors, rows), strict=True
    ):
        matrix[np.arange(num_dims) < side_lengths[:, None]] = pc.list_flatten(
            side
        ).to_numpy()
    squares = [np.square(matrix, dtype=float) for matrix in matrices]
    score_bound = np.sqrt(squares[0].sum(axis=1).max() * squares[1].sum(axis=1).max())
    if score_bound > 0.99 * _INT64_MAX:
        raise OverflowError(
            "inner products may not fit 64 bits; quantise with a smaller scale"
        )
    dim_order = np.argsort(
        -squares[0].sum(axis=0) * squares[1].sum(axis=0), kind="stable"
    )
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    return tuple(
        BandedVectors.of(np.ascontiguousarray(matrix[:, dim_order], exact_dtype))
        for matrix in matrices
    )
