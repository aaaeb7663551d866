"""Score text toxicity after reversing obfuscation intended to evade word lists.

No predefined word list is needed. Toxic terms (whole words and stems of several lengths) are
learned from deobfuscated examples in any language and weighted by a logistic regression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import literal, aliased_columns
from duewatch.llm.batches import (
    NON_ALPHANUMERIC,
    block_slices,
    factorize_hashes,
    mix64,
    sorted_unique,
    split_words,
    make_text_udf,
)
from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.llm.deobfuscation import CharacterModel
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import materialize, materialize_narrow

# Stems vary in length, so emit a prefix of each length and let the regression select among them.
_STEM_LENGTHS = range(3, 9)
# A term is a candidate if the p-value of its toxic example count is below e ** -5. The threshold
# is raised stepwise until the estimated false discovery rate is at most _FALSE_DISCOVERIES.
_MIN_EVIDENCE = 5
_MAX_EVIDENCE = 40
_FALSE_DISCOVERIES = 0.5
# Regularization strength, in units of one example's loss.
_REGULARIZATION = 0.5
_EXAMPLES_PER_TASK = 25_000
_PREFILTER_SIZE = 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus sorted term hashes and their log-odds weights."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
    ) -> ToxicityModel:
        """Train the character model on all ``docs`` and the classifier on ``labels`` (``toxic`` 0 or 1).

        The classifier is fitted on up to ``max_examples`` labels, sampled by a hash of ``doc_id``,
        and uses every statistically significant term as a feature. Null labels are ignored, and
        duplicate texts count once per distinct label. If no term is significant, every text is
        scored at the toxic base rate.
        """
        char_model = CharacterModel.train(docs)
        sampled_labels = (
            labels.filter("toxic IN (0, 1)")
            .selectExpr("doc_id", "double(toxic) AS label")
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "label")
            .limit(max_examples)
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        restored_text = make_text_udf(char_model.restore, "STRING")("text").alias(
            "text"
        )
        with shuffle_cleanup(docs.sparkSession):
            examples = materialize(examples.select("label", restored_text).distinct())
            num_examples, num_toxic = examples.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            base_rate = (num_toxic + 0.5) / (num_examples + 2)
            terms = (
                _select_significant_terms(examples, base_rate)
                if num_toxic < num_examples
                else np.zeros(0, np.int64)
            )
        if not len(terms):
            return cls(
                char_model, terms, np.zeros(0), math.log(base_rate / (1 - base_rate))
            )
        return cls(char_model, terms, *_fit_weights(examples, num_examples, terms))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and the ``restored`` text.

        Existing columns with those names are overwritten. Null text is treated as an empty string.
        Duplicate rows are preserved and get the same score.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_indices, term_indices = _match_terms(
                self.characters.restore(texts), self.terms
            )
            log_odds = self.intercept + np.bincount(
                text_indices, self.weights[term_indices], len(texts)
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        scored = pack_passthrough_columns(docs, "text").select(
            "aside",
            make_text_udf(predict_proba, "DOUBLE")("text").alias("score"),
            make_text_udf(self.characters.restore, "STRING")("text").alias("restored"),
        )
        return unpack_with_results(scored, "score", "restored")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem in a block of texts."""
    words = split_words(texts, NON_ALPHANUMERIC)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    lengths = words.stops - words.starts
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        text_indices.append(text_indices[0][word_indices])
        hashes.append(words.packed(words.starts[word_indices], length))
    return np.concatenate(text_indices), mix64(np.concatenate(hashes)).view(np.int64)


def _match_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) matches, sorted by text index."""
    text_indices, hashes = _extract_terms(texts)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[terms & (_PREFILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
    term_indices = np.searchsorted(terms, hashes[candidates], side="right") - 1
    pairs = (text_indices[candidates] * len(terms) + term_indices)[
        terms[term_indices] == hashes[candidates]
    ]
    return np.divmod(sorted_unique(pairs), len(terms))


def _select_significant_terms(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Select terms significantly overrepresented in toxic examples, using the Chernoff bound.

    The false discovery rate is controlled (Benjamini and Hochberg, 1995), so the number of
    selected terms scales with the toxic vocabulary rather than the full vocabulary.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            text_indices, hashes = _extract_terms(block["text"])
            terms, term_indices = factorize_hashes(hashes)
            term_indices, text_indices = np.divmod(
                sorted_unique(term_indices * len(block) + text_indices), len(block)
            )
            toxic_counts = np.bincount(
                term_indices, block["label"].to_numpy()[text_indices]
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(term_indices),
                    "toxic": toxic_counts,
                }
            )

    rate_sql = literal(base_rate)
    evidence = (
        f"toxic * ln(toxic / texts / {rate_sql})"
        f" + coalesce((texts - toxic) * ln((1 - toxic / texts) / (1 - {rate_sql})), 0)"
    )
    level = f"if(toxic > greatest(texts * {rate_sql}, 1), least(floor({evidence}), {_MAX_EVIDENCE}), 0)"
    term_stats = materialize_narrow(
        examples.mapInArrow(count_terms, "term BIGINT, texts BIGINT, toxic DOUBLE")
        .groupBy("term")
        .agg(*aliased_columns(texts="sum(texts)", toxic="sum(toxic)"))
        .select(
            "term",
            *aliased_columns(
                level=level,
                ceiling=f"least(floor(-texts * ln({rate_sql})), {_MAX_EVIDENCE})",
            ),
        )
        .filter(f"ceiling >= {_MIN_EVIDENCE}")
    )
    # Terms too rare to ever reach a threshold do not count as tested hypotheses (Tarone, 1990).
    levels, ceilings, term_counts = map(
        np.array, term_stats.groupBy("level", "ceiling").count().toArrow().columns
    )
    for threshold in range(_MIN_EVIDENCE, _MAX_EVIDENCE + 1):
        if (
            term_counts[ceilings >= threshold].sum() * math.exp(-threshold)
            <= _FALSE_DISCOVERIES * term_counts[levels >= threshold].sum()
        ):
            break
    significant_terms = term_stats.filter(f"level >= {threshold}")
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())


def _fit_weights(
    examples: DataFrame, num_examples: int, terms: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression on binary term-presence features."""

    def vectorize(texts: pa.Array) -> pa.Array:
        text_indices, term_indices = _match_terms(texts, terms)
        offsets = np.searchsorted(text_indices, range(len(texts) + 1))
        # Match Spark's internal struct layout for sparse vectors.
        fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(terms), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, term_indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, np.ones(len(term_indices))),
        }
        return pa.record_batch(fields).to_struct_array()

    vectors = examples.select(
        "label", make_text_udf(vectorize, VectorUDT())("text").alias("features")
    )
    train_df = materialize(vectors).coalesce(
        math.ceil(num_examples / _EXAMPLES_PER_TASK)
    )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION / num_examples,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = estimator.fit(train_df)
    return model.coefficients.toArray(), model.intercept
