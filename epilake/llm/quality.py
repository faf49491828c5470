"""Rank documents by quality with a Bradley-Terry model, and reject those below a score quantile.

A document's *strength* is a weighted sum of the features from `extract_text_features`. The
probability that one document is preferred to another is the logistic function of the difference in
their strengths. Weights are learned from preference pairs. Strength depends only on the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from epilake.llm.batches import list_array, sliced_udf
from epilake.llm.columns import text_or_empty
from epilake.llm.ranges import running_totals
from epilake.llm.sampling import hash_sample
from epilake.llm.text_features import extract_text_features
from epilake.runtime import materialize

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the minimum accepted strength. Without weights, all strengths are 0."""

    weights: tuple[float, ...] = ()
    threshold: float = -math.inf

    def strength(self) -> Column:
        """Return the strength of the full text. Null is treated as empty, with a strength of 0."""
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * weights).sum(axis=1))

        return (
            sliced_udf(compute_strengths, "double")(text_or_empty())
            if self.weights
            else lit(0.0)
        )

    def score(self, cutoff: float = 0.5) -> Column:
        """Return the probability that the document is preferred to a reference document.

        The reference is calibrated so that exactly the accepted documents score ``cutoff`` or more.
        """
        odds_against = exp(self.threshold - self.strength()) * ((1 - cutoff) / cutoff)
        return 1 / (1 + odds_against)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that meet the threshold. Identical texts get the same decision."""
        return docs.filter(self.strength() >= self.threshold)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_pairs: int = 50_000
) -> QualityModel:
    """Train on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    The ranking is fitted on at most ``max_pairs`` positive/negative pairs. The threshold is
    computed without sampling: it is the quantile of all labelled documents' strengths that
    corresponds to the fraction of negatives.

    Null, conflicting and unmatched labels are ignored, as are documents with a null id. A label
    applies to every row with its id. If either class is missing, as in an empty table, the model
    accepts everything with a score of 1.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    train_labels = materialize(consistent_labels)
    ranker = fit_ranking(
        docs, sample_preference_pairs(train_labels, max_pairs), max_pairs
    )
    if not ranker.weights:
        return ranker
    strengths = docs.select("doc_id", ranker.strength().alias("strength"))
    labelled = materialize(strengths.join(train_labels, "doc_id"))
    negative_fraction = 1 - labelled.agg(avg("quality")).first()[0]
    return QualityModel(
        ranker.weights, quantile_threshold(labelled, "strength", negative_fraction)
    )


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int, pairs_per_doc: int = 5
) -> DataFrame:
    """Hash-sample up to ``max_pairs`` pairs of a positive ``winner`` and a negative ``loser``.

    Each sampled majority-class document is paired with ``pairs_per_doc`` minority-class documents.
    """

    def sample_doc_ids(quality: int) -> np.ndarray:
        ids = labels.filter(col("quality") == quality).select(
            col("doc_id").cast("long")
        )
        sample = hash_sample(
            ids, xxhash64("doc_id"), max(max_pairs // pairs_per_doc, 1)
        )
        return sample.toArrow()[0].to_numpy()

    ids_by_class = (sample_doc_ids(1), sample_doc_ids(0))
    rng = np.random.default_rng(0)
    n_minority, n_majority = sorted(map(len, ids_by_class))
    n_pairs = min(n_majority * pairs_per_doc, max_pairs) if n_minority else 0
    pair_columns = [rng.permutation(np.resize(ids, n_pairs)) for ids in ids_by_class]
    return labels.sparkSession.createDataFrame(
        pa.table(pair_columns, ["winner", "loser"])
    )


def fit_ranking(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 50_000, ridge: float = 1e-4
) -> QualityModel:
    """Fit a model, without a threshold, to ``winner``/``loser`` preference pairs.

    At most ``max_pairs`` of the ``pairs`` are sampled by hash, and only their features are
    collected to the driver. Pairs with an unknown or null id are ignored. Documents are
    deduplicated by id.
    """
    sample = hash_sample(
        pairs.select("winner", "loser"), xxhash64("winner", "loser"), max_pairs
    )
    sample = materialize(sample)
    sampled_ids = sample.select(explode(array("winner", "loser")).alias("doc_id"))
    features = sliced_udf(_extract_feature_arrays, "array<float>")(text_or_empty())
    feature_table = (
        docs.join(broadcast(sampled_ids), "doc_id", "semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    valid_pairs = sorted(
        pair for pair in sample.collect() if all(doc_id in row_by_id for doc_id in pair)
    )
    if not valid_pairs:
        return QualityModel()
    matrix = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(row_by_id), -1)
    )
    winners, losers = (
        [row_by_id[doc_id] for doc_id in ids] for ids in zip(*valid_pairs)
    )
    differences = matrix[winners].astype(np.float64) - matrix[losers]
    return QualityModel(tuple(fit_bradley_terry(differences, ridge).tolist()))


def fit_bradley_terry(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising the mean ``log(1 + exp(-differences @ weights))``.

    Each row is a winner's features minus the loser's. ``ridge`` is an L2 penalty on the weights of
    the standardised features, which keeps them finite when the pairs are linearly separable.
    """
    rms = np.sqrt(np.mean(differences**2, axis=0))
    scale = np.divide(1, rms, out=np.zeros_like(rms), where=rms > 0)
    scaled = differences * scale
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        error_prob = 0.5 - 0.5 * np.tanh(scaled @ weights / 2)
        gradient = ridge * weights - error_prob @ scaled / len(scaled)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + ridge * np.eye(len(scale)), gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.abs(step).max() < 1e-9:
            break
    return weights * scale


def quantile_threshold(df: DataFrame, column: str, fraction: float) -> float:
    """Return the exact threshold that rejects the lowest ``fraction`` of values in ``column``.

    The threshold is the midpoint of the highest rejected and lowest accepted values. Ties at the
    boundary are all accepted and nulls are ignored. Returns ``-inf`` if nothing is rejected.
    """
    values = df.select(col(column).alias("value")).dropna()
    counts = materialize(values.groupBy("value").count())
    max_rejected = round(fraction * counts.agg(zeroifnull(F.sum("count"))).first()[0])
    is_below = col("count_before") + col("count") <= max_rejected
    lower_bound, upper_bound = (
        running_totals(counts, ["value"], ["count"])
        .agg(F.max(when(is_below, col("value"))), F.min(when(~is_below, col("value"))))
        .first()
    )
    if lower_bound is None:
        return -math.inf
    return math.inf if upper_bound is None else (lower_bound + upper_bound) / 2


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    return list_array(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])
