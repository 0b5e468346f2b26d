"""Quality filtering with fixed thresholds, followed by an isolation forest on text statistics.

An isolation forest (Liu, Ting and Zhou, 2008) recursively splits a few hundred rows at random.
Outliers are isolated after few splits, so a short mean path length indicates an anomaly. Not every
outlier is low quality, so features that separate good from bad labels are split on more often.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import lengths_to_offsets
from sunledger.llm.documents import doc_id, with_row_id, with_labels
from sunledger.llm.text_statistics import (
    COUNT_COLUMNS,
    feature_matrix,
    feature_vector,
    collect_labelled_sample,
    compute_text_statistics,
)
from sunledger.scratch import checkpoint

SCORE_BINS = 1024


@dataclass(frozen=True)
class QualityRulesConfig:
    """Rule thresholds and forest hyperparameters. Fitting uses at most ``max_sample`` rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 200
    good_per_tree: int = 250
    bad_per_tree: int = 6
    max_sample: int = 20_000
    seed: int = 0


class IsolationForest:
    """A forest of array-backed complete binary trees, where node i has children 2i and 2i + 1.

    Clustered anomalies mask each other, so each tree is fitted on only a few of the rows of
    ``sample`` that are labelled bad (0).
    """

    def __init__(
        self,
        sample: np.ndarray,
        labels: np.ndarray,
        rules: QualityRulesConfig = QualityRulesConfig(),
    ):
        rng = np.random.default_rng(rules.seed)
        self._weights = _feature_relevance(sample, labels)
        strata = [
            (sample[labels == 1], rules.good_per_tree),
            (sample[labels == 0], rules.bad_per_tree),
        ]
        n_rows = sum(min(len(stratum), n) for stratum, n in strata)
        self._depth = max(n_rows - 1, 1).bit_length()
        self._usual_path = max(_average_path_length(n_rows), 1)
        shape = (rules.n_trees, 2 << self._depth)
        self._feature = np.zeros(shape, np.int64)
        self._cut = np.full(shape, np.inf)
        self._path = np.zeros(shape)
        for tree in range(rules.n_trees):
            subsamples = [
                stratum[rng.permutation(len(stratum))[:n]] for stratum, n in strata
            ]
            self._grow(tree, 1, np.concatenate(subsamples), rng)

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if level == self._depth or not candidate_features.size:
            # Split thresholds below a leaf are infinite, so its rows reach its leftmost descendant.
            self._path[tree, node << (self._depth - level)] = (
                level + _average_path_length(len(rows))
            )
            return
        weights = self._weights[candidate_features]
        feature = self._feature[tree, node] = rng.choice(
            candidate_features, p=weights / weights.sum()
        )
        values = rows[:, feature]
        threshold = self._cut[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, rows[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, rows[values > threshold], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        row_idx = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self._feature, self._cut, self._path
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(self._depth):
                node = 2 * node + (rows[row_idx, features[node]] > thresholds[node])
            total_path_length += path_lengths[node]
        return 2 ** (-total_path_length / len(self._path) / self._usual_path)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


def _feature_relevance(sample: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each feature's squared correlation with the label, plus an epsilon to avoid zeros."""
    if not 0 < labels.sum() < len(labels):
        return np.ones(sample.shape[1])
    covariance = (labels - labels.mean()) @ sample / len(labels)
    return 0.001 + covariance**2 / (sample.var(axis=0) * labels.var() + 1e-12)


def apply_rules(
    docs: DataFrame, labels: DataFrame, rules: QualityRulesConfig = QualityRulesConfig()
) -> DataFrame:
    """Return doc_id, text statistics, base_failed, anomaly and kept for each row of ``docs``.

    ``base_failed`` flags documents with too few words (including empty or null text) or too many
    repeated words. The remaining documents are kept if their ``anomaly`` score is below the
    threshold that minimizes classification errors on all of their labels. If none of them is
    labelled bad, the forest rejects nothing.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    stats = with_row_id(
        compute_text_statistics(docs, doc_id()).withColumn("base_failed", base_failed)
    )
    labelled = checkpoint(
        with_labels(stats, labels).filter("label IS NOT NULL AND NOT base_failed")
    )
    sample, sample_labels = collect_labelled_sample(
        labelled, rules.max_sample, rules.seed
    )
    forest = IsolationForest(sample, sample_labels, rules)

    @F.arrow_udf("double")
    def anomaly_udf(features: pa.Array) -> pa.Array:
        return pa.array(forest.score(feature_matrix(features)))

    threshold = calibrate_threshold(
        labelled.select("label", anomaly_udf(feature_vector()).alias("anomaly"))
    )
    scored = stats.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        anomaly_udf(feature_vector()).alias("anomaly"),
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    )


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the minimum-error threshold, using a histogram of all (label, anomaly) rows."""
    score_bin = F.floor(F.col("anomaly") * SCORE_BINS).alias("step")
    bad_minus_good = np.zeros(SCORE_BINS + 1, np.int64)
    for bin_idx, count_diff in (
        scored.groupBy(score_bin).agg(F.sum(1 - 2 * F.col("label"))).collect()
    ):
        bad_minus_good[bin_idx] = count_diff
    errors = lengths_to_offsets(bad_minus_good)
    if errors[-1] == errors.min():
        return np.inf
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_BINS)
