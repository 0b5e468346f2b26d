"""Document quality classifier that combines text features with a per-site prior.

A logistic regression on text statistics gives the evidence, as a log-likelihood ratio. The prior
comes from a hierarchical beta-binomial model: each host's rate of good documents is shrunk towards
the corpus rate, and each path's towards its host's. The shrinkage strength is estimated from the
variance between sites, so small sites stay near the parent rate and large ones near their own.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.llm.documents import (
    doc_id,
    document_key,
    wrap_with_key,
    with_row_id,
    with_labels,
)
from sunledger.llm.text_statistics import (
    feature_vector,
    collect_labelled_sample,
    compute_text_statistics,
)
from sunledger.scratch import checkpoint

RIDGE = 1.0
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clip priors this far from 0 and 1 so that a site's prior cannot override all document evidence.
MIN_PRIOR = 0.01


@dataclass(frozen=True)
class ClassifierConfig:
    """The columns that identify a document's site, and the minimum ``quality`` to keep it.

    The regression is fitted on at most ``max_sample`` labelled rows, while site statistics cover
    all documents. Use ``parse_site`` to derive the host and path columns from a URL.
    """

    host: str = "source"
    path: str = "lang"
    min_quality: float = 0.5
    max_sample: int = 20_000
    seed: int = 0

    def site(self) -> tuple[Column, Column]:
        host = F.col(self.host).cast("string")
        path = F.col(self.path).cast("string")
        return host.alias("host"), path.alias("path")


def parse_site(url: Column) -> dict[str, Column]:
    """Parse a URL into host (lower case, without ``www.``) and path (first directory) columns."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": F.regexp_replace(F.lower(host), r"^www\.", ""),
        "path": F.regexp_extract(path, "^/([^/]*)/", 1),
    }


def classify(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Score each row of ``docs``; return doc_id, host, path, evidence, prior, quality, kept and key.

    Each document contributes its label, or its predicted probability if unlabelled, to its site's
    statistics, but is left out of its own prior. A null host or path is treated as a regular value.
    Texts without words get quality 0. Unless both good and bad labels exist, the evidence is 0 and
    all texts with words are kept.
    """
    site_cols = settings.site()
    stats_df = compute_text_statistics(
        docs, doc_id(), document_key(*site_cols), F.struct(*site_cols).alias("site")
    )
    stats_df = checkpoint(with_labels(with_row_id(stats_df), labels))
    features, targets = collect_labelled_sample(
        stats_df.filter("n_words > 0"), settings.max_sample, settings.seed
    )
    if 0 < targets.sum() < len(targets):
        log_odds = _fit_logistic(features, targets)
        evidence = log_odds - _logit(F.lit(targets.mean()))
        soft_label = F.coalesce("label", _probability(log_odds))
    else:
        evidence, soft_label = F.lit(0.0), F.lit(1.0)
    stats_df = stats_df.withColumns({"evidence": evidence, "belief": soft_label})

    site_stats_df, prior = _compute_site_priors(stats_df)
    quality = _probability(F.col("evidence") + _logit(F.col("prior")))
    return (
        attach(stats_df, site_stats_df, ["site"], spread_by="row")
        .withColumn("prior", prior)
        .withColumn("quality", quality)
        .withColumn("kept", F.col("quality") >= settings.min_quality)
        .select("doc_id", "site.*", "evidence", "prior", "quality", "kept", "key")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Return the full rows that ``classify`` keeps. Duplicates are kept or dropped together."""
    rejected_keys_df = (
        classify(docs, labels, settings).filter("NOT kept").select("key").distinct()
    )
    keyed_df = wrap_with_key(docs, document_key(*settings.site()))
    return keyed_df.join(checkpoint(rejected_keys_df), "key", "left_anti").select(
        "document.*"
    )


def _compute_site_priors(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return site and host aggregates per site, and the prior expression for rows joined to them."""
    soft_label = F.col("belief")
    path_aggs = [
        F.count("*").alias("n"),
        F.sum(soft_label).alias("good"),
        F.sum(soft_label**2).alias("square"),
    ]
    paths_df = checkpoint(
        df.groupBy("site").agg(*path_aggs).withColumn("host", F.struct("site.host"))
    )
    host_aggs = [F.sum(name).alias(name) for name in ("n", "good", "square")]
    hosts_df = checkpoint(paths_df.groupBy("host").agg(*host_aggs))
    corpus_rate = F.lit(hosts_df.agg(F.sum("good") / F.sum("n")).first()[0]).cast(
        "double"
    )
    host_sums_df = hosts_df.select(
        "host", F.col("n").alias("host_n"), F.col("good").alias("host_good")
    )
    site_stats_df = checkpoint(
        attach(paths_df, host_sums_df, ["host"], spread_by="site").drop("host")
    )

    # Shrink each path towards the rate of its host's other paths to avoid double counting.
    other_path_sums = F.expr("host_good - good"), F.expr("host_n - n")
    host_rate = _smoothed_rate(
        *other_path_sums, corpus_rate, estimate_prior_strength(hosts_df, corpus_rate)
    )
    path_strength = estimate_prior_strength(site_stats_df, host_rate)
    prior = _smoothed_rate(
        F.col("good") - soft_label, F.col("n") - 1, host_rate, path_strength
    )
    return site_stats_df, F.least(
        F.greatest(prior, F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR)
    )


def estimate_prior_strength(groups_df: DataFrame, parent_rate: Column) -> float:
    """Estimate the parent rate's weight as a pseudo-count, from per-group (n, good, square) sums.

    Uses the method of moments: the within-group variance divided by the between-group variance in
    excess of sampling noise.
    """
    degrees_of_freedom = F.sum(F.col("n") - 1)
    within_var = F.try_divide(
        F.sum(F.expr("square - good * good / n")), degrees_of_freedom
    )
    between_sum_sq = F.sum(F.col("n") * (F.col("good") / F.col("n") - parent_rate) ** 2)
    within_var, between_var = groups_df.agg(
        within_var, (between_sum_sq - within_var * F.count("*")) / F.sum("n")
    ).first()
    if between_var is None or between_var <= 0:
        return MAX_STRENGTH
    return min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)


def _smoothed_rate(
    n_good: Column, n: Column, parent_rate: Column, strength: float
) -> Column:
    return (n_good + strength * parent_rate) / (n + strength)


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> Column:
    """Fit a ridge logistic regression by Newton's method; return the log-odds of a good label."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])

    def loss(weights: np.ndarray) -> float:
        margin = (2 * targets - 1) * (design @ weights)
        return np.logaddexp(0, -margin).sum() + RIDGE * weights @ weights / 2

    weights, step = np.zeros(design.shape[1]), np.inf
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - RIDGE * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    coefs = weights[1:] / scale
    terms = (feature_vector()[i] * float(coef) for i, coef in enumerate(coefs))
    return sum(terms, F.lit(float(weights[0] - coefs @ mean)))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _probability(log_odds: Column) -> Column:
    return F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
