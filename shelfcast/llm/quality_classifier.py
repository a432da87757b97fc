"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A classifier predicts the probability that each text is high quality. These probabilities are aggregated by
path, by host and over the corpus to estimate a quality rate at each level. A path's rate is shrunk towards its
host's, and a host's towards the corpus rate, with more shrinkage for smaller groups. The between-site variance,
which sets the shrinkage strength, is estimated from the same aggregates by a nested analysis of variance
(Jewell's hierarchical credibility, 1975).

A document's prior is the leave-one-out rate of its path, so its own text counts only once, as a likelihood
ratio. The site prior therefore decides borderline texts, while confident text scores override it.

Null text is treated as empty, and texts are never truncated. A null path is treated as the host's root, and a
document with a null host uses the corpus rate as its prior. Duplicate rows are each counted and get identical
results, as do rows with null ids. A document whose posterior equals the threshold is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import configure_session
from shelfcast.llm.columns import document_key, unique_column_name
from shelfcast.llm.text_classifier import TextClassifier
from shelfcast.operators.relational import alias_columns
from shelfcast.sources.scratch import materialize, staged

# Bounds on prior strength, as a pseudo-count of documents. The upper bound represents no between-site variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clip site priors to [_MIN_RATE, 1 - _MIN_RATE] so that a confident text score can always override them.
_MIN_RATE = 1e-3


@dataclass(frozen=True)
class ShrinkagePrior:
    """The corpus-wide rate of high-quality documents, and the host and path prior strengths as pseudo-counts."""

    corpus_rate: float
    host_strength: float
    path_strength: float


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path segment. Both are null for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def estimate_shrinkage(path_stats: DataFrame, fallback_rate: float) -> ShrinkagePrior:
    """Estimate priors from each path's count (``n``), sum (``good``) and sum of squares (``squares``) of probabilities."""
    n, good = F.col("n").cast("double"), F.col("good")
    host_stats = path_stats.groupBy("host").agg(
        *alias_columns(n=F.sum(n), good=F.sum(good), squares=F.sum("squares")),
        *alias_columns(
            n_paths=F.count("*"), path_fit=F.sum(good**2 / n), path_mass=F.sum(n**2)
        ),
    )
    terms = {name: F.col(name) for name in host_stats.columns[1:]}
    terms |= {
        "n_hosts": F.lit(1),
        "host_fit": good**2 / n,
        "host_mass": n**2,
        "nesting": F.col("path_mass") / n,
    }
    known_host_sums = (
        F.sum(F.when(F.col("host").isNotNull(), term)).alias(name)
        for name, term in terms.items()
    )
    total = host_stats.agg(
        *alias_columns(all_docs=F.sum(n), all_good=F.sum(good)), *known_host_sums
    ).first()
    corpus_rate = ((total.all_good or 0) + fallback_rate) / ((total.all_docs or 0) + 1)
    if not total.n:
        return ShrinkagePrior(corpus_rate, MAX_STRENGTH, MAX_STRENGTH)

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares / weight, 0.0) if weight > 0.5 else 0.0

    # If every path has a single document, within-path variance cannot be estimated, so use within-host variance.
    group_fit, n_groups = (
        (total.path_fit, total.n_paths)
        if total.n > total.n_paths
        else (total.host_fit, total.n_hosts)
    )
    residual_var = estimate_variance(total.squares - group_fit, total.n - n_groups)
    between_path_var = estimate_variance(
        total.path_fit
        - total.host_fit
        - (total.n_paths - total.n_hosts) * residual_var,
        total.n - total.nesting,
    )
    explained = (total.n_hosts - 1) * residual_var + (
        total.nesting - total.path_mass / total.n
    ) * between_path_var
    between_host_var = estimate_variance(
        total.host_fit - total.good**2 / total.n - explained,
        total.n - total.host_mass / total.n,
    )

    def estimate_strength(between_var: float) -> float:
        is_estimable = between_var > 1e-12 and total.n > total.n_hosts
        return (
            min(max(residual_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
            if is_estimable
            else MAX_STRENGTH
        )

    return ShrinkagePrior(
        corpus_rate,
        estimate_strength(between_host_var),
        estimate_strength(between_path_var),
    )


def _path_posteriors(path_stats: DataFrame, prior: ShrinkagePrior) -> DataFrame:
    """Return each path's host posterior rate, and its own posterior as ``good`` out of ``n``, including pseudo-counts."""
    n, good = F.col("n"), F.col("good")
    # However large a path is, its effective sample size in the host estimate is capped by the between-path variance.
    weight = prior.path_strength / (n + prior.path_strength)
    paths_with_host = path_stats.filter(F.col("host").isNotNull())
    host_sums = alias_columns(
        host_n=F.sum(weight * n) + prior.host_strength,
        host_good=F.sum(weight * good) + prior.host_strength * prior.corpus_rate,
    )
    host_stats = materialize(paths_with_host.groupBy("host").agg(*host_sums))
    others_n = F.col("host_n") - weight * n
    others_good = F.col("host_good") - weight * good
    strength = 1 / (1 / others_n + 1 / prior.path_strength)
    posterior_cols = alias_columns(
        host_quality=F.col("host_good") / F.col("host_n"),
        n=n + strength,
        good=good + strength * others_good / others_n,
    )
    return paths_with_host.join(host_stats, "host").select(
        "host", "path", *posterior_cols
    )


def apply_site_priors(
    scores: DataFrame, base_rate: float, threshold: float = 0.5
) -> DataFrame:
    """Classify ``(document, host, path, log_odds)`` rows from any classifier fitted at ``base_rate``, using site priors.

    The sums are pre-aggregated, and both sides of each join are materialized to disk, so Spark can split the
    skewed partition of a very large site.
    """
    configure_session(scores.sparkSession)
    log_odds = F.coalesce("log_odds", F.lit(log(base_rate / (1 - base_rate))))
    normalized_cols = {
        "path": F.coalesce("path", F.lit("")),
        "log_odds": log_odds,
        "text_quality": _sigmoid(log_odds),
    }
    scores = materialize(scores.withColumns(normalized_cols))
    text_quality = F.col("text_quality")
    path_aggs = alias_columns(
        n=F.count("*"), good=F.sum(text_quality), squares=F.sum(text_quality**2)
    )
    with staged(scores.groupBy("host", "path").agg(*path_aggs)) as path_stats:
        prior = estimate_shrinkage(path_stats, base_rate)
        posteriors = materialize(_path_posteriors(path_stats, prior))

    def default_to_corpus_rate(rate: Column) -> Column:
        return F.coalesce(rate, F.lit(prior.corpus_rate))

    site_prior = default_to_corpus_rate(
        (F.col("good") - text_quality) / (F.col("n") - 1)
    )
    quality = _sigmoid(
        F.col("log_odds") - log(base_rate / (1 - base_rate)) + _logit(site_prior)
    )
    result_cols = alias_columns(
        host_quality=default_to_corpus_rate(F.col("host_quality")),
        path_quality=default_to_corpus_rate(F.col("good") / F.col("n")),
        quality=quality,
        kept=F.round(quality, 12) >= threshold,
    )
    return scores.join(posteriors, ["host", "path"], "left").select(
        "document", "host", "path", text_quality, *result_cols
    )


def _classify_documents(
    docs: DataFrame,
    doc_key: Column,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float,
    text_col: str,
) -> DataFrame:
    site_cols = alias_columns(host=host.cast("string"), path=path.cast("string"))
    scores = docs.select(
        doc_key.alias("document"),
        *site_cols,
        classifier.log_odds(text_col).alias("log_odds"),
    )
    return apply_site_priors(scores, classifier.base_rate, threshold)


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, host, path, quality scores and ``kept`` flag.

    ``text_quality`` is the classifier's probability, ``host_quality`` and ``path_quality`` are the site's
    posterior rates, and ``quality`` is the document's posterior, which is compared with the threshold.
    """
    classified_df = _classify_documents(
        docs, F.col(id_col), classifier, host, path, threshold, text_col
    )
    return classified_df.withColumnRenamed("document", id_col)


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only the documents that ``classify_quality`` marks as ``kept``."""
    doc_key = document_key(id_col, text_col, host.cast("string"), path.cast("string"))
    key_col = unique_column_name(docs, "document")
    classified_df = _classify_documents(
        docs, doc_key, classifier, host, path, threshold, text_col
    )
    rejected_keys = materialize(
        classified_df.filter(~F.col("kept"))
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, doc_key)
        .join(rejected_keys, key_col, "left_anti")
        .drop(key_col)
    )
