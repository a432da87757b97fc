"""Jobs for data profiling, freshness checks, and feature and prediction drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import feeds, monitoring, profiling
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings


def dataset_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct stores, SKUs, categories and series in the fact table, per year and overall.

    The counts, dates and totals are exact, and are the first thing to check after a load. The row with a
    null ``sale_year`` covers the whole table.
    """
    return profiling.dataset_profile(Workspace(spark, data_dir, settings).fact)


def approx_series_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct series with sales per month and category, to size training runs.

    ``grain`` indicates whether a row covers a month, a category, both or the whole table. The estimates have
    a standard error of about 1.5%, and need a single scan without shuffling the series.
    """
    return profiling.approx_series_counts(Workspace(spark, data_dir, settings).fact)


def store_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the freshness and timeliness of each store's sales data.

    A model cannot distinguish a store that stopped reporting from one that stopped selling. Returns one row
    per store, including stores without sales, with its late-arriving rows, its days without data, and its
    lag relative to the rest of the chain (``days_behind``).
    """
    work = Workspace(spark, data_dir, settings)
    return monitoring.store_freshness(work.sales, work.stores)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in the price, weather and promotion features between the training window and the holdout.

    Returns one row per category and feature, with the population stability index. As a rule of thumb, a
    ``psi`` below 0.1 is stable and one above 0.25 indicates a significant shift in the model's inputs.
    """
    return monitoring.feature_drift(
        Workspace(spark, data_dir, settings).fact, settings.training, settings.holdout
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how each model's forecast distribution changes between runs.

    This needs no actuals, so it can detect a broken run on the day it arrives. Returns one row per model,
    run and category; ``ks_distance`` ranges from 0 (no change) to 1 (no overlap).
    """
    work = Workspace(spark, data_dir, settings)
    return monitoring.prediction_drift(
        feeds.filter_within_horizon(work.all_forecasts, settings.horizon), work.skus
    )


def training_serving_skew(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the static attributes of the rows to forecast with those seen in training.

    A model has no training data for a new store or brand. Returns one row per attribute, with its unseen
    values, their share of the holdout rows, and the overall distribution shift.
    """
    fact = Workspace(spark, data_dir, settings).fact
    return monitoring.training_serving_skew(fact, settings.training, settings.holdout)
