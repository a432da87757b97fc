"""Demand driver analyses that indicate how much each covariate could improve a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.demand_factors import demand_factors
from shelfcast.operators import demand, profiling
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings


def promo_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate promotional lift as a demand multiplier, per category and year.

    Promotion days are compared with non-promotion days in the same series and month, so the estimate is
    not confounded by promotions on best-sellers or in peak season.
    """
    return demand.promo_lift(Workspace(spark, data_dir, settings).fact)


def seasonal_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly and yearly seasonal indices for each category.

    One row per category and weekday or month. A ``seasonal_index`` of 1.2 means the category's series
    sell 20% more in that period than their own daily average.
    """
    return demand.seasonal_indices(Workspace(spark, data_dir, settings).fact)


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each SKU's price elasticity and mean discount.

    An ``elasticity`` of -2 means a 1% price cut increases units sold by 2%. Only within-store price
    variation is used, so it is null for a SKU whose price never changed in any store.
    """
    return demand.price_elasticity(Workspace(spark, data_dir, settings).fact)


def weather_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how demand responds to temperature, per category and region.

    Only non-promotion days in the same series and month are compared, so ``units_per_degree`` isolates
    the effect of daily temperature from seasonality.
    """
    return demand.weather_sensitivity(Workspace(spark, data_dir, settings).fact)


def multiplicative_demand_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly fit the store, SKU, weekday, month and promotion demand multipliers.

    Separate averages would confound a store's effect with its SKU assortment. One row per factor and
    level; only ratios between multipliers of the same factor are meaningful.
    """
    return demand_factors(Workspace(spark, data_dir, settings).fact)


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of each SKU's daily demand, on and off promotion.

    They indicate the plausible range for a forecast. Each quantile is an observed value with a rank error
    of at most 0.2%.
    """
    return profiling.approx_demand_quantiles(
        Workspace(spark, data_dir, settings).fact, settings.quantiles
    )
