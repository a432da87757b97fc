"""Accuracy comparisons between forecasting models on the same series and days."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.values import on_promotion, or_zero
from shelfcast.operators import feeds
from shelfcast.operators.bootstrap import bootstrap_ratio_interval
from shelfcast.operators.relational import (
    rank_top_n,
    alias_columns,
    aggregate_with_overall,
)
from shelfcast.operators.scoring import (
    count_duplicates,
    pair_with_actuals,
    filter_scorable_actuals,
)
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY, Period
from shelfcast.sources.scratch import materialize


def filter_to_common_series(forecasts: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the forecasts of series that have at least one row in ``other``, on any date."""
    return forecasts.join(
        other.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    ).select(*forecasts.columns)


def compare_models(
    arima: DataFrame, tft: DataFrame, fact: DataFrame, holdout: Period
) -> DataFrame:
    """Compute both models' WAPE per category and ``OVERALL``, on the series that the quantile model covers.

    Matching is by series only, so the models may be scored on different days; ``PairwiseComparison`` matches rows.
    """
    by_model = {
        feeds.ARIMA: filter_to_common_series(count_duplicates(arima, holdout), tft),
        feeds.TFT: count_duplicates(tft, holdout),
    }
    pairs = pair_with_actuals(
        feeds.union_model_forecasts(by_model),
        filter_scorable_actuals(fact, holdout),
        "category",
    )
    aggs = alias_columns(
        n=metrics.count(),
        total_abs_error=metrics.total_abs_error(),
        total_actual=metrics.total_actual(),
        weighted_mape_pct=metrics.two_decimals(metrics.wape()),
    )
    return aggregate_with_overall(
        pairs, "category", aggs, within=["model_name"]
    ).orderBy("category", "model_name")


def trailing_mean_forecast(
    fact: DataFrame, recent: Period, holdout: Period
) -> DataFrame:
    """Build a baseline that forecasts every holdout day as the series' mean units over the ``recent`` period."""
    means = (
        fact.filter(recent.contains())
        .groupBy(*SERIES_KEY)
        .agg(F.avg("units_sold").alias("predicted"))
    )
    return means.withColumn(
        "sale_date", F.explode(F.sequence(F.lit(holdout.first), F.lit(holdout.last)))
    )


def build_leaderboard(
    by_model: Mapping[str, DataFrame], fact: DataFrame, holdout: Period
) -> DataFrame:
    """Rank named point forecasts by WAPE per category, on the rows that all of them cover."""
    model_cols = {name: f"model_{i}" for i, name in enumerate(by_model)}
    forecasts = feeds.pivot_forecasts(
        {model_cols[name]: df for name, df in by_model.items()}
    ).dropna()
    scores = F.array(
        *(
            F.struct(
                *alias_columns(
                    model_name=F.lit(name), wape_pct=metrics.wape(model_cols[name])
                )
            )
            for name in by_model
        )
    )
    pairs = pair_with_actuals(
        forecasts, filter_scorable_actuals(fact, holdout), "category"
    )
    rank_window = Window.partitionBy("category").orderBy(
        metrics.round_for_comparison(F.col("wape_pct"))
    )
    return (
        aggregate_with_overall(
            pairs, "category", alias_columns(n=metrics.count(), scores=scores)
        )
        .select("category", "n", F.inline("scores"))
        .select(
            "category",
            "model_name",
            "n",
            "wape_pct",
            F.rank().over(rank_window).cast("long").alias("place"),
        )
    )


def compare_to_baseline(
    forecasts: DataFrame, baseline: str, fact: DataFrame, holdout: Period, level: float
) -> DataFrame:
    """Compute each model's WAPE and its difference from the baseline's, given one forecast column per model.

    The difference is a ratio of sums over series. Its confidence interval uses the delta method, which treats
    series as independent and needs only three additional sums.
    """
    model_names = [name for name in forecasts.columns if name not in SERIES_DAY_KEY]
    abs_errors = {name: metrics.total_abs_error(name) for name in model_names}
    by_series = pair_with_actuals(
        forecasts, filter_scorable_actuals(fact, holdout)
    ).groupBy(*SERIES_KEY)
    errors = by_series.agg(
        *alias_columns(n=metrics.count(), volume=metrics.total_actual(), **abs_errors)
    )
    volume = F.col("volume").cast("double")
    n_series = F.count("*")

    def summarize_model(name: str) -> Column:
        error_diff = F.col(name) - F.col(baseline)
        delta = F.sum(error_diff) / F.sum(volume)
        rss = (
            F.sum(error_diff * error_diff)
            - 2 * delta * F.sum(error_diff * volume)
            + delta * delta * F.sum(volume * volume)
        )
        std_error = F.sqrt(
            F.greatest(rss, F.lit(0)) * n_series / F.greatest(n_series - 1, F.lit(1))
        ) / F.sum(volume)
        margin = NormalDist().inv_cdf((1 + level) / 2) * std_error
        return F.struct(
            *alias_columns(
                model_name=F.lit(name),
                n=or_zero(F.sum("n")),
                total_actual=F.sum("volume"),
            ),
            *alias_columns(
                wape_pct=metrics.percent(F.sum(name), F.sum(volume)),
                delta_pp=100 * delta,
            ),
            *alias_columns(
                delta_low=100 * (delta - margin), delta_high=100 * (delta + margin)
            ),
        )

    return errors.agg(
        F.array(*map(summarize_model, model_names)).alias("models")
    ).select(F.inline("models"))


@dataclass(frozen=True)
class PairwiseComparison:
    """Compares the point forecasts of a per-series and a quantile model on the holdout rows that both cover."""

    arima: DataFrame
    tft: DataFrame
    fact: DataFrame
    holdout: Period

    def _forecasts(self) -> DataFrame:
        return feeds.pivot_forecasts({"arima": self.arima, "tft": self.tft}).filter(
            self.holdout.contains()
        )

    def _pairs(self, attribute: Column | str) -> DataFrame:
        return pair_with_actuals(
            self._forecasts().dropna(),
            filter_scorable_actuals(self.fact, self.holdout),
            attribute,
        )

    @staticmethod
    def _wapes() -> list[Column]:
        arima = metrics.wape("arima")
        tft = metrics.wape("tft")
        return alias_columns(arima_wape=arima, tft_wape=tft, improvement_pp=arima - tft)

    def by_category(self) -> DataFrame:
        """Return both WAPEs per category and ``OVERALL``, with the change in percentage points and in percent."""
        arima = metrics.wape("arima")
        tft = metrics.wape("tft")
        aggs = alias_columns(
            n_series=F.count_distinct(*SERIES_KEY),
            arima_wape=arima,
            tft_wape=tft,
            delta_pp=tft - arima,
            relative_reduction_pct=metrics.percent(arima - tft, arima),
        )
        return aggregate_with_overall(self._pairs("category"), "category", aggs)

    def by_day_type(self, condition: Column, label: str, other_label: str) -> DataFrame:
        """Return both WAPEs separately for the fact rows that meet ``condition`` and for the rest."""
        day_type = F.when(condition, label).otherwise(other_label).alias("day_type")
        totals = alias_columns(n=metrics.count(), total_actual=metrics.total_actual())
        return self._pairs(day_type).groupBy("day_type").agg(*totals, *self._wapes())

    def most_improved(self, n: int = 5) -> DataFrame:
        """Return the ``n`` series on which the quantile model improves WAPE the most."""
        volume = metrics.total_actual().alias("volume")
        series_metrics = (
            self._pairs("category")
            .groupBy(*SERIES_KEY, "category")
            .agg(volume, *self._wapes())
        )
        return rank_top_n(
            series_metrics,
            [metrics.round_for_comparison(F.col("improvement_pp")).desc(), *SERIES_KEY],
            n,
        )

    def gap_confidence(self, level: float = 0.95, min_series: int = 10) -> DataFrame:
        """Return the WAPE difference per category with a bootstrap interval that resamples whole series, not days."""
        error_diff = 100 * (
            metrics.total_abs_error("tft") - metrics.total_abs_error("arima")
        )
        by_series = self._pairs("category").groupBy("category", *SERIES_KEY)
        totals = by_series.agg(
            *alias_columns(numerator=error_diff, denominator=metrics.total_actual())
        )
        has_enough_series = F.col("n_units") >= min_series
        return bootstrap_ratio_interval(totals, "category", SERIES_KEY, level).select(
            "category",
            *alias_columns(
                n_series=F.col("n_units"),
                delta_pp=F.col("ratio"),
                delta_low=F.when(has_enough_series, F.col("low")),
                delta_high=F.when(has_enough_series, F.col("high")),
            ),
        )

    def drilldown(
        self, store_id: str | None = None, sku_id: str | None = None
    ) -> DataFrame:
        """Return every holdout row of the series that both models forecast, optionally filtered by store or SKU."""
        fact = self.fact.filter(self.holdout.contains())
        forecasts = self._forecasts()
        for key, value in zip(SERIES_KEY, (store_id, sku_id)):
            if value is not None:
                fact = fact.filter(F.col(key) == value)
                forecasts = forecasts.filter(F.col(key) == value)
        forecasts = materialize(forecasts)
        counts = forecasts.groupBy(*SERIES_KEY).agg(
            F.least(F.count("arima"), F.count("tft")).alias("n")
        )
        common_series = materialize(counts.filter(F.col("n") > 0))
        return (
            fact.join(common_series, list(SERIES_KEY), "left_semi")
            .join(forecasts, list(SERIES_DAY_KEY), "left")
            .select(
                *SERIES_DAY_KEY,
                F.dayname("sale_date").alias("day_name"),
                F.col("units_sold").alias("actual"),
                "arima",
                "tft",
                on_promotion().alias("is_promo"),
                "is_holiday",
            )
        )
