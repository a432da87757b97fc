"""Evaluate forecasts against actual sales.

The primary metric is WAPE over days with positive sales. Forecasts are scored as is, so
negative values are not clipped. Duplicate fact rows are each counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.windows import value_at_day_offset
from shelfcast.operators import feeds
from shelfcast.operators.relational import OVERALL, rank_top_n, alias_columns
from shelfcast.operators.series import (
    aggregate_daily,
    aggregate_daily_by_series,
    repartition_by_series,
)
from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY, Period


def filter_scorable_actuals(
    fact: DataFrame, period: Period | None = None, include_zero: bool = False
) -> DataFrame:
    """Filter to fact rows with positive sales (non-negative if ``include_zero``), optionally within a period."""
    units = F.col("units_sold")
    scorable = fact.filter(units >= 0 if include_zero else units > 0)
    return scorable.filter(period.contains()) if period else scorable


def filter_since_first_run(fact: DataFrame, *run_feeds: DataFrame) -> DataFrame:
    """Filter to fact rows on or after the feeds' earliest run date. Spark pushes the predicate down to the scan."""
    first_run_dates = [feed.agg(F.min("run_date")).scalar() for feed in run_feeds]
    return fact.filter(F.col("sale_date") >= F.array_min(F.array(*first_run_dates)))


def pair_with_actuals(
    forecasts: DataFrame, fact: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Join forecasts to fact rows on series and day, producing the forecast-actual pairs used by the metrics.

    Duplicate fact rows are pre-aggregated into an ``n_rows`` count before the join. If the forecasts
    have their own duplicate count in ``n_copies``, ``n_rows`` is multiplied by it.
    """
    actual = F.col("units_sold").alias("actual")
    actuals = fact.groupBy(*SERIES_DAY_KEY, actual, *attributes).agg(
        F.count("*").alias("n_rows")
    )
    pairs = forecasts.join(actuals, list(SERIES_DAY_KEY))
    if "n_copies" in forecasts.columns:
        return pairs.withColumn("n_rows", F.col("n_rows") * F.col("n_copies")).drop(
            "n_copies"
        )
    return pairs


def count_duplicates(forecasts: DataFrame, period: Period) -> DataFrame:
    """Deduplicate the point forecasts in a period, recording each row's count in ``n_copies``."""
    return (
        forecasts.filter(period.contains())
        .groupBy(*forecasts.columns)
        .agg(F.count("*").alias("n_copies"))
    )


def align_actuals(
    forecasts: DataFrame, fact: DataFrame, holdout: Period, include_zero: bool = False
) -> DataFrame:
    """Join raw point forecasts to the holdout actuals and their category.

    Duplicate forecasts are each counted, and an unparseable value is kept as a pair with a null error.
    """
    return pair_with_actuals(
        count_duplicates(forecasts, holdout),
        filter_scorable_actuals(fact, holdout, include_zero),
        "category",
    )


def wape_by_category(
    forecasts: DataFrame, fact: DataFrame, holdout: Period, include_zero: bool = False
) -> DataFrame:
    """Compute one model's WAPE per category, sorted ascending. An ``OVERALL`` row is included even with no pairs."""
    pairs = align_actuals(forecasts, fact, holdout, include_zero)
    category_totals = pairs.groupBy("category").agg(
        *alias_columns(
            n_series=F.count_distinct(*SERIES_KEY),
            n_predictions=metrics.count(),
            total_actual=metrics.total_actual(),
            abs_error=metrics.total_abs_error(),
        )
    )
    # Each series belongs to one category, so the distinct counts are additive too.
    overall = category_totals.agg(
        F.lit(OVERALL), *(F.sum(name) for name in category_totals.columns[1:])
    )
    wape = metrics.two_decimals(
        metrics.percent(F.col("abs_error"), F.col("total_actual"))
    )
    report = (
        category_totals.union(overall)
        .withColumn("weighted_mape_pct", wape)
        .drop("abs_error")
    )
    return report.orderBy("weighted_mape_pct", "category")


def accuracy_metrics(forecasts: DataFrame, fact: DataFrame, horizon: int) -> DataFrame:
    """Compute WAPE, MAPE, sMAPE, RMSE and bias per model, run and category, including zero-sales days."""
    pairs = pair_with_actuals(
        feeds.filter_within_horizon(forecasts, horizon),
        filter_scorable_actuals(fact, include_zero=True),
        "category",
    )
    return pairs.groupBy("model_name", "run_date", "category").agg(
        *alias_columns(
            n=metrics.count(),
            wape_pct=metrics.wape(),
            mape_pct=metrics.mape(),
            smape_pct=metrics.smape(),
            rmse=metrics.rmse(),
            bias=metrics.bias(),
        )
    )


def wape_by_horizon_step(
    forecasts: DataFrame, fact: DataFrame, horizon: int
) -> DataFrame:
    """Compute WAPE per model and horizon step, pooled across runs."""
    pairs = pair_with_actuals(
        feeds.filter_within_horizon(forecasts, horizon), filter_scorable_actuals(fact)
    )
    return pairs.groupBy("model_name", feeds.horizon_step().alias("step")).agg(
        *alias_columns(
            n=metrics.count(),
            total_actual=metrics.total_actual(),
            wape_pct=metrics.wape(),
        )
    )


def rolling_wape(
    forecasts: DataFrame, fact: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute daily and trailing-window WAPE per model, using the latest forecast as of each day."""
    latest_forecasts = feeds.get_latest_forecasts(
        forecasts.filter(F.col("run_date") <= F.col("sale_date"))
    )
    daily = (
        pair_with_actuals(latest_forecasts, filter_scorable_actuals(fact))
        .groupBy("model_name", "sale_date")
        .agg(
            *alias_columns(
                n_day=metrics.count(),
                abs_error=metrics.total_abs_error(),
                actual=metrics.total_actual(),
            )
        )
    )
    window = (
        Window.partitionBy("model_name")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "model_name",
        "sale_date",
        "n_day",
        metrics.percent(F.col("abs_error"), F.col("actual")).alias("wape_day"),
        F.sum("n_day").over(window).alias(f"n_{window_days}d"),
        metrics.percent(
            F.sum("abs_error").over(window), F.sum("actual").over(window)
        ).alias(f"wape_{window_days}d"),
    )


def rmsse_by_series(
    forecasts: DataFrame, fact: DataFrame, training: Period, holdout: Period
) -> DataFrame:
    """Compute RMSSE per model and series: holdout RMSE divided by the training RMSE of a lag-1 naive forecast."""
    prev_day_units = value_at_day_offset(F.col("units"), SERIES_KEY, -1)
    naive_baseline = (
        aggregate_daily_by_series(fact.filter(training.contains()))
        .withColumn("change", F.col("units") - prev_day_units)
        .groupBy(*SERIES_KEY)
        .agg(F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("naive_rmse"))
    )
    error = F.col("predicted") - F.col("units")
    return (
        forecasts.join(
            aggregate_daily(fact.filter(holdout.contains())), list(SERIES_DAY_KEY)
        )
        .groupBy("model_name", *SERIES_KEY)
        .agg(*alias_columns(n=F.count("*"), rmse=F.sqrt(F.avg(error * error))))
        .join(naive_baseline, list(SERIES_KEY), "left")
        .select(
            "model_name",
            *SERIES_KEY,
            "n",
            "rmse",
            "naive_rmse",
            F.try_divide("rmse", "naive_rmse").alias("rmsse"),
        )
    )


def series_bias(
    forecasts: DataFrame, fact: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Run a sign test on the daily errors of each model and series. Expects one forecast per day.

    A series is biased if its counts of over- and under-forecast days differ by more than
    ``z_threshold`` standard deviations, assuming both are equally likely. Counting days makes the test
    robust to a single outlier, and errors within half a unit are treated as ties.
    """
    error = F.col("predicted") - F.col("units")
    n_over = F.count_if(error > 0.5)
    n_under = F.count_if(error < -0.5)
    threshold = z_threshold * F.sqrt(n_over + n_under)
    bias = (
        F.when(n_over - n_under > threshold, "over")
        .when(n_under - n_over > threshold, "under")
        .otherwise("none")
    )
    agg_exprs = alias_columns(
        n_days=F.count("*"),
        n_over=n_over,
        n_under=n_under,
        mean_error=F.avg(error),
        bias=bias,
    )
    return (
        forecasts.join(aggregate_daily(fact), list(SERIES_DAY_KEY))
        .groupBy("model_name", *SERIES_KEY)
        .agg(*agg_exprs)
    )


def zero_demand_accuracy(
    forecasts: DataFrame, fact: DataFrame, holdout: Period, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for zero-sales days. Forecasts below ``threshold`` count as zero."""
    predicted_zero = F.col("predicted") < threshold
    actual_zero = F.col("actual") == 0
    true_zero = metrics.count(predicted_zero & actual_zero)
    pairs = pair_with_actuals(
        forecasts, filter_scorable_actuals(fact, holdout, include_zero=True), "category"
    )
    return pairs.groupBy("model_name", "category").agg(
        *alias_columns(
            true_zero=true_zero,
            false_zero=metrics.count(predicted_zero & ~actual_zero),
            missed_zero=metrics.count(~predicted_zero & actual_zero),
            true_sale=metrics.count(~predicted_zero & ~actual_zero),
            zero_precision=F.try_divide(true_zero, metrics.count(predicted_zero)),
            zero_recall=F.try_divide(true_zero, metrics.count(actual_zero)),
        )
    )


def series_coverage(forecasts: DataFrame, fact: DataFrame, horizon: int) -> DataFrame:
    """Count days with a forecast, sales or both per model, run and series, and label it scored, lost or missed."""
    run_key = ["model_name", "run_date"]
    run_calendar = (
        forecasts.select(*run_key)
        .distinct()
        .withColumn(
            "sale_date",
            F.explode(F.sequence("run_date", F.date_add("run_date", horizon - 1))),
        )
    )
    # Safe to broadcast: each model has at most one run per day, so the date range bounds the table size.
    actuals = repartition_by_series(
        filter_scorable_actuals(fact).select(*SERIES_DAY_KEY)
    ).join(F.broadcast(run_calendar), "sale_date")
    # Repartition because each sale fans out to every run that covers it, which would overload the few scan tasks.
    daily_flags = (
        repartition_by_series(
            forecasts.unionByName(
                actuals.withColumn("was_sold", F.lit(True)), allowMissingColumns=True
            )
        )
        .groupBy(*run_key, *SERIES_DAY_KEY)
        .agg(
            *alias_columns(
                was_forecast=F.count("predicted") > 0, was_sold=F.count("was_sold") > 0
            )
        )
    )
    count_exprs = alias_columns(
        n_forecast_days=F.count_if("was_forecast"),
        n_sold_days=F.count_if("was_sold"),
        n_scored_days=F.count_if(F.col("was_forecast") & F.col("was_sold")),
    )
    status = (
        F.when(F.col("n_scored_days") > 0, "scored")
        .when(F.col("n_forecast_days") > 0, "lost")
        .otherwise("missed")
    )
    return (
        daily_flags.groupBy(*run_key, *SERIES_KEY)
        .agg(*count_exprs)
        .withColumn("status", status)
    )


def forecast_coverage(forecasts: DataFrame, fact: DataFrame, horizon: int) -> DataFrame:
    """Count the series forecast, scored, lost (never scored) and missed (never forecast) per model and run."""
    status = F.col("status")
    count_exprs = alias_columns(
        n_series=F.count_if(status != "missed"),
        n_predictions=F.sum("n_forecast_days"),
        n_series_scored=F.count_if(status == "scored"),
        n_series_lost=F.count_if(status == "lost"),
        n_series_missed=F.count_if(status == "missed"),
    )
    return (
        series_coverage(forecasts, fact, horizon)
        .groupBy("model_name", "run_date")
        .agg(*count_exprs)
    )


def _series_errors(
    forecasts: DataFrame, fact: DataFrame, holdout: Period, min_volume: int
) -> DataFrame:
    return (
        pair_with_actuals(forecasts, filter_scorable_actuals(fact, holdout), "category")
        .groupBy(*SERIES_KEY, "category")
        .agg(
            *alias_columns(
                volume=metrics.total_actual(),
                wape=metrics.wape(),
                abs_error=metrics.total_abs_error(),
            )
        )
        .filter(F.col("volume") > min_volume)
    )


def worst_series(
    forecasts: DataFrame, fact: DataFrame, holdout: Period, min_volume: int, n: int = 5
) -> DataFrame:
    """Return the ``n`` series with the highest WAPE among those that sold more than ``min_volume``."""
    series_errors = _series_errors(forecasts, fact, holdout, min_volume).drop(
        "abs_error"
    )
    return rank_top_n(
        series_errors,
        [metrics.round_for_comparison(F.col("wape")).desc(), *SERIES_KEY],
        n,
    )


def problem_skus(
    forecasts: DataFrame,
    fact: DataFrame,
    holdout: Period,
    min_volume: int,
    wape_multiplier: float = 1.5,
) -> DataFrame:
    """Count the stores per SKU whose WAPE exceeds ``wape_multiplier`` times the pooled WAPE of all series.

    A SKU with high error in most of its stores indicates a systematic model problem rather than noise.
    """
    series_errors = _series_errors(forecasts, fact, holdout, min_volume)
    pooled_wape = metrics.percent(F.sum("abs_error"), F.sum("volume"))
    flagged = series_errors.withColumn(
        "is_poor",
        F.col("wape") > wape_multiplier * series_errors.agg(pooled_wape).scalar(),
    )
    n_stores = F.count("*")
    n_poor = F.count_if("is_poor")
    return flagged.groupBy("sku_id").agg(
        *alias_columns(
            n_stores=n_stores,
            n_poor=n_poor,
            volume=F.sum("volume"),
            wape=pooled_wape,
            is_systematic=(n_poor >= 2) & (2 * n_poor > n_stores),
        )
    )
