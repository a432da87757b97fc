"""Invariant checks for jobs with no exact expected output, verified by brute force against the input tables.

Each check takes the data directory and the job's output rows. Accuracy thresholds only apply when the sample is
large enough, and ``quality_checks_exercised`` records whether each one was applied.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.expected import expected_sql, with_shared_views
from tests.comparing import query_with_views, assert_same_rows, run_sql

SERIES_KEYS = ["store_id", "sku_id"]
CUTOFF = date(2024, 12, 31)
MIN_SAMPLE_ROWS = 1000
INVARIANT_CHECKS: dict[str, Callable[[str, pa.Table], None]] = {}
# Jobs whose checks include an accuracy threshold.
QUALITY_CHECKS = """adjust_step_changes forecast_arima arima_with_regressors arima_with_custom_holidays
    daily_forecast_weekly_retrain fit_quantile_model batch_predict quantile_models_by_segment feature_ablation
    feature_attribution forecast_by_roles predict_planned_days promotion_uplift benchmark_end_to_end demand_plan
    challenger_benchmark balanced_benchmark rolling_backtest hierarchy_top_down reconcile_mint reconcile_categories
    weekly_supply_quantiles""".split()
quality_checks_exercised: dict[str, bool] = {}

MODELLED_SERIES_SQL = """(
    SELECT store_id, sku_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS n_observed,
        min(units) < max(units) AS varies
    FROM daily
    WHERE year(sale_date) BETWEEN 2020 AND 2024 AND sku_id IN (SELECT sku_id FROM sku_ranking WHERE revenue_rank <= 200)
    GROUP BY ALL
)"""
FORECAST_DAYS_SQL = f"(SELECT store_id, sku_id, last_date + unnest(range(1, 29))::INT AS sale_date FROM {MODELLED_SERIES_SQL})"
TARGETS_SQL = """(
    SELECT store_id, sku_id, sale_date, avg(units_sold) AS units
    FROM covariate_rows WHERE year(sale_date) BETWEEN 2020 AND 2024 AND units_sold IS NOT NULL GROUP BY ALL
)"""


def _context_mean_sql(rows: str, end_date: str) -> str:
    return f"""(
        SELECT store_id, sku_id, avg(units_sold) AS usual FROM {rows}
        WHERE sale_date BETWEEN DATE '{end_date}' - 179 AND '{end_date}' AND units_sold IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT sale_date) >= 28
    )"""


PREDICTABLE_ROWS_SQL = f"(FROM holdout JOIN {_context_mean_sql('covariate_rows', '2024-12-31')} USING (store_id, sku_id))"
VALIDATION_ROWS_SQL = f"""(
    FROM {TARGETS_SQL} JOIN {_context_mean_sql('covariate_rows', '2024-12-03')} USING (store_id, sku_id)
    WHERE sale_date >= '2024-12-04'
)"""


def guarantee(
    check: Callable[[str, pa.Table], None],
) -> Callable[[str, pa.Table], None]:
    INVARIANT_CHECKS[check.__name__] = check
    return check


def _has_enough_rows(
    check_name: str, n_rows: int, min_rows: int = MIN_SAMPLE_ROWS
) -> bool:
    quality_checks_exercised[check_name] = (
        quality_checks_exercised.get(check_name, False) or n_rows >= min_rows
    )
    return n_rows >= min_rows


def _assert_columns_match_sql(data_dir: str, rows: pa.Table, sql: str) -> None:
    """Assert that ``rows`` matches the query result, comparing only the columns the query returns."""
    expected = run_sql(data_dir, with_shared_views(sql))
    assert_same_rows(rows.select(expected.column_names), expected)


def _to_finite_frame(rows: pa.Table) -> pd.DataFrame:
    df = rows.to_pandas()
    assert np.isfinite(df.select_dtypes(float)).all().all()
    return df


def _group_by_series(df: pd.DataFrame, order_by: str = "sale_date"):
    return df.sort_values(order_by).groupby(SERIES_KEYS)


@guarantee
def adjust_step_changes(data_dir, rows):
    _assert_columns_match_sql(
        data_dir, rows, "SELECT store_id, sku_id, sale_date, units FROM daily"
    )
    df, step_detected = _to_finite_frame(rows), []
    for _, series in _group_by_series(df):
        units, shifts = series.units.to_numpy(), series.level_shift.to_numpy()
        np.testing.assert_allclose(
            series.adjusted, units + shifts.sum() - shifts.cumsum(), atol=1e-9
        )
        assert all(gap.days >= 14 for gap in np.diff(series.sale_date[shifts != 0]))
        assert np.ptp(units) > 0 or not shifts.any()
        if len(units) >= 112:
            medians = np.median(sliding_window_view(units, 56), axis=1)
            for day, (before, after) in enumerate(zip(medians, medians[56:]), 56):
                if (
                    max(before, after) >= 2.5 * min(before, after)
                    and abs(after - before) >= 5
                ):
                    step_detected.append(
                        (shifts[day - 28 : day + 29] / (after - before) > 1 / 3).any()
                    )
    if _has_enough_rows("steps", len(step_detected), 100):
        assert np.mean(step_detected) >= 0.75
        assert (df.level_shift != 0).mean() < 0.005


@guarantee
def decompose_series(data_dir, rows):
    _assert_columns_match_sql(
        data_dir, rows, "SELECT store_id, sku_id, sale_date, units FROM gapless"
    )
    df = _to_finite_frame(rows)
    np.testing.assert_allclose(
        df.trend + df.weekly + df.yearly + df.remainder, df.units, atol=1e-7
    )
    for _, series in _group_by_series(df):
        dates = pd.to_datetime(series.sale_date).dt
        assert series.weekly.groupby(dates.weekday).nunique().max() == 1
        assert series.yearly.groupby(dates.dayofyear).nunique().max() == 1
        assert abs(series.weekly.iloc[:7].sum()) < 1e-9
        assert len(series) >= 14 or not series.weekly.any()
        assert len(series) >= 730 or not series.yearly.any()
        if series.units.nunique() == 1:
            assert (series.trend == series.units).all() and not series[
                ["weekly", "yearly", "remainder"]
            ].any().any()
        elif len(series) >= 365:
            assert (
                series.trend.diff().abs().sum() <= series.units.diff().abs().sum() / 4
            )
            assert series.remainder.groupby(
                dates.weekday
            ).mean().abs().max() <= 0.1 * series.units.std(ddof=0)


@guarantee
def fit_arima(data_dir, rows):
    _assert_columns_match_sql(
        data_dir, rows, f"SELECT * EXCLUDE (varies) FROM {MODELLED_SERIES_SQL}"
    )
    models = query_with_views(
        data_dir,
        f"SELECT result.*, varies FROM result JOIN {MODELLED_SERIES_SQL} USING (store_id, sku_id)",
        result=rows,
    )
    fitted = models[models.status == "fitted"]
    fallback = models[models.status == "fallback"]
    assert len(fitted) + len(fallback) == len(models)
    assert (
        np.isfinite(models.variance).all()
        and (models.variance >= 0).all()
        and models.has_drift.notna().all()
    )
    assert (
        np.isfinite(fitted.aic).all()
        and fitted.d.between(0, 2).all()
        and (fitted.p + fitted.q <= 5).all()
    )
    assert fallback[["p", "d", "q", "aic"]].isna().all().all()
    fittable = models[models.varies & (models.n_observed >= 100)]
    assert (fittable.status == "fitted").sum() >= 0.9 * len(fittable)


def _assert_beats_seasonal_naive(data_dir: str, forecasts: pa.Table) -> pd.DataFrame:
    eval_df = query_with_views(
        data_dir,
        """SELECT result.*, units_sold, coalesce(latest, 0) AS naive
        FROM result JOIN fact USING (store_id, sku_id, sale_date)
        LEFT JOIN (
            SELECT store_id, sku_id, dayofweek(sale_date) + 1 AS day_of_week, arg_max(units, sale_date) AS latest
            FROM daily WHERE year(sale_date) BETWEEN 2020 AND 2024 GROUP BY ALL
        ) USING (store_id, sku_id, day_of_week)
        WHERE sale_year = 2025 AND units_sold > 0""",
        result=forecasts,
    )
    if _has_enough_rows("last week", len(eval_df)):
        assert (eval_df.forecast_value - eval_df.units_sold).abs().sum() < (
            eval_df.naive - eval_df.units_sold
        ).abs().sum()
    return eval_df


def _with_sale_date(rows: pa.Table) -> pa.Table:
    return rows.append_column("sale_date", rows["forecast_timestamp"].cast(pa.date32()))


@guarantee
def forecast_arima(data_dir, rows):
    sql = "SELECT store_id, sku_id, sale_date::TIMESTAMP AS forecast_timestamp, 0.95::DOUBLE AS confidence_level"
    _assert_columns_match_sql(data_dir, rows, f"{sql} FROM {FORECAST_DAYS_SQL}")
    df = _to_finite_frame(rows)
    interval_cols = [
        "prediction_interval_lower_bound",
        "confidence_interval_lower_bound",
        "forecast_value",
        "confidence_interval_upper_bound",
        "prediction_interval_upper_bound",
    ]
    assert (np.diff(df[interval_cols], axis=1) >= 0).all()
    assert not (
        _group_by_series(df, "forecast_timestamp").standard_error.diff() < 0
    ).any()
    eval_df = _assert_beats_seasonal_naive(data_dir, _with_sale_date(rows))
    if _has_enough_rows("coverage", len(eval_df)):
        assert (
            0.8
            <= eval_df.units_sold.between(
                eval_df[interval_cols[0]], eval_df[interval_cols[-1]]
            ).mean()
            <= 0.999
        )


@guarantee
def forecast_intervals(data_dir, rows):
    sql = f"SELECT *, unnest([0.8, 0.95])::DOUBLE AS confidence_level FROM {FORECAST_DAYS_SQL}"
    _assert_columns_match_sql(data_dir, _with_sale_date(rows), sql)
    df = _to_finite_frame(rows)
    margin = (
        df.confidence_level.map({0.8: 1.281552, 0.95: 1.959964}) * df.standard_error
    )
    np.testing.assert_allclose(
        df.prediction_interval_upper_bound - df.forecast_value, margin, 1e-6, 1e-9
    )


@guarantee
def explain_arima_forecast(data_dir, rows):
    _assert_columns_match_sql(data_dir, rows, f"FROM {FORECAST_DAYS_SQL}")
    df = _to_finite_frame(rows)
    np.testing.assert_allclose(
        df.level + df.weekly + df.yearly + df.holiday_effect, df.forecast_value
    )
    assert not df.holiday_effect[df.holiday.isna()].any()


@guarantee
def auto_arima_order(data_dir, rows):
    order_grid_sql = "range(6) a(p) JOIN range(6) b(q) ON p + q <= 5"
    sql = f"SELECT store_id, sku_id, p, q FROM {MODELLED_SERIES_SQL} JOIN ({order_grid_sql}) ON n_observed >= 28"
    _assert_columns_match_sql(data_dir, rows, sql)
    df = query_with_views(
        data_dir,
        f"SELECT result.*, varies FROM result JOIN {MODELLED_SERIES_SQL} USING (store_id, sku_id)",
        result=rows,
    )
    np.testing.assert_allclose(df.aic, 2 * df.n_parameters - 2 * df.log_likelihood)
    assert (df.n_parameters > df.p + df.q).all() and df.d.between(0, 2).all()
    ranked = df.assign(size=df.p + df.q).sort_values(["aic", "size", "p"])
    assert (
        ranked.is_best
        == ((ranked.groupby(SERIES_KEYS).cumcount() == 0) & ranked.aic.notna())
    ).all()
    assert (df.groupby(SERIES_KEYS).d.nunique() == 1).all()
    assert df.is_best[df.varies].sum() >= 0.9 * df.varies.sum() / 21


@guarantee
def arima_diagnostics(data_dir, rows):
    sql = f"""SELECT if(grouping(category) = 1, 'OVERALL', category) AS category, count(*) AS n_series
        FROM {MODELLED_SERIES_SQL} JOIN skus USING (sku_id) GROUP BY ROLLUP (category) HAVING count(*) > 0"""
    _assert_columns_match_sql(data_dir, rows, sql)
    df = rows.to_pandas()
    assert (
        df.mean_aic.notna() == (df.n_fitted > 0)
    ).all() and df.drift_share.dropna().between(0, 1).all()
    assert df.n_fitted.sum() == 2 * df.n_fitted[df.category == "OVERALL"].sum()


@guarantee
def arima_with_regressors(data_dir, rows):
    sql = f"SELECT DISTINCT store_id, sku_id, sale_date FROM holdout JOIN {MODELLED_SERIES_SQL} USING (store_id, sku_id)"
    _assert_columns_match_sql(data_dir, rows, sql)
    df = _to_finite_frame(rows)
    assert df.forecast_value.between(df.lower_bound, df.upper_bound).all()
    has_promo_lift = query_with_views(
        data_dir,
        """SELECT avg(forecast_value) FILTER (promo_flag = 1)
            > 1.1 * avg(forecast_value) FILTER (promo_flag = 0) AS lifted
        FROM result JOIN holdout USING (store_id, sku_id, sale_date)
        JOIN (
            SELECT store_id, sku_id FROM daily WHERE year(sale_date) BETWEEN 2020 AND 2024
            GROUP BY ALL HAVING least(count(*) FILTER (on_promo), count(*) FILTER (NOT on_promo)) >= 14
        ) USING (store_id, sku_id)
        GROUP BY store_id, sku_id""",
        result=rows,
    ).lifted.dropna()
    assert (
        not _has_enough_rows("lifts", len(has_promo_lift), 50)
        or has_promo_lift.mean() >= 0.75
    )


@guarantee
def arima_with_custom_holidays(data_dir, rows):
    holiday_join_sql = f"""{FORECAST_DAYS_SQL} JOIN stores USING (store_id) LEFT JOIN custom_holidays c
        ON sale_date BETWEEN c.first_date AND c.last_date AND (c.region IS NULL OR c.region = stores.region)"""
    sql = f"SELECT store_id, sku_id, sale_date, count(DISTINCT holiday_name) AS n_events FROM {holiday_join_sql} GROUP BY ALL"
    _assert_columns_match_sql(data_dir, rows, sql)
    training_holidays_sql = f"""SELECT store_id, sku_id, holiday_name FROM {MODELLED_SERIES_SQL} m JOIN stores USING (store_id)
        JOIN custom_holidays c ON c.first_date <= m.last_date AND m.first_date <= c.last_date
            AND (c.region IS NULL OR c.region = stores.region)"""
    matched_days_sql = f"SELECT store_id, sku_id, sale_date FROM {holiday_join_sql} JOIN ({training_holidays_sql}) USING (store_id, sku_id, holiday_name)"
    unmatched_df = query_with_views(
        data_dir,
        f"FROM result ANTI JOIN ({matched_days_sql}) USING (store_id, sku_id, sale_date)",
        result=rows,
    )
    assert not unmatched_df.event_effect.any()
    df = _to_finite_frame(rows)
    assert (
        not _has_enough_rows("events", (df.n_events > 0).sum())
        or df.event_effect.sum() > 0
    )
    _assert_beats_seasonal_naive(data_dir, rows)


@guarantee
def daily_forecast_weekly_retrain(data_dir, rows):
    sql = """
        SELECT run_date, store_id, sku_id, run_date + unnest(range(28))::INT AS sale_date, model_date, last_seen_date
        FROM (
            SELECT run_date, store_id, sku_id, model_date, max(sale_date) AS last_seen_date
            FROM (
                SELECT DATE '2025-01-01' + i::INT AS run_date, DATE '2025-01-01' + (i // 7 * 7)::INT AS model_date
                FROM range(8) days(i)
            )
            JOIN fact ON sale_date < run_date AND loaded_at::DATE <= run_date
            WHERE units_sold IS NOT NULL AND sku_id IN (SELECT sku_id FROM sku_ranking WHERE revenue_rank <= 200)
            GROUP BY ALL
            HAVING bool_or(model_date - sale_date BETWEEN 1 AND 28 AND loaded_at::DATE <= model_date)
        )"""
    _assert_columns_match_sql(data_dir, rows, sql)
    _to_finite_frame(rows)
    _assert_beats_seasonal_naive(data_dir, rows)


@guarantee
def fit_quantile_model(data_dir, rows):
    sql = f"""SELECT unnest([0.1, 0.5, 0.9])::DOUBLE AS quantile_level, count(DISTINCT (store_id, sku_id)) AS n_series,
        count(*) AS n_days, (SELECT count(*) FROM {VALIDATION_ROWS_SQL}) AS n_validation FROM {TARGETS_SQL}"""
    _assert_columns_match_sql(data_dir, rows, sql)
    baseline_errors = query_with_views(
        data_dir, f"SELECT units - usual AS error FROM {VALIDATION_ROWS_SQL}"
    ).error
    for row in rows.to_pylist():
        quantile = row["quantile_level"]
        loss = row["validation_loss"]
        assert (loss is None) == baseline_errors.empty
        if _has_enough_rows("validation", len(baseline_errors)):
            assert (
                0
                < loss
                < np.maximum(
                    quantile * baseline_errors, (quantile - 1) * baseline_errors
                ).mean()
            )


def _assert_quantile_quality(eval_df: pd.DataFrame) -> None:
    assert (
        np.isfinite(eval_df[["p10", "p50", "p90"]]).all().all()
        and eval_df.p50.between(eval_df.p10, eval_df.p90).all()
    )
    eval_df = eval_df.dropna(subset="units_sold")
    if _has_enough_rows("quantiles", len(eval_df)):
        assert (eval_df.p50 - eval_df.units_sold).abs().sum() < (
            eval_df.usual - eval_df.units_sold
        ).abs().sum()
        assert 0.7 <= eval_df.units_sold.between(eval_df.p10, eval_df.p90).mean() <= 0.9


@guarantee
def batch_predict(data_dir, rows):
    sql = f"SELECT DISTINCT store_id || '_' || sku_id AS series_id, store_id, sku_id, sale_date FROM {PREDICTABLE_ROWS_SQL}"
    _assert_columns_match_sql(data_dir, rows, sql)
    for forecast in rows["predicted_units_sold"].to_pylist():
        assert forecast["quantile_values"] == [0.1, 0.5, 0.9]
        assert forecast["quantile_predictions"][1:-1] == [forecast["value"]]
    sql = f"""SELECT predicted_units_sold.quantile_predictions AS q, q[1] AS p10, q[2] AS p50, q[3] AS p90,
            units_sold, usual
        FROM result JOIN {PREDICTABLE_ROWS_SQL} USING (store_id, sku_id, sale_date)"""
    _assert_quantile_quality(query_with_views(data_dir, sql, result=rows))


@guarantee
def quantile_models_by_segment(data_dir, rows):
    eligible_rows_sql = f"(FROM holdout JOIN {_context_mean_sql('fact', '2024-12-31')} USING (store_id, sku_id))"
    segment_cols_sql = "unnest(['category', 'region']) AS segment_by, unnest([category, region]) AS segment"
    _assert_columns_match_sql(
        data_dir,
        rows,
        f"SELECT DISTINCT {segment_cols_sql}, store_id, sku_id, sale_date FROM {eligible_rows_sql}",
    )
    sql = f"SELECT result.*, units_sold, usual FROM result JOIN {eligible_rows_sql} USING (store_id, sku_id, sale_date)"
    for _, eval_df in query_with_views(data_dir, sql, result=rows).groupby(
        "segment_by"
    ):
        _assert_quantile_quality(eval_df)


@guarantee
def forecast_by_roles(data_dir, rows):
    panel_sql = """(SELECT store_id, category, sale_date, avg((promo_flag IS NOT DISTINCT FROM 1)::INT) AS promo_share,
        sum(net_revenue)::DOUBLE AS revenue
        FROM fact WHERE sale_date BETWEEN '2024-07-05' AND '2025-01-28' GROUP BY ALL)"""
    eligible_rows_sql = f"""(SELECT *, avg(revenue) FILTER (year(sale_date) = 2024) OVER series AS usual FROM {panel_sql}
        WINDOW series AS (PARTITION BY store_id, category)
        QUALIFY year(sale_date) = 2025 AND count(revenue) FILTER (year(sale_date) = 2024) OVER series >= 28)"""
    _assert_columns_match_sql(
        data_dir,
        rows,
        f"SELECT store_id, category, sale_date, promo_share FROM {eligible_rows_sql}",
    )
    sql = f"""SELECT result.*, revenue AS units_sold, usual FROM result JOIN {eligible_rows_sql} w USING (store_id, sale_date)
        WHERE result.category IS NOT DISTINCT FROM w.category"""
    _assert_quantile_quality(query_with_views(data_dir, sql, result=rows))


PLANNED_ROWS_SQL = """(
    SELECT store_id, sku_id, sale_date, promo_flag, price, coalesce(n, 0) AS n_context_days,
        if(n >= 28, 'ok', 'short_context') AS status
    FROM promo_plan SEMI JOIN stores USING (store_id) SEMI JOIN skus USING (sku_id)
    LEFT JOIN (
        SELECT store_id, sku_id, count(*) AS n FROM daily WHERE sale_date BETWEEN '2024-09-02' AND '2025-02-28'
        GROUP BY ALL
    ) USING (store_id, sku_id)
    WHERE planned_at < '2025-03-01' AND sale_date BETWEEN '2025-03-01' AND '2025-03-28'
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, sale_date ORDER BY planned_at DESC) = 1
)"""


@guarantee
def predict_planned_days(data_dir, rows):
    _assert_columns_match_sql(data_dir, rows, f"FROM {PLANNED_ROWS_SQL}")
    is_ok = pc.field("status") == "ok"
    predictions = _to_finite_frame(rows.filter(is_ok).select(["p10", "p50", "p90"]))
    assert predictions.p50.between(predictions.p10, predictions.p90).all()
    assert rows.filter(~is_ok).to_pandas()[["p10", "p50", "p90"]].isna().all().all()
    sql = """SELECT promo_flag, count(*) AS n, sum(p50) / sum(plain) AS ratio FROM result JOIN (
            SELECT store_id, sku_id, avg(units_sold) AS plain FROM fact
            WHERE sale_year = 2025 AND sale_month = 2 AND promo_flag = 0 AND units_sold IS NOT NULL GROUP BY ALL
        ) USING (store_id, sku_id) WHERE status = 'ok' AND promo_flag IN (0, 1) GROUP BY ALL"""
    for promo_flag, n_rows, ratio in query_with_views(
        data_dir, sql, result=rows
    ).itertuples(index=False):
        low, high = (1.3, 2.5) if promo_flag else (0.75, 1.25)
        assert (
            not _has_enough_rows(f"flag {promo_flag}", n_rows, 500)
            or low <= ratio <= high
        )


@guarantee
def promotion_uplift(data_dir, rows):
    promo_days_sql = f"SELECT store_id, sku_id, sale_date FROM {PLANNED_ROWS_SQL} WHERE status = 'ok' AND promo_flag = 1"
    _assert_columns_match_sql(data_dir, rows, promo_days_sql)
    df = _to_finite_frame(rows)
    assert (df[["units_with", "units_without"]] >= 0).all().all()
    np.testing.assert_allclose(df.uplift, df.units_with - df.units_without)
    if _has_enough_rows("lift", len(df), 500):
        historical_df = run_sql(data_dir, expected_sql()["promo_lift"]).to_pandas()
        predicted_lift = df.units_with.sum() / df.units_without.sum()
        assert (
            abs(
                predicted_lift
                / (historical_df.promo_units.sum() / historical_df.baseline_units.sum())
                - 1
            )
            <= 0.25
        )


@guarantee
def weekly_supply_quantiles(data_dir, rows):
    daily_forecasts_sql = f"""(SELECT *, sale_date - ((sale_date - run_date) % 7)::INT AS week_start
        FROM ({expected_sql()["repair_quantile_crossing"]}) WHERE sale_date - run_date BETWEEN 0 AND 27)"""
    week_keys = "run_date, store_id, sku_id, week_start"
    _assert_columns_match_sql(
        data_dir,
        rows,
        f"SELECT {week_keys}, count(*) AS n_days FROM {daily_forecasts_sql} GROUP BY ALL",
    )
    df = _to_finite_frame(rows)
    assert (df.p10 >= 0).all() and df.p50.between(df.p10, df.p90).all()
    sql = f"""FROM result JOIN (
            SELECT {week_keys}, count(*) AS n_days, sum(units) AS total
            FROM {daily_forecasts_sql} JOIN daily USING (store_id, sku_id, sale_date) GROUP BY ALL
        ) USING ({week_keys}, n_days) WHERE run_date > (SELECT min(run_date) FROM tft_feed)"""
    weekly_df = query_with_views(data_dir, sql, result=rows)
    if _has_enough_rows("coverage", len(weekly_df), 2000):
        for quantile_col, low, high in (
            ("p10", 0.75, 0.95),
            ("p50", 0.35, 0.65),
            ("p90", 0.05, 0.15),
        ):
            assert low <= (weekly_df.total > weekly_df[quantile_col]).mean() <= high


@guarantee
def refit_corrected_series(data_dir, rows):
    def build_daily_units_sql(sales_table: str) -> str:
        return f"""(SELECT store_id, sku_id, sale_date, avg(units_sold) AS units
            FROM {sales_table} SEMI JOIN stores USING (store_id)
            WHERE year(sale_date) BETWEEN 2020 AND 2024 AND units_sold IS NOT NULL
                AND sku_id IN (SELECT sku_id FROM sku_ranking WHERE revenue_rank <= 200) GROUP BY ALL)"""

    corrected_sql = build_daily_units_sql(
        f"({expected_sql()['merge_sales_corrections']})"
    )
    sql = f"""SELECT store_id, sku_id, count(*) FILTER (a.units IS DISTINCT FROM b.units) AS n_changed_days,
            count(b.units) AS n_observed, max(b.sale_date) AS last_date,
            CASE WHEN count(a.units) = 0 THEN 'added' WHEN n_observed = 0 THEN 'dropped'
                WHEN n_changed_days > 0 THEN 'refitted' ELSE 'kept' END AS action
        FROM {build_daily_units_sql("fact")} a FULL JOIN {corrected_sql} b USING (store_id, sku_id, sale_date) GROUP BY store_id, sku_id"""
    _assert_columns_match_sql(data_dir, rows, sql)
    df = rows.to_pandas()
    assert (df.status.isna() == (df.action == "dropped")).all()


@guarantee
def model_search(data_dir, rows):
    _assert_columns_match_sql(
        data_dir,
        rows,
        f"SELECT unnest(range(1, 5)) AS trial, count(*) AS n_validation FROM {VALIDATION_ROWS_SQL}",
    )
    trials = rows.to_pandas().sort_values(["validation_loss", "trial"])
    assert trials.candidate.nunique() == 4 and list(trials.is_best) == [
        True,
        False,
        False,
        False,
    ]
    assert ((trials.validation_loss >= 0) == (trials.n_validation > 0)).all()


@guarantee
def feature_ablation(data_dir, rows):
    ablated_features = [
        "none",
        "promo_flag",
        "price",
        "weather_temp_f",
        "is_holiday",
        "is_weekend",
        "day_of_week",
        "sale_month",
    ]
    sql = f"""SELECT unnest({ablated_features}) AS left_out, count(*) AS n, sum(units_sold)::BIGINT AS total_actual
        FROM {PREDICTABLE_ROWS_SQL} WHERE units_sold > 0"""
    _assert_columns_match_sql(data_dir, rows, sql)
    df = rows.to_pandas().set_index("left_out")
    if not df.n["none"]:
        assert df.drop(columns="n").isna().all().all()
        return
    np.testing.assert_allclose(
        df.delta_pp, df.wape_pct - df.wape_pct["none"], atol=1e-9
    )
    assert df.delta_pp.between(df.delta_low, df.delta_high).all()
    assert not df.loc["none", "delta_pp":].any()
    assert (
        not _has_enough_rows("promotion", df.n["none"]) or df.delta_pp["promo_flag"] > 0
    )


@guarantee
def feature_attribution(data_dir, rows):
    sql = "SELECT store_id, sku_id, sale_date, count(*) FILTER (promo_flag = 1) > 0 AS on_promo"
    _assert_columns_match_sql(
        data_dir, rows, f"{sql} FROM {PREDICTABLE_ROWS_SQL} GROUP BY ALL"
    )
    df = _to_finite_frame(rows)
    np.testing.assert_allclose(
        df.loc[:, "base_value":].sum(axis=1), df.forecast, atol=1e-6
    )
    assert not df.from_promo[~df.on_promo].any()
    promo_attribution = df.from_promo + df.from_price
    if _has_enough_rows("promotion", df.on_promo.sum(), 300):
        assert (
            promo_attribution[df.on_promo].mean()
            > promo_attribution[~df.on_promo].mean()
        )


@guarantee
def univariate_branch_end_to_end(data_dir, rows):
    sql = f"""SELECT if(grouping(category) = 1, 'OVERALL', category) AS category,
            nullif(count(DISTINCT (store_id, sku_id)), 0) AS n_series, nullif(count(*), 0) AS n_predictions,
            sum(units_sold)::BIGINT AS total_actual
        FROM holdout JOIN {FORECAST_DAYS_SQL} USING (store_id, sku_id, sale_date)
        WHERE units_sold > 0 GROUP BY ROLLUP (category)"""
    _assert_columns_match_sql(data_dir, rows, sql)
    assert rows.to_pandas().weighted_mape_pct.dropna().is_monotonic_increasing


@guarantee
def benchmark_end_to_end(data_dir, rows):
    sql = f"""SELECT model_name, if(grouping(category) = 1, 'OVERALL', category) AS category, count(*) AS n,
            sum(units_sold)::BIGINT AS total_actual
        FROM (
            SELECT 'TFT' AS model_name, * FROM {PREDICTABLE_ROWS_SQL}
            UNION ALL
            SELECT 'ARIMA', * FROM {PREDICTABLE_ROWS_SQL} SEMI JOIN {FORECAST_DAYS_SQL} USING (store_id, sku_id, sale_date)
        )
        WHERE units_sold > 0 GROUP BY model_name, ROLLUP (category)"""
    _assert_columns_match_sql(data_dir, rows, sql)
    overall = (
        _to_finite_frame(rows).query("category == 'OVERALL'").set_index("model_name")
    )
    if _has_enough_rows("lead", overall.n.min()):
        assert overall.weighted_mape_pct["TFT"] < overall.weighted_mape_pct["ARIMA"]


def _comparison_baseline_sql(
    cutoff: date, sku_partition: str, n_skus: int, as_loaded: bool = False
) -> str:
    """Build SQL for the row count and 28-day trailing mean WAPE on a model comparison's evaluation set."""
    history_sql = "fact"
    last_year_sql = "FROM fact WHERE sale_year = 2024"
    if as_loaded:
        history_sql = f"(FROM fact WHERE loaded_at::DATE <= DATE '{cutoff}' + 1)"
        last_year_sql = (
            f"FROM {history_sql} WHERE DATE '{cutoff}' - sale_date BETWEEN 0 AND 364"
        )
    top_series_sql = f"""(
        FROM fact
        WHERE store_id IN (SELECT store_id {last_year_sql} GROUP BY 1 ORDER BY sum(net_revenue) DESC NULLS LAST, 1 LIMIT 30)
            AND sku_id IN (
                SELECT sku_id {last_year_sql} GROUP BY sku_id, category
                QUALIFY row_number() OVER ({sku_partition} ORDER BY sum(net_revenue) DESC NULLS LAST, sku_id)
                    <= {n_skus}
            )
    )"""
    return f"""SELECT DATE '{cutoff}' AS cutoff, if(grouping(category) = 1, 'OVERALL', category) AS category,
            count(*) AS n, 100 * sum(abs(recent - units_sold)) / sum(units_sold) AS wape_pct
        FROM {top_series_sql} SEMI JOIN {_context_mean_sql(history_sql, str(cutoff))} USING (store_id, sku_id)
        JOIN (
            SELECT store_id, sku_id, avg(units_sold) AS recent FROM {history_sql}
            WHERE DATE '{cutoff}' - sale_date BETWEEN 0 AND 27 AND units_sold IS NOT NULL GROUP BY ALL
        ) USING (store_id, sku_id)
        WHERE sale_date - DATE '{cutoff}' BETWEEN 1 AND 28 AND units_sold > 0
        GROUP BY ROLLUP (category) HAVING count(*) > 0"""


def _assert_valid_model_comparison(
    data_dir: str, rows: pa.Table, baseline_sql: str, n_models: int
) -> None:
    group_cols = [name for name in ("cutoff", "category") if name in rows.column_names]
    baseline = rows.filter(pc.field("model_name") == "MEAN28")
    _assert_columns_match_sql(
        data_dir,
        baseline,
        f"SELECT {', '.join(group_cols)}, n, wape_pct FROM ({baseline_sql})",
    )
    for _, ranked in (
        _to_finite_frame(rows).sort_values("wape_pct").groupby(group_cols, dropna=False)
    ):
        assert (
            ranked.model_name.nunique() == len(ranked) == n_models
            and ranked.n.nunique() == 1
        )
        assert ranked.place.is_monotonic_increasing and ranked.place.iloc[0] == 1
        if _has_enough_rows("lead", ranked.n.iloc[0]):
            wape_by_model = ranked.set_index("model_name").wape_pct
            assert wape_by_model["QUANTILE"] < min(
                wape_by_model["ARIMA"], wape_by_model["MEAN28"]
            )
            assert wape_by_model.get("ARIMA_REGRESSORS", 0) < wape_by_model["ARIMA"]


@guarantee
def demand_plan(data_dir, rows):
    sql = f"""SELECT store_id, sku_id, DATE '2025-01-01' + unnest(range(28))::INT AS sale_date,
            CASE WHEN usual IS NOT NULL THEN 'QUANTILE' WHEN last_date >= '2024-12-04' THEN 'ARIMA' ELSE 'PEERS'
            END AS source
        FROM (
            SELECT store_id, sku_id FROM daily WHERE sale_date BETWEEN '2024-12-04' AND '2024-12-31'
            UNION
            SELECT store_id, sku_id FROM promo_plan JOIN stores USING (store_id) JOIN skus USING (sku_id)
            WHERE planned_at < '2025-01-01' AND sale_date BETWEEN '2025-01-01' AND '2025-01-28'
        )
        LEFT JOIN {_context_mean_sql('covariate_rows', '2024-12-31')} USING (store_id, sku_id)
        LEFT JOIN {MODELLED_SERIES_SQL} USING (store_id, sku_id)"""
    _assert_columns_match_sql(data_dir, rows, sql)
    assert (_to_finite_frame(rows).predicted >= 0).all()
    sql = """SELECT source, count(*) AS n, sum(abs(predicted - units_sold) - abs(usual - units_sold)) AS excess
        FROM result JOIN holdout USING (store_id, sku_id, sale_date)
        JOIN (
            SELECT store_id, sku_id, avg(units) AS usual FROM daily
            WHERE sale_date BETWEEN '2024-12-04' AND '2024-12-31' GROUP BY ALL
        ) USING (store_id, sku_id)
        WHERE units_sold > 0 GROUP BY source"""
    for row in query_with_views(data_dir, sql, result=rows).itertuples():
        assert not _has_enough_rows(row.source, row.n) or row.excess < 0


@guarantee
def challenger_benchmark(data_dir, rows):
    _assert_valid_model_comparison(
        data_dir, rows, _comparison_baseline_sql(CUTOFF, "", 100), 5
    )


@guarantee
def balanced_benchmark(data_dir, rows):
    _assert_valid_model_comparison(
        data_dir, rows, _comparison_baseline_sql(CUTOFF, "PARTITION BY category", 15), 3
    )


@guarantee
def rolling_backtest(data_dir, rows):
    fold_queries = (
        _comparison_baseline_sql(CUTOFF - timedelta(28 * fold), "", 100, as_loaded=True)
        for fold in range(3)
    )
    _assert_valid_model_comparison(data_dir, rows, " UNION ALL ".join(fold_queries), 3)


ACTIVE_SERIES_SQL = """(
    SELECT store_id, sku_id, region, category,
        sum(units_sold) / sum(sum(units_sold)) OVER (PARTITION BY region, category) AS series_share,
        DATE '2025-01-01' + unnest(range(28))::INT AS sale_date
    FROM fact WHERE fact.sale_date BETWEEN '2024-12-04' AND '2024-12-31'
    GROUP BY store_id, sku_id, region, category HAVING sum(units_sold) > 0
)"""


@guarantee
def hierarchy_top_down(data_dir, rows):
    _assert_columns_match_sql(data_dir, rows, f"FROM {ACTIVE_SERIES_SQL}")
    df = _to_finite_frame(rows)
    groups = df.groupby(["region", "category", "sale_date"], dropna=False)
    assert (groups.group_forecast.nunique() == 1).all() and (
        df.group_forecast >= 0
    ).all()
    np.testing.assert_allclose(df.forecast, df.series_share * df.group_forecast)
    if _has_enough_rows("total", len(df), 100 * 28):
        sql = f"SELECT sum(units_sold)::DOUBLE AS units FROM holdout JOIN {ACTIVE_SERIES_SQL} USING (store_id, sku_id, sale_date)"
        assert (
            abs(df.forecast.sum() / query_with_views(data_dir, sql).units[0] - 1) < 0.25
        )


def build_summing_matrix(nodes: pd.DataFrame) -> np.ndarray:
    """Build the summing matrix for one day's hierarchy, with a row per node and a column per bottom-level series."""
    level = nodes.node_level.to_numpy()[:, None]
    is_series = level[:, 0] == "series"

    def match_on(column: str) -> np.ndarray:
        codes = pd.factorize(nodes[column])[0]
        return codes[:, None] == codes[is_series]

    membership = (
        np.eye(len(nodes), dtype=bool)[:, is_series]
        | (level == "total")
        | (level == "region") & match_on("region")
    )
    if "category" in nodes:
        membership |= (
            (level == "store_category") & match_on("store_id") & match_on("category")
        )
        membership |= (
            (level == "region_category") & match_on("region") & match_on("category")
        )
    return membership.astype(float)


def _hierarchy_rollup_sql(series_sql: str, aggregate_sql: str = "") -> str:
    return f"""SELECT sale_date,
            CASE grouping(region, store_id) WHEN 0 THEN 'series' WHEN 1 THEN 'region' ELSE 'total' END AS node_level,
            region, store_id, sku_id {aggregate_sql}
        FROM {series_sql} GROUP BY sale_date, ROLLUP (region, (store_id, sku_id))"""


@guarantee
def reconcile_ols(data_dir, rows):
    series_sql = """(
        SELECT f.*, region, (
            SELECT coalesce(sum(units_sold), 0) / 4 FROM fact
            WHERE (fact.store_id, fact.sku_id) = (f.store_id, f.sku_id) AND (f.sale_date - fact.sale_date) % 7 = 0
                AND fact.sale_date BETWEEN '2024-12-04' AND '2024-12-31'
        ) AS usual
        FROM holdout_forecasts f JOIN stores USING (store_id) JOIN skus USING (sku_id) WHERE model_name = 'ARIMA'
    )"""
    base_forecast_sql = (
        ", if(grouping(store_id) = 0, sum(predicted), sum(usual)) AS base_forecast"
    )
    _assert_columns_match_sql(
        data_dir, rows, _hierarchy_rollup_sql(series_sql, base_forecast_sql)
    )
    for _, nodes in _to_finite_frame(rows).groupby("sale_date"):
        summing_matrix = build_summing_matrix(nodes)
        ols_projection = summing_matrix @ np.linalg.solve(
            summing_matrix.T @ summing_matrix, summing_matrix.T @ nodes.base_forecast
        )
        np.testing.assert_allclose(nodes.reconciled, ols_projection, atol=1e-6)


def _assert_coherent_and_beats_baseline(data_dir: str, rows: pa.Table) -> None:
    for _, nodes in _to_finite_frame(rows).groupby("sale_date"):
        bottom_forecasts = nodes.reconciled[nodes.node_level == "series"]
        np.testing.assert_allclose(
            build_summing_matrix(nodes) @ bottom_forecasts, nodes.reconciled, atol=1e-6
        )
    _assert_beats_seasonal_naive(
        data_dir, rows.rename_columns({"reconciled": "forecast_value"})
    )


@guarantee
def reconcile_mint(data_dir, rows):
    _assert_columns_match_sql(data_dir, rows, _hierarchy_rollup_sql(ACTIVE_SERIES_SQL))
    _assert_coherent_and_beats_baseline(data_dir, rows)


@guarantee
def reconcile_categories(data_dir, rows):
    sql = f"""SELECT sale_date,
            CASE grouping(category, store_id, sku_id)
                WHEN 0 THEN 'series' WHEN 1 THEN 'store_category' WHEN 3 THEN 'region_category' ELSE 'total'
            END AS node_level,
            region, category, store_id, sku_id
        FROM {ACTIVE_SERIES_SQL} GROUP BY sale_date, ROLLUP ((region, category), store_id, sku_id)"""
    _assert_columns_match_sql(data_dir, rows, sql)
    _assert_coherent_and_beats_baseline(data_dir, rows)


@guarantee
def wape_gap_confidence(data_dir, rows):
    series_totals_sql = """(SELECT category, 100 * sum(tft_error - arima_error) AS gap, sum(units_sold)::DOUBLE AS volume
        FROM head_to_head GROUP BY category, store_id, sku_id)"""
    sql = f"SELECT category, count(*) AS n_series, sum(gap) / sum(volume) AS delta_pp FROM {series_totals_sql} GROUP BY ALL"
    _assert_columns_match_sql(data_dir, rows, sql)
    totals_df = query_with_views(data_dir, f"FROM {series_totals_sql} ORDER BY ALL")
    for row in rows.to_pylist():
        if row["n_series"] < 10:
            assert row["delta_low"] is None and row["delta_high"] is None
            continue
        category_df = totals_df[totals_df.category.isin([row["category"]])]
        bootstrap_idx = np.random.default_rng(0).integers(
            len(category_df), size=(20_000, len(category_df))
        )
        bounds = np.percentile(
            category_df.gap.to_numpy()[bootstrap_idx].sum(1)
            / category_df.volume.to_numpy()[bootstrap_idx].sum(1),
            [2.5, 97.5],
        )
        np.testing.assert_allclose(
            [row["delta_low"], row["delta_high"]], bounds, atol=0.15 * np.ptp(bounds)
        )


@guarantee
def multiplicative_demand_factors(data_dir, rows):
    factor_levels_sql = """(
        SELECT line, units_sold, unnest(['store', 'sku', 'weekday', 'month', 'promo']) AS factor,
            unnest([store_id, sku_id, day_of_week::TEXT, sale_month::TEXT, if(promo_flag = 1, '1', '0')]) AS member
        FROM (SELECT row_number() OVER () AS line, * FROM fact WHERE units_sold >= 0)
    )"""
    sql = f"""SELECT factor, member, count(*) AS n_rows, sum(units_sold)::BIGINT AS actual_units,
            sum(fitted) AS fitted_units, multiplier
        FROM (SELECT *, product(multiplier) OVER (PARTITION BY line) AS fitted
            FROM {factor_levels_sql} LEFT JOIN result USING (factor, member))
        GROUP BY ALL"""
    assert_same_rows(rows, run_sql(data_dir, with_shared_views(sql), result=rows))
    df = _to_finite_frame(rows)
    np.testing.assert_allclose(df.fitted_units, df.actual_units, rtol=0.02)
    assert ((df.multiplier > 0) == (df.actual_units > 0)).all() and (
        df.multiplier >= 0
    ).all()


@guarantee
def approx_series_counts(data_dir, rows):
    exact_counts_sql = """(
        SELECT ['month_category', 'month', 'category', 'total'][1 + grouping(month_start, category)] AS grain,
            month_start, category, count(*) AS n_rows, count(DISTINCT (store_id, sku_id)) AS n_series
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM fact WHERE units_sold > 0)
        GROUP BY CUBE (month_start, category) HAVING count(*) > 0
    )"""
    _assert_columns_match_sql(
        data_dir, rows, f"SELECT * EXCLUDE (n_series) FROM {exact_counts_sql}"
    )
    joined_df = rows.to_pandas().merge(
        query_with_views(data_dir, f"FROM {exact_counts_sql}")
    )
    abs_error = (joined_df.approx_series - joined_df.n_series).abs()
    assert (
        len(joined_df) == rows.num_rows
        and (abs_error <= np.maximum(0.1 * joined_df.n_series, 3)).all()
    )
    assert (abs_error > np.maximum(0.05 * joined_df.n_series, 2)).sum() <= 0.01 * len(
        joined_df
    )


@guarantee
def approx_demand_quantiles(data_dir, rows):
    sales_sql = "(SELECT *, promo_flag IS NOT DISTINCT FROM 1 AS on_promo FROM fact WHERE units_sold IS NOT NULL)"
    _assert_columns_match_sql(
        data_dir,
        rows,
        f"SELECT sku_id, on_promo, count(*) AS n_rows FROM {sales_sql} GROUP BY ALL",
    )
    ranks = query_with_views(
        data_dir,
        f"""SELECT q::DOUBLE AS q, avg((units_sold < estimate)::INT) AS below,
            avg((units_sold <= estimate)::INT) AS through
        FROM (SELECT *, unnest([0.1, 0.5, 0.9]) AS q, unnest([p10, p50, p90]) AS estimate FROM result)
        JOIN {sales_sql} USING (sku_id, on_promo) GROUP BY sku_id, on_promo, q""",
        result=rows,
    )
    assert (
        (ranks.below <= ranks.q + 0.01)
        & (ranks.through >= ranks.q - 0.01)
        & (ranks.through > ranks.below)
    ).all()
