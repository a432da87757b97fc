"""Specs of all tables that the jobs write, with their descriptions and storage layouts."""

from shelfcast.settings import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.warehouse import TableSpec

# Options for tables that retain every version, readable by label, and for unbounded streaming append tables.
_KEEP_ALL_VERSIONS = {"kept_versions": None}
_STREAMING_OPTIONS = {"max_pieces": 16}


def _sale_date_spec(name: str, description: str, **options) -> TableSpec:
    return TableSpec(
        name,
        description,
        partition_by="sale_date",
        cluster_by=SERIES_DAY_KEY,
        **options
    )


def _sales_spec(name: str, description: str, **options) -> TableSpec:
    return _sale_date_spec(name, description, keeps_repeats=True, **options)


def _fact_spec(name: str, description: str, **options) -> TableSpec:
    return _sales_spec(name, description, has_attributes=True, **options)


def _stream_history_spec(name: str, description: str) -> TableSpec:
    """Build a streaming history spec, sorted by date first because each micro-batch looks up only a few days."""
    return TableSpec(
        name,
        description,
        partition_by="sale_date",
        cluster_by=("sale_date", *SERIES_KEY),
        **_STREAMING_OPTIONS
    )


def _run_date_spec(name: str, description: str, **options) -> TableSpec:
    return TableSpec(
        name,
        description,
        partition_by="run_date",
        cluster_by=SERIES_DAY_KEY,
        date_grain="day",
        **options
    )


def _request_spec(name: str, description: str) -> TableSpec:
    return TableSpec(
        name, description, "sale_date", ("series_id", "sale_date"), keeps_repeats=True
    )


# Raw and curated data.
RAW_SALES = TableSpec("raw/sales_facts_raw", "Daily sales as delivered")
RAW_STORES = TableSpec("raw/stores", "Stores as delivered")
RAW_SKUS = TableSpec("raw/skus", "SKUs as delivered")
SALES_FACT = _fact_spec(
    "curated/sales_fact",
    "Daily sales with calendar columns and store and SKU attributes",
)
INCREMENTAL_FACT = _fact_spec(
    "curated/incremental_fact",
    "The sales fact, grown load by load",
    **_KEEP_ALL_VERSIONS
)
ACCEPTED_SALES = _sale_date_spec(
    "curated/accepted_sales", "The one accepted sales row per store, SKU and day"
)
QUARANTINED_SALES = TableSpec(
    "curated/quarantined_sales", "Every other sales row, with its outcome"
)
CORRECTED_SALES = _sales_spec(
    "curated/corrected_sales", "Daily sales with back-office corrections folded in"
)
PENDING_CHANGES = TableSpec(
    "curated/pending_changes", "Winning corrections that are still to be folded in"
)
PUBLICATIONS = TableSpec(
    "curated/publications",
    "Size and dates of the tables of each published edition",
    **_KEEP_ALL_VERSIONS
)

# Model inputs.
TOP_SKUS = TableSpec(
    "training/top_skus", "The SKUs with the best revenue ranks, ties included"
)
BALANCED_SERIES = TableSpec(
    "training/balanced_series", "Each category's best SKUs in the best stores"
)
UNIVARIATE_TRAINING = _sales_spec(
    "training/univariate", "Daily units of the top SKUs in all stores"
)
COVARIATE_TRAINING = _sales_spec(
    "training/covariate", "Sales with covariates for the top stores and SKUs"
)
CORRECTED_TRAINING = _sales_spec(
    "training/corrected_univariate", "The univariate training set, with corrections"
)
PREDICTION_REQUEST = _request_spec(
    "training/prediction_request",
    "Context and days to forecast for every trained series",
)
PLANNED_REQUEST = _request_spec(
    "training/planned_request", "Context and planned days that have no sales yet"
)

# Models.
FEATURE_SCALINGS = TableSpec(
    "models/feature_scalings", "Training mean and deviation of each numeric feature"
)
FEATURE_CODES = TableSpec(
    "models/feature_codes",
    "Training code of each category value",
    cluster_by=("feature",),
)
ARIMA_MODELS = TableSpec("models/arima", "One ARIMA model per series")
CORRECTED_ARIMA_MODELS = TableSpec(
    "models/corrected_arima", "One ARIMA model per series of the corrected set"
)
ARIMA_REGRESSOR_MODELS = TableSpec(
    "models/arima_with_regressors", "Per-series models that use covariates"
)
ARIMA_EVENT_MODELS = TableSpec(
    "models/arima_with_events", "Per-series models that know the chain's events"
)
WEEKLY_ARIMA_MODELS = TableSpec(
    "models/weekly_arima",
    "Each week's per-series models",
    "model_date",
    SERIES_KEY,
    date_grain="day",
    **_KEEP_ALL_VERSIONS
)
QUANTILE_MODEL = TableSpec(
    "models/quantile", "The quantile model across all selected series"
)
SEARCHED_QUANTILE_MODEL = TableSpec(
    "models/searched_quantile", "The winner of the latest model search"
)
SEGMENT_MODELS = TableSpec(
    "models/quantile_by_segment", "One quantile model per segment, each under its name"
)
CHAIN_QUANTILE_MODEL = TableSpec(
    "models/chain_quantile", "The quantile model across every series of the chain"
)
REVENUE_MODEL = TableSpec(
    "models/revenue_quantile", "The quantile model of revenue per store and category"
)

# Forecasts produced by this library's models.
ARIMA_FORECAST = TableSpec(
    "forecasts/arima",
    "The published per-series forecast",
    "forecast_timestamp",
    (*SERIES_KEY, "forecast_timestamp"),
)
DAILY_FORECASTS = _run_date_spec(
    "forecasts/daily_runs", "Each day's per-series forecast run", **_KEEP_ALL_VERSIONS
)
QUANTILE_FORECAST = _sale_date_spec(
    "forecasts/quantile",
    "Quantile forecasts, one labelled write per run",
    **_KEEP_ALL_VERSIONS
)
PLANNED_FORECAST = _sale_date_spec(
    "forecasts/planned",
    "Forecasts of planned days, one write per run",
    **_KEEP_ALL_VERSIONS
)
QUANTILE_RUNS = TableSpec(
    "forecasts/quantile_runs",
    "Successful and failed series of each run",
    **_KEEP_ALL_VERSIONS
)
COLD_START_FORECAST = _sale_date_spec(
    "forecasts/cold_start", "Forecasts from peers, for series with too little context"
)
DEMAND_PLAN = _sale_date_spec(
    "forecasts/demand_plan",
    "One forecast for every series, from its best available source",
)

# Forecast feeds from external services.
FEED_FORECASTS = _run_date_spec("feeds/forecasts", "Both feeds in one typed table")
REJECTED_ARIMA_ROWS = TableSpec(
    "feeds/rejected_arima_rows", "Unusable per-series feed rows, with a reason"
)
REJECTED_TFT_ROWS = TableSpec(
    "feeds/rejected_tft_rows", "Unusable quantile feed rows, with a reason"
)
REPAIRED_QUANTILES = _run_date_spec(
    "feeds/repaired_quantiles", "Delivered quantiles, typed and in order"
)
PREDICTION_RUNS = _run_date_spec(
    "feeds/prediction_runs", "Every delivered quantile run"
)
CURRENT_FORECAST = _sale_date_spec(
    "feeds/current_forecast", "The newest forecast per model, series and day"
)
BLENDED_FORECASTS = _run_date_spec(
    "feeds/blended_forecasts", "Both models' forecasts, weighted by their recent record"
)
CALIBRATED_INTERVALS = _run_date_spec(
    "feeds/calibrated_intervals",
    "Intervals stretched to the coverage that they promise",
)

# Tables maintained by the streaming jobs.
LIVE_FACT = _fact_spec(
    "live/sales_fact",
    "The sales fact, appended to as sales arrive",
    **_STREAMING_OPTIONS
)
SALES_VERSIONS = _stream_history_spec(
    "live/sales_versions", "The recent versions of each series and day"
)
DAILY_DEMAND = TableSpec(
    "live/daily_demand",
    "Demand per day, region and category",
    "sale_date",
    ("sale_date",),
)
WEEKLY_TOTALS = TableSpec(
    "live/weekly_totals",
    "On-time and late units per week and SKU",
    "week_start",
    ("sku_id",),
)
LATE_SALES = TableSpec(
    "live/late_sales",
    "Sales rows that missed their week's deadline",
    **_STREAMING_OPTIONS
)
WINNING_CORRECTIONS = _sale_date_spec(
    "live/winning_corrections", "The winning correction per series and day"
)
SEEN_CORRECTIONS = _stream_history_spec(
    "live/seen_corrections", "Distinct corrections, to recognize repeats"
)
SEEN_SALES = _sale_date_spec(
    "live/seen_sales",
    "Positive sales, kept for forecasts that arrive later",
    **_STREAMING_OPTIONS
)
SEEN_FORECASTS = _sale_date_spec(
    "live/seen_forecasts",
    "Forecasts, kept for sales that arrive later",
    **_STREAMING_OPTIONS
)
LIVE_ACCURACY = TableSpec("live/accuracy", "Error sums per forecast run and day")
SERIES_CONTEXT = TableSpec(
    "live/series_context",
    "Every series' latest days",
    bucket_by=SERIES_KEY,
    kept_versions=1,
)
INTERVAL_ALERTS = _stream_history_spec(
    "live/interval_alerts", "Sales outside the interval in force"
)

# Large tables that can be compacted between runs. Streaming history tables are compacted before an append
# instead, because a replayed micro-batch must still be able to distinguish its own write from earlier ones.
COMPACTABLE = (INCREMENTAL_FACT, LIVE_FACT)

ALL_TABLES = tuple(
    value for value in globals().values() if isinstance(value, TableSpec)
)
