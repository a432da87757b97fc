"""Jobs that select series and build and validate the training datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import context, datasets, encoding, selection
from shelfcast.operators.curation import control_totals
from shelfcast.operators.relational import alias_columns
from shelfcast.operators.roles import ColumnRoles, series_violations
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, SERIES_KEY, SERIES_DAY_KEY, Settings
from shelfcast.sources import tables
from shelfcast.sources.warehouse import TableSpec


def store_selected_skus(workspace: Workspace) -> DataFrame:
    """Store the top SKUs, so Spark has size statistics and can filter the fact table without a shuffle."""
    top_skus_df = selection.top_skus(
        workspace.ranking_fact,
        workspace.settings.ranking_year,
        workspace.settings.univariate_skus,
    )
    return workspace.store(tables.TOP_SKUS, top_skus_df)


def univariate_set_spec(settings: Settings) -> TableSpec:
    """Return the table spec of the univariate training set, scoped by SKU count and date range."""
    date_range = f"{settings.training_start} to {settings.cutoff}"
    return tables.UNIVARIATE_TRAINING.scoped(
        f"{settings.univariate_skus} SKUs, {date_range}"
    )


def _describe_covariate_scope(settings: Settings) -> str:
    selection_sizes = (
        f"{settings.covariate_stores} stores, {settings.covariate_skus} SKUs"
    )
    return f"{selection_sizes}, {settings.training_start} to {settings.cutoff}"


def training_set_spec(settings: Settings) -> TableSpec:
    """Return the table spec of the covariate training set, scoped by selection size and date range."""
    return tables.COVARIATE_TRAINING.scoped(_describe_covariate_scope(settings))


def request_spec(settings: Settings) -> TableSpec:
    """Return the table spec of the prediction request, scoped by training set, context length and horizon."""
    window_description = (
        f"{settings.context_days} days back and {settings.horizon} ahead"
    )
    return tables.PREDICTION_REQUEST.scoped(
        f"{_describe_covariate_scope(settings)}, {window_description}"
    )


def build_univariate_training_set(workspace: Workspace) -> DataFrame:
    """Build the univariate training set from the fact table."""
    return datasets.univariate_training_set(
        workspace.training_fact,
        store_selected_skus(workspace),
        workspace.settings.training,
    )


def get_or_create_training_set(workspace: Workspace) -> DataFrame:
    """Return the latest stored covariate training set, building it if it is missing or stale.

    A stored set is stale if it was built for a different date range or selection. After the cutoff
    advances, the old set would lack the most recent days, which matter most to a forecast.
    """
    settings = workspace.settings
    return workspace.reuse(
        training_set_spec(settings),
        lambda: datasets.covariate_training_set(workspace.fact, settings),
    )


def top_skus_by_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the top SKUs by revenue rank, each of which gets a model in every store.

    SKUs are ranked by revenue in the last full year. Ties share a rank and are all included, so more than
    ``univariate_skus`` rows may be returned. The result is ordered by rank.
    """
    return store_selected_skus(Workspace(spark, data_dir, settings)).orderBy(
        "revenue_rank", "sku_id"
    )


def top_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the stores and SKUs selected for the quantile model, with their revenue and rank.

    Use this to check why a series is or is not in the covariate training set. Stores and SKUs are ranked
    independently, with ties broken by the smaller id, so the selection never exceeds its configured size.
    """
    fact = Workspace(spark, data_dir, settings).ranking_fact

    def select_top_n(entity: str, n: int) -> DataFrame:
        key = f"{entity}_id"
        ranked_df = selection.top_n_by_revenue(
            selection.revenue_by(fact, settings.ranking_year, key), key, n
        )
        return ranked_df.select(
            *alias_columns(entity=F.lit(entity), entity_id=F.col(key)),
            "place",
            "revenue",
        )

    return select_top_n("store", settings.covariate_stores).union(
        select_top_n("sku", settings.covariate_skus)
    )


def top_series_per_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store a selection that covers every category: its top SKUs in the top stores.

    A global SKU ranking favours expensive products and leaves low-priced categories without a model.
    Returns one row per selected series with training data, with its ranks, row count and revenue.
    """
    workspace = Workspace(spark, data_dir, settings)
    return workspace.store(
        tables.BALANCED_SERIES,
        selection.top_series_per_category(workspace.fact, settings),
    )


def selection_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of total revenue covered by each of the two selections.

    One row each for ``univariate`` and ``covariate``, with their stores, SKUs, series and revenue in the
    ranking year. The share indicates how representative an accuracy metric is of the whole business.
    """
    return selection.selection_summary(
        Workspace(spark, data_dir, settings).ranking_fact, settings
    )


def temporal_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each series' date range and totals in the training and holdout splits.

    One row per series and ``split``. A series must appear in both splits to be both trained and scored.
    """
    split_df = datasets.temporal_split(
        Workspace(spark, data_dir, settings).fact, settings
    )
    date_bounds = alias_columns(
        first_date=F.min("sale_date"), last_date=F.max("sale_date")
    )
    return split_df.groupBy(*SERIES_KEY, "split").agg(*date_bounds, *control_totals())


def univariate_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the training set for the per-series models: daily units sold of the top SKUs.

    It contains the training window's fact rows for all stores, projected to date, series and units and
    otherwise unchanged. The holdout is excluded to prevent data leakage.
    """
    workspace = Workspace(spark, data_dir, settings)
    return workspace.store(
        univariate_set_spec(settings), build_univariate_training_set(workspace)
    )


def covariate_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the training set for the quantile model: sales and covariates of the top stores and SKUs.

    Each row includes the known future covariates (promotion, price, weather and calendar) and the static
    attributes that let a global model distinguish between series.
    """
    workspace = Workspace(spark, data_dir, settings)
    return workspace.store(
        training_set_spec(settings),
        datasets.covariate_training_set(workspace.fact, settings),
    )


def prediction_request(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the trained series' recent history and their horizon rows with the target masked.

    This is the only data available to batch prediction. The horizon rows and their covariates come from
    the holdout fact rows, so no forecast is requested for a discontinued series.
    """
    workspace = Workspace(spark, data_dir, settings)
    training_set = datasets.covariate_training_set(workspace.fact, settings)
    request = datasets.prediction_request(
        workspace.holdout_fact, training_set, settings
    )
    return workspace.store(request_spec(settings), request)


def validate_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the column roles, and count each series' duplicate dates, gaps and nulls in the training window.

    Roles that would leak the target or mislead a model raise ``RoleError``, failing fast before training.
    Data quality issues are only reported, as one row per series and violated rule.
    """
    training_df = datasets.covariate_columns(
        Workspace(spark, data_dir, settings).fact_by_series(settings.training)
    )
    roles = ColumnRoles()
    roles.check_declaration(training_df.columns, settings.quantiles)
    roles.check_static(training_df)
    return series_violations(training_df, roles)


def encode_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit scalers and category codes on the training window, store them, and apply them to the full fact table.

    Storing them keeps encoding consistent between training and prediction. Returns one row per fact row,
    with ``<feature>_z`` as a z-score and ``<feature>_code`` indexed by descending frequency. Missing values
    and categories unseen in training are encoded as 0.
    """
    workspace = Workspace(spark, data_dir, settings)
    scalers, category_codes = workspace.store_all(
        {
            tables.FEATURE_SCALINGS: encoding.fit_scalers(workspace.training_fact),
            tables.FEATURE_CODES: encoding.fit_category_codes(workspace.training_fact),
        }
    )
    return encoding.encode(workspace.fact, scalers, category_codes).select(
        *SERIES_DAY_KEY,
        F.datediff("sale_date", F.lit(settings.training_start))
        .cast("long")
        .alias("day_number"),
        *(f"{name}_z" for name in encoding.NUMERIC_FEATURES),
        *(f"{name}_code" for name in encoding.CATEGORICAL_FEATURES),
    )


def context_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a training example for each series-day, with features computed as of its forecast origin.

    Origins are one horizon apart, so each observation yields one example. Each has its ``target``, its
    ``step`` after the origin, and the means and same-weekday lag available at that origin.
    """
    return context.context_features(Workspace(spark, data_dir, settings).fact, settings)


def prediction_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each series can be forecast and, if not, the reason.

    ``status`` is ``no_horizon`` if there are no days to forecast, ``short_context`` if there are too few
    recent observations, and ``ok`` otherwise. Batch prediction skips the first two instead of failing.
    """
    return context.prediction_status(
        Workspace(spark, data_dir, settings).fact, settings
    )
