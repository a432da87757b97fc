"""Shared job context: input tables, settings and warehouse access."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import datasets, feeds
from shelfcast.operators.curation import curate_sales
from shelfcast.operators.series import repartition_by_series
from shelfcast.session import run_concurrently, apply_required_conf, tune_partitioning
from shelfcast.settings import Period, Settings
from shelfcast.sources import tables
from shelfcast.sources.files import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.placement import copartition
from shelfcast.sources.sizes import fits_broadcast
from shelfcast.sources.warehouse import PERIOD, Table, TableSpec, Warehouse

STORED_FACTS = {
    "curated": tables.SALES_FACT,
    "incremental": tables.INCREMENTAL_FACT,
    "live": tables.LIVE_FACT,
}


def write_curated(
    write_fn: Callable[..., Table],
    sales: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    label: str | None,
    *extra_cols: str,
) -> Table:
    """Curate sales and write them using a table's ``replace`` or ``append``, keeping any ``extra_cols``.

    Sales are repartitioned and sorted before the dimension attributes are joined, which shuffles far less data.
    A dimension that is too large to broadcast is co-partitioned with the sales. The joins run first only if
    both dimensions are too large to broadcast, or if the sales are small relative to the large dimension.
    """

    def write_with_deferred_join(
        narrow_sales: DataFrame, stores: DataFrame, skus: DataFrame
    ) -> Table:
        def enrich(df: DataFrame) -> DataFrame:
            return curate_sales(
                df,
                stores,
                skus,
                *extra_cols,
                *([PERIOD] if PERIOD in df.columns else []),
            )

        return write_fn(narrow_sales, label, enrich)

    can_broadcast_stores = fits_broadcast(stores)
    can_broadcast_skus = fits_broadcast(skus)
    if can_broadcast_stores and can_broadcast_skus:
        return write_with_deferred_join(sales, F.broadcast(stores), F.broadcast(skus))
    if can_broadcast_skus and (copartitioned := copartition(sales, stores, "store_id")):
        return write_with_deferred_join(
            copartitioned[0], copartitioned[1], F.broadcast(skus)
        )
    if can_broadcast_stores and (copartitioned := copartition(sales, skus, "sku_id")):
        return write_with_deferred_join(
            copartitioned[0], F.broadcast(stores), copartitioned[1]
        )
    return write_fn(curate_sales(sales, stores, skus, *extra_cols), label)


class Workspace(Inputs):
    """Job context that provides the input tables, shared views of them, and the warehouse tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        verify: bool = False,
    ):
        super().__init__(spark, data_dir, verify)
        self.settings = settings
        self.run_id = settings.run_id or datetime.now(timezone.utc).isoformat()
        apply_required_conf(spark)
        tune_partitioning(spark, Folder(spark, self.path("sales_facts_raw")).size())

    @cached_property
    def fact(self) -> DataFrame:
        """The full sales fact table, read from the configured ``fact_source``.

        When built from the inputs it is not materialized, so reports benefit from column pruning and
        predicate pushdown.
        """
        if spec := STORED_FACTS.get(self.settings.fact_source):
            return self.table(spec).read().drop("loaded_at")
        return curate_sales(self.sales, self.stores, self.skus)

    def fact_in(self, period: Period) -> DataFrame:
        """Return the fact rows in a period, using partition pruning when reading a stored fact table."""
        if spec := STORED_FACTS.get(self.settings.fact_source):
            return self.table(spec).read(period).drop("loaded_at")
        return self.fact.filter(period.contains())

    def fact_by_series(self, period: Period) -> DataFrame:
        """Return a period's fact rows partitioned by series, joining dimensions after the shuffle if possible."""
        if self.settings.fact_source in STORED_FACTS or not (
            fits_broadcast(self.stores) and fits_broadcast(self.skus)
        ):
            return repartition_by_series(self.fact_in(period))
        sales = repartition_by_series(self.sales.filter(period.contains()))
        return curate_sales(sales, F.broadcast(self.stores), F.broadcast(self.skus))

    @cached_property
    def loaded_fact(self) -> DataFrame:
        """The fact table with ``loaded_at``, for point-in-time queries. Always built from the inputs."""
        return curate_sales(self.sales, self.stores, self.skus, "loaded_at")

    @property
    def ranking_fact(self) -> DataFrame:
        """The fact rows for the ranking year, whose revenue determines which series are selected."""
        return self.fact_in(Period.of_year(self.settings.ranking_year))

    @property
    def training_fact(self) -> DataFrame:
        return self.fact_in(self.settings.training)

    @property
    def holdout_fact(self) -> DataFrame:
        return self.fact_in(self.settings.holdout)

    def days_to_plan(self, recent_sales: DataFrame) -> DataFrame:
        """Build the horizon's fact rows, without units, for each series in the promotion plan or ``recent_sales``."""
        future_days = datasets.days_to_plan(
            recent_sales, self.promo_plan, self.settings
        )
        return datasets.build_future_fact_rows(future_days, self.stores, self.skus)

    def _forecasts(self, feed_name: str, spec: TableSpec) -> DataFrame:
        """Read an input feed, or the library's own stored forecast as a single-run feed, per ``forecast_source``."""
        if self.settings.forecast_source == "feeds":
            return self.read(feed_name)
        return (
            self.table(spec)
            .read()
            .withColumn("run_date", F.lit(self.settings.run_date))
        )

    @cached_property
    def arima_feed(self) -> DataFrame:
        """The per-series forecasts to report on."""
        return self._forecasts("arima_feed", tables.ARIMA_FORECAST)

    @cached_property
    def tft_feed(self) -> DataFrame:
        """The quantile forecasts to report on."""
        return self._forecasts("tft_feed", tables.QUANTILE_FORECAST)

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """Both forecast feeds, keyed by ``model_name``."""
        return {feeds.ARIMA: self.arima_feed, feeds.TFT: self.tft_feed}

    def holdout_points_of(self, feed: DataFrame) -> DataFrame:
        """Return a feed's uncleaned point forecasts from the run at the start of the holdout."""
        return feeds.extract_point_forecasts(
            feeds.filter_by_run_date(feed, self.settings.run_date)
        )

    @cached_property
    def holdout_points(self) -> dict[str, DataFrame]:
        """The point forecasts from the run at the start of the holdout, keyed by ``model_name``."""
        return {name: self.holdout_points_of(feed) for name, feed in self.feeds.items()}

    @property
    def holdout_forecasts(self) -> DataFrame:
        """Both feeds' cleaned forecasts for the holdout, from the run at its start."""
        return feeds.clean_forecasts(
            feeds.union_model_forecasts(self.holdout_points)
        ).filter(self.settings.holdout.contains())

    @property
    def all_forecasts(self) -> DataFrame:
        """Both feeds' cleaned forecasts from every run."""
        return feeds.clean_forecasts(
            repartition_by_series(
                feeds.union_model_forecasts(
                    {
                        name: feeds.extract_point_forecasts(feed)
                        for name, feed in self.feeds.items()
                    }
                )
            )
        )

    @property
    def all_intervals(self) -> DataFrame:
        """Both feeds' valid intervals from every run; the quantile feed uses its lowest and highest quantiles."""
        quantiles = self.settings.quantiles
        arima_intervals = feeds.prediction_intervals(self.arima_feed).drop(
            "forecast_timestamp"
        )
        tft_intervals = feeds.quantile_intervals(
            self.tft_feed, quantiles[0], quantiles[-1]
        )
        return feeds.union_model_forecasts(
            {feeds.ARIMA: arima_intervals, feeds.TFT: tft_intervals}
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.settings)

    def table(self, spec: TableSpec) -> Table:
        return self.warehouse.table(spec)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(spec).replace(df).read()

    def store_all(self, dfs_by_spec: dict[TableSpec, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent tables concurrently, and read them back in the same order."""
        writes = [
            partial(self.table(spec).replace, df) for spec, df in dfs_by_spec.items()
        ]
        return [table.read() for table in run_concurrently(self.spark, writes)]

    def write_fact(
        self,
        write_fn: Callable[..., Table],
        sales: DataFrame,
        label: str | None = None,
        *extra_cols: str,
    ) -> Table:
        """Curate sales with the input dimension tables and write the result; see ``write_curated``."""
        return write_curated(
            write_fn, sales, self.stores, self.skus, label, *extra_cols
        )

    def reuse(self, spec: TableSpec, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stored table, building it first if it is missing or was built for other dates or series."""
        table = self.table(spec)
        return (table if table.is_as_described() else table.replace(build_fn())).read()

    def require(
        self, spec: TableSpec, build_fn: Callable[[Workspace], DataFrame]
    ) -> DataFrame:
        """Read a table that an upstream job wrote to the configured warehouse, and fail if it is missing.

        Without a ``warehouse_dir`` there is no upstream output to read, so the table is built with ``build_fn``.
        """
        return (
            self.table(spec).read() if self.settings.warehouse_dir else build_fn(self)
        )
