"""Publish the warehouse layers to the catalog so that other teams can query them by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import datasets, selection
from shelfcast.operators.relational import alias_columns, union_all
from shelfcast.plans.datasets import (
    request_spec,
    training_set_spec,
    univariate_set_spec,
)
from shelfcast.plans.feeds import latest_run_query, store_runs
from shelfcast.plans.workspace import Workspace, write_curated
from shelfcast.session import run_concurrently
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import tables
from shelfcast.sources.catalog import Catalog, table_query
from shelfcast.sources.files import Folder
from shelfcast.sources.warehouse import Table, TableSpec

_INPUTS = ("sales_facts_raw", "stores", "skus", "tft_feed")


class Snapshot:
    """A snapshot of the published tables, optionally limited to data that arrived before a given date."""

    def __init__(self, work: Workspace, number: int, before: date | None = None):
        self.work = work
        self.number = number
        self.before = before
        self.catalog = Catalog(work.warehouse)
        input_fingerprints = (
            Folder(work.spark, work.path(name)).stamp() for name in _INPUTS
        )
        spec_descriptions = (
            spec_fn(work.settings).description
            for spec_fn in (univariate_set_spec, request_spec)
        )
        self.label = "; ".join(
            (
                f"edition {number} before {before}",
                *input_fingerprints,
                *spec_descriptions,
            )
        )
        self._shown: dict[str, DataFrame] = {}

    def _delivered(self, df: DataFrame, arrival_col: str) -> DataFrame:
        return df.filter(F.to_date(arrival_col) < self.before) if self.before else df

    def _name(self, name: str, query: str) -> DataFrame:
        self.catalog.publish(name, query)
        self._shown[name] = self.catalog.read(name)
        return self._shown[name]

    def _publish(self, name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table, publish it as ``name``, and return the published view."""
        return self._show(name, self.work.table(spec).replace(df, self.label))

    def _show(self, name: str, table: Table) -> DataFrame:
        """Expire a table's old versions, publish it as ``name``, and return the published view."""
        table.retire(kept_versions=1)
        return self._name(name, table_query(table))

    def _together(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.work.spark, steps)

    def _univariate_layer(self, fact: DataFrame) -> DataFrame:
        settings = self.work.settings
        ranked_skus = selection.top_skus(
            fact, settings.ranking_year, settings.univariate_skus
        )
        top_skus = self._publish("ml.top_skus", tables.TOP_SKUS, ranked_skus)
        training_df = datasets.univariate_training_set(
            fact, top_skus, settings.training
        )
        return self._publish(
            "ml.arima_training_data", univariate_set_spec(settings), training_df
        )

    def _covariate_layer(self, fact: DataFrame) -> DataFrame:
        settings = self.work.settings
        training_df = datasets.covariate_training_set(fact, settings)
        published_df = self._publish(
            "ml.tft_training_data", training_set_spec(settings), training_df
        )
        request_df = datasets.prediction_request(fact, published_df, settings)
        return self._publish(
            "ml.tft_prediction_request", request_spec(settings), request_df
        )

    def _forecast_layer(self) -> DataFrame:
        feed = self._delivered(self.work.read("tft_feed"), "run_date")
        runs_table = store_runs(self.work.table(tables.PREDICTION_RUNS), feed)
        runs_table.retire(kept_versions=1)
        return self._name("forecast.latest_predictions", latest_run_query(runs_table))

    def _summary(self, name: str) -> DataFrame:
        df = self._shown[name]
        day = (
            F.col("sale_date")
            if "sale_date" in df.columns
            else F.lit(None).cast("date")
        )
        key_cols = alias_columns(
            edition=F.lit(self.number).cast("long"), table_name=F.lit(name)
        )
        return df.agg(
            *key_cols,
            *alias_columns(
                n_rows=F.count("*"), first_date=F.min(day), last_date=F.max(day)
            ),
        )

    def publish(self) -> DataFrame:
        """Publish the layers in dependency order, and return each table's row count and date range.

        A snapshot that has already been published is not written again.
        """
        work = self.work
        publication_log = self.work.table(tables.PUBLICATIONS)
        if not publication_log.has_write(self.label):
            sales = self._delivered(work.sales, "loaded_at")
            *raw_dfs, _ = self._together(
                partial(self._publish, "raw.sales_facts_raw", tables.RAW_SALES, sales),
                partial(self._publish, "raw.stores", tables.RAW_STORES, work.stores),
                partial(self._publish, "raw.skus", tables.RAW_SKUS, work.skus),
                self._forecast_layer,
            )
            curated_table = write_curated(
                work.table(tables.SALES_FACT).replace, *raw_dfs, self.label
            )
            fact = self._show("curated.fact_sales_daily", curated_table)
            self._together(
                partial(self._univariate_layer, fact),
                partial(self._covariate_layer, fact),
            )
            publication_log.replace(
                union_all(map(self._summary, sorted(self._shown))), self.label
            )
        return publication_log.read(label=self.label)


def publish_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the raw, curated, training and forecast tables under stable names, and report size and freshness.

    Analysts can then use plain SQL: the scripts in the warehouse's ``catalog`` folder register the names in
    any Spark session. The first snapshot contains the data that had arrived by the middle of the holdout, and
    the second replaces it with all data. A snapshot is not republished if its inputs are unchanged. Returns
    one row per snapshot (``edition``) and table, as read back through the catalog.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    holdout_midpoint = settings.run_date + timedelta(settings.horizon // 2)
    return union_all(
        [Snapshot(work, 1, holdout_midpoint).publish(), Snapshot(work, 2).publish()]
    )
