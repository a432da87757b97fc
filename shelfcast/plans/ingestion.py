"""Jobs that ingest, validate, correct and curate sales data."""

from __future__ import annotations

from datetime import datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import corrections, quality
from shelfcast.operators.curation import control_totals, curate_sales
from shelfcast.operators.relational import alias_columns, union_all
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import tables
from shelfcast.sources.files import Folder
from shelfcast.sources.inputs import read_by_year, write_by_year
from shelfcast.sources.schemas import SALES
from shelfcast.sources.scratch import staged
from shelfcast.sources.warehouse import Table

# Above this ratio of pending corrections to base rows, merge-on-read costs more than rewriting the base table.
COMPACTION_THRESHOLD = 0.1
_ONE_MICROSECOND = timedelta(microseconds=1)


def load_raw_layer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land sales by year, load them and both dimensions into the raw layer, and return control totals.

    The raw layer preserves the source data as delivered, so nothing is cleaned; only a missing column or
    a type mismatch fails the load. The totals are computed from the loaded tables so that they can be
    reconciled with the source system: one row per year of sales, and a row count for each dimension.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    dimensions = {tables.RAW_STORES: work.stores, tables.RAW_SKUS: work.skus}
    landing_path = f"{work.warehouse.root}/landing/sales_by_year/{uuid4().hex}"
    write_by_year(work.sales, landing_path)
    sales, stores, skus = work.store_all(
        {tables.RAW_SALES: read_by_year(spark, landing_path), **dimensions}
    )
    group_cols = alias_columns(
        table_name=F.lit("sales_facts_raw"), sale_year=F.year("sale_date").cast("long")
    )
    totals = sales.groupBy(*group_cols).agg(*control_totals())
    for name, df in (("stores", stores), ("skus", skus)):
        row_count_df = df.agg(
            *alias_columns(table_name=F.lit(name), n_rows=F.count("*"))
        )
        totals = totals.unionByName(row_count_df, allowMissingColumns=True)
    return totals


def curate_sales_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the daily sales fact table, enriched with calendar columns and store and SKU attributes.

    Denormalizing once lets downstream jobs skip the joins; they read this table when ``fact_source`` is
    ``curated``. Sales with an unknown store or SKU are dropped; duplicates, nulls and returns are kept.
    A rerun overwrites the table. Returns the written rows.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    return work.write_fact(work.table(tables.SALES_FACT).replace, work.sales).read()


def validate_raw_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and deduplicate sales to one row per series and day, and quarantine the rejected rows.

    Every input row is written to exactly one of two tables, so nothing is dropped silently. An invalid
    row's ``outcome`` is ``unknown_store``, ``unknown_sku`` or ``missing_units``. Among the valid rows for a
    series and day, the most recently loaded is ``accepted`` and the others are ``superseded``. Returns
    control totals per month and outcome.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    validated = quality.with_validation_outcome(work.sales, work.stores, work.skus)
    accepted = work.store(
        tables.ACCEPTED_SALES.in_ranges(), quality.get_accepted_rows(validated)
    )
    rejected = work.store(
        tables.QUARANTINED_SALES, quality.get_rejected_rows(validated, accepted)
    )
    outcomes = union_all(
        [
            accepted.drop("n_superseded").withColumn("outcome", F.lit("accepted")),
            rejected,
        ]
    )
    return outcomes.groupBy(
        F.trunc("sale_date", "month").alias("month_start"), "outcome"
    ).agg(*control_totals())


class CorrectedSales:
    """Merge-on-read sales table, made up of a base table and the latest pending correction per key."""

    def __init__(self, work: Workspace):
        self.base = work.table(tables.CORRECTED_SALES)
        self.pending = work.table(tables.PENDING_CHANGES)

    def load(self, sales: DataFrame, label: str | None = None) -> None:
        """Reset the table to the uncorrected sales, unless a write with this label already exists."""
        if not self.base.has_write(label):
            base_df = corrections.to_merge_schema(sales)
            self.pending.replace(base_df.limit(0))
            self.base.replace(base_df, label)

    def merge(self, changes: DataFrame) -> None:
        """Upsert corrections into the pending table, and compact once they exceed ``COMPACTION_THRESHOLD``."""
        self.pending.merge(
            corrections.get_latest_changes(changes),
            lambda existing, updates: corrections.get_latest_changes(
                existing.unionByName(updates)
            ),
        )
        if (
            self.pending.read().count()
            > COMPACTION_THRESHOLD * self.base.contents().rows().count()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the pending changes into the base table.

        A failure between the two writes is safe: the changes are applied again, which is idempotent.
        """
        self.base.merge(self.pending.read(), corrections.apply_changes)
        self.pending.replace(self.pending.read().limit(0))

    def read(self) -> DataFrame:
        return corrections.current_sales(
            corrections.apply_changes(self.base.read(), self.pending.read())
        )


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a copy of the sales, and merge the back-office updates, inserts and deletes into it.

    The latest correction for a store, SKU and day replaces all sales rows with that key, or deletes
    them if it voids the day. A merge writes only the corrections, and unchanged sales are not copied
    again. Returns the corrected sales, where ``change_id`` identifies the correction that produced a row.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    corrected_sales = CorrectedSales(work)
    corrected_sales.load(
        work.sales, Folder(spark, work.path("sales_facts_raw")).stamp()
    )
    corrected_sales.merge(work.corrections)
    return corrected_sales.read()


def _loaded_before(timestamp: datetime) -> Column:
    return F.col("loaded_at") < F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _get_watermarks(table: Table) -> list[datetime]:
    """Return the ``loaded_at`` watermarks recorded in the table's write labels, newest first."""
    return [
        datetime.fromisoformat(version.label)
        for version in table.history()
        if version.label
    ]


def append_new_loads(work: Workspace, new_watermark: datetime) -> None:
    """Append the fact rows loaded from the current watermark up to ``new_watermark`` (exclusive).

    The new watermark is stored as the write's label, so the rows and the watermark are committed atomically.
    """
    table = work.table(tables.INCREMENTAL_FACT)
    watermark = max(_get_watermarks(table), default=None)
    if watermark is None or watermark < new_watermark:
        new_sales = work.sales.filter(
            _loaded_before(new_watermark) & ~_loaded_before(watermark or datetime.min)
        )
        work.write_fact(table.append, new_sales, new_watermark.isoformat(), "loaded_at")


def backfill_last_load(work: Workspace) -> None:
    """Append any rows missing from the last ingested load, which may have been incomplete when it was read."""
    table = work.table(tables.INCREMENTAL_FACT)
    watermark = max(_get_watermarks(table), default=datetime.min)
    if watermark > datetime.min:
        is_last_load = _loaded_before(watermark) & ~_loaded_before(
            watermark - _ONE_MICROSECOND
        )
        source_df = curate_sales(
            work.sales.filter(is_last_load), work.stores, work.skus, "loaded_at"
        )
        target_df = table.contents().rows().filter(is_last_load)
        with staged(
            source_df.select(*SALES.names).exceptAll(target_df.select(*SALES.names))
        ) as missing_df:
            if not missing_df.isEmpty():
                work.write_fact(table.append, missing_df, None, "loaded_at")


def refresh_fact_incrementally(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the fact table incrementally by appending new loads, and return daily control totals.

    The cost of a nightly load scales with the load rather than the table: late-arriving rows are appended
    to their own date partitions, and no existing file is rewritten. The first run ingests the loads up to
    the cutoff, then those of the following month, then the rest. Later runs ingest only new loads and the
    remainder of a partially ingested one, which is why the table keeps ``loaded_at``. In the result,
    ``n_added`` counts the rows loaded after the cutoff.
    """
    work = Workspace(spark, data_dir, settings, verify=True)
    run_start = datetime.combine(settings.run_date, time())
    next_month = (run_start.replace(day=1) + timedelta(32)).replace(day=1)
    max_loaded_at = work.sales.agg(F.max("loaded_at")).first()[0]
    # Never advance the watermark beyond the latest load seen, or future loads would be skipped.
    max_watermark = max_loaded_at + _ONE_MICROSECOND if max_loaded_at else datetime.min
    backfill_last_load(work)
    for batch_end in (run_start, next_month, max_watermark):
        append_new_loads(work, min(batch_end, max_watermark))

    table = work.table(tables.INCREMENTAL_FACT)
    cutoff_watermark = next(
        (watermark for watermark in _get_watermarks(table) if watermark <= run_start),
        None,
    )
    cutoff_snapshot = (
        table.read(label=cutoff_watermark.isoformat())
        if cutoff_watermark
        else table.read().limit(0)
    )
    n_added = F.col("n_rows") - F.coalesce("count", F.lit(0))
    return (
        table.read()
        .groupBy("sale_date")
        .agg(*control_totals())
        .join(cutoff_snapshot.groupBy("sale_date").count(), "sale_date", "left")
        .select(
            "sale_date", "n_rows", n_added.alias("n_added"), "units_sold", "net_revenue"
        )
    )
