"""The denormalized daily sales fact table, which is the input to nearly every job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features
from shelfcast.operators.relational import alias_columns
from shelfcast.sources import schemas
from shelfcast.sources.placement import TASK_COLUMN


def curate_sales(
    sales: DataFrame, stores: DataFrame, skus: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner-join sales to the store and SKU dimensions and add calendar columns.

    Join keys must match exactly. No cleaning is applied: duplicates, nulls and returns are kept. ``sales`` may
    be a streaming DataFrame, and ``extra_cols`` names additional sales columns to keep.

    There is no broadcast hint because the store dimension grows with the chain: Spark broadcasts a dimension
    while it is under the session's broadcast threshold, and otherwise shuffles with skew handling. A dimension
    from ``copartition`` is joined locally within each task.
    """

    def get_join_keys(key: str, dimension: DataFrame) -> list[str]:
        return [key, TASK_COLUMN] if TASK_COLUMN in dimension.columns else [key]

    return (
        sales.join(stores, get_join_keys("store_id", stores))
        .join(skus, get_join_keys("sku_id", skus))
        .select(
            *schemas.SALES_KEY,
            *(
                F.col(name).cast(schemas.SALES[name].dataType.simpleString())
                for name in schemas.MEASURES
            ),
            *alias_columns(**calendar_features(F.col("sale_date"))),
            *schemas.STORES.names[1:],
            *schemas.SKUS.names[1:],
            *extra_cols,
        )
    )


def control_totals() -> list[Column]:
    """Return the row count, units and revenue aggregates used to reconcile two copies of the sales."""
    return alias_columns(
        n_rows=F.count("*"),
        units_sold=F.sum("units_sold"),
        net_revenue=F.sum("net_revenue"),
    )
