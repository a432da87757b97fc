"""Column roles and pre-training validation for a training set."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import finite
from shelfcast.settings import SERIES_KEY

QUANTILE_LOSS = "quantile_loss"
COVARIATES = (
    "promo_flag",
    "price",
    "weather_temp_f",
    "is_holiday",
    "is_weekend",
    "day_of_week",
    "sale_month",
)
_SKU_ATTRIBUTES = ("category", "lifecycle", "brand", "regular_price")
_STORE_ATTRIBUTES = ("region", "store_format")


class RoleError(ValueError):
    """Raised when column roles are inconsistent with each other or with the data."""


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column, which determines how a model may use it.

    Attributes:
        series: Composite key of a series. These columns are features only if also listed in ``static``.
        identifier: Optional series ID column. Never used as a feature.
        known_future: Columns known in advance over the forecast horizon.
        past_only: Columns known only up to the forecast origin.
        static: Columns that are constant within a series. Their effects are fitted in this order, so
            list a coarse attribute before the finer ones nested within it.
    """

    series: tuple[str, ...] = SERIES_KEY
    identifier: str | None = "series_id"
    time: str = "sale_date"
    target: str = "units_sold"
    known_future: tuple[str, ...] = ("sale_date", *COVARIATES)
    past_only: tuple[str, ...] = ("units_sold",)
    static: tuple[str, ...] = (
        *_SKU_ATTRIBUTES,
        "sku_id",
        *_STORE_ATTRIBUTES,
        "store_id",
    )
    objective: str = QUANTILE_LOSS

    def check_declaration(
        self, columns: Sequence[str], quantiles: Sequence[float]
    ) -> None:
        """Raise ``RoleError`` if the roles are inconsistent or reference missing columns. Reads no data."""
        features = (*self.known_future, *self.past_only, *self.static)
        missing = sorted(
            {*self.series, self.identifier, self.time, self.target, *features}
            - {None, *columns}
        )
        duplicates = sorted(
            name for name, count in Counter(features).items() if count > 1
        )
        checks = {
            f"missing columns {missing}": missing,
            f"columns {duplicates} have two roles": duplicates,
            f"the identifier {self.identifier} has another role": self.identifier
            in features,
            f"the target {self.target} must be past-only": self.target
            not in self.past_only,
            f"the time column {self.time} must be known in the future": self.time
            not in self.known_future,
            f"quantiles need the objective {QUANTILE_LOSS}": quantiles
            and self.objective != QUANTILE_LOSS,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise RoleError("; ".join(errors))

    def statics(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the distinct combinations of the series key, static columns and any ``extra_columns``."""
        return df.select(
            *dict.fromkeys((*self.series, *self.static, *extra_columns))
        ).distinct()

    def check_static(self, df: DataFrame) -> None:
        """Raise if a static attribute varies within a series; null differs from every value."""
        variant_counts = self.statics(df).groupBy(*self.series).count()
        invalid_key = (
            variant_counts.filter(F.col("count") > 1)
            .agg(F.min(F.struct(*self.series)))
            .first()[0]
        )
        if invalid_key:
            attributes = [name for name in self.static if name not in self.series]
            raise RoleError(
                f"a static attribute among {attributes} varies within the series {tuple(invalid_key)}"
            )


def _any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    dtypes = dict(df.dtypes)
    values = (
        finite(F.col(name)) if dtypes[name] == "double" else F.col(name)
        for name in columns
    )
    return reduce(or_, (value.isNull() for value in values), F.lit(False))


def series_violations(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Count violations per series and data quality rule. None of these violations block training."""
    null_checks = {
        "null_target": [roles.target],
        "null_covariate": roles.known_future,
        "null_attribute": roles.static,
    }
    per_series_day = df.groupBy(*SERIES_KEY, roles.time).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(_any_missing(df, columns)).alias(rule)
            for rule, columns in null_checks.items()
        ),
    )
    per_series = per_series_day.groupBy(*SERIES_KEY).agg(
        F.count_if(F.col("n_rows") > 1).alias("repeated_day"),
        (F.datediff(F.max(roles.time), F.min(roles.time)) + 1 - F.count("*")).alias(
            "missing_day"
        ),
        *(F.sum(rule).alias(rule) for rule in null_checks),
    )
    return per_series.unpivot(list(SERIES_KEY), None, "rule", "n_violations").filter(
        F.col("n_violations") > 0
    )
