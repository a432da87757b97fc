"""Feature scaling and categorical encoding, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import finite, or_zero
from shelfcast.operators.relational import alias_columns, with_running_totals
from shelfcast.settings import SERIES_KEY

NUMERIC_FEATURES = ("price", "weather_temp_f", "regular_price")
CATEGORICAL_ATTRIBUTES = (
    *SERIES_KEY,
    "region",
    "category",
    "brand",
    "store_format",
    "lifecycle",
)
CATEGORICAL_FEATURES = ("promo_flag", *CATEGORICAL_ATTRIBUTES)


def scaling_stats(value: Column) -> Column:
    """Aggregate finite values into a ``mean`` and ``deviation`` struct; ``deviation`` is null for a constant."""
    finite_value = finite(value)
    return F.struct(
        *alias_columns(
            mean=F.avg(finite_value),
            deviation=F.when(
                F.max(finite_value) > F.min(finite_value), F.stddev(finite_value)
            ),
        )
    )


def standardize(value: Column, stats: Column) -> Column:
    """Return the z-score of the value, or 0 where it is undefined."""
    return or_zero(F.try_divide(finite(value) - stats["mean"], stats["deviation"]))


def fit_scalers(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Return a single row with the scaling statistics of each feature."""
    return df.agg(*(scaling_stats(F.col(name)).alias(name) for name in features))


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per ``feature`` and ``value`` (cast to string, nulls included) in a single pass."""
    combination_counts = df.groupBy(*by, *features).agg(F.count("*").alias("n_rows"))
    string_columns = [F.col(name).cast("string").alias(name) for name in features]
    unpivoted = combination_counts.unpivot(
        [*by, "n_rows"], string_columns, "feature", "value"
    )
    return unpivoted.groupBy(*by, "feature", "value").agg(
        F.sum("n_rows").alias("n_rows")
    )


def fit_category_codes(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign each feature's values a 1-based code in descending order of frequency.

    Store ID cardinality grows with the chain, so the codes stay in a DataFrame instead of being
    collected to the driver.
    """
    counts = (
        value_counts(df, features)
        .filter(F.col("value").isNotNull())
        .withColumn("values", F.lit(1))
    )
    non_string_features = [
        name for name, dtype in df.dtypes if name in features and dtype != "string"
    ]
    numeric_value = F.when(
        F.col("feature").isin(non_string_features), F.col("value").try_cast("double")
    )
    ranked = with_running_totals(
        counts, ["feature"], [F.desc("n_rows"), numeric_value, "value"], ["values"]
    )
    return ranked.select("feature", "value", F.col("running_values").alias("code"))


def encode(
    df: DataFrame,
    scalers: DataFrame,
    codes: DataFrame,
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add ``<feature>_z`` per scaler and ``<feature>_code`` per categorical; null and unseen values get code 0."""
    # Join the ID lookups first, as only they can be too large to broadcast. Meanwhile, Spark gathers
    # runtime size statistics for the smaller lookups.
    for name in sorted(categorical_features, key=lambda name: name not in SERIES_KEY):
        lookup = (
            codes.filter(F.col("feature") == name)
            .select("value", "code")
            .toDF("_value", "_code")
        )
        joined = df.join(lookup, F.col(name).cast("string") == F.col("_value"), "left")
        df = joined.select(*df.columns, or_zero(F.col("_code")).alias(f"{name}_code"))
    stats = scalers.select(F.struct("*")).scalar()
    return df.withColumns(
        {f"{name}_z": standardize(F.col(name), stats[name]) for name in scalers.columns}
    )
