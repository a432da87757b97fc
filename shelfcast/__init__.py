"""Retail demand forecasting and forecast evaluation on Apache Spark.

``plans`` and ``streaming`` define the jobs, and ``jobs`` registers them by name. They are built from
``operators`` and ``models``, which take and return DataFrames and can be used on their own.
``functions`` provides column expressions, and ``sources`` reads the inputs and manages the stored tables.
"""

from shelfcast.session import get_spark
from shelfcast.settings import ArimaOptions, Budget, Period, Settings

__all__ = ["ArimaOptions", "Budget", "Period", "Settings", "get_spark"]
