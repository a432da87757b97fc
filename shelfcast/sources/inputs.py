"""Access to the input tables, each stored as a ``NAME.parquet`` file or directory in one data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources import schemas
from shelfcast.sources.sizes import rebalance


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, verify: bool = True
) -> DataFrame:
    """Read Parquet with an explicit schema.

    By default Spark fills a missing column with nulls and only detects a type mismatch during the scan.
    With ``verify``, the schema is first validated against a file footer, so both cases fail fast.
    """
    if verify:
        schemas.check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_by_year(sales: DataFrame, path: str) -> None:
    """Write sales to a new directory as Snappy-compressed Parquet, partitioned by ``year=YYYY``."""
    rebalanced_df = rebalance(
        sales.withColumn("year", F.year("sale_date")), "year", salted=True
    )
    rebalanced_df.write.partitionBy("year").parquet(path, compression="snappy")


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read sales partitioned by ``year=YYYY``. A directory with no partitions yields an empty DataFrame."""
    unverified_df = spark.read.schema(schemas.SALES).parquet(path)
    return (
        read_with_schema(spark, path, schemas.SALES)
        if "year" in unverified_df.columns
        else unverified_df
    )


class Inputs:
    """Lazy access to the input tables in a data directory. Ingestion jobs set ``verify`` to validate schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, verify: bool = False):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.verify = verify

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_with_schema(
            self.spark, self.path(table), schemas.SCHEMAS_BY_TABLE[table], self.verify
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.read("sales_facts_raw")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @cached_property
    def skus(self) -> DataFrame:
        return self.read("skus")

    @cached_property
    def corrections(self) -> DataFrame:
        return self.read("sales_corrections")

    @cached_property
    def custom_holidays(self) -> DataFrame:
        return self.read("custom_holidays")

    @cached_property
    def promo_plan(self) -> DataFrame:
        return self.read("promo_plan")
