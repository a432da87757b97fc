"""SQL views over stored tables, which any Spark session can register and query without this library.

Each view is plain SQL over a table's directories. It resolves the latest commit marker at query time, so it
returns the latest committed write and never a partial one. Its definition therefore never changes, and is
stored as a script in the warehouse::

    spark-sql -i <warehouse>/catalog/curated.fact_sales_daily.sql
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.sources.files import Folder
from shelfcast.sources.warehouse import PERIOD, Table, Warehouse

_QUERY_SEPARATOR = " AS\n"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_query(table: Table) -> str:
    """Build the SQL query for a table's current rows. Date filters prune partitions, as in ``Slice.read``."""
    data_uri, commits_uri = (
        _quote_identifier(Folder(table.spark, path).uri)
        for path in (table.data_path, table.commits_path)
    )
    latest_commit_sql = f"SELECT max_by(folders, number) AS folders, max_by(date_grain, number) AS grain FROM json.{commits_uri}"
    columns = ", ".join(map(_quote_identifier, table.version().columns.names))
    folder_expr = "'version=' || version"
    pruning_join = ""
    if column := table.spec.partition_column:
        folder_expr += f" || '/{column}=' || {column}"
    if table.spec.partition_by:
        pruning_join = f"""LEFT SEMI JOIN (
  SELECT first_day, explode(sequence(first_day, if(grain = 'day', first_day, last_day(first_day)))) AS each_day
  FROM (SELECT DISTINCT date(right(name, 10)) AS first_day, grain FROM newest LATERAL VIEW explode(folders) AS name)
) AS calendar ON {PERIOD} = first_day AND to_date({_quote_identifier(table.spec.partition_by)}) = each_day
"""
    return f"""WITH newest AS ({latest_commit_sql})
SELECT {"/*+ BROADCAST(calendar) */ " if pruning_join else ""}{columns}
FROM parquet.{data_uri}
{pruning_join}WHERE array_contains((SELECT folders FROM newest), {folder_expr})"""


class Catalog:
    """The published views of a warehouse, each named ``layer.table``."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/catalog")

    def publish(self, name: str, query: str) -> None:
        """Write a view's DDL script unless it already exists."""
        if not self._folder.has(f"{name}.sql"):
            layer = name.partition(".")[0]
            location = f"{self._folder.uri}/_{layer}".replace("'", "\\'")
            database_ddl = (
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'"
            )
            self._folder.write_text(
                f"{name}.sql",
                f"{database_ddl};\nCREATE OR REPLACE VIEW {name}{_QUERY_SEPARATOR}{query};",
            )

    def names(self) -> list[str]:
        return sorted(
            entry.removesuffix(".sql")
            for entry in self._folder.names()
            if entry.endswith(".sql")
        )

    def read(self, name: str) -> DataFrame:
        """Read a view without registering it in the session catalog."""
        return self._spark.sql(
            self._folder.read_text(f"{name}.sql").partition(_QUERY_SEPARATOR)[2]
        )

    def attach(self, name: str) -> None:
        """Register a view in the session catalog by running its DDL script."""
        for statement in self._folder.read_text(f"{name}.sql").split(";\n"):
            self._spark.sql(statement)
