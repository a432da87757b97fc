"""Helpers for running SQL over a data directory and comparing results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.expected import with_shared_views
from shelfcast.sources.schemas import SCHEMAS_BY_TABLE


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a query with in-process DuckDB over the tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def query_with_views(data_dir: str, sql: str, **extra_tables: pa.Table) -> pd.DataFrame:
    """Run a query that may reference the shared views, such as ``fact`` and ``daily``."""
    return run_sql(data_dir, with_shared_views(sql), **extra_tables).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_cols = [
        name for name in table.column_names if not pa.types.is_nested(table[name].type)
    ]
    exact_keys = {
        name: table[name]
        for name in scalar_cols
        if not pa.types.is_floating(table[name].type)
    }
    rounded_keys = {
        name: pc.round(table[name], 6) for name in scalar_cols if name not in exact_keys
    }
    sort_keys = pa.table({**exact_keys, **rounded_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables are equal ignoring row order, with a float tolerance to allow for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual.flatten())
    expected = _sort_table(expected.flatten())
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), f"nulls of {name}"
        while pa.types.is_list(left.type):
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, f"type of {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(), right.drop_null(), tolerance, tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"values of {name}"
