"""Helpers for comparing Spark results with DuckDB and inspecting Spark query plans."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows, ignoring order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), err_msg=name
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` equals the result of `sql`, which must be non-empty so the check cannot pass vacuously."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        actual if isinstance(actual, pa.Table) else actual.toArrow(), expected
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, or its final adaptive plan if it has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_row_counter(
    df: DataFrame, accumulator: Accumulator, column: str = "event_tm"
) -> DataFrame:
    """Return `df` instrumented to increment `accumulator` each time a job evaluates a row."""
    return df.filter(
        udf(lambda _: accumulator.add(1) or True, "boolean", useArrow=False)(column)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of shuffle records written. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )
