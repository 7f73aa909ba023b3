"""Helpers for comparing Spark results with DuckDB reference queries and inspecting executed plans."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that `df` matches the SQL result in column names, order and types, and in rows, including duplicates."""
    assert_same_table(df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {str(row)[:400]}"


def find_executed_plan_nodes(df: DataFrame, node_name: str) -> list:
    """Return the nodes named `node_name` in the executed plan of an already collected DataFrame."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return matches


def count_shuffled_rows(df: DataFrame, column_suffix: str) -> int:
    """Collect `df` and count the records written by shuffles that include a column ending in `column_suffix`."""
    df.collect()
    shuffles = (
        node
        for node in find_executed_plan_nodes(df, "Exchange")
        if f"{column_suffix}:" in node.schema().catalogString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: (repr([row[name] for name in non_float_columns]), repr(row)),
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
