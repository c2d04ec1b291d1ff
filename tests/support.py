"""Test helpers for building small tables and comparing results."""

import datetime
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.runtime.session import overridden
from spanloom.sources.tables import SCHEMAS


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame; `schema` is a DDL string or a table name in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)


def at(timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(timestamp)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect `result` as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_to_nested_tuples, result), key=_sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def computed_ahead(jobs: Mapping[object, Callable]) -> Iterator[dict[object, Future]]:
    """Run small Spark jobs concurrently, since each alone would leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(job) for key, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def force_multiple_partitions(spark: SparkSession):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as they do at scale."""
    return overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def record_pre_write_operators(monkeypatch, *columns: str) -> list[str]:
    """Record the last Exchange or Window operator before each Parquet write with `columns`."""
    operators = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        if set(columns) <= set(writer._df.columns):
            with redirect_stdout(io.StringIO()) as plan:
                writer._df.explain()
            operators.append(re.search(r"\b(Exchange|Window)\b", plan.getvalue())[0])
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return operators
