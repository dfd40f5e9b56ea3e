"""Helpers shared by the tests."""

import datetime
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logwarden.sources.archive import SCHEMAS, table_path
from logwarden.storage.folders import Folder

START = datetime.datetime(2025, 1, 5, tzinfo=datetime.UTC)


def at(seconds: float) -> datetime.datetime:
    """A time, counted in seconds from midnight of the tests' first day."""
    return START + datetime.timedelta(seconds=seconds)


def log_line(
    payload: str = "eth", second: float = 0, ip: str = "10.0.0.1", method: str = "GET"
) -> str:
    """A well-formed log line that asks for a symbol."""
    return f'{ip} - - [{at(second):%d/%b/%Y %H:%M:%S}] "{method} /api/cryptos?symbol={payload} HTTP/1.1" 200'


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def rows(df: DataFrame) -> list[tuple]:
    """A frame's rows as tuples, with times in UTC whatever the machine's zone."""
    return _to_tuples(df.toArrow())


def collect_column(df: DataFrame, name: str, order: str = "seq") -> list:
    """One column's values in the given order."""
    return [value for (value,) in rows(df.orderBy(order).select(name))]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """The frame holds exactly these rows, in any order, up to floating-point error."""
    is_inexact = ["double" in dtype for _, dtype in df.dtypes]

    def order(row: Sequence) -> tuple:
        exact = [
            str(value)
            for value, inexact in zip(row, is_inexact, strict=True)
            if not inexact
        ]
        numbers = [
            value for value, inexact in zip(row, is_inexact, strict=True) if inexact
        ]
        return exact, [
            f"{value + 0.0:.6e}" if isinstance(value, float | int) else ""
            for value in numbers
        ]

    actual, expected = sorted(rows(df), key=order), sorted(expected, key=order)
    differences = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; the first are (actual, expected) {differences[:3]}"
    assert len(actual) == len(expected)


def run_sql(archive: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run SQL in DuckDB with the archive's tables as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = table_path(archive, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(archive: str, sql: str) -> list[tuple]:
    """The rows of ``run_sql`` in the form of ``rows``."""
    return _to_tuples(run_sql(archive, sql))


def assert_matches_sql(
    df: DataFrame, archive: str, sql: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """The frame has the columns and rows that the SQL gives."""
    expected = run_sql(archive, sql, tables)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Expect the enclosed job to be stopped when it is about to publish into a folder of this name."""
    move = Folder.move_to

    def move_or_stop(source: Folder, target: Folder) -> None:
        if f"/{table}/" in target.path:
            raise Stopped(table)
        move(source, target)

    with (
        mock.patch.object(Folder, "move_to", move_or_stop),
        pytest.raises((Stopped, StreamingQueryException)) as raised,
    ):
        yield
    assert raised.type is Stopped or Stopped.__name__ in str(raised.value)


def make_log_lines_df(
    spark: SparkSession, lines: Sequence[str], first_seq: int = 0
) -> DataFrame:
    """Log lines of one host, numbered in order."""
    numbered = [(seq, "web", line) for seq, line in enumerate(lines, first_seq)]
    return spark.createDataFrame(numbered, SCHEMAS["access_log"])


def make_cpu_lines_df(
    spark: SparkSession, lines: Sequence[str], first_seq: int = 0
) -> DataFrame:
    """The lines of one CPU file that was begun on the tests' first day, numbered in order."""
    numbered = [
        (seq, 1, "web", START.date(), line) for seq, line in enumerate(lines, first_seq)
    ]
    return spark.createDataFrame(numbered, SCHEMAS["cpu_csv_lines"])


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    kind: str = "string",
) -> list:
    """A column function's result for each value."""
    df = spark.createDataFrame(list(enumerate(values)), f"seq int, value {kind}")
    return collect_column(df.withColumn("result", function(col("value"))), "result")


def physical_plan(df: DataFrame) -> str:
    """What ``explain`` prints."""
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()
