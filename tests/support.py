"""Helpers for writing test tables and comparing results."""

import csv
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from batchwright.sources.schemas import SCHEMAS


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def build_arrow_table(table_name: str, table_rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in table_rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty; short rows are padded with nulls."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, query: str, **table_overrides: pa.Table) -> pa.Table:
    # Disable spilling to disk so a runaway query fails instead of filling the checkout with temp files.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS.keys() - table_overrides.keys():
            schema = to_arrow_schema(SCHEMAS[name])
            connection.register(
                name, pq.read_table(f"{data_dir}/{name}.parquet", schema=schema)
            )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns or table.column_names)
    tuples = zip(*(column.to_pylist() for column in selected.columns))
    return sorted(tuples, key=nulls_last)


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, counting duplicates but ignoring row order.

    Floats are compared to nine significant digits.
    """

    def count_rows(result) -> Counter:
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in rows(result)
        )

    assert actual.columns == expected.schema.names
    assert count_rows(actual) == count_rows(expected)


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the DataFrame's final stage."""
    return list(
        Counter(rows(df.withColumn("task", F.spark_partition_id()), "task")).values()
    )


def read_csv_rows(output_dir: Path) -> list[list[str]]:
    """Read a CSV output directory without Spark, returning the header followed by all data rows."""
    header, data_rows = None, []
    for part_file in sorted(output_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            part_header, *part_rows = csv.reader(file)
        assert header in (None, part_header)
        header = part_header
        data_rows += part_rows
    return [header, *data_rows]


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
