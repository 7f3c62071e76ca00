"""Helpers for building small tables and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallgap.schemas import INPUT_TABLES, REQUEST_VEHICLE_KEY, VEHICLE_KEY

RUN_TIME = datetime(2026, 1, 5, 3, 30)

_ID_COUNTER = count(10**9)
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path: Path, table_name: str, rows: Iterable) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(_to_arrow_table(INPUT_TABLES[table_name], rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable = ()) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return make_df(spark, INPUT_TABLES[table_name], rows)


def make_complaints(vehicle: tuple, num_rows: int = 1, **columns) -> list[dict]:
    """Build complaint records for one vehicle, each with a unique id."""
    vehicle_fields = dict(zip(VEHICLE_KEY, vehicle))
    return [
        {"cmplid": str(next(_ID_COUNTER)), **vehicle_fields, **columns}
        for _ in range(num_rows)
    ]


def make_recalls(vehicle: tuple, num_rows: int = 1, **columns) -> list[dict]:
    """Build recall records for one vehicle, each with a unique campaign number."""
    vehicle_fields = dict(zip(VEHICLE_KEY, vehicle))
    return [
        {"campno": f"R{next(_ID_COUNTER)}", **vehicle_fields, **columns}
        for _ in range(num_rows)
    ]


def response(response_id: int, vehicle: tuple, *records, **columns) -> dict:
    """Build a successful API response containing the records. `columns` overrides the defaults."""
    return {
        "response_id": response_id,
        "fetched_at": RUN_TIME,
        **dict(zip(REQUEST_VEHICLE_KEY, vehicle)),
        "attempt": 1,
        "http_status": 200,
        "body": json.dumps({"results": records}),
        **columns,
    }


def make_summary_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a risk summary DataFrame from (make, model, year, complaints, recalls) tuples."""
    vehicle = "maketxt string, modeltxt string, yeartxt string"
    return make_df(spark, f"{vehicle}, total_complaints long, total_recalls long", rows)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = count_rows(df, *columns).elements()
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has exactly the columns, types and rows that DuckDB returns for `sql`."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == [
            (name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = Counter(relation.fetchall())
    actual = count_rows(df)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
