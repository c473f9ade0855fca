"""Test helpers for comparing Spark results with DuckDB and building small tables."""

import importlib
import importlib.util
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrisk.plans.data_folder import TABLES, Table

_DUCKDB_TO_SPARK_TYPE = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a named query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def connect_duckdb(
    data_dir: str, tables: Sequence[Table] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a data folder."""
    conn = duckdb.connect()
    for table in tables:
        path = table.path(data_dir)
        file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        conn.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')")
    return conn


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, tables: Sequence[Table] = TABLES
) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    with connect_duckdb(data_dir, tables) as conn:
        expected = conn.sql(sql)
        assert result_df.dtypes == [
            (n, _DUCKDB_TO_SPARK_TYPE.get(str(t), t))
            for n, t in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a relative tolerance of 1e-9."""
    actual = _collect_sorted(actual)
    expected = _collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to a data folder. Unspecified tables are written empty."""
    for table in TABLES:
        write_parquet(
            Path(table.path(data_dir)), table.schema, rows_by_table.get(table.name, ())
        )
    return str(data_dir)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def ledger_rows(*transactions: dict) -> list[tuple]:
    """Build ledger rows in the given order. Each dict overrides the default column values for one row."""
    defaults = {
        "customer_id": "CUST_1",
        "txn_timestamp": None,
        "amount": None,
        "txn_type": None,
        "description": None,
    }
    return [
        tuple(
            (
                {"row_ord": row_ord, "transaction_id": f"T{row_ord}"}
                | defaults
                | transaction
            ).values()
        )
        for row_ord, transaction in enumerate(transactions, start=1)
    ]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the records it reads from files and checkpoints, using Spark task metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle output and removing cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_key, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
