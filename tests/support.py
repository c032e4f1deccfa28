"""Helpers for building input tables and comparing results."""

import contextlib
import importlib
import importlib.util
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from starcast.__main__ import all_jobs
from starcast.operators.skew import HOT_KEY_ROWS_SETTING
from starcast.plans.shared_sql import EVENTS_CTE, GENRES_CTE, HISTORY_CTE, model, scored
from starcast.sources.tables import SCHEMAS

# Force small tables through the large-data code paths: disable broadcast joins and split hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "60",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(data_dir, name, rows, part=0):
    """Write rows, given as tuples or an Arrow table, to a Parquet part file of an input table."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.cast(schema), table_dir / f"part-{part}.parquet")


def write_tables(data_dir, **tables):
    """Write the given input tables, leaving the others empty, and return the directory path."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        rounded_floats = [
            repr(round(value, 6) + 0.0) if isinstance(value, float) else ""
            for value in row
        ]
        return non_floats, rounded_floats, repr(row)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert _values_match(actual_row, expected_row, tolerance), (
            actual_row,
            expected_row,
        )


@contextlib.contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_task_retries(rows):
    """Return the same rows, but fail each task at the end of its first attempt and reverse each batch on retry."""

    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise ConnectionError("a failure made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def query_model_as_pandas(data_dir, query):
    """Query ``history``, ``feed``, the additive model and ``scored`` history, and return a pandas DataFrame."""
    return run_sql(
        data_dir,
        f"WITH {HISTORY_CTE}, {EVENTS_CTE}, {GENRES_CTE}, {model()}, {scored('history')} {query}",
    ).to_pandas()


def get_jobs_with_sql():
    """Map job name to ``(job, statement)`` for every job with a statement in its companion ``_sql`` module."""
    jobs = {}
    for name, job in all_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            statement = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if statement:
                jobs[name] = job, statement
    return jobs


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def rms(values):
    return math.sqrt((values**2).mean())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_checks_concurrently(check, names):
    """Run ``check`` for each name in a thread pool, since small Spark jobs mostly wait. Return completed futures."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}
