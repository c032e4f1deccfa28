"""Intermediate tables in the cluster's shared checkpoint directory.

Writing an intermediate result as Parquet truncates its lineage, survives executor loss, enables column
pruning downstream, and gives the planner accurate size statistics for choosing a join strategy.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.sources.filesystem import create_temporary_folder, resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet compression codec for tables where size on disk matters more than write time.
COMPACT_CODEC = "zstd"

log = logging.getLogger(__name__)

_scratch_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this job run under the checkpoint directory."""
    folder = output_dir or f"{checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def _scratch_folder(spark: SparkSession) -> str:
    parent = checkpoint_dir(spark)
    if parent not in _scratch_folders:
        _scratch_folders[parent] = create_temporary_folder(spark, parent)
    return _scratch_folders[parent]


def write_scratch(rows: DataFrame, compression: str | None = None) -> str:
    """Write ``rows`` to a new temporary folder and return its path. The folder is kept until the application ends."""
    folder = f"{_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(folder, compression=compression)
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using the ``spark`` session if one is given.

    The table is kept until it is released or the application ends.
    """
    folder = write_scratch(rows, compression)
    table = (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    _scratch_scope.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_folders:
            fs, path = resolve_path(table.sparkSession, _table_folders.pop(table))
            fs.delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so that Spark deletes the shuffle files of unreferenced plans.

    Shuffle cleanup only runs after a driver GC, and the periodic GC can be up to 30 minutes away.
    """
    spark._jvm.System.gc()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the tables that the current thread materialized inside the block."""
    tables = []
    token = _scratch_scope.set(tables)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        release(*tables)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get
