import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from starcast.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_dir,
    materialize,
    release,
    scratch_scope,
)
from starcast.sources.store import MissingTableError, load_tables, save_tables
from tests.support import rows_of, session_settings


def test_save_overwrites_tables_and_retains_old_version(spark, tmp_path):
    initial_tables = save_tables(
        spark, str(tmp_path), {"numbers": spark.range(2), "other": spark.range(1)}
    )
    assert rows_of(initial_tables.update({"numbers": spark.range(3)})["other"]) == [
        (0,)
    ]
    save_tables(spark, str(tmp_path), {"numbers": spark.range(5, 6)})
    latest_tables = load_tables(spark, str(tmp_path))
    assert rows_of(latest_tables["numbers"]) == [(5,)] and "other" not in latest_tables
    assert rows_of(load_tables(spark, str(tmp_path), version=1)["numbers"]) == [
        (0,),
        (1,),
    ]


def test_failed_update_leaves_existing_tables_unchanged(spark, tmp_path):
    saved_tables = save_tables(spark, str(tmp_path), {"numbers": spark.range(1)})
    with pytest.raises(SparkRuntimeException):
        saved_tables.update(
            {
                "numbers": spark.range(9),
                "broken": spark.range(1).selectExpr("int(raise_error('stop')) AS x"),
            }
        )
    reloaded_tables = load_tables(spark, str(tmp_path))
    assert (
        rows_of(reloaded_tables["numbers"]) == [(0,)]
        and "broken" not in reloaded_tables
    )
    assert (
        reloaded_tables.update(append={"numbers": spark.range(1)})["numbers"].count()
        == 2
    )


def test_upserts_replace_rows_by_key_and_compact_parts(spark, tmp_path):
    saved_tables = save_tables(
        spark,
        str(tmp_path),
        {"latest": spark.range(0, 8, 1, 1).selectExpr("id", "0 AS batch")},
    )
    for batch_id in range(1, 7):
        updates_df = spark.range(batch_id, batch_id + 3, 1, 1).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        saved_tables = saved_tables.update(
            append={"latest": updates_df}, keys={"latest": ["id"]}
        )
        assert load_tables(spark, str(tmp_path)).version == batch_id + 1
    expected = [(row_id, min(row_id, 6)) for row_id in range(9)]
    assert rows_of(load_tables(spark, str(tmp_path))["latest"]) == expected
    assert len(saved_tables.entries["latest"]["parts"]) <= 2 + math.log2(
        saved_tables.version
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    saved_df = save_tables(spark, str(tmp_path), {"numbers": spark.range(1)})["numbers"]
    unscoped_df = materialize(saved_df)
    with scratch_scope():
        scratch_files = materialize(saved_df).inputFiles()
    release(saved_df)
    assert scratch_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in scratch_files
    )
    assert saved_df.count() == unscoped_df.count() == 1


def test_update_from_stale_version_is_rejected(spark, tmp_path):
    stale_tables = load_tables(spark, str(tmp_path))
    save_tables(spark, str(tmp_path), {"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_tables.update({"numbers": spark.range(2)})


def test_partitioned_table_has_one_directory_per_value_and_may_be_empty(
    spark, tmp_path
):
    df = spark.range(4).selectExpr("if(id < 3, 'train', 'test') AS split", "id")
    tables = {"full": df, "empty": df.limit(0)}
    saved_tables = save_tables(
        spark, str(tmp_path), tables, partition_by=dict.fromkeys(tables, "split")
    )
    assert (
        rows_of(saved_tables["full"]) == rows_of(df)
        and saved_tables["empty"].count() == 0
    )
    assert (
        spark.read.parquet(str(next(tmp_path.glob("full/*/split=train")))).count() == 3
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'scores'"):
        load_tables(spark, str(tmp_path))["scores"]

    save_tables(spark, str(tmp_path / "whole"), {"scores": spark.range(1)})
    manifest_path = Path("_versions/00000001.json")
    (tmp_path / "hollow" / manifest_path.parent).mkdir(parents=True)
    (tmp_path / "hollow" / manifest_path).write_text(
        (tmp_path / "whole" / manifest_path).read_text()
    )
    with pytest.raises(MissingTableError, match="'scores' are gone"):
        load_tables(spark, str(tmp_path / "hollow"))["scores"]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in uri for uri in materialize(spark.range(3)).inputFiles()
            )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
