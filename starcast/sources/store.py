"""A versioned store of named Parquet tables that are committed atomically.

    <folder>/<table>/<version>-<attempt>/    immutable Parquet files
    <folder>/_versions/<version>.json        manifest listing the parts of each table in that version

The manifest is written last, so a job that fails midway leaves the previous version current, and a rerun
replaces tables without deleting anything. Concurrent writers to the same folder are not supported.

Appends and upserts write only the new rows, as an additional part of the table. Keyed tables are merged on read:
the rows for each key come from the newest part that contains it. Older parts are compacted as they accumulate, so
the number of parts grows logarithmically with table size.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_concurrently
from starcast.sources.filesystem import (
    create_text_atomically,
    exists,
    read_text,
    folder_size_bytes,
)


class MissingTableError(LookupError):
    """Raised when a required table or version does not exist."""


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: Sequence[str] | None
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, or append if there are no key columns. Null keys never match."""
    unmatched_df = (
        existing_df.join(
            updates_df.select(*key_columns), list(key_columns), "left_anti"
        )
        if key_columns
        else existing_df
    )
    return unmatched_df.unionByName(updates_df).select(*updates_df.columns)


@dataclass(frozen=True)
class SavedTables:
    """A snapshot of the store at one version. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    folder: str
    version: int = 0
    entries: Mapping[str, dict] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._entry(name)["parts"])

    def last_added(self, name: str) -> DataFrame:
        """Return the rows from the most recent write to a table."""
        return self._read(name, self._entry(name)["parts"][-1:])

    def emptied(self) -> "SavedTables":
        """Return an empty snapshot at the same version, so that the next commit inherits no tables or notes."""
        return SavedTables(self.spark, self.folder, self.version)

    def update(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        partition_by: Mapping[str, str] | None = None,
        notes: Mapping[str, object] | None = None,
        keys: Mapping[str, Sequence[str]] | None = None,
        compression: str | None = None,
    ) -> "SavedTables":
        """Commit the next version. Tables and notes that are not specified carry over unchanged.

        Rows appended to a table listed in ``keys`` are upserted, replacing existing rows with the same key.
        ``partition_by`` maps a table to its partition column. ``compression`` overrides the session's codec.
        """
        replace, append, partition_by, keys = (
            replace or {},
            append or {},
            partition_by or {},
            keys or {},
        )
        tables = {**replace, **append}
        version = self.version + 1
        attempt_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"

        def write_table(name: str) -> tuple[str, dict]:
            part = f"{name}/{attempt_id}"
            layout = {"key": keys.get(name), "partition": partition_by.get(name)}
            tables[name].write.parquet(
                f"{self.folder}/{part}",
                partitionBy=layout["partition"],
                compression=compression,
            )
            existing_parts = (
                self._merged_parts(name, f"{part}-merged")
                if name in append and name in self
                else []
            )
            return name, {
                "schema": tables[name].schema.jsonValue(),
                "parts": [*existing_parts, part],
                **layout,
            }

        manifest = {
            "entries": {
                **self.entries,
                **dict(run_concurrently(self.spark, write_table, tables)),
            },
            "notes": {**self.notes, **(notes or {})},
        }
        create_text_atomically(
            self.spark, _version_file(self.folder, version), json.dumps(manifest)
        )
        return SavedTables(self.spark, self.folder, version, **manifest)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(
                f"no table '{name}' is saved in {self.folder}; it holds {sorted(self.entries)}"
            )
        return self.entries[name]

    def _merged_parts(self, name: str, merged_part: str) -> list[str]:
        """Compact from the first part that is no larger than all later parts combined, and return the new part list."""
        parts = self.entries[name]["parts"]
        partition_column = self.entries[name].get("partition")
        sizes = [
            folder_size_bytes(self.spark, f"{self.folder}/{part}") for part in parts
        ]
        for start in range(len(parts) - 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._read(name, parts[start:]).write.parquet(
                    f"{self.folder}/{merged_part}", partitionBy=partition_column
                )
                return [*parts[:start], merged_part]
        return parts

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.entries[name]["schema"])
        key_columns = self.entries[name].get("key")
        try:
            part_dfs = [
                self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")
                for part in parts
            ]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingTableError(
                f"the files of table '{name}' are gone from {self.folder}"
            ) from error
        return reduce(lambda acc, df: upsert(acc, df, key_columns), part_dfs).select(
            *schema.names
        )


def _version_file(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version:08d}.json"


def _latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version. Versions are contiguous, so a binary search avoids listing the directory."""

    def is_missing(version: int) -> bool:
        return not exists(spark, _version_file(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def load_tables(
    spark: SparkSession, folder: str, version: int | None = None
) -> SavedTables:
    """Load the given version of a store, defaulting to the latest committed version."""
    if version is None:
        version = _latest_version(spark, folder)
    elif not exists(spark, _version_file(folder, version)):
        raise MissingTableError(f"{folder} has no version {version}")
    if not version:
        return SavedTables(spark, folder)
    return SavedTables(
        spark,
        folder,
        version,
        **json.loads(read_text(spark, _version_file(folder, version))),
    )


def save_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
    compression: str | None = None,
) -> SavedTables:
    """Commit a new version of ``folder`` containing only ``tables``, so that no stale tables carry over."""
    return (
        load_tables(spark, folder)
        .emptied()
        .update(tables, partition_by=partition_by, compression=compression)
    )
