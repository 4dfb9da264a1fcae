"""Parquet tables with partition-level overwrites and atomic multi-table commits.

Plain Parquet cannot replace several directories atomically, so changed partitions are written to
new directories. A small JSON manifest, written last, maps each partition to its directory. A run
that fails before then leaves the previous snapshot current. Assumes a single writer per root.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.sources import storage
from quarterbook.sources.tables import empty_table

_PARTITION_COLUMN = "part"


def get_partition_values(rows: DataFrame, partition_expr: Column) -> list[str | int]:
    """Collect the distinct values of ``partition_expr``, which must have low cardinality."""
    return [row[0] for row in rows.select(partition_expr).distinct().collect()]


@dataclass(frozen=True)
class Snapshot:
    """A version of the tables under ``root``. Updates return a new snapshot, visible on commit.

    ``progress`` holds job-defined metadata that tracks which input has been processed.
    """

    spark: SparkSession
    root: str
    number: int = 0
    progress: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, root: str, version: int | None = None) -> Self:
        """Load the snapshot at ``version`` (default: latest). Empty before the first commit."""
        if version is None:
            names = storage.list_names(spark, commits_folder(root))
            version = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(storage.read_text(spark, _commit_path(root, version)))
        return cls(spark, root, version, **manifest)

    def has(self, table: str) -> bool:
        """Return whether the table exists in this snapshot."""
        return table in self.schemas

    def read(
        self, table: str, partitions: Collection[str | int] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table} has been committed in {self.root}"
            )
        folders = self.folders[table]
        partition_values = folders if partitions is None else map(str, partitions)
        paths = [
            f"{self.root}/{folders[value]}"
            for value in partition_values
            if value in folders
        ]
        schema = StructType.fromJson(self.schemas[table])
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from older snapshots or failed runs, for manual cleanup."""
        referenced = {
            folder
            for partitions in self.folders.values()
            for folder in partitions.values()
        }
        write_dirs = (
            f"{table}/{name}"
            for table in self.folders
            for name in storage.list_names(self.spark, f"{self.root}/{table}")
            if int(name.partition("-")[0]) <= self.number
        )
        partition_dirs = (
            folder
            for write_dir in write_dirs
            for folder in self._parts_in(write_dir).values()
        )
        return [
            f"{self.root}/{folder}"
            for folder in partition_dirs
            if folder not in referenced
        ]

    def _parts_in(self, folder: str) -> dict[str, str]:
        names = storage.list_names(self.spark, f"{self.root}/{folder}")
        partitions = (
            name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in partitions
        }

    def with_parts(self, table: str, rows: DataFrame, partition_expr: Column) -> Self:
        """Overwrite the partitions present in ``rows``, leaving other partitions unchanged."""
        folder = f"{table}/{self.number + 1:06d}-{uuid.uuid4().hex}"
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        new_partitions = self._parts_in(folder)
        return replace(
            self,
            schemas={**self.schemas, table: rows.schema.jsonValue()},
            folders={
                **self.folders,
                table: {**self.folders.get(table, {}), **new_partitions},
            },
        )

    def with_table(
        self, table: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> Self:
        """Overwrite an entire table."""
        truncated = replace(self, folders={**self.folders, table: {}})
        return truncated.with_parts(
            table, rows, lit(0) if partition_expr is None else partition_expr
        )

    def with_progress(self, **entries: Any) -> Self:
        """Add JSON-serializable progress metadata, to be committed together with the tables."""
        return replace(self, progress={**self.progress, **entries})

    def commit(self) -> Self:
        """Atomically commit this snapshot as the latest version."""
        manifest = {
            "progress": self.progress,
            "schemas": self.schemas,
            "folders": self.folders,
        }
        path = _commit_path(self.root, self.number + 1)
        write_manifest = partial(
            storage.write_text, self.spark, text=json.dumps(manifest)
        )
        if not storage.write_atomically(self.spark, path, write_manifest):
            raise FileExistsError(f"another run has committed {path} in the meantime")
        return replace(self, number=self.number + 1)


def commits_folder(root: str) -> str:
    """Return the commit log directory, which is created by the first commit."""
    return f"{root}/commits"


def _commit_path(root: str, version: int) -> str:
    return f"{commits_folder(root)}/{version:06d}.json"
