"""A directory of Parquet tables that jobs update using the write-audit-publish pattern.

    with lake.release() as release:
        release.write("silver/loans", typed)
        require_equal("loans in Silver", bronze.count(), release.read("silver/loans").count())

Nothing is visible until the block exits successfully, so a failed job or check leaves the existing
tables in place. Replaced tables are archived under `_history/` and never deleted by the lake.
A release is left partially published only if the process is killed between two renames; rerun it to recover.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from creditlake.functions.frames import row_counts
from creditlake.session import concurrently, session_defaults
from creditlake.storage import Storage, new_shared_path

# Allowing more concurrent file writers than `route` partitions lets a task write rows without sorting them.
# With planned writes disabled the limit is read only once, so changing it is safe for writes in other threads.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


class Lake:
    """Tables named by their path under `root`, such as `silver/accepted_loans`.

    Without a root, the lake is a new folder under `spark.checkpoint.dir`. A table has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root) if root else new_shared_path(spark)
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root)
        self.known_schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self.storage.exists(self.path(name))

    def read(self, table: str) -> DataFrame:
        schema = self.known_schemas.get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a table, replacing any existing version, and read it back."""
        with self.release() as release:
            release.write(table, df, partition_by)
        return self.read(table)

    def read_record(self, name: str) -> dict | None:
        """Read a published JSON record, or return None if it does not exist."""
        file = f"{name}.json"
        return (
            json.loads(self.storage.read_text(self.path(file)))
            if self.exists(file)
            else None
        )

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Publish all outputs staged in the block, or roll back if the block raises."""
        release = Release(self)
        try:
            yield release
            release.publish()
        except BaseException:
            release.roll_back()
            raise
        finally:
            self.storage.remove(release.folder)


class Release:
    """A set of outputs staged in a dedicated directory and published together."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self.folder = lake.path(f"_staging/{self.id}")
        self.schemas: dict[str, StructType] = {}
        self.waiting: dict[str, str] = {}
        self._moves: list[tuple[str, str]] = []

    def scratch(self) -> str:
        """Return a unique path for intermediate files, which are deleted when the release ends."""
        return f"{self.folder}/scratch-{uuid.uuid4().hex}"

    def materialised(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to scratch files so that several tables in the release can reuse it."""
        scratch_dir = self.scratch()
        df.write.parquet(scratch_dir)
        return self.lake.spark.read.schema(df.schema).parquet(scratch_dir)

    def stage(self, name: str) -> str:
        """Register an output of any format to be published as `name` and return its staging path."""
        return self.waiting.setdefault(name, f"{self.folder}/{name}")

    def read(self, table: str) -> DataFrame:
        """Read a staged table for validation. The DataFrame becomes invalid once the release is published."""
        return self.lake.spark.read.schema(self.schemas[table]).parquet(
            self.waiting[table]
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each staged table from its Parquet footers."""
        return row_counts({table: self.read(table) for table in self.schemas})

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Stage a table."""
        df.write.parquet(self.stage(table), partitionBy=list(partition_by))
        self.schemas[table] = df.schema

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage independent tables concurrently. They are published in the order given."""
        for table in tables:
            self.stage(table)
        concurrently(
            self.lake.spark, lambda table: self.write(table, tables[table]), tables
        )

    def write_split(
        self, df: DataFrame, condition: Column, valid_table: str, rejected_table: str
    ) -> None:
        """Stage rows matching `condition` and all remaining rows as two tables, computing `df` only once."""
        scratch_dir = self.scratch()
        routed_df = df.withColumn(
            "route", when(condition, "passed").otherwise("refused")
        )
        with session_defaults(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            routed_df.write.parquet(scratch_dir, partitionBy="route")
        for route, table in {"passed": valid_table, "refused": rejected_table}.items():
            if self.lake.storage.exists(f"{scratch_dir}/route={route}"):
                self.waiting[table] = f"{scratch_dir}/route={route}"
                self.schemas[table] = df.schema
            else:
                self.write(table, df.limit(0))

    def write_record(self, name: str, record: Mapping) -> None:
        """Stage a small JSON document, such as a run's outcome, alongside the tables it describes."""
        self.lake.storage.write_text(
            self.stage(f"{name}.json"), json.dumps(record) + "\n"
        )

    def publish(self) -> None:
        """Move staged outputs to their final paths, in staging order."""
        for name, staged_path in self.waiting.items():
            if self.lake.exists(name):
                self._move(
                    self.lake.path(name), self.lake.path(f"_history/{self.id}/{name}")
                )
            self._move(staged_path, self.lake.path(name))
        self.lake.known_schemas.update(self.schemas)
        self.waiting.clear()

    def roll_back(self) -> None:
        """Revert any published outputs and restore the tables they replaced."""
        for table in self.schemas:
            self.lake.known_schemas.pop(table, None)
        while self._moves:
            source, target = self._moves.pop()
            self.lake.storage.move(target, source)

    def _move(self, source: str, target: str) -> None:
        self.lake.storage.move(source, target)
        self._moves.append((source, target))
