"""Upsert support for lake tables, since plain Parquet has no `MERGE`.

Each batch adds one numbered directory, called a *run*. Reads resolve each key to the latest run containing it.

- Large runs are hash-partitioned on the first key column into ranges, each a directory of about `range_bytes`.
  Key lookups read only the ranges that the batch's keys hash to.
- A run is compacted with newer runs only once they total `MERGE_RATIO` times its size. Small batches therefore never
  rewrite a large run, and both the number of rewrites per row and the number of active runs are logarithmic.

The `_layout.json` in a batch's directory lists the runs active after that batch. Directories not listed in the
last two layouts are no longer read and can be expired.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from creditlake.functions.frames import join_on_keys, union_all
from creditlake.sources.lake import Lake, Release

RANGE_BYTES = 128 << 20
MERGE_RATIO = 3


class SortedRun(NamedTuple):
    batch_id: int
    size: int
    ranges: int
    columns: str


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table in which a batch's rows replace all earlier rows with the same `keys`.

    The first key determines the hash range, so it should have high cardinality and low skew. Set `nullable_keys`
    if keys can be null; it is off by default because null-safe joins cost an extra shuffle.
    """

    lake: Lake
    name: str
    keys: Sequence[str]
    nullable_keys: bool = False
    range_bytes: int = RANGE_BYTES

    def next_batch_id(self) -> int:
        return max(self._batch_ids(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before a given batch."""
        runs = self.runs(before)
        if not runs:
            raise FileNotFoundError(
                f"nothing has been written to {self.lake.path(self.name)}"
            )
        df, *newer_dfs = map(self._rows_of, runs)
        if newer_dfs:
            updates_df = self._newest(union_all(newer_dfs))
            df = union_all(
                [
                    join_on_keys(
                        df, updates_df, self.keys, "left_anti", self.nullable_keys
                    ),
                    updates_df,
                ]
            )
        return df.drop("_batch")

    def rows_matching(
        self, df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Return the rows stored before a given batch that match `df` on `join_keys`.

        `join_keys` must be leading key columns, and `df` must have the table's schema.
        """
        runs = self.runs(before)
        if not runs:
            return df.limit(0)
        max_ranges, range_ids = max(run.ranges for run in runs), None
        if max_ranges > 1:
            range_ids = [
                range_id
                for (range_id,) in df.select(self._range(max_ranges))
                .distinct()
                .collect()
            ]
        existing_df = union_all(self._rows_of(run, range_ids) for run in runs)
        matched_df = join_on_keys(
            existing_df,
            df.select(*join_keys),
            join_keys,
            "left_semi",
            self.nullable_keys,
        )
        return (self._newest(matched_df) if len(runs) > 1 else matched_df).drop(
            "_batch"
        )

    def upsert(self, release: Release, df: DataFrame, batch_id: int) -> None:
        """Stage a batch of upserts. Replaying a batch overwrites its previous attempt."""
        storage = self.lake.storage
        scratch_dir = release.scratch()
        run_dir = release.stage(self._folder(batch_id))
        df.write.parquet(scratch_dir)
        batch_bytes = storage.total_bytes(scratch_dir)
        runs = self.runs(batch_id)
        retained_runs = _select_runs_to_keep(runs, batch_bytes)
        runs_to_compact = runs[len(retained_runs) :]
        num_ranges = (
            1
            << (
                (batch_bytes + sum(run.size for run in runs_to_compact))
                // self.range_bytes
            ).bit_length()
        )

        df = self.lake.spark.read.schema(df.schema).parquet(scratch_dir)
        if runs_to_compact:
            run_dfs = [
                df.withColumn("_batch", lit(batch_id)),
                *map(self._rows_of, runs_to_compact),
            ]
            df = self._newest(union_all(run_dfs)).drop("_batch")
        if num_ranges > 1:
            partitioned_df = df.withColumn(
                "_range", self._range(num_ranges)
            ).repartition("_range")
            partitioned_df.write.parquet(run_dir, partitionBy="_range")
        elif runs_to_compact:
            df.write.parquet(run_dir)
        else:
            storage.move(scratch_dir, run_dir)
        run = SortedRun(
            batch_id, storage.total_bytes(run_dir), num_ranges, df.schema.json()
        )
        storage.write_text(
            f"{run_dir}/_layout.json",
            json.dumps([active._asdict() for active in (*retained_runs, run)]),
        )

    def accumulate(
        self, release: Release, increments: DataFrame, batch_id: int
    ) -> None:
        """Upsert a batch, adding each non-key column to its existing value."""
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in increments.schema
            if field.name not in self.keys
        ]
        existing_df = self.rows_matching(increments, self.keys, batch_id)
        self.upsert(
            release,
            increments.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs),
            batch_id,
        )

    def runs(self, before: int | None = None) -> list[SortedRun]:
        """Return the currently active runs, or those active before a given batch, oldest first."""
        if before and self.lake.exists(self._folder(before - 1)):
            latest_batch_id = before - 1
        else:
            latest_batch_id = max(
                (n for n in self._batch_ids() if before is None or n < before),
                default=None,
            )
        if latest_batch_id is None:
            return []
        return [
            SortedRun(**run)
            for run in self.lake.read_record(f"{self._folder(latest_batch_id)}/_layout")
        ]

    def _batch_ids(self) -> list[int]:
        return [
            int(name) for name in self.lake.storage.names_in(self.lake.path(self.name))
        ]

    def _folder(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id:010d}"

    def _range(self, num_ranges: int) -> Column:
        """Hash the first key to a range ID.

        Range counts are powers of two, so a key's ID in a coarser run is this ID modulo that run's range count.
        """
        return pmod(xxhash64(col(self.keys[0]).cast("string")), lit(num_ranges))

    def _rows_of(
        self, run: SortedRun, range_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a run with a `_batch` column, optionally pruning partitions by the finest-grained `range_ids`."""
        paths = [run_dir := self.lake.path(self._folder(run.batch_id))]
        if (
            range_ids is not None
            and len(scan_ids := {range_id % run.ranges for range_id in range_ids})
            <= run.ranges // 2
        ):
            paths = list(
                filter(
                    self.lake.storage.exists,
                    (f"{run_dir}/_range={range_id}" for range_id in scan_ids),
                )
            )
        reader = self.lake.spark.read.schema(
            StructType.fromJson(json.loads(run.columns))
        )
        return reader.parquet(*paths, recursiveFileLookup=True).withColumn(
            "_batch", lit(run.batch_id)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("_batch").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_batch_id)
            .filter("_batch = _newest")
            .drop("_newest")
        )


def _select_runs_to_keep(
    runs: Sequence[SortedRun], batch_bytes: int
) -> Sequence[SortedRun]:
    """Return the runs preceding the oldest run due for compaction, given the size of the newer runs and new batch."""
    newer_bytes = batch_bytes + sum(run.size for run in runs)
    for index, run in enumerate(runs):
        newer_bytes -= run.size
        if newer_bytes >= MERGE_RATIO * run.size:
            return runs[:index]
    return runs
