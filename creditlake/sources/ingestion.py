"""Ingest raw lender deliveries into the Bronze layer at `bronze/<source>/<table>`.

Bronze keeps every record as received, including duplicates and trailer rows. Ingestion only resolves
null markers and column types, and converts headers to snake_case.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from creditlake import schemas
from creditlake.errors import SchemaError
from creditlake.functions.columns import with_snake_case_names
from creditlake.functions.frames import explode_rows, create_literal_df, union_all
from creditlake.functions.numbers import sum_or_zero
from creditlake.session import concurrently
from creditlake.sources.archives import list_archives, list_folder, read_archive_members
from creditlake.sources.csv_files import read_csv
from creditlake.sources.lake import Lake, Release
from creditlake.sources.manifests import read_footer_row_counts, stage_manifest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveSource:
    """ZIP archives at a path or glob, with each of the listed `members` loaded as a table.

    With `unpacked`, the path is a directory of extracted members. Each member's status is written to
    `reports/<name>_members`. A missing member fails the source, because Bronze would otherwise mix
    two deliveries. Disable `strict` to allow this and load the available members.
    """

    name: str
    path: str
    members: Mapping[str, str]
    strict: bool = True
    unpacked: bool = False

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(self.members.values())

    def read(self, release: Release) -> dict[str, DataFrame]:
        listing = (list_folder if self.unpacked else list_archives)(
            release.lake.spark, self.path
        )
        contents = read_archive_members(
            listing,
            self.members,
            scratch_dir=release.scratch(),
            all_or_none=self.strict,
        )
        release.lake.write(f"reports/{self.name}_members", contents.members)
        if not contents.tables:
            raise FileNotFoundError(f"{self.path} lacks {', '.join(contents.missing)}")
        if contents.missing:
            log.warning("%s lacks %s", self.path, ", ".join(contents.missing))
        return contents.tables


@dataclass(frozen=True)
class CsvSource:
    """A single table read from a file, glob or directory of plain or gzipped CSV.

    Schema drift is allowed, but input with none of the `declared` columns is rejected as the wrong file.
    """

    name: str
    path: str
    table: str
    declared: Mapping[str, str]

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def read(self, release: Release) -> dict[str, DataFrame]:
        df = read_csv(release.lake.spark, self.path, self.declared, release.scratch())
        if missing_columns := sorted(set(self.declared) - set(df.columns)):
            if len(missing_columns) == len(self.declared):
                raise SchemaError(
                    f"{self.path} has none of the columns of {self.table}"
                )
            log.warning(
                "%s lacks the columns %s", self.path, ", ".join(missing_columns)
            )
        return {self.table: df}


type Source = ArchiveSource | CsvSource


def credit_archive(path: str, strict: bool = True) -> ArchiveSource:
    """Return the source for the ZIP delivery of current applications and their six history tables."""
    return ArchiveSource("credit_archive", path, schemas.ARCHIVE_MEMBERS, strict)


def credit_folder(path: str, strict: bool = True) -> ArchiveSource:
    """Return the source for a credit-history delivery already extracted to a directory of CSV files."""
    return ArchiveSource(
        "credit_archive", path, schemas.ARCHIVE_MEMBERS, strict, unpacked=True
    )


def accepted_extract(path: str) -> CsvSource:
    """Return the source for the wide extract of funded loans."""
    return CsvSource("accepted", path, "accepted_loans", schemas.ACCEPTED_LOANS)


def rejected_extract(path: str) -> CsvSource:
    """Return the source for the high-volume extract of rejected applications, which has no primary key."""
    return CsvSource(
        "rejected", path, "rejected_applications", schemas.REJECTED_HEADERS
    )


def bronze_table(source: Source, table: str) -> str:
    """Return the name of a source's Bronze table in the lake."""
    return f"bronze/{source.name}/{table}"


def ingest(lake: Lake, source: Source) -> DataFrame:
    """Replace a source's Bronze tables in one all-or-nothing release and return the validated manifest."""
    _replace_bronze_tables(lake, source)
    return lake.read(f"manifests/{source.name}")


def _replace_bronze_tables(lake: Lake, source: Source) -> list[str]:
    with lake.release() as release:
        source_tables = source.read(release)
        tables = {
            bronze_table(source, table): with_snake_case_names(df)
            for table, df in source_tables.items()
        }
        release.write_all(tables)
        stage_manifest(release, source.name, list(tables))
    return list(source_tables)


def run_ingestion(lake: Lake, sources: Sequence[Source], run_id: str) -> DataFrame:
    """Ingest independent sources concurrently. A failed source does not stop the others.

    Each outcome is recorded under `runs/<run_id>/`. Calling again with the same `run_id` resumes the
    run and skips sources already loaded. Returns one row per table with `source_name`, `outcome`
    (loaded, failed or skipped), `error` and `bronze_rows`, the current Bronze row count. A table missing
    from a non-strict source is reported as `absent`, and resuming reloads that source.
    """
    by_name = {source.name: source for source in sources}
    if len(by_name) < len(sources):
        raise ValueError("a run cannot load two sources of the same name")
    results = concurrently(
        lake.spark,
        lambda name: _ingest_source_idempotently(lake, by_name[name], run_id),
        by_name,
    )

    def read_file_metadata(name: str) -> DataFrame:
        # Without `_metadata`, a table cached in the session would report no input files.
        return (
            lake.read(name).select("_metadata")
            if lake.exists(name)
            else create_literal_df(lake.spark, [], nothing="int")
        )

    def build_report_row(source: Source, table: str) -> dict[str, Column]:
        table_dir = lake.path(bronze_table(source, table))
        result = results[source.name]
        return {
            "table_name": lit(table),
            "source_name": lit(source.name),
            "outcome": lit(result["tables"][table]),
            "error": lit(result.get("error")).cast("string"),
            "bronze_rows": sum_or_zero(
                when(col("path").startswith(f"{table_dir}/"), col("count"))
            ),
        }

    tables = [(source, table) for source in sources for table in source.tables]
    counts = read_footer_row_counts(
        union_all(
            read_file_metadata(bronze_table(source, table)) for source, table in tables
        )
    )
    return counts.agg(
        explode_rows(build_report_row(source, table) for source, table in tables)
    )


def _ingest_source_idempotently(lake: Lake, source: Source, run_id: str) -> dict:
    record_name = f"runs/{run_id}/{source.name}"
    previous_record = lake.read_record(record_name) or {}
    if previous_record.get("outcome") == "loaded":
        return {"tables": dict.fromkeys(source.tables, "skipped")}
    record = {
        "source": source.name,
        "input": source.path,
        "attempt": previous_record.get("attempt", 0) + 1,
    }
    try:
        loaded_tables = _replace_bronze_tables(lake, source)
        record |= {
            "outcome": (
                "loaded" if len(loaded_tables) == len(source.tables) else "partial"
            ),
            "tables": {
                table: "loaded" if table in loaded_tables else "absent"
                for table in source.tables
            },
            "manifest": lake.path(f"manifests/{source.name}"),
        }
    except Exception as error:
        log.error("source %s failed: %s", source.name, error)
        record |= {
            "outcome": "failed",
            "tables": dict.fromkeys(source.tables, "failed"),
            "error": f"{type(error).__name__}: {error}",
        }
    with lake.release() as release:
        release.write_record(record_name, record)
    return record
