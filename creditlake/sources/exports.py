"""Export tables for consumers outside the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from creditlake.functions.columns import column, get_string_columns
from creditlake.session import concurrently
from creditlake.sources.csv_files import read_exported_csv, write_csv
from creditlake.sources.lake import Lake
from creditlake.sources.manifests import stage_manifest

FORMATS = ("csv", "parquet")


def export(
    lake: Lake, name: str, df: DataFrame, formats: Sequence[str] = FORMATS
) -> dict[str, DataFrame]:
    """Publish a table to `exports/<name>/<format>` in each format and read the exports back, keyed by format.

    CSV cannot distinguish empty strings from null, so empty strings become null in every format.
    """
    if unsupported := set(formats) - set(FORMATS):
        raise ValueError(f"cannot export as {', '.join(sorted(unsupported))}")
    df = df.withColumns(
        {
            col_name: nullif(column(col_name), lit(""))
            for col_name in get_string_columns(df)
        }
    )
    csv_table = f"exports/{name}/csv"
    parquet_table = f"exports/{name}/parquet"
    with lake.release() as release:
        writers = {
            "csv": lambda: write_csv(df, release.stage(csv_table)),
            "parquet": lambda: release.write(parquet_table, df),
        }
        concurrently(lake.spark, lambda fmt: writers[fmt](), formats)
    return {
        fmt: (
            read_exported_csv(lake.spark, lake.path(csv_table), df.schema)
            if fmt == "csv"
            else lake.read(parquet_table)
        )
        for fmt in formats
    }


def replace_partition(
    lake: Lake, table: str, partition: str, df: DataFrame
) -> DataFrame:
    """Overwrite one partition of a table, such as `year=2018`, leaving all other files unchanged.

    `df` must not include the partition column. Returns the validated manifest of the whole table.
    """
    with lake.release() as release:
        release.write(f"{table}/{partition}", df)
        stage_manifest(release, table, [table])
    return lake.read(f"manifests/{table}")
