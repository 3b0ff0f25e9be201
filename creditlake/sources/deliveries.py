"""Parse and validate deliveries: many small CSV files, each stored as one `(file_id, csv_text)` row.

Unlike a bulk extract, every delivered file has its own header, and any record may be malformed.
Files are split into records in the JVM and the records are repartitioned before parsing, so that
one very large file does not cause a straggler task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    floor,
    get,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from creditlake.functions.columns import nested_literal, count_true, snake_case
from creditlake.functions.csv_text import (
    DECIMAL_PATTERN,
    SAFE_INTEGER_PATTERN,
    decimal_number,
    present,
    split_fields,
    split_records,
)
from creditlake.functions.frames import alias_columns
from creditlake.functions.numbers import sum_or_zero
from creditlake.functions.parsing import full_match
from creditlake.sources.manifests import decoded_path

RECORDS_PER_RUN = 4096


def as_deliveries(binary_files: DataFrame) -> DataFrame:
    """Convert a batch or streaming `binaryFile` DataFrame to deliveries, using the file path as `file_id`."""
    file_id = decoded_path(col("_metadata.file_path")).alias("file_id")
    return binary_files.select(file_id, col("content").cast("string").alias("csv_text"))


def _parse_records(files: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return one row per record, with `file_id`, `record_no`, `raw_record`, `fields` and `is_ragged`.

    The header is record 0; a file containing only empty lines yields one row with a null record. `header_exprs`
    are expressions over `header`, evaluated once per file and repeated on each of its records.
    """
    with_header_df = (
        files.filter(col("csv_text") != "")
        .select("file_id", split_records(col("csv_text")).alias("records"))
        .withColumn("header", split_fields(get("records", 0)))
        .select(
            "file_id",
            "records",
            array_size("header").alias("width"),
            *alias_columns(header_exprs),
        )
    )
    records_df = with_header_df.select(
        "file_id",
        "width",
        *header_exprs,
        posexplode_outer("records").alias("record_no", "raw_record"),
    )
    return (
        records_df.repartition("file_id", floor(col("record_no") / RECORDS_PER_RUN))
        .withColumn("fields", split_fields(col("raw_record")))
        .withColumn("is_ragged", array_size("fields") != col("width"))
    )


def _parse_typed_records(files: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Parse records into the declared typed columns, counting invalid numeric fields in `bad_values`."""
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in declared)
    )
    field_exprs = {
        snake_case(name): present(get("fields", col("positions")[index]))
        for index, name in enumerate(declared)
    }
    numeric_columns = [
        snake_case(name)
        for name, data_type in declared.items()
        if data_type != "string"
    ]
    return (
        _parse_records(files, positions=positions)
        .withColumns(field_exprs)
        .withColumn(
            "bad_values",
            count_true(~full_match(name, DECIMAL_PATTERN) for name in numeric_columns),
        )
        .withColumns({name: decimal_number(col(name)) for name in numeric_columns})
    )


def parse_deliveries(files: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Parse every record using the `declared` schema, which maps header names to string or double.

    Columns are matched by exact name in any order; missing columns are null and extra columns are ignored.
    Returns `file_id`, `record_no` (1-based), `verdict` (bad_field_count, bad_number or loaded), the
    declared columns with snake_case names, and `raw_record` where the verdict is not loaded. Records with
    the wrong field count have all-null values, and invalid numeric fields become null.
    """
    is_ragged = col("is_ragged")
    verdict = col("verdict")
    classified_df = _parse_typed_records(files, declared).withColumn(
        "verdict",
        when(is_ragged, "bad_field_count")
        .when(col("bad_values") > 0, "bad_number")
        .otherwise("loaded"),
    )
    return classified_df.filter(col("record_no") > 0).select(
        "file_id",
        col("record_no").cast("long"),
        "verdict",
        *(
            when(~is_ragged, col(name)).alias(name)
            for name in map(snake_case, declared)
        ),
        when(verdict != "loaded", col("raw_record")).alias("raw_record"),
    )


def check_deliveries(files: DataFrame, declared: Mapping[str, str]) -> DataFrame:
    """Validate each non-empty file against the declared schema.

    Reports missing and extra columns (sorted, joined by `|`) and the counts of records, records whose field
    count differs from the header, and invalid numeric values in the remaining records.
    """
    is_record = col("record_no") > 0
    file_stats_df = (
        _parse_typed_records(files, declared)
        .groupBy("file_id")
        .agg(
            coalesce(F.max(when(~is_record, col("fields"))), array()).alias("header"),
            count_if(is_record).alias("record_count"),
            count_if("is_ragged").alias("ragged_records"),
            sum_or_zero(when(is_record & ~col("is_ragged"), col("bad_values"))).alias(
                "bad_values"
            ),
        )
    )
    expected_columns = nested_literal(list(declared), "array<string>")
    report_df = file_stats_df.select(
        "file_id",
        array_join(sort_array(array_except(expected_columns, "header")), "|").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except("header", expected_columns)), "|").alias(
            "extra_columns"
        ),
        "record_count",
        "ragged_records",
        "bad_values",
    )
    columns_match = (col("missing_columns") == "") & (col("extra_columns") == "")
    return report_df.withColumn(
        "passed", columns_match & (col("ragged_records") + col("bad_values") == 0)
    )


def infer_delivery_types(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all records whose field count matches the header.

    A column is long if every field is an integer of up to 18 digits, double if all non-null values are
    numeric or all values are null, and string otherwise.
    """
    well_formed_fields = when(~col("is_ragged"), col("fields"))
    fields = (
        _parse_records(files)
        .select(
            "file_id",
            "record_no",
            posexplode(well_formed_fields).alias("position", "field"),
        )
        .withColumn("column_no", col("position") + 1)
    )
    is_record = col("record_no") > 0
    value = present(col("field"))
    kind = (
        when(~is_record, "header")
        .when(value.isNull(), "missing")
        .when(full_match("field", SAFE_INTEGER_PATTERN), "integer")
        .when(full_match("field", DECIMAL_PATTERN), "number")
        .otherwise("text")
    )
    # Count by kind first to keep the per-field work in a hash aggregate; `max` on strings requires a sort.
    kind_counts_df = fields.groupBy(
        "file_id",
        "column_no",
        kind.alias("kind"),
        when(~is_record, col("field")).alias("name"),
    ).count()

    def count_fields(*kinds: str) -> Column:
        return sum_or_zero(when(col("kind").isin(*kinds), col("count")))

    record_count = count_fields("missing", "integer", "number", "text")
    return kind_counts_df.groupBy("file_id", "column_no").agg(
        F.max("name").alias("column_name"),
        record_count.alias("record_count"),
        count_fields("missing").alias("missing_count"),
        when((record_count > 0) & (count_fields("integer") == record_count), "long")
        .when(count_fields("text") == 0, "double")
        .otherwise("string")
        .alias("data_type"),
    )
