"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from creditlake.functions.columns import ColumnOrName, column
from creditlake.functions.frames import alias_columns
from creditlake.session import shuffle_partitions


def text_bytes(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column(text).cast("string"), lit("")).cast("binary")


def document_key(id_column: str, text: ColumnOrName) -> Column:
    """Build a non-null join key shared only by rows with the same id and text."""
    return struct(
        column(id_column).alias("id"), xxhash64(column(text)).alias("text_hash")
    )


def pack_row(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that they cannot collide with the added temporary columns."""
    return df.select(struct("*").alias("row"), *alias_columns(temp_columns))


def unpacked(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and append the result columns."""
    input_columns = {
        name: col("row")[name]
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    }
    return df.select(*input_columns.values(), *result_columns.values()).toDF(
        *input_columns, *result_columns
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a `salt` column that spreads each key's rows across all tasks and is deterministic across retries."""
    return df.withColumn(
        "salt", pmod(F.hash(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df`, in which any key may be hot, to a `lookup_df` that is too large to broadcast.

    `skewed_df` should be narrow and materialised. All of its rows are salted, and each lookup row is
    replicated only for the salts that occur with its join key.
    """
    salted = with_salt(skewed_df, salt_by)
    replicated_lookup = salted.select(on, "salt").distinct().join(lookup_df, on)
    return salted.join(replicated_lookup, [on, "salt"], how).drop("salt")
