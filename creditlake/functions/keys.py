"""Hash keys derived from row values, so they are deterministic across runs and need no lookup."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, xxhash64
from pyspark.sql.types import FractionalType, StructType

from creditlake.functions.columns import column


def row_hash(schema: StructType) -> Column:
    """Return a SHA-256 hex digest of the columns in `schema`, wide enough to identify a row in any table.

    Values are serialised as JSON, which distinguishes null from an empty string and preserves column boundaries.
    Adding zero normalises -0.0 to 0.0, since the two are equal but would serialise differently.
    """
    values = [
        (
            (column(field.name) + 0).alias(field.name)
            if isinstance(field.dataType, FractionalType)
            else column(field.name)
        )
        for field in schema
    ]
    return sha2(
        to_json(struct(*values), {"ignoreNullFields": "true", "timeZone": "UTC"}), 256
    )


def compact_key(key_cols: Sequence[str]) -> Column:
    """Hash the columns into a 64-bit surrogate key for dimension tables, whose keys are checked for uniqueness.

    `xxhash64` skips nulls, so each value is preceded by its null flag to preserve its position.
    """
    return xxhash64(
        *(part for value in map(column, key_cols) for part in (value.isNull(), value))
    )
