"""Helpers for naming and selecting columns, including names with special characters."""

import json
import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from creditlake.errors import SchemaError

type ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a literal column name to a Column. Column expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds once. `F.lit` would build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def snake_case(name: str) -> str:
    """`Debt-To-Income Ratio` and `debtToIncomeRatio` both become `debt_to_income_ratio`."""
    delimited_name = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name)
    return re.sub(r"[\W_]+", "_", delimited_name).strip("_").lower()


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case, raising `SchemaError` if the new names collide."""
    names = [snake_case(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it as an ordinary number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(field.name)}, CAST(NULL AS {field.dataType.typeName()})) AS {quoted(field.name)}"
                if isinstance(field.dataType, DoubleType | FloatType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
