"""Test that blocking gates stop a table and its downstream tables, warnings do not, and exit codes report failures."""

import pytest
from pyspark.sql.functions import col

from creditlake import cli
from creditlake.errors import QualityError
from creditlake.plans.gated_release import (
    QualityGate,
    orphans_of,
    validate_and_publish,
    repeated_rows,
    rows_where,
)
from tests.support import assert_rows, table

DEPENDS_ON = {"child": ["parent"], "grandchild": ["child"]}


def release(spark, lake, parent_ids, strict=False):
    parent_df = table(spark, id=parent_ids)
    other_df = table(spark, id=[1, 1])
    tables = {
        "grandchild": spark.range(3),
        "child": spark.range(1, 3),
        "parent": parent_df,
        "other": other_df,
    }
    gates = [
        QualityGate(
            "parent", "accuracy", rows_where(col("id") < 0), allowed_percent=25
        ),
        QualityGate("child", "integrity", orphans_of(parent_df, "id")),
        QualityGate("grandchild", "uniqueness", repeated_rows),
        QualityGate("other", "uniqueness", repeated_rows, blocking=False),
    ]
    return validate_and_publish(lake, tables, gates, DEPENDS_ON, strict).drop(
        "dimension"
    )


def test_blocked_table_and_downstream_tables_keep_previous_release(spark, lake):
    warning_row = ("other", 2, 1, False, "published", 2)
    at_threshold = [
        ("parent", 4, 1, True, "published", 4),
        ("child", 2, 0, True, "published", 2),
        warning_row,
    ]
    assert_rows(
        release(spark, lake, [-1, 1, 2, 3]),
        [*at_threshold, ("grandchild", 3, 0, True, "published", 3)],
    )
    above_threshold = [
        ("parent", 3, 1, False, "blocked", 4),
        ("child", 2, 0, True, "held", 2),
        warning_row,
    ]
    assert_rows(
        release(spark, lake, [-1, 1, 2]),
        [*above_threshold, ("grandchild", 3, 0, True, "held", 3)],
    )


def test_strict_release_raises_after_writing_all_gate_results(spark, lake):
    with pytest.raises(QualityError, match="parent"):
        release(spark, lake, [-1, 1, 2], strict=True)
    assert lake.read("reports/released_gates").count() == 4
    assert lake.storage.names_in(lake.path("released")) == ["other"]


def test_strict_run_returns_exit_code_1_on_failed_check(sample_tables):
    freshness_args = [
        "run",
        "check_freshness",
        "--tables",
        sample_tables,
        "--strict",
        "--set",
    ]
    assert [
        cli.main([*freshness_args, f"max_age_days={days}"]) for days in (0, 9_999)
    ] == [1, 0]
