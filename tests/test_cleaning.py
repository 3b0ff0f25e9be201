"""Test the cleaning operators and their invariants."""

import pytest
from pyspark.sql.functions import col, lit, when

from creditlake.errors import SchemaError
from creditlake.operators import cleaning, silver
from creditlake.operators.cleaning import ImputationSpec
from creditlake.plans import silver as jobs
from creditlake.sources.tables import read_table
from tests.support import assert_rows, table


def test_standardize_cleans_declared_columns_and_passes_others_through(spark):
    df = spark.createDataFrame(
        [
            (" Cash  loans ", 12.0, " XNA"),
            (" XNA", 1.5, ""),
            ("\tXNA", None, None),
            (None, 3.0, "x"),
        ],
        "`Contract Type` string, TERM double, Note string",
    )
    result_df = cleaning.standardize(
        df, {"contract_type": "string", "term": "double"}, integers=["term"]
    )
    assert result_df.columns == ["contract_type", "term", "note", "nulled_fields"]
    expected = [
        ("Cash  loans", 12, " XNA", 0),
        (None, None, "", 1),
        ("\tXNA", None, None, 0),
        (None, 3, "x", 0),
    ]
    assert_rows(result_df, expected)


def test_standardize_rejects_column_name_collisions_and_schema_mismatches(spark):
    with pytest.raises(SchemaError, match="zip_code"):
        cleaning.standardize(
            spark.range(1).selectExpr("id AS `Zip Code`", "id AS zip_code"), {}
        )
    with pytest.raises(
        SchemaError, match="id is long but declared string; state is missing"
    ):
        cleaning.standardize(spark.range(1), {"id": "string", "state": "string"})


def test_standardize_is_idempotent(spark, rough_tables):
    cleaned_df = silver.clean_previous_applications(
        read_table(spark, rough_tables, "previous_application")
    )
    assert_rows(
        silver.clean_previous_applications(cleaned_df),
        cleaned_df.withColumn("nulled_fields", lit(0)).collect(),
    )


def test_deduplicate_keeps_one_row_per_key_with_nulls_last(spark):
    rows = [
        ("a", None, "first"),
        ("a", 1, "low"),
        ("a", 5, None),
        ("a", 5, "z"),
        (None, 2, "y"),
        (None, 2, "y"),
    ]
    df = spark.createDataFrame(rows, "key string, score int, note string")
    assert_rows(
        cleaning.deduplicate(df, ["key"], [-col("score"), "note"]),
        [("a", 5, "z", 4), (None, 2, "y", 2)],
    )
    assert_rows(
        cleaning.deduplicate(df), [(*row, rows.count(row)) for row in set(rows)]
    )


def test_surrogate_keys_are_unique_and_stable_after_append_and_repartition(
    spark, rough_tables
):
    rejected_df = read_table(spark, rough_tables, "rejected_applications")
    keyed_df = cleaning.with_surrogate_key(rejected_df)
    appended_df = rejected_df.union(
        rejected_df.withColumn("policy_code", lit(9.0))
    ).repartition(5)
    assert keyed_df.select("row_key").dropna().distinct().count() == rejected_df.count()
    assert keyed_df.exceptAll(cleaning.with_surrogate_key(appended_df)).isEmpty()


def test_application_keys_are_unique_and_deterministic(spark, rough_tables, lake):
    first_run_rows = jobs.silver_rejected_applications(
        spark, rough_tables, lake.root
    ).collect()
    assert len({row.application_key for row in first_run_rows} - {None}) == len(
        first_run_rows
    )
    assert_rows(
        jobs.silver_rejected_applications(spark, rough_tables, lake.root),
        first_run_rows,
    )


def test_drop_sparse_keeps_columns_at_threshold_and_protected_columns(spark):
    null_int = lit(None).cast("int")
    df = spark.range(10).withColumns(
        {"void": null_int, "ninety": when(col("id") == 0, 1), "needed": null_int}
    )
    pruned_df, report_df = cleaning.drop_sparse(df, keep=["needed"])
    assert pruned_df.columns == ["id", "ninety", "needed"]
    assert_rows(report_df.filter(~col("kept")), [("void", 100.0, False)])


def test_impute_by_group_handles_null_key_and_all_null_group(spark):
    rows = [(None, 1.0, "b"), (None, 4.0, "a"), (None, None, None), ("x", None, None)]
    df = spark.createDataFrame(rows, "kind string, score double, job string")
    imputed_df = cleaning.impute(
        df,
        [
            ImputationSpec("score", "median", by=("kind",)),
            ImputationSpec("job", "mode"),
        ],
    )
    assert_rows(
        imputed_df.filter("score_missing"),
        [(None, 2.5, "a", True, True), ("x", None, "a", True, True)],
    )


def test_unseen_categories_are_encoded_as_null(spark):
    train_df = spark.createDataFrame(
        [("b",), ("b",), ("c",), ("a",), (None,)], "kind string"
    )
    new_df = spark.createDataFrame(
        [("a",), ("b",), ("c",), ("new",), (None,)], "kind string"
    )
    encoded_df = cleaning.encode_categories(
        new_df, cleaning.build_category_catalogue(train_df, ["kind"]), {"kind": "code"}
    )
    assert_rows(encoded_df, [("b", 0), ("a", 1), ("c", 2), ("new", None), (None, None)])


def test_titles_are_matched_by_whole_words_in_rule_order(spark):
    expected_purposes = {
        "Card DEBTS": "debt_consolidation",
        "credit_card": "credit_card",
        "car2go": "personal",
        "carpentry": "other",
        "indebted": "other",
        "ROOFé": "home_improvement",
        "123 ✓": "unknown",
        None: "unknown",
    }
    titles_df = spark.createDataFrame(
        [(title,) for title in expected_purposes], "loan_title string"
    )
    assert_rows(
        silver.title_purposes(titles_df).drop("applications"), expected_purposes.items()
    )


def test_jobs_write_auxiliary_tables(spark, rough_tables, lake):
    accepted_df = read_table(spark, rough_tables, "accepted_loans")
    jobs.silver_accepted_loans(spark, rough_tables, lake.root)
    assert set(accepted_df.columns) < set(lake.read("silver/accepted_loans").columns)
    assert_rows(
        lake.read("quarantine/accepted_loans").select("reason"), [("id_not_numeric",)]
    )

    status_df = jobs.silver_bureau_status(spark, rough_tables, lake.root)
    counts = [
        status_df.filter(predicate).count()
        for predicate in ("true", "status_group = 'invalid'", "NOT has_credit")
    ]
    assert_rows(lake.read("reports/bureau_status"), [counts])

    retained_columns = {
        row.column_name
        for row in jobs.drop_sparse_columns(spark, rough_tables, lake.root).collect()
        if row.kept
    }
    expected_df = accepted_df.select(
        [name for name in accepted_df.columns if name in retained_columns]
    )
    assert_rows(lake.read("silver/accepted_loans_narrow"), expected_df.collect())


def test_rare_categories_are_grouped_and_nulls_are_preserved(spark):
    grouped_df = cleaning.group_rare_categories(
        table(spark, job=["nurse", "nurse", "pilot", None]), "job", "group", min_count=2
    )
    assert_rows(
        grouped_df,
        [("nurse", "nurse"), ("nurse", "nurse"), ("pilot", "other"), (None, None)],
    )
