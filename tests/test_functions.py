"""Unit tests for column expressions, covering hand-picked edge cases."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct, lit, transform

from creditlake.functions import csv_text, numbers, parsing
from creditlake.functions.columns import snake_case
from creditlake.functions.keys import compact_key, row_hash
from tests.support import assert_rows


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.iso_date,
            {
                "2016-03-14": date(2016, 3, 14),
                "2020-02-29": date(2020, 2, 29),
                "0001-01-01": date(1, 1, 1),
            },
            [
                "2017-02-30",
                "2018-7-4",
                "0000-01-01",
                " 2016-03-14",
                "2016-03-14\n",
                "2016-03-14T00",
                "2016",
            ],
        ),
        (
            parsing.month_start,
            {"Mar-2016": date(2016, 3, 1), "Dec-1969": date(1969, 12, 1)},
            [
                "mar-2016",
                "MAR-2016",
                "Sept-2015",
                "2016-03",
                "Mar-16",
                "Jan-0000",
                "Mar-2016\n",
            ],
        ),
        (
            parsing.percent,
            {"38.64%": 38.64, "-1%": -1.0, "0%": 0.0},
            ["%", "17.2", "12,5%", ".5%", "1e3%", "+1%"],
        ),
        (
            parsing.term_months,
            {"36 months": 36, "007 months": 7},
            ["1000 months", "36 Months", "٣٦ months"],
        ),
        (
            parsing.tenure_years,
            {"< 1 year": 0, "1 year": 1, "9 years": 9, "10+ years": 10},
            ["1 years", "10 years", "seasonal", "1 year,2 years"],
        ),
        (parsing.zip_prefix, {"010xx": "010"}, ["010XX", "01xx", "xxxxx", "01000"]),
        (
            csv_text.decimal_number,
            {"+1e3": 1000.0, ".5": 0.5, "-5.": -5.0},
            ["1d", " 7", "NaN", ".", "0x10", "1,5"],
        ),
        (
            parsing.normalised_text,
            {" Night\t\r\nNURSE ": "night nurse", "TÉCNICO": "técnico"},
            [" \t"],
        ),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert apply_column_function(spark, reader, expected) == list(expected.values())


def test_null_markers_require_exact_match(spark):
    values = ["XNA", "X", " NA", "na", "NONE", " ", "NA,NULL"]
    assert apply_column_function(spark, csv_text.present, values) == values
    assert not any(
        apply_column_function(spark, csv_text.present, csv_text.NULL_MARKERS)
    )


def test_csv_parsing_round_trips_python_csv_writer_output(spark):
    rng = random.Random(3)

    def random_field():
        return "".join(
            rng.choices(
                ["a", " ", '"', ",", "\\", "\n", "\r\n", "\r", "😀"],
                k=rng.randint(0, 4),
            )
        )

    tables = [
        [[random_field() for _ in range(rng.randint(1, 4))] for _ in range(8)]
        for _ in range(200)
    ]
    tables.append([['long "field"\n' * 50_000, "end"]])
    texts = []
    for index, rows in enumerate(tables):
        buffer = io.StringIO()
        line_end = ["\n", "\r\n", "\n\n"][index % 3]
        csv.writer(buffer, lineterminator=line_end).writerows(rows)
        texts.append(
            buffer.getvalue().removesuffix(line_end) if index % 2 else buffer.getvalue()
        )
    parsed = apply_column_function(
        spark,
        lambda text: transform(csv_text.split_records(text), csv_text.split_fields),
        texts,
    )
    assert parsed == tables


def test_whole_number_returns_null_for_fractions_and_overflow(spark):
    values = [
        12.0,
        -0.0,
        -(2.0**63),
        1.5,
        2.0**63,
        1e300,
        float("nan"),
        float("-inf"),
        None,
    ]
    assert apply_column_function(spark, numbers.whole_number, values, "double") == [
        12,
        0,
        -(2**63),
        *[None] * 6,
    ]


def test_thousandths_sum_exactly_without_64_bit_overflow(spark):
    assert apply_column_function(
        spark, numbers.thousandths, [0.0625, -0.0625, 1.0004, None], "double"
    ) == [63, -63, 1000, None]
    total = numbers.from_thousandths(numbers.exact_sum(numbers.thousandths("amount")))
    assert (
        spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "amount double")
        .agg(total)
        .first()[0]
        == 0
    )
    assert (
        spark.createDataFrame([(8e15,)] * 4, "amount double").agg(total).first()[0]
        == 3.2e16
    )


def test_bins_include_lower_bound(spark):
    values = [-0.01, 0.0, 9.99, 10.0, 1e9, None]
    bins = apply_column_function(
        spark, lambda value: numbers.bin_lower_bound(value, [0, 10]), values, "double"
    )
    assert bins == [None, "0", "0", "10", "10", None]
    with pytest.raises(ValueError, match="ascending"):
        numbers.bin_label("value", [2, 1], ["a", "b", "c"])


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(1000, numPartitions=7).select(
        "id", lit(0.1).alias("same"), (-col("id")).alias("falling")
    )
    assert_rows(
        df.agg(numbers.correlation("id", "same"), numbers.correlation("id", "falling")),
        [(None, -1.0)],
    )


def test_keys_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("null", None),
    ]
    df = spark.createDataFrame(rows, "x string, y string")
    assert_rows(
        df.agg(
            count_distinct(row_hash(df.schema)), count_distinct(compact_key(df.columns))
        ),
        [(8, 8)],
    )


def test_snake_case():
    names = [
        "Debt-To-Income Ratio",
        "Risk_Score",
        "SK_ID_CURR",
        "loanAmnt",
        "Branch No.",
        "DAYS_LAST_DUE_1ST",
    ]
    expected = [
        "debt_to_income_ratio",
        "risk_score",
        "sk_id_curr",
        "loan_amnt",
        "branch_no",
        "days_last_due_1st",
    ]
    assert list(map(snake_case, names)) == expected
