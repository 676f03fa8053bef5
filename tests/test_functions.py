"""Tests for column expressions against known values and pure Python references."""

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    collect_column,
    collect_records,
    shuffle_rows,
    make_transactions,
)
from tillwatch.functions import exact, parsing, risk
from tillwatch.operators import features
from tillwatch.runtime.frames import create_local_dataframe

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_local_dataframe(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    return collect_column(
        df.select(build_expr(F.col("value")).alias("result")), "result"
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)), min_size=40
    )
)
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    pairs = [*pairs, (1, 200), (-1, 200), (4_999_999_999, 10**12), (0, 3), (-1, 1000)]
    quotients = evaluate(
        spark, lambda pair: exact.ratio(pair[0], pair[1]), pairs, "array<bigint>"
    )
    for (numerator, denominator), quotient in zip(pairs, quotients):
        assert (
            quotient
            == math.copysign(
                math.floor(
                    abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2)
                ),
                numerator,
            )
            / 100
        )


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, lambda value: exact.ratio(F.lit(1), value), [0, None], "bigint"
    ) == [None, None]


def test_total_avoids_floating_point_precision_loss(spark):
    amounts_df = create_local_dataframe(
        spark,
        ({"amount": value} for value in [1e20, *[0.01] * 7, -1e20]),
        "amount double",
    )
    for df in (amounts_df, shuffle_rows(amounts_df)):
        assert df.agg(exact.round_money(exact.total("amount"))).first()[0] == 0.07


@pytest.mark.parametrize(
    ("parser", "usable", "unusable"),
    [
        (
            parsing.decimal_number,
            {"-1.5": -1.5, "+.5e1": 5, "7.": 7},
            ["NaN", "1d", " 1", "1,000", "1e999", "1\n"],
        ),
        (
            lambda text: parsing.parse_integer(text, "int"),
            {"+7": 7, "-007": -7},
            ["1.0", "2147483648", "7 ", "٧"],
        ),
        (
            parsing.clock_hour,
            {"3:5:9": 3, "23:59:59": 23},
            ["24:00:00", "03:60:00", "03:00", "003:00:00", " 3:0:0"],
        ),
        (
            parsing.calendar_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-05", "2025-01-05T", "2025"],
        ),
        (
            parsing.leading_hour,
            {"25:00:00": 25, "-1:x": -1, "7": 7},
            ["noon", "4.5:00", ":30"],
        ),
        (
            parsing.leading_hour,
            {"2147483648:00": 2**31 - 1, f"-{'9' * 50}": -(2**31)},
            ["99999999999x"],
        ),
    ],
)
def test_parsers_are_strict(spark, parser, usable, unusable):
    expected = usable | dict.fromkeys([*unusable, "", None])
    assert evaluate(spark, parser, expected) == list(expected.values())


def test_response_columns_at_risk_level_boundaries(spark):
    expected = {
        0.0: ("Legitimate", 0.0, "0.0%", "Low"),
        0.07245: ("Legitimate", 0.0725, "7.25%", "Low"),
        0.35: ("Legitimate", 0.35, "35.0%", "Low"),
        0.35001: ("Legitimate", 0.35, "35.0%", "Medium"),
        0.49999: ("Legitimate", 0.5, "50.0%", "Medium"),
        0.5: ("Fraud", 0.5, "50.0%", "Medium"),
        0.7: ("Fraud", 0.7, "70.0%", "Medium"),
        0.70001: ("Fraud", 0.7, "70.0%", "High"),
        1.0: ("Fraud", 1.0, "100.0%", "High"),
        None: (None, None, None, None),
    }
    responses = evaluate(
        spark,
        lambda p: F.struct(*risk.response_columns(p).values()),
        expected,
        "double",
    )
    assert [tuple(response.values()) for response in responses] == list(
        expected.values()
    )


@few_examples
@given(st.lists(st.datetimes(), min_size=40))
def test_time_features_match_python_datetime(spark, timestamps):
    rows = [
        {
            "transaction_date": ts.date().isoformat(),
            "transaction_time": f"{ts:%H:%M:%S}",
        }
        for ts in timestamps
    ]
    for timestamp, row in zip(
        timestamps,
        collect_records(features.with_features(make_transactions(spark, *rows))),
    ):
        assert (row["hour"], row["day_of_week"], row["day_of_month"]) == (
            timestamp.hour,
            timestamp.weekday(),
            timestamp.day,
        )
        assert row["is_unusual_time"] == (timestamp.hour < 5)


@pytest.mark.parametrize(
    ("amount", "before", "after", "expected"),
    [
        (50.0, 99.0, 49.0, (50.0, 0, 0.5)),
        (99.0, 99.0, 0.0, (99.0, 1, 0.99)),
        (8.0, -1.0, -9.0, (8.0, 0, 8.0)),
        (8.0, None, 3.0, (0.0, 0, 8.0)),
        (None, 5.0, None, (0.0, 0, 0.0)),
    ],
)
def test_nulls_are_zero_filled_only_after_feature_derivation(
    spark, amount, before, after, expected
):
    transaction_df = make_transactions(
        spark, {"amount": amount, "balance_before": before, "balance_after": after}
    )
    row = features.with_model_inputs(transaction_df).first()
    assert (
        row.balance_change,
        row.zero_balance_after,
        row.amount_to_balance_ratio,
    ) == expected


def test_missing_date_and_time_columns_use_defaults(spark):
    row = features.with_features(
        make_transactions(spark, {}).drop("transaction_date", "transaction_time")
    ).first()
    assert (row.hour, row.is_unusual_time, row.day_of_week, row.day_of_month) == (
        12,
        0,
        0,
        1,
    )
