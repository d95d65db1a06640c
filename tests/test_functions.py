"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from demandlab.functions import dates, demand, numbers, parts, text
from demandlab.functions.metrics import regression_metrics
from demandlab.session import create_local_df
from tests.support import assert_same_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over the given values in column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_expected_units_match_hand_computed_values(spark):
    premium = (200, 499, -0.15, 100, 40)
    budget = (400, 9, -0.2, 150, 80)
    cases = [
        (*premium, date(2024, 11, 30), 1247.5, 1247.5, 20, 1, 0.6, 4.5, "low", 0, 536),
        (*budget, date(2024, 10, 15), 135, 135, 0, 0, 0.2, 4.0, "medium", 0, 0),
        (*budget, date(2024, 12, 2), 20, 22.5, 10, 1, 1.0, 5.0, "medium", -15, 708),
        (*budget, date(2024, 12, 2), 20, 22.5, 10, 1, math.nan, 5.0, "medium", 0, None),
        (*budget, date(2024, 12, 2), 20, 22.5, 10, 1, 1.0, 5.0, None, 0, None),
    ]
    schema = """base_demand double, price_min double, price_sensitivity double, promo_boost double,
        weekend_boost double, day date, price double, competitor_price double, discount_pct long,
        is_promo long, marketing_spend double, avg_rating double, stock_level string, noise double,
        wanted long"""
    df = create_local_df(spark, cases, schema).withColumn(
        "is_weekend", dates.weekend_flag("day")
    )
    units = demand.expected_units("day", col("noise"))
    assert [row[0] for row in df.select(units).collect()] == [
        case[-1] for case in cases
    ]


def test_october_has_no_seasonal_boost(evaluate):
    days = [date(2024, month, 1) for month in range(7, 13)] + [None]
    assert evaluate(demand.seasonality("x"), days, "date") == [
        1,
        1.15,
        1.15,
        1,
        1.3,
        1.3,
        None,
    ]


def test_promo_spend_is_clipped_and_preserves_nulls(evaluate):
    spend = demand.add_promo_spend(col("x"), lit(1))
    assert evaluate(spend, [0.9, 0.2, -0.5, None], "double") == [1.0, 0.5, 0.0, None]


def test_rounding_matches_numpy(evaluate):
    values = [index / 1000 for index in range(-500, 3000)]
    assert (
        evaluate(numbers.round_scaled("x", 2), values, "double")
        == np.round(values, 2).tolist()
    )


def test_trailing_dates_include_leap_day(evaluate):
    (days,) = evaluate(dates.trailing_dates(col("x"), 3), [date(2024, 3, 1)], "date")
    assert days == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def test_numeric_parsers_return_null_for_invalid_input(evaluate):
    texts = ["12", "0", "0.5", "-1e2", " 1", "1\n", "NaN", "1d", "1e999", "", None]
    assert evaluate(numbers.parse_count("x"), texts) == [12] + [None] * 10
    assert evaluate(numbers.parse_unsigned("x"), texts) == [12, 0, 0.5] + [None] * 8
    assert (
        evaluate(numbers.parse_decimal("x"), texts) == [12, 0, 0.5, -100] + [None] * 7
    )


def test_parse_string_list_accepts_only_json_string_arrays(evaluate):
    long_list = "[" + ",".join(['"a"'] * 20000) + "]"
    valid = {"[]": [], ' ["a\\"", "\\u00e9"] ': ['a"', "é"], long_list: ["a"] * 20000}
    invalid = [
        "a",
        '"a"',
        "[1]",
        "[null]",
        "['a']",
        '["a",]',
        '["a"]]',
        '[["a"]]',
        None,
    ]
    actual = evaluate(text.parse_string_list("x"), [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_partition_names_are_path_safe_and_unique(evaluate):
    names = evaluate(
        parts.name_partition_key("x"), ["a", "A", "a ", "a/", "", "é" * 500]
    )
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 60 for name in names
    )


def test_regression_metrics_skip_unscored_rows(spark):
    cases = [
        ("a", 1.0, 2.0),
        ("a", 5.0, 2.0),
        ("a", 9.0, None),
        ("b", 0.1, 0.1),
        ("b", 0.1, 2.1),
    ]
    df = create_local_df(spark, cases, "key string, label double, guess double")
    assert_same_rows(
        df.groupBy("key").agg(*regression_metrics("label", "guess")),
        [("a", 2, 5.0, 5**0.5, 2.0, -0.25), ("b", 2, 2.0, 2**0.5, 1.0, None)],
    )
