"""Tests for demand features and reports, using small hand-calculated sales examples.

With the profile below, the default sale has a raw demand of 110.5 - 6 * effective price = 50.5.
"""

import hashlib
import math
from datetime import date, datetime

from tests.support import assert_same_rows, day, records

PROFILES = records(
    "category base_demand price_min price_max price_sensitivity promo_boost weekend_boost",
    ("a", 100.0, 10.0, 20.0, -0.5, 30.0, 20.0),
)
DEFAULT_SALE = {
    "store_id": 1,
    "sale_date": day(1),
    "category": "a",
    "price": 10.0,
    "competitor_price": 10.0,
    "discount_pct": 0,
    "is_weekend": 0,
    "is_promo": 0,
    "marketing_spend": 0.005,
    "avg_rating": 4.0,
    "stock_level": "medium",
    "units_sold": 50,
    "received_at": day(2),
}


def make_sales(*overrides: dict) -> list[dict]:
    """Build one DEFAULT_SALE row per override, with IDs from 0, plus a duplicate of the first."""
    rows = [
        DEFAULT_SALE | {"sale_id": i} | override for i, override in enumerate(overrides)
    ]
    return [*rows, rows[0]]


def test_calendar_features_use_local_date_and_october_has_no_boost(report):
    dates = [datetime(2025, 3, 9, 2, 30), datetime(2025, 9, 30, 23, 59)]
    dates += [datetime(2025, 10, 31, 23, 59), datetime(2025, 11, 1)]
    rows = make_sales(
        *({"sale_date": sale_date, "is_weekend": 1} for sale_date in dates)
    )
    assert_same_rows(
        report("calendar_season_features", daily_sales=rows),
        [
            (0, 6, 1, 3, 1.0, 0.15),
            (1, 1, 0, 9, 1.15, 0.4),
            (2, 4, 0, 10, 1.0, 0.15),
            (3, 5, 1, 11, 1.3, 0.4),
        ],
    )


def test_price_effects_use_unrounded_price_and_only_required_inputs(report):
    rows = make_sales(
        {"price": 13.5, "discount_pct": 25, "stock_level": "low"},
        {"competitor_price": math.inf, "stock_level": "Low"},
        {"price": math.nan, "stock_level": None},
        {"category": "A"},
    )
    assert_same_rows(
        report("price_effect_features", daily_sales=rows, category_profiles=PROFILES),
        [
            (0, "a", 10.125, 10.12, -0.50625, -0.00125, 1.1),
            (1, "a", 10.0, 10.0, -0.5, None, 1.0),
            (2, "a", None, None, None, None, None),
        ],
    )


def test_expected_units_are_clamped_at_zero_and_null_for_missing_features(report):
    rows = make_sales(
        {"is_weekend": 1, "is_promo": 1, "stock_level": "high"},
        {"avg_rating": 1.0, "units_sold": None},
        {"marketing_spend": None},
    )
    assert_same_rows(
        report("score_demand", daily_sales=rows, category_profiles=PROFILES),
        [(0, "a", 95, -45), (1, "a", 0, None), (2, "a", None, None)],
    )


def test_monthly_formula_errors_exclude_incomplete_rows(report):
    rows = make_sales(
        {"units_sold": 47},
        {"units_sold": 54},
        {"units_sold": 900, "avg_rating": math.nan},
        {"units_sold": 60, "sale_date": datetime(2025, 11, 30)},
    )
    assert_same_rows(
        report("demand_formula_errors", daily_sales=rows, category_profiles=PROFILES),
        [
            ("a", date(2025, 1, 1), 2, 12.5, math.sqrt(12.5), 3.5, 1 - 12.5 / 12.25),
            ("a", date(2025, 11, 1), 1, 25.0, 5.0, 5.0, None),
        ],
    )


def test_discount_scenarios_override_reported_discount(report):
    rows = make_sales({"discount_pct": 20}, {"avg_rating": 1.0})
    scenarios = [(0, 50, 500.0), (5, 53, 503.5), (10, 56, 504.0)]
    scenarios += [(15, 59, 501.5), (20, 62, 496.0), (25, 65, 487.5)]
    assert_same_rows(
        report("discount_scenarios", daily_sales=rows, category_profiles=PROFILES),
        [
            ("a", 1, discount, 2, units, revenue, 1)
            for discount, units, revenue in scenarios
        ],
    )


def test_lift_baseline_includes_rows_with_null_factor_level(report):
    rows = make_sales(
        {"is_promo": 1, "units_sold": 60},
        {"is_promo": 0, "units_sold": 20},
        {"is_promo": None, "units_sold": 10},
        {"is_promo": 1, "units_sold": None},
        {"category": "unsold", "units_sold": 0},
    )
    lifts = report("observed_demand_lifts", daily_sales=rows).collect()
    assert_same_rows(
        [row for row in lifts if "is_promo" in tuple(row)],
        [
            ("a", "is_promo", "1", 1, 60.0, 2.0),
            ("a", "is_promo", "0", 1, 20.0, 2 / 3),
            ("unsold", "is_promo", "0", 1, 0.0, None),
        ],
    )
    assert len(lifts) == 11


def test_correlations_encode_stock_levels_in_alphabetical_order(report):
    rows = make_sales(
        {"price": 12.0, "stock_level": "high", "units_sold": 10},
        {"price": 10.0, "stock_level": "medium", "units_sold": 20},
        {"price": 8.0, "stock_level": "low", "units_sold": 30},
    )
    correlations = report("feature_label_correlations", daily_sales=rows).collect()
    assert len(correlations) == 8
    assert_same_rows(
        [
            row
            for row in correlations
            if row.feature in ("price", "stock_level", "avg_rating")
        ],
        [
            ("a", "price", 3, 10.0, math.sqrt(8 / 3), -1.0),
            ("a", "stock_level", 3, 1.0, math.sqrt(2 / 3), 0.5),
            ("a", "avg_rating", 3, 4.0, 0.0, None),
        ],
    )
