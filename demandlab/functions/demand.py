"""The demand formula and its terms.

The expressions reference a sales record's feature columns and its category profile's constants by
column name. A term is null if any required input is null, NaN or infinite.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, lit, month, when

from demandlab.functions.numbers import clip, finite_or_null, is_finite

NUMERIC_FEATURES = (
    "price",
    "competitor_price",
    "discount_pct",
    "is_weekend",
    "is_promo",
    "marketing_spend",
    "avg_rating",
)
CONTINUOUS_FEATURES = ("price", "competitor_price", "marketing_spend", "avg_rating")
FEATURES = (*NUMERIC_FEATURES, "stock_level")
LABEL = "units_sold"

# Demand formula constants. Unlisted months and stock levels default to a factor of 1.
SEASON_FACTORS = {8: 1.15, 9: 1.15, 11: 1.3, 12: 1.3}
STOCK_FACTORS = {"low": 1.1, "high": 0.95}
PEAK_PROMO_SHARE = 0.4
USUAL_PROMO_SHARE = 0.15
PROMO_SPEND_INCREMENT = 0.3
COMPETITOR_WEIGHT = 0.1
UNITS_PER_SPEND = 100.0
UNITS_PER_STAR = 50.0
NEUTRAL_RATING = 4.0


def is_present(name: str) -> Column:
    """Check that a sales column is non-null and, for continuous features, finite."""
    return is_finite(name) if name in CONTINUOUS_FEATURES else col(name).isNotNull()


def has_valid_features() -> Column:
    """Check that all eight features are valid."""
    return reduce(and_, map(is_present, FEATURES))


def is_complete() -> Column:
    """Check that all features and the label are valid."""
    return has_valid_features() & is_present(LABEL)


def seasonality(timestamp: Column | str) -> Column:
    """Return the monthly demand factor: highest in the holiday season, raised for back-to-school."""
    return _factor(month(timestamp), SEASON_FACTORS)


def promo_propensity(timestamp: Column | str) -> Column:
    """Return the share of days with a promotion, which is higher in peak months."""
    is_peak = seasonality(timestamp) > 1
    return when(is_peak, PEAK_PROMO_SHARE).when(~is_peak, USUAL_PROMO_SHARE)


def add_promo_spend(base_spend: Column, is_promo: Column) -> Column:
    """Add the promotion cost to marketing spend and clip the result to [0, 1]."""
    return clip(base_spend + PROMO_SPEND_INCREMENT * is_promo, 0.0, 1.0)


def stock_multiplier() -> Column:
    """Return the demand factor for the stock level; low stock increases demand."""
    return _factor(col("stock_level"), STOCK_FACTORS)


def effective_price() -> Column:
    """Return the price after discount."""
    return finite_or_null("price") * (1 - col("discount_pct") / 100)


def price_effect() -> Column:
    """Return the relative change in demand due to the effective price."""
    return col("price_sensitivity") * (effective_price() / col("price_min"))


def competitor_effect() -> Column:
    """Return the relative change in demand due to the price difference from the competitor."""
    price_advantage = finite_or_null("competitor_price") - effective_price()
    return COMPETITOR_WEIGHT * price_advantage / col("price_min")


def expected_units(
    timestamp: Column | str = "sale_date", noise: Column | float = 0.0
) -> Column:
    """Return the expected demand as a non-negative whole number of units.

    Do not reorder the terms: flooring can turn a floating-point difference in the last bit into a
    whole unit.
    """
    base = col("base_demand")
    terms = [
        base * price_effect(),
        base * competitor_effect(),
        col("is_weekend") * col("weekend_boost"),
        col("is_promo") * col("promo_boost"),
        col("marketing_spend") * UNITS_PER_SPEND,
        (col("avg_rating") - NEUTRAL_RATING) * UNITS_PER_STAR,
        noise,
    ]
    demand = sum(terms, base) * seasonality(timestamp) * stock_multiplier()
    return when(has_valid_features(), floor(greatest(demand, lit(0.0))))


def _factor(value: Column, factors: dict) -> Column:
    case_expr = when(value.isNull(), None)
    for key, factor in factors.items():
        case_expr = case_expr.when(value == key, factor)
    return case_expr.otherwise(1.0)
