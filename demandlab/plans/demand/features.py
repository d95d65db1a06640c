"""Calendar, price and demand features for each sales record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, try_subtract, weekday

from demandlab.functions import demand
from demandlab.functions.dates import weekend_flag
from demandlab.functions.numbers import round_scaled
from demandlab.plans.demand.records import deduplicate_sales, read_sales_with_profiles
from demandlab.sources.tables import read_table


def calendar_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the demand formula's calendar features from each record's sale date.

    ``day_of_week`` starts at 0 for Monday. The weekend flag is derived from the date because
    stores are inconsistent about which days they flag.
    """
    return deduplicate_sales(
        read_table(spark, data_dir, "daily_sales"), "sale_date"
    ).select(
        "sale_id",
        weekday("sale_date").alias("day_of_week"),
        weekend_flag("sale_date").alias("calendar_weekend"),
        month("sale_date").alias("month"),
        demand.seasonality("sale_date").alias("seasonality"),
        demand.promo_propensity("sale_date").alias("promo_propensity"),
    )


def price_effect_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the price and stock terms of the demand formula for each record.

    These terms show how much the discounted price, competitor price and stock level each
    contribute to a forecast.

    Records whose category has no profile are logged and written to ``rejected_sales``.
    """
    input_cols = ("price", "competitor_price", "discount_pct", "stock_level")
    return read_sales_with_profiles(spark, data_dir, output, *input_cols).select(
        "sale_id",
        "category",
        demand.effective_price().alias("effective_price"),
        round_scaled(demand.effective_price(), 2).alias("rounded_price"),
        demand.price_effect().alias("price_effect"),
        demand.competitor_effect().alias("competitor_effect"),
        demand.stock_multiplier().alias("stock_multiplier"),
    )


def score_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the demand formula to each record.

    ``residual`` is actual minus expected units, which highlights days the formula cannot explain.

    Records whose category has no profile are logged and written to ``rejected_sales``.
    """
    input_cols = ("sale_date", *demand.FEATURES, demand.LABEL)
    scored = read_sales_with_profiles(spark, data_dir, output, *input_cols).withColumn(
        "expected_units", demand.expected_units()
    )
    residual = try_subtract(demand.LABEL, "expected_units")
    return scored.select(
        "sale_id", "category", "expected_units", residual.alias("residual")
    )
