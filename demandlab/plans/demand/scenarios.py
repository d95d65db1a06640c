"""What-if promotion and discount scenarios that apply the demand formula to historical sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, month, when

from demandlab.functions.demand import effective_price, expected_units, add_promo_spend
from demandlab.plans.demand.records import select_complete_sales, join_profiles
from demandlab.sources.tables import read_tables

DISCOUNT_LEVELS = (0, 5, 10, 15, 20, 25)


def promotion_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift and cost of running a promotion on every non-promotional day.

    Returns the expected units with and without promotions, and the additional marketing spend,
    per store and category.
    """
    return simulate_promotions(
        *read_tables(spark, data_dir, "daily_sales", "category_profiles")
    )


def simulate_promotions(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each non-promotional day twice: unchanged, and with a promotion and its added spend."""
    non_promo_sales = select_complete_sales(
        sales.where(col("is_promo") == 0), "store_id", "sale_date"
    )
    is_promo = col("is_promo") == 1
    spend = col("marketing_spend")
    return (
        join_profiles(non_promo_sales, profiles)
        .withColumn("is_promo", explode(lit([0, 1])))
        .withColumn("marketing_spend", add_promo_spend(spend, col("is_promo")))
        .withColumn("units", expected_units())
        .groupBy("store_id", "category")
        .agg(
            count_if(is_promo).alias("n_records"),
            F.sum(when(~is_promo, col("units"))).alias("plain_units"),
            F.sum(when(is_promo, col("units"))).alias("promoted_units"),
            F.sum(when(is_promo, spend).otherwise(-spend)).alias("added_spend"),
        )
    )


def discount_scenarios(
    spark: SparkSession, data_dir: str, *, levels: Sequence[int] = DISCOUNT_LEVELS
) -> DataFrame:
    """Simulate historical sales at each discount level.

    Units and revenue per category, month and level show where a deeper discount stops paying off.
    """
    sales, profiles = read_tables(spark, data_dir, "daily_sales", "category_profiles")
    return compare_discounts(sales, profiles, levels)


def compare_discounts(
    sales: DataFrame, profiles: DataFrame, levels: Sequence[int] = DISCOUNT_LEVELS
) -> DataFrame:
    """Score each complete record per level. Exploded rows are pre-aggregated before the shuffle."""
    discount = explode(lit(sorted(set(levels))).cast("array<bigint>"))
    return (
        join_profiles(select_complete_sales(sales, "sale_date"), profiles)
        .withColumn("discount_pct", discount)
        .withColumn("units", expected_units())
        .groupBy("category", month("sale_date").alias("month"), "discount_pct")
        .agg(
            count("*").alias("n_records"),
            F.sum("units").alias("total_units"),
            F.sum(col("units") * effective_price()).alias("revenue"),
            count_if(col("units") == 0).alias("n_zero"),
        )
    )
