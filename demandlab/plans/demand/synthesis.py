"""Generate reproducible synthetic sales and random perturbations of real sales."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from demandlab.functions import demand
from demandlab.functions.dates import trailing_dates, weekend_flag
from demandlab.functions.draws import Draws
from demandlab.functions.numbers import finite_or_null, round_scaled
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import with_positions
from demandlab.plans.demand.records import deduplicate_sales, join_profiles
from demandlab.session import create_local_df, materialize, compute_num_partitions
from demandlab.sources.schemas import SCHEMAS, to_ddl
from demandlab.sources.tables import read_table, read_tables

# Distribution parameters and rounding precision for synthetic sales.
DISCOUNT_PROBABILITIES = {0: 0.4, 5: 0.2, 10: 0.15, 15: 0.1, 20: 0.1, 25: 0.05}
STOCK_LEVEL_PROBABILITIES = {"low": 0.15, "medium": 0.5, "high": 0.35}
COMPETITOR_PRICE_RATIO_RANGE = (0.85, 1.15)
RATING_RANGE = (3.5, 5.0)
SPEND_BETA_PARAMS = (2, 5)
NOISE_RATIO = 0.1
COLUMN_DECIMALS = {
    "price": 2,
    "competitor_price": 2,
    "marketing_spend": 3,
    "avg_rating": 2,
}

# Built-in profiles for four consumer electronics categories, in the ``category_profiles`` schema.
ELECTRONICS_PROFILES = (
    ("smartphones", 500, 299, 1299, -0.3, 150, 80),
    ("laptops", 200, 499, 2499, -0.15, 100, 40),
    ("tablets", 300, 199, 999, -0.25, 120, 60),
    ("accessories", 400, 9, 149, -0.2, 150, 80),
)

_ROWS_PER_TASK = 5_000_000


def synthesize_sales_table(
    spark: SparkSession,
    data_dir: str,
    *,
    end: date = date(2025, 12, 31),
    n_days: int = 1000,
    seed: int = 42,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Generate a daily series for every known store and every category profile.

    The data follows the demand formula plus noise, so models can be tested at any scale against a
    known ground truth.
    """
    sales, profiles = read_tables(spark, data_dir, "daily_sales", "category_profiles")
    if categories is not None:
        profiles = select_profiles(profiles, categories)
    return synthesize_sales(
        sales.select("store_id").distinct(), profiles, end, n_days, seed
    )


def build_electronics_profiles(spark: SparkSession) -> DataFrame:
    """Return the built-in profiles, for generating sales when no custom profiles exist yet."""
    return create_local_df(
        spark, ELECTRONICS_PROFILES, to_ddl(SCHEMAS["category_profiles"])
    )


def select_profiles(profiles: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Filter profiles to the given categories, raising ``ValueError`` if any has no profile."""
    selected = profiles.where(col("category").isin(list(categories)))
    if missing := set(categories) - {row.category for row in selected.collect()}:
        raise ValueError(f"No profile for {sorted(missing)}")
    return selected


def synthesize_sales(
    stores: DataFrame,
    profiles: DataFrame,
    end: date,
    n_days: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Generate ``n_days`` days of sales per store and profile.

    Dates are exploded after repartitioning, so only one row per series is shuffled. Values are
    deterministic per row key, so adding days or stores leaves existing rows unchanged. Demand is
    computed from the unrounded features.
    """
    stores = materialize(stores.select("store_id"))
    indexed_profiles = materialize(with_positions(profiles, [], ["category"]))
    n_profiles = indexed_profiles.count()
    series_keys = stores.withColumn(
        "position", explode(sequence(lit(0), lit(n_profiles - 1)))
    )
    n_rows = stores.count() * n_profiles * n_days
    date_spine = (
        lookup_join(series_keys, indexed_profiles, ["position"])
        .repartition(
            compute_num_partitions(stores.sparkSession, n_rows, _ROWS_PER_TASK)
        )
        .withColumn("sale_day", explode(trailing_dates(lit(end), n_days)))
    )

    rng = Draws("store_id", "category", "sale_day", seed=seed)
    noise = rng.normal("noise", 0.0, NOISE_RATIO * col("base_demand"))
    return (
        _with_promotion_plan(date_spine, rng, "sale_day")
        .withColumn("price", rng.uniform("price", col("price_min"), col("price_max")))
        .withColumns(
            {
                "competitor_price": rng.jitter(
                    "competitor", col("price"), *COMPETITOR_PRICE_RATIO_RANGE
                ),
                "is_weekend": weekend_flag("sale_day"),
                "avg_rating": rng.uniform("rating", *RATING_RANGE),
            }
        )
        .withColumn(demand.LABEL, demand.expected_units("sale_day", noise))
        .withColumns(
            {
                name: round_scaled(name, decimals)
                for name, decimals in COLUMN_DECIMALS.items()
            }
        )
        .select("store_id", "category", "sale_day", *demand.FEATURES, demand.LABEL)
    )


def to_daily_sales(synthetic: DataFrame) -> DataFrame:
    """Convert synthetic sales to the ``daily_sales`` schema expected by the demand jobs."""
    indexed = with_positions(synthetic, [], ["sale_day", "store_id", "category"])
    midnight = col("sale_day").cast("timestamp_ntz")
    new_cols = {
        "sale_id": col("position"),
        "sale_date": midnight,
        "received_at": midnight,
    }
    return indexed.withColumns(new_cols).select(*SCHEMAS["daily_sales"])


def perturb_market_inputs(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Randomly perturb the prices, ratings and units of real records.

    Scoring the perturbed records shows how sensitive a model is to changing market conditions.
    """
    return perturb_sales(
        *read_tables(spark, data_dir, "daily_sales", "category_profiles"), seed
    )


def perturb_sales(sales: DataFrame, profiles: DataFrame, seed: int = 42) -> DataFrame:
    """Sample a new price, rating and competitor price per record, and add noise to its units."""
    rng = Draws("sale_id", seed=seed)
    original_price = finite_or_null("price")
    sampled_cols = {
        "new_price": rng.uniform("price", col("price_min"), col("price_max")),
        "new_rating": rng.uniform("rating", *RATING_RANGE),
        "new_competitor_price": rng.jitter(
            "competitor", original_price, *COMPETITOR_PRICE_RATIO_RANGE
        ),
    }
    noisy_units = rng.normal(
        "noise", col(demand.LABEL), NOISE_RATIO * col("base_demand")
    )
    return join_profiles(
        deduplicate_sales(sales, "category", "price", demand.LABEL), profiles
    ).select(
        "sale_id",
        "category",
        *[round_scaled(value, 2).alias(name) for name, value in sampled_cols.items()],
        noisy_units.alias("noisy_units"),
    )


def draw_promotion_plan(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Assign each record a random promotion flag, discount, marketing spend and stock level.

    Assignments are independent of the store's actual values, so they are suitable for experiments.
    Promotions are more likely in peak months.
    """
    records = deduplicate_sales(read_table(spark, data_dir, "daily_sales"), "sale_date")
    return _with_promotion_plan(
        records, Draws("sale_id", seed=seed), "sale_date"
    ).select(
        "sale_id",
        "promo_propensity",
        "is_promo",
        "discount_pct",
        "stock_level",
        "base_spend",
        round_scaled("marketing_spend", COLUMN_DECIMALS["marketing_spend"]).alias(
            "marketing_spend"
        ),
    )


def _with_promotion_plan(df: DataFrame, rng: Draws, date_col: str) -> DataFrame:
    sampled_cols = {
        "is_promo": rng.bernoulli("promotion", col("promo_propensity")),
        "discount_pct": rng.choice("discount", DISCOUNT_PROBABILITIES).cast("bigint"),
        "stock_level": rng.choice("stock", STOCK_LEVEL_PROBABILITIES),
        "base_spend": rng.beta("spend", *SPEND_BETA_PARAMS),
    }
    spend = demand.add_promo_spend(col("base_spend"), col("is_promo"))
    return (
        df.withColumn("promo_propensity", demand.promo_propensity(date_col))
        .withColumns(sampled_cols)
        .withColumn("marketing_spend", spend)
    )
