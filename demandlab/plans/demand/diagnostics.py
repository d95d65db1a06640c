"""Diagnostics relating reported sales to their features and to the demand formula."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    month,
    stddev_pop,
    try_divide,
    when,
)

from demandlab.functions import demand
from demandlab.functions.dates import month_start
from demandlab.functions.demand import CONTINUOUS_FEATURES, FEATURES, LABEL
from demandlab.functions.metrics import regression_metrics, has_multiple_values
from demandlab.functions.numbers import is_finite
from demandlab.functions.text import named_map
from demandlab.operators.encoding import label_codes, with_codes
from demandlab.operators.joins import lookup_join
from demandlab.operators.least_squares import fit_linear
from demandlab.operators.quantiles import approximate_quantiles
from demandlab.plans.demand.records import (
    select_complete_sales,
    deduplicate_sales,
    join_profiles,
)
from demandlab.session import materialize
from demandlab.sources.tables import read_table, read_tables


def demand_formula_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the demand formula against reported sales.

    Error metrics per category and calendar month show where a profile has drifted and needs
    recalibration.
    """
    return compute_formula_metrics(
        *read_tables(spark, data_dir, "daily_sales", "category_profiles")
    )


def compute_formula_metrics(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute regression metrics for the demand formula on complete sales records."""
    return (
        join_profiles(select_complete_sales(sales, "sale_date"), profiles)
        .withColumn("expected_units", demand.expected_units())
        .groupBy("category", month_start("sale_date").alias("month_start"))
        .agg(*regression_metrics(LABEL, "expected_units"))
    )


def observed_demand_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales by month, flag, discount and stock level with the category mean.

    No model is involved, so these lifts are a sanity check on the boosts that the profiles assume.
    """
    return compute_demand_lifts(read_table(spark, data_dir, "daily_sales"))


def compute_demand_lifts(sales: DataFrame) -> DataFrame:
    """Compute lift as mean units at each level of a demand driver divided by the category mean."""
    driver_cols = ("month", "is_promo", "is_weekend", "discount_pct", "stock_level")
    labeled_sales = sales.where(col(LABEL).isNotNull()).withColumn(
        "month", month("sale_date")
    )
    subtotals = materialize(
        deduplicate_sales(labeled_sales, "category", *driver_cols, LABEL)
        .groupBy("category", *driver_cols)
        .agg(count("*").alias("n"), F.sum(col(LABEL).cast("double")).alias("units"))
    )
    mean_units = F.sum("units") / F.sum("n")
    levels = named_map(**{name: col(name).cast("string") for name in driver_cols})
    level_means = (
        subtotals.select(
            "category", "n", "units", explode(levels).alias("driver", "level")
        )
        .where(col("level").isNotNull())
        .groupBy("category", "driver", "level")
        .agg(F.sum("n").alias("n"), mean_units.alias("mean_units"))
    )
    category_means = subtotals.groupBy("category").agg(
        mean_units.alias("category_mean")
    )
    return lookup_join(level_means, category_means, ["category"]).select(
        *level_means.columns, try_divide("mean_units", "category_mean").alias("lift")
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with units sold, per category.

    Run this before training to find features that are constant, broken or unrelated to demand.
    """
    return compute_feature_correlations(read_table(spark, data_dir, "daily_sales"))


def compute_feature_correlations(sales: DataFrame) -> DataFrame:
    """Compute mean, stddev and Pearson correlation per feature; stock levels are label-encoded."""
    codes = label_codes(
        sales.where(demand.is_complete()), "stock_level", "code", ["category"]
    )
    encoded = with_codes(select_complete_sales(sales), codes).withColumn(
        "stock_level", col("code")
    )
    stddev = stddev_pop("value")
    correlation = try_divide(covar_pop("value", LABEL), stddev * stddev_pop(LABEL))
    return (
        encoded.unpivot(["category", LABEL], list(FEATURES), "feature", "value")
        .groupBy("category", "feature")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            when(has_multiple_values("value"), stddev).otherwise(0.0).alias("stddev"),
            when(
                has_multiple_values("value") & has_multiple_values(LABEL), correlation
            ).alias("correlation"),
        )
    )


def feature_quantile_cuts(
    spark: SparkSession, data_dir: str, *, n_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each continuous feature.

    The cut points summarize each category's price, spend and rating distributions, and can be used
    as histogram bins.
    """
    return compute_quantile_cuts(read_table(spark, data_dir, "daily_sales"), n_bins)


def compute_quantile_cuts(sales: DataFrame, n_bins: int = 32) -> DataFrame:
    """Return the ``n_bins - 1`` interior cut points of each feature's finite values."""
    values = (
        deduplicate_sales(sales, "category", *CONTINUOUS_FEATURES)
        .unpivot("category", list(CONTINUOUS_FEATURES), "feature", "value")
        .where(is_finite("value"))
    )
    probabilities = [index / n_bins for index in range(1, n_bins)]
    return approximate_quantiles(
        values, ["category", "feature"], "value", probabilities
    ).selectExpr(
        "category", "feature", "index + 1 as cut_number", "n", "quantile as cut_value"
    )


def calibrate_category_profiles(
    spark: SparkSession, data_dir: str, *, min_rows: int = 50
) -> DataFrame:
    """Refit the demand formula's coefficients by least squares.

    Profiles are set manually and go stale; the fitted coefficients reflect observed sales.
    Categories with fewer than ``min_rows`` usable records are omitted.
    """
    sales, profiles = read_tables(spark, data_dir, "daily_sales", "category_profiles")
    return fit_demand_coefficients(sales, profiles, min_rows)


def fit_demand_coefficients(
    sales: DataFrame, profiles: DataFrame, min_rows: int = 50
) -> DataFrame:
    """Regress units, adjusted for seasonality and stock level, on the formula's additive terms.

    Days without sales are excluded because the formula is clipped at zero.
    """
    price = demand.effective_price()
    floor_price = col("price_min")
    terms = {
        "price_coef": price / floor_price,
        "competitor_coef": (col("competitor_price") - price) / floor_price,
        "weekend_coef": col("is_weekend"),
        "promo_coef": col("is_promo"),
        "spend_coef": col("marketing_spend"),
        "rating_coef": col("avg_rating") - demand.NEUTRAL_RATING,
    }
    positive_sales = join_profiles(
        select_complete_sales(sales.where(col(LABEL) > 0), "sale_date"), profiles
    )
    adjusted_units = col(LABEL) / (
        demand.seasonality("sale_date") * demand.stock_multiplier()
    )
    coefficients = [
        col("coefficients")[index].alias(name) for index, name in enumerate(terms)
    ]
    return (
        fit_linear(positive_sales, ["category"], list(terms.values()), adjusted_units)
        .where(col("n") >= min_rows)
        .select("category", "n", "intercept", *coefficients, "rmse")
    )
