"""Load the raw sales feed, fill in missing dates and select the input for each tuning job."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from demandlab.functions import parts
from demandlab.functions.dates import truncate_to_date, trailing_dates
from demandlab.functions.demand import FEATURES, is_present
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import latest_per_key
from demandlab.operators.upserts import upsert_latest
from demandlab.plans.configs import parse_configs
from demandlab.plans.demand.records import deduplicate_sales
from demandlab.reporting import log_problem_counts
from demandlab.session import materialize, compute_num_partitions
from demandlab.sources.schemas import validate_schema
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table, read_tables

DAILY_SALES_KEY = ("store_id", "category", "sale_day")
ARRIVAL_ORDER = ("received_at", "sale_id")
_ROWS_PER_TASK = 5_000_000


def load_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw feed into a validated, deduplicated daily sales table.

    The feed contains duplicate, restated and malformed records. The result holds the latest valid
    record for each store, category and day, along with its version count.
    """
    store = Store(spark, output)
    load_sales_batch(
        *read_tables(spark, data_dir, "daily_sales", "category_profiles"), store
    )
    latest_sales = store.read("daily_sales")
    return latest_sales.select(
        *DAILY_SALES_KEY, "sale_id", "price", "units_sold", "n_versions"
    )


def load_sales_batch(batch: DataFrame, profiles: DataFrame, store: Store) -> None:
    """Load one batch of the feed. Loading is idempotent, and batches may arrive out of order.

    Invalid records go to ``quarantine`` with their first failed rule. Valid records are appended
    once to ``sales_history``, and each day's latest arrival is upserted into ``daily_sales``. Only
    the month partitions affected by the batch are read or rewritten.
    """
    known_categories = profiles.select("category", lit(True).alias("has_profile"))
    validated = lookup_join(
        validate_schema(batch, "daily_sales"), known_categories, ["category"], "left"
    ).select(*batch.columns, _first_failed_rule().alias("broken_rule"))
    invalid = validated.where(col("broken_rule").isNotNull()).distinct()
    valid = validated.where(col("broken_rule").isNull()).drop("broken_rule").distinct()

    partition_key = parts.month_partition_key("sale_date")
    with store.transaction() as txn:
        quarantined = txn.append_new("quarantine", invalid, ["sale_id"])
        new_records = txn.append_new("sales_history", valid, ["sale_id"], partition_key)
        updates = new_records.withColumns(
            {"sale_day": truncate_to_date("sale_date"), "n_versions": lit(1)}
        )
        version_count = F.sum("n_versions")
        upsert_latest(
            txn,
            "daily_sales",
            updates,
            DAILY_SALES_KEY,
            ARRIVAL_ORDER,
            partition_key,
            n_versions=version_count,
        )
    log_problem_counts(quarantined, "Sales records quarantined", ["broken_rule"])


def _first_failed_rule() -> Column:
    rules = {
        "category has a profile": col("has_profile").isNotNull(),
        **{f"{name} has a value": is_present(name) for name in FEATURES},
        "price is positive": col("price") > 0,
        "competitor_price is positive": col("competitor_price") > 0,
        "discount_pct is 0 to 100": col("discount_pct").between(0, 100),
        "is_weekend is 0 or 1": col("is_weekend").isin(0, 1),
        "is_promo is 0 or 1": col("is_promo").isin(0, 1),
        "marketing_spend is 0 to 1": col("marketing_spend").between(0, 1),
        "stock_level is low, medium or high": col("stock_level").isin(
            "low", "medium", "high"
        ),
        "units_sold is not negative": col("units_sold").isNull()
        | (col("units_sold") >= 0),
    }
    return coalesce(*[when(~condition, rule) for rule, condition in rules.items()])


def fill_sales_calendar(
    spark: SparkSession, data_dir: str, *, n_days: int = 1000
) -> DataFrame:
    """Return one row per day for each store and category series.

    The feed has no record for days that a store did not report, which hides gaps. In the result,
    ``n_records`` is 0 for missing days and greater than 1 for restated days.
    """
    return fill_missing_dates(read_table(spark, data_dir, "daily_sales"), n_days)


def fill_missing_dates(sales: DataFrame, n_days: int = 1000) -> DataFrame:
    """Join each series' latest daily units to an ``n_days`` date spine ending at the max date."""
    sales = sales.withColumn("sale_day", truncate_to_date("sale_date"))
    series = materialize(
        sales.groupBy("store_id", "category").agg(F.max("sale_day").alias("last"))
    )
    n_series, last_day = series.agg(count("*"), F.max("last")).first()
    date_spine = (
        series.select(
            "store_id", "category", lit(last_day).cast("date").alias("last_day")
        )
        .repartition(
            compute_num_partitions(
                sales.sparkSession, n_series * n_days, _ROWS_PER_TASK
            )
        )
        .withColumn("sale_day", explode(trailing_dates(col("last_day"), n_days)))
    )
    records = deduplicate_sales(sales, *DAILY_SALES_KEY, "received_at", "units_sold")
    latest_sales = latest_per_key(
        records, DAILY_SALES_KEY, ARRIVAL_ORDER, n_records=count("*")
    )
    return date_spine.join(latest_sales, list(DAILY_SALES_KEY), "left").select(
        *DAILY_SALES_KEY, coalesce("n_records", lit(0)).alias("n_records"), "units_sold"
    )


def select_job_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join sales records to the tuning jobs configured for their category.

    This shows what each job would train on. A record appears once for every job that lists its
    category.

    Configs with an unparseable category list match no records and go to ``invalid_configs``.
    """
    configs, sales = read_tables(spark, data_dir, "tuning_configs", "daily_sales")
    parsed = parse_configs(configs)
    unparseable = parsed.where(col("categories").isNull()).select(*configs.columns)
    with Store(spark, output).transaction() as txn:
        invalid = txn.replace("invalid_configs", unparseable)
    log_problem_counts(
        invalid, "Category list does not parse", ["job_name", "category"], logging.ERROR
    )

    job_categories = parsed.select("job_name", explode("categories").alias("category"))
    records = deduplicate_sales(
        sales, "category", "store_id", "sale_date", "units_sold"
    )
    return lookup_join(records, job_categories, ["category"]).select(
        "job_name", *records.columns
    )
