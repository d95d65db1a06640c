"""Sales deduplication, filtering and profile joins shared by the demand jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandlab.functions.demand import FEATURES, LABEL, is_complete
from demandlab.operators.joins import lookup_join
from demandlab.reporting import log_problem_counts
from demandlab.sources.store import Store
from demandlab.sources.tables import read_tables


def deduplicate_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate sales records, keeping ``sale_id`` and the given columns.

    Rows with the same ``sale_id`` are exact duplicates, so other columns can be pruned before the
    shuffle.
    """
    return sales.select("sale_id", *columns).distinct()


def select_complete_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return distinct records that have all features and a label, plus category and ``columns``."""
    return deduplicate_sales(
        sales.where(is_complete()), *columns, "category", *FEATURES, LABEL
    )


def join_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join the demand formula's constants on category, dropping rows without a profile."""
    return lookup_join(df, profiles, ["category"])


def select_unmatched_rows(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows without a category profile, which :func:`join_profiles` drops."""
    return lookup_join(df, profiles.select("category"), ["category"], "left_anti")


def read_sales_with_profiles(
    spark: SparkSession, data_dir: str, output: str | None, *columns: str
) -> DataFrame:
    """Read deduplicated sales joined to profiles; write unmatched rows to ``rejected_sales``."""
    sales, profiles = read_tables(spark, data_dir, "daily_sales", "category_profiles")
    unmatched = (
        select_unmatched_rows(sales, profiles)
        .distinct()
        .withColumn("reason", lit("no profile"))
    )
    with Store(spark, output).transaction() as txn:
        rejected = txn.replace("rejected_sales", unmatched)
    log_problem_counts(
        rejected, "Category without a profile", ["category"], logging.ERROR
    )
    return join_profiles(deduplicate_sales(sales, "category", *columns), profiles)
