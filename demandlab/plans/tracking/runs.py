"""Listings and summaries of experiments and their runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, octet_length, when

from demandlab.functions.dates import seconds_between
from demandlab.functions.numbers import finite_or_null
from demandlab.functions.text import entry_count
from demandlab.operators.ancestry import find_roots
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import top_per_group
from demandlab.reporting import log_problem_counts
from demandlab.session import create_local_df, materialize
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_table, read_tables


def is_active() -> Column:
    """Return a predicate matching runs that have not been deleted."""
    return col("lifecycle_stage") == "active"


def get_metric(name: str) -> Column:
    """Look up a run metric by exact name, returning null unless it is finite."""
    return finite_or_null(col("metrics")[name]).alias(name)


def select_active_runs(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Select the active runs of the given experiments, with their ``experiment_name``."""
    experiment_names = experiments.select("experiment_id", "experiment_name")
    return lookup_join(
        runs.where(is_active()).drop("experiment_name"),
        experiment_names,
        ["experiment_id"],
    )


def read_active_runs(
    txn: Transaction, data_dir: str, names: Sequence[str] | None
) -> DataFrame:
    """Read the active runs of the named experiments, defaulting to those of all tuning jobs.

    Unknown names are logged as errors and written to ``unknown_experiments``; the remaining
    experiments are still processed.
    """
    spark = txn.spark
    if names is None:
        requested = read_table(spark, data_dir, "tuning_configs").select(
            "experiment_name"
        )
    else:
        names = [names] if isinstance(names, str) else names
        requested = create_local_df(
            spark, [(name,) for name in names], "experiment_name string"
        )
    experiments, runs = read_tables(spark, data_dir, "experiments", "runs")
    unknown = requested.join(experiments, "experiment_name", "left_anti").distinct()
    unknown = txn.replace("unknown_experiments", unknown)
    log_problem_counts(
        unknown, "Unknown experiment", ["experiment_name"], logging.ERROR
    )
    return select_active_runs(
        experiments.join(requested, "experiment_name", "left_semi"), runs
    )


def experiment_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    experiments: Sequence[str] | None = None,
) -> DataFrame:
    """Return the active runs of the selected experiments as a flat table.

    Common parameters and metrics are extracted from map columns for filtering and comparison.
    """
    with Store(spark, output).transaction() as txn:
        runs = read_active_runs(txn, data_dir, experiments)
    duration_seconds = seconds_between("start_time", "end_time")
    return runs.select(
        "run_id",
        "experiment_name",
        "status",
        "start_time",
        when(
            duration_seconds >= 0, floor(duration_seconds * 1000).cast("bigint")
        ).alias("duration_ms"),
        *[col("params")[name].alias(name) for name in ("category", "learning_rate")],
        get_metric("rmse"),
        get_metric("mae"),
        entry_count("params").alias("n_params"),
    )


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts and artifact storage usage for each experiment.

    ``deleted_bytes`` is the space that purging deleted runs would free.
    """
    return summarize_experiments(
        *read_tables(spark, data_dir, "experiments", "runs", "run_artifacts")
    )


def summarize_experiments(
    experiments: DataFrame, runs: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Return one row per experiment, pre-aggregating artifacts by run to reduce shuffle size."""
    artifact_stats = artifacts.groupBy("run_id").agg(
        count("*").alias("files"),
        count_if(col("content").isNull()).alias("unreadable"),
        F.sum(octet_length("content")).alias("bytes"),
    )

    def when_active(col_name: str) -> Column:
        return when(is_active(), col(col_name))

    totals = (
        runs.join(artifact_stats, "run_id", "left")
        .groupBy("experiment_id")
        .agg(
            count_if(is_active()).alias("n_live"),
            count_if(~is_active()).alias("n_deleted"),
            count_if(when_active("status") == "FINISHED").alias("n_finished"),
            count_if(when_active("status") == "FAILED").alias("n_failed"),
            F.max(when_active("start_time")).alias("last_start"),
            F.sum(when_active("files")).alias("n_files"),
            F.sum(when_active("unreadable")).alias("n_unreadable"),
            F.sum(when_active("bytes")).alias("live_bytes"),
            F.sum(when(~is_active(), col("bytes"))).alias("deleted_bytes"),
        )
    )
    experiment_names = experiments.select("experiment_id", "experiment_name")
    return experiment_names.join(totals, "experiment_id", "left").fillna(0)


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` runs with the lowest RMSE in each experiment.

    ``has_model`` indicates whether a run has a saved model that can be deployed without retraining.
    """
    return build_leaderboard(
        *read_tables(spark, data_dir, "experiments", "runs", "run_artifacts"), k
    )


def build_leaderboard(
    experiments: DataFrame, runs: DataFrame, artifacts: DataFrame, k: int = 10
) -> DataFrame:
    """Rank active, finished runs by RMSE, breaking ties by earliest start, then lowest run ID."""
    eligible_runs = (
        select_active_runs(experiments, runs.where(col("status") == "FINISHED"))
        .select(
            "experiment_id",
            "experiment_name",
            "run_id",
            "start_time",
            get_metric("rmse"),
        )
        .where(col("rmse").isNotNull())
    )
    order_cols = ["rmse", "start_time", "run_id"]
    top_runs = materialize(
        top_per_group(eligible_runs, ["experiment_id"], order_cols, k)
    )
    model_files = artifacts.where(
        col("path").startswith("model/") & col("content").isNotNull()
    )
    runs_with_model = lookup_join(
        model_files.select("run_id"), top_runs.select("run_id"), ["run_id"], "left_semi"
    )
    return top_runs.join(
        runs_with_model.distinct().withColumn("saved", lit(True)), "run_id", "left"
    ).select(
        "experiment_id",
        "rank",
        "experiment_name",
        "run_id",
        "rmse",
        col("saved").isNotNull().alias("has_model"),
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs into families by their root ancestor.

    This lets a nested or repeatedly resumed search be analyzed as a single unit.
    """
    return compute_run_lineage(read_table(spark, data_dir, "runs"))


def compute_run_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's root, depth and family size, or nulls if its ancestry contains a cycle."""
    run_roots = find_roots(runs, "run_id", "parent_run_id")
    family_sizes = run_roots.groupBy("root").agg(count("*").alias("family_size"))
    return (
        runs.select("run_id")
        .join(lookup_join(run_roots, family_sizes, ["root"]), "run_id", "left")
        .selectExpr("run_id", "root as root_run_id", "depth", "family_size")
    )
