"""Model registry that assigns version numbers to models logged by runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import with_positions
from demandlab.plans.tracking.runs import select_active_runs, get_metric
from demandlab.reporting import log_problem_counts
from demandlab.session import materialize
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_tables

_VERSION_KEY = ["experiment_id", "version"]


def register_model_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Version the models of active runs within each experiment and flag the best version.

    Version numbers are immutable, so deployments can pin them. Returns the full registry. The best
    version has the lowest finite 'rmse', with ties broken by the earliest version.
    """
    store = Store(spark, output)
    with store.transaction() as txn:
        tables = read_tables(spark, data_dir, "experiments", "runs", "run_artifacts")
        register_models(txn, *tables)

    versions = store.read("model_versions").select("*", get_metric("rmse"))
    best_version = F.min(struct("rmse", "version")).version.alias("best_version")
    best_versions = (
        versions.where(col("rmse").isNotNull())
        .groupBy("experiment_id")
        .agg(best_version)
    )
    files_by_version = store.read("model_files").groupBy(_VERSION_KEY)
    file_stats = files_by_version.agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("size_bytes")
    )
    versions_with_stats = versions.join(file_stats, _VERSION_KEY)
    return lookup_join(
        versions_with_stats, best_versions, ["experiment_id"], "left"
    ).select(
        *_VERSION_KEY,
        "experiment_name",
        "run_id",
        "logged_at",
        "n_files",
        "size_bytes",
        "rmse",
        col("version").eqNullSafe(col("best_version")).alias("is_best"),
    )


def register_models(
    txn: Transaction, experiments: DataFrame, runs: DataFrame, artifacts: DataFrame
) -> None:
    """Register new models, assigning the next version numbers in the order they were logged.

    A model consists of a run's artifacts under 'model/'. ``model_versions`` stores each version
    with its run's parameters and metrics, and ``model_files`` stores its files. An unreadable file
    causes the whole model to be rejected and is recorded in ``rejected_models``.
    """
    runs = select_active_runs(experiments, runs)
    if "model_versions" in txn:
        registered = txn.read("model_versions")
        latest_versions = registered.groupBy("experiment_id").agg(
            F.max("version").alias("last_version")
        )
        runs = runs.join(registered, "run_id", "left_anti")
        runs = lookup_join(runs, latest_versions, ["experiment_id"], "left").fillna(
            0, "last_version"
        )
    else:
        runs = runs.withColumn("last_version", lit(0))
    version_cols = (
        *_VERSION_KEY,
        "experiment_name",
        "run_id",
        "logged_at",
        "params",
        "metrics",
    )
    size_bytes = octet_length("content").cast("bigint").alias("size_bytes")
