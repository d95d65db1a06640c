"""Collect, list and evaluate run artifacts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    posexplode,
    sha2,
    split,
    substring_index,
    when,
)

from demandlab.functions.metrics import regression_metrics
from demandlab.functions.paths import STUDY_FOLDER, in_folder, is_study_file, top_level
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import latest_per_key
from demandlab.plans.tracking.runs import is_active, read_active_runs
from demandlab.reporting import log_problem_counts
from demandlab.session import ensure_min_partitions
from demandlab.sources.artifacts import list_artifacts, read_artifacts, write_artifacts
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_table, read_tables

PREDICTIONS_PATH = "eval/predictions.csv"
_NUMBERED_PREDICTIONS_PATTERN = r"\Aeval/predictions-[0-9]+\.csv\z"
OVERWRITE_ORDER = ("start_time", "run_id")
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def collect_run_artifacts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    experiments: Sequence[str] | None = None,
    folder: str = STUDY_FOLDER,
    destination: str | None = None,
    artifact_root: str | None = None,
) -> DataFrame:
    """Copy study artifacts from the selected experiments' active runs into one directory tree.

    Returns one row per selected file, with the size and checksum of its copy, so that missing
    files can be detected.

    A file is selected if its first path segment contains ``folder``. It is copied to
    ``destination/run_id/path``, by default under ``output/artifacts``, so runs never overwrite each
    other. The ``copies`` table also records the error for each failed copy. Files are read from the
    artifact table, or from the run folders under ``artifact_root`` if it is set.
    """
    with Store(spark, output).transaction() as txn:
        runs = read_active_runs(txn, data_dir, experiments).select(
            "run_id", "experiment_name"
        )
        if artifact_root is None:
            artifacts = read_table(spark, data_dir, "run_artifacts").where(
                in_folder(folder)
            )
            selected = lookup_join(
                artifacts.select("run_id", "path", "content"), runs, ["run_id"]
            )
            readable = artifacts.where(col("content").isNotNull())
        else:
            readable = list_run_files(txn, runs, artifact_root).where(in_folder(folder))
            selected = read_artifacts(readable, artifact_root)
        destination = destination or f"{txn.folder}/artifacts"
        write_results = txn.replace(
            "copies", write_artifacts(selected, destination, readable)
        )
    has_error = col("error").isNotNull()
    log_problem_counts(
        write_results.where(has_error),
        "Artifact not copied",
        ["run_id", "path", "error"],
        logging.ERROR,
    )
    status = when(has_error, "error").otherwise("copied").alias("status")
    return write_results.select(
        "run_id", "path", "experiment_name", status, "size_bytes", "sha256"
    )


def list_run_files(txn: Transaction, runs: DataFrame, artifact_root: str) -> DataFrame:
    """Return one row per run and file, recording listing errors in ``unlisted_folders``."""
    listing = list_artifacts(runs, artifact_root)
    has_error = col("error").isNotNull()
    failed_folders = listing.where(has_error).select("run_id", "path", "error")
    errors = txn.replace("unlisted_folders", failed_folders)
    log_problem_counts(errors, "Folder not listed", errors.columns, logging.ERROR)
    return listing.where(~has_error).drop("size_bytes", "error")


def list_run_artifacts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    artifact_root: str | None = None,
    folder: str = STUDY_FOLDER,
) -> DataFrame:
    """Build a manifest of the files in every run's artifact folder.

    The manifest also flags which files :func:`collect_run_artifacts` would copy and which are study
    files.

    If ``artifact_root`` is not set, the artifact table is first exported to ``output/artifacts``.
    The ``manifest`` table also records the folders that could not be listed.
    """
    runs = read_table(spark, data_dir, "runs").select("run_id", "experiment_id")
    has_error = col("error").isNotNull()
    with Store(spark, output).transaction() as txn:
        if artifact_root is None:
            artifact_root = f"{txn.folder}/artifacts"
            artifacts = read_table(spark, data_dir, "run_artifacts")
            files = artifacts.select("run_id", "path", "content")
            write_results = write_artifacts(files, artifact_root, files.dropna())
            txn.replace("unexported_artifacts", write_results.where(has_error))
        manifest = txn.replace("manifest", list_artifacts(runs, artifact_root))
    log_problem_counts(
        manifest.where(has_error),
        "Folder not listed",
        ["run_id", "path", "error"],
        logging.ERROR,
    )
    return manifest.where(~has_error).select(
        "run_id",
        "path",
        "experiment_id",
        top_level().alias("top_level"),
        "size_bytes",
        in_folder(folder).alias("in_study_folder"),
        is_study_file(folder).alias("is_study_file"),
    )


def artifact_path_collisions(
    spark: SparkSession, data_dir: str, *, folder: str = STUDY_FOLDER
) -> DataFrame:
    """Report study artifacts that multiple runs of an experiment saved under the same path.

    Consolidation keeps only the latest run's file, so data is dropped whenever the colliding files
    differ in content.
    """
    return find_path_collisions(
        *read_tables(spark, data_dir, "runs", "run_artifacts"), folder
    )


def find_path_collisions(
    runs: DataFrame, artifacts: DataFrame, folder: str = STUDY_FOLDER
) -> DataFrame:
    """Find paths shared by multiple active runs, comparing hashes to avoid shuffling content."""
    file_metadata = artifacts.where(
        in_folder(folder) & col("content").isNotNull()
    ).select(
        "run_id",
        "path",
        octet_length("content").alias("size"),
        sha2("content", 256).alias("digest"),
    )
    active_runs = runs.where(is_active()).select(
        "run_id", "experiment_id", "start_time"
    )
    return (
        latest_per_key(
            lookup_join(file_metadata, active_runs, ["run_id"]),
            ["experiment_id", "path"],
            OVERWRITE_ORDER,
            n_runs=count("*"),
            n_contents=count_distinct("digest"),
            total_size=F.sum("size"),
        )
        .where(col("n_runs") > 1)
        .selectExpr(
            "experiment_id",
            "path",
            "n_runs",
            "n_contents",
            "run_id as kept_run_id",
            "total_size - size as overwritten_bytes",
        )
    )


def evaluate_logged_predictions(
    spark: SparkSession, data_dir: str, *, numbered: bool = False
) -> DataFrame:
    """Recompute each run's validation metrics from its logged predictions.

    This compares all runs on the same error definitions, regardless of the metrics they logged.

    Searches split a run's predictions across numbered files. Set ``numbered`` to evaluate those
    together instead of the single ``eval/predictions.csv``.
    """
    return compute_prediction_file_metrics(
        read_table(spark, data_dir, "run_artifacts"), numbered
    )


def compute_prediction_file_metrics(
    artifacts: DataFrame, numbered: bool = False
) -> DataFrame:
    """Compute regression metrics per run from ``label,prediction`` CSV files.

    ``n_bad`` counts malformed lines. The header and empty lines are ignored.
    """
    path = col("path")
    is_prediction_file = (
        path.rlike(_NUMBERED_PREDICTIONS_PATTERN)
        if numbered
        else path == PREDICTIONS_PATH
    )
    prediction_files = artifacts.where(is_prediction_file & col("content").isNotNull())
    lines = posexplode(split(col("content").cast("string"), r"\r?\n"))
    is_data = (col("index") > 0) & (col("line") != "")
    valid_line = when(
        is_data & col("line").rlike(rf"\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z"),
        col("line"),
    )
    return (
        ensure_min_partitions(prediction_files.select("run_id", "content"))
        .select("run_id", lines.alias("index", "line"))
        .select("run_id", is_data.alias("is_data"), valid_line.alias("good"))
        .withColumn("label", substring_index("good", ",", 1).cast("double"))
        .withColumn("prediction", substring_index("good", ",", -1).cast("double"))
        .groupBy("run_id")
        .agg(
            count_if("is_data").alias("n_lines"),
            *regression_metrics("label", "prediction"),
        )
        .selectExpr("run_id", "n", "n_lines - n as n_bad", "mse", "rmse", "mae", "r2")
    )
