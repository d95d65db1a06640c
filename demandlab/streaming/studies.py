"""Streaming jobs that track running hyperparameter searches from trials and study file uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from demandlab.functions.numbers import finite_or_null
from demandlab.functions.paths import STUDY_FOLDER
from demandlab.functions.trials import maximizes, completed_trial_value, standing
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import latest_per_key
from demandlab.operators.upserts import append_latest
from demandlab.plans.studies.files import FILE_KEY, select_study_files
from demandlab.reporting import log_problem_counts
from demandlab.session import materialize
from demandlab.sources.store import Store, Transaction
from demandlab.sources.study_files import (
    archived_study_columns,
    archived_trial_columns,
    decode_files,
)
from demandlab.sources.tables import read_table, stream_table
from demandlab.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream

_UPLOAD_ORDER = ("uploaded_at", *FILE_KEY)


def stream_best_trials(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track the best trial and the trial counts of each running study.

    The streaming aggregation holds one small state row per study. It tracks both the lowest- and
    highest-valued trial, so trials can be aggregated before joining to the study's optimization
    direction. Each micro-batch appends the updated studies to ``study_standings``, where the row
    with the highest trial count is a study's current record.
    """
    directions = read_table(spark, data_dir, "studies").select(
        "study_id", maximizes().alias("maximizes")
    )
    trials = stream_table(spark, data_dir, "trials", pace.files_per_batch)
    count_exprs = {
        "n_trials": count("*"),
        "n_scored": count("value"),
        "n_pruned": count_if(col("state") == "PRUNED"),
        "n_failed": count_if(col("state") == "FAIL"),
    }
    study_stats = (
        trials.withColumn("value", completed_trial_value())
        .groupBy("study_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(standing(col("value"))).alias("lowest"),
            F.min(standing(-col("value"))).alias("highest"),
            F.max("completed_at").alias("last_completed"),
        )
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        best_trial = when(col("maximizes"), col("highest")).otherwise(col("lowest"))
        best_columns = best_trial.trial_number.alias(
            "best_number"
        ), best_trial.value.alias("best_value")
        joined_df = materialize(batch_df).join(directions, "study_id")
        standings = joined_df.select(
            "study_id", *count_exprs, *best_columns, "last_completed"
        )
        transaction.append("study_standings", standings)

    standings_history = run_stream(
        "study_standings", study_stats, output, write_batch, pace
    )
    return latest_per_key(standings_history, ["study_id"], ["n_trials"])


def stream_study_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    folder: str = STUDY_FOLDER,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest study files incrementally as runs upload them.

    A resumed search re-uploads its study, so the latest upload for each study name supersedes all
    trials from earlier uploads.
    """
    artifacts = stream_table(spark, data_dir, "run_artifacts", pace.files_per_batch)
    files = select_study_files(artifacts, folder, "uploaded_at")
    output = Store(spark, output).folder
    uploads = run_stream("uploaded_studies", files, output, update_studies, pace)
    latest_uploads = latest_per_key(uploads, ["study_name"], _UPLOAD_ORDER).select(
        *_UPLOAD_ORDER
    )
    trials = Store(spark, output).read("uploaded_trials")
    current_trials = lookup_join(trials, latest_uploads, _UPLOAD_ORDER, "left_semi")
    return current_trials.select(
        "study_name", "trial_number", "run_id", "state", "value"
    )


def update_studies(change: Transaction, files: DataFrame) -> None:
    """Append newer uploads to ``uploaded_studies``, and their trials to ``uploaded_trials``.

    Files without a valid study go to ``rejected_files`` and do not supersede earlier uploads.
    """
    rejected, studies, trials = decode_files(files)
    newly_rejected = change.append_new("rejected_files", rejected, FILE_KEY)
    log_problem_counts(newly_rejected, "Study file skipped", [*FILE_KEY, "status"])

    uploads = studies.where("is_first").select(
        *_UPLOAD_ORDER, *archived_study_columns()
    )
    new_uploads, _ = append_latest(
        change, "uploaded_studies", uploads, ["study_name"], _UPLOAD_ORDER
    )
    new_trials = lookup_join(
        trials.where("is_first"), new_uploads, _UPLOAD_ORDER, "left_semi"
    )
    value = finite_or_null(col("values")[0]).alias("value")
    columns = ["study_name", *_UPLOAD_ORDER, value, *archived_trial_columns()]
    change.append("uploaded_trials", new_trials.select(columns))
