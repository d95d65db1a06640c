"""Demand hyperparameter searches run in two sessions that share only the uploaded study files.

The output is the run log for both sessions, with run directories under ``artifacts``. Each session
saves its progress in ``session<N>/progress``, and ends by collecting the study files from the run
directories and consolidating them into ``session<N>/merged``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col

from demandlab.functions.numbers import stable_id
from demandlab.operators.joins import lookup_join
from demandlab.plans.demand.tuning import STUDY_KEY, DemandStudies, params_json
from demandlab.plans.studies.consolidation import consolidate_studies
from demandlab.plans.studies.search import TRIAL_KEY, with_best
from demandlab.plans.tracking.artifacts import collect_run_artifacts
from demandlab.reporting import log_problem_counts
from demandlab.session import materialize
from demandlab.sources.artifacts import write_artifacts
from demandlab.sources.schemas import SCHEMAS
from demandlab.sources.store import Store
from demandlab.sources.tables import read_tables


def resume_consolidated_searches(
    spark: SparkSession, data_dir: str, output: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Run the full tuning cycle: search, upload, consolidate, and resume from the merged studies.

    The result has one row per trial in the final consolidation, with the session that ran it.
    """
    output_dir = Store(spark, output).folder
    if "trials" not in Store(spark, f"{output_dir}/session1/merged"):
        start_searches(spark, data_dir, output_dir, seed=seed)
    return finish_searches(spark, data_dir, output_dir, seed=seed)


def start_searches(
    spark: SparkSession, data_dir: str, output: str, *, seed: int = 42
) -> DataFrame:
    """Run the first half of every configured search and return the consolidated trials."""
    configs, sales = read_tables(spark, data_dir, "tuning_configs", "daily_sales")
    tuner = DemandStudies(configs, sales, seed)
    run_log = Store(spark, output)
    tuner.record_skipped(run_log)
    with run_log.transaction() as txn:
        txn.replace(
            "tuning_configs", configs.join(tuner.studies, "job_name", "left_semi")
        )
    half_budget_studies = tuner.studies.withColumn(
        "n_trials", ceil(col("n_trials") / 2)
    )
    tuner.search(
        half_budget_studies,
        Store(spark, f"{run_log.folder}/session1/progress"),
        run_log,
        session="1",
    )
    return _upload_and_consolidate(run_log, f"{run_log.folder}/session1")


def finish_searches(
    spark: SparkSession, data_dir: str, output: str, *, seed: int = 42
) -> DataFrame:
    """Run the remaining trials of the searches that :func:`start_searches` consolidated.

    Studies are matched by name, which depends on their sales rows, split and search space. If any
    of those changed, the study is not resumed and is reported in ``refused_studies``.
    """
    run_log = Store(spark, output)
    merged_studies, trials = read_tables(
        spark, f"{run_log.folder}/session1/merged", "studies", "trials"
    )
    tuner = DemandStudies(
        *read_tables(spark, data_dir, "tuning_configs", "daily_sales"), seed
    )
    stale_studies = merged_studies.join(tuner.studies, "study_name", "left_anti")
    with run_log.transaction() as txn:
        rejected = txn.replace(
            "refused_studies",
            stale_studies.select("job_name", "attrs.category", "study_name"),
        )
    log_problem_counts(
        rejected,
        "Not resumed, as its sales or settings changed",
        STUDY_KEY,
        logging.ERROR,
    )

    merged_ids = merged_studies.select("study_name", col("study_id").alias("merged_id"))
    studies = materialize(tuner.studies.join(merged_ids, "study_name"))
    progress_store = Store(spark, f"{run_log.folder}/session2/progress")
    previous_trials = lookup_join(
        trials.withColumnRenamed("study_id", "merged_id"),
        studies.select("merged_id", "study_id"),
        ["merged_id"],
    ).withColumn("trial_id", stable_id(*TRIAL_KEY))
    with progress_store.transaction() as txn:
        txn.append_new(
            "trials", previous_trials.select(*SCHEMAS["trials"]), ["trial_id"]
        )
    tuner.search(studies, progress_store, run_log, session="2")
    return _upload_and_consolidate(run_log, f"{run_log.folder}/session2")


def _upload_and_consolidate(run_log: Store, session_dir: str) -> DataFrame:
    """Upload run artifacts, collect and consolidate the study files, and return their trials."""
    spark = run_log.spark
    artifact_root = f"{run_log.folder}/artifacts"
    collected_dir = f"{session_dir}/collected"
    uploads = materialize(write_artifacts(run_log.read("run_artifacts"), artifact_root))
    if failure := uploads.where(col("error").isNotNull()).first():
        raise OSError(
            f"{failure.run_id}/{failure.path} was not uploaded: {failure.error}"
        )
    collect_run_artifacts(
        spark, run_log.folder, collected_dir, artifact_root=artifact_root
    )
    merged_dir = f"{session_dir}/merged"
    consolidate_studies(
        spark, run_log.folder, merged_dir, artifact_root=f"{collected_dir}/artifacts"
    )

    merged_store = Store(spark, merged_dir)
    search_spaces = run_log.read("tuning_configs").select("job_name", "search_space")
    studies = merged_store.read("studies").selectExpr(
        "study_id", "job_name", "attrs as facts"
    )
    study_metadata = studies.join(search_spaces, "job_name")
    trials = lookup_join(
        with_best(merged_store.read("trials")), study_metadata, ["study_id"]
    )
    return trials.withColumn("params", params_json()).selectExpr(
        "job_name",
        "facts.category",
        "trial_number",
        "int(attrs.session) as session",
        "bigint(facts.n) as n",
        "bigint(facts.n_valid) as n_valid",
        "params",
        "started_at",
        "completed_at",
        "rmse",
        "double(facts.baseline_rmse) as baseline_rmse",
        "is_best",
    )
