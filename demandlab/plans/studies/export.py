"""Export studies as study files for use in external tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from demandlab.functions.dates import current_utc_literal
from demandlab.functions.paths import study_file_path
from demandlab.plans.tracking.run_log import as_runs, log_runs, run_id_of
from demandlab.reporting import log_problem_counts
from demandlab.session import ensure_min_partitions
from demandlab.sources.artifacts import write_artifacts
from demandlab.sources.store import Store
from demandlab.sources.study_files import encode_studies, with_distributions
from demandlab.sources.tables import read_optional_table, read_tables


def export_study_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    destination: str | None = None,
    experiment_name: str = "exported-studies",
) -> DataFrame:
    """Export each study in an archive or merged store to its own file and return the manifest.

    Files are written to ``destination/run_id/path``, by default under ``output/artifacts``. Each is
    logged as a run of ``experiment_name``, so the output can be consolidated again. Parameter
    distributions are preserved from either the merged store or the ``trial_distributions`` table.
    """
    studies, trials = read_tables(spark, data_dir, "studies", "trials")
    trial_counts = trials.groupBy("study_id").agg(count("*").alias("n_trials"))
    trials = ensure_min_partitions(trials)
    if distributions := read_optional_table(spark, data_dir, "trial_distributions"):
        trials = with_distributions(trials, distributions)
    run_id = run_id_of("export", "study_id")
    location_cols = {"run_id": run_id, "path": study_file_path()}
    files = encode_studies(studies, trials).withColumns(location_cols)
    runs = as_runs(
        studies.withColumn("experiment_name", lit(experiment_name)),
        run_id=run_id,
        run_name=col("study_name"),
        status=lit("FINISHED"),
        start_time=current_utc_literal(),
    )
    summaries = (
        studies.select("study_id", "study_name")
        .join(trial_counts, "study_id", "left")
        .fillna(0)
    )
    with Store(spark, output).transaction() as txn:
        write_results = write_artifacts(files, destination or f"{txn.folder}/artifacts")
        exported = txn.replace(
            "exported_files", summaries.join(write_results, "study_id")
        )
        log_runs(txn, runs)
    failed = exported.where(col("error").isNotNull())
    log_problem_counts(
        failed, "Study file not written", ["study_id", "path", "error"], logging.ERROR
    )
    return exported
