"""Merging studies from many sources into one store in which study names are unique.

Every store holds ``studies`` and ``trials`` with the schema of the input tables, so the analysis
jobs can read it as their ``data_dir``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit

from demandlab.functions.paths import STUDY_FOLDER, is_study_file
from demandlab.functions.text import entry_count
from demandlab.functions.trials import first_objective
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import latest_per_key, top_per_group, with_running_sums
from demandlab.plans.studies.files import (
    FILE_KEY,
    decode_and_report,
    select_study_files,
)
from demandlab.plans.tracking.artifacts import OVERWRITE_ORDER, list_run_files
from demandlab.plans.tracking.runs import read_active_runs
from demandlab.reporting import log_problem_counts
from demandlab.session import materialize
from demandlab.sources.artifacts import read_artifacts
from demandlab.sources.store import Store, Transaction
from demandlab.sources.study_files import archived_study_columns, archived_trial_columns
from demandlab.sources.tables import read_table, read_tables


def consolidate_studies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    experiments: Sequence[str] | None = None,
    folder: str = STUDY_FOLDER,
    artifact_root: str | None = None,
) -> DataFrame:
    """Consolidate the studies from the runs of the given experiments into one store.

    Takes the first study from each study file and overwrites any existing store. Returns one row
    per merged study.

    If runs of one experiment share a path, the most recently started run is used. Files are read
    from the artifact table, or from the run folders under ``artifact_root``. Invalid files go to
    ``rejected_files``, folders that cannot be listed to ``unlisted_folders``, and all studies with
    a duplicate name to ``name_conflicts``.
    """
    with Store(spark, output).transaction() as txn:
        runs = read_active_runs(txn, data_dir, experiments)
        files = _load_latest_files(txn, runs, data_dir, folder, artifact_root)
        decoded = decode_and_report(txn, files)
        unique = _reject_name_conflicts(
            txn, decoded.studies.where("is_first"), FILE_KEY
        )
        studies, trials = _assign_new_ids(
            unique, decoded.trials, 0, 0, "experiment_name", "run_id"
        )
        studies, trials = txn.replace("studies", studies), txn.replace("trials", trials)

    counts = trials.groupBy("study_id").agg(
        count("*").alias("n_trials"),
        count_if(col("state") == "COMPLETE").alias("n_complete"),
        F.sum(entry_count("params")).alias("n_params"),
        F.sum(entry_count("intermediate")).alias("n_intermediate"),
    )
    directions = array_join("directions", ",").alias("directions")
    metadata = studies.select(
        "study_id", "study_name", "experiment_name", "run_id", directions
    )
    return metadata.join(counts, "study_id", "left").fillna(0).drop("study_id")


def merge_study_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the study archive so that study names are unique.

    Takes the first study from each source. Returns the merged trials as stored.
    """
    store = Store(spark, output)
    merge_first_studies(*read_tables(spark, data_dir, "studies", "trials"), store)
    metadata = store.read("studies").select(
        "study_id", "study_name", "source_file", "directions"
    )
    return lookup_join(store.read("trials"), metadata, ["study_id"]).select(
        "study_name",
        "trial_number",
        "source_file",
        array_join("directions", ",").alias("directions"),
        "state",
        first_objective().alias("value"),
        entry_count("objective_values").alias("n_values"),
        entry_count("params").alias("n_params"),
        entry_count("intermediate").alias("n_intermediate"),
        "started_at",
        "completed_at",
    )


def merge_first_studies(studies: DataFrame, trials: DataFrame, store: Store) -> None:
    """Overwrite the store's tables with each source's lowest-id study, all columns unchanged.

    Any of those studies that share a name are written to ``name_conflicts`` instead.
    """
    first_studies = materialize(
        top_per_group(studies, ["source_file"], ["study_id"], 1).drop("rank")
    )
    with store.transaction() as txn:
        unique = _reject_name_conflicts(txn, first_studies, ["source_file", "study_id"])
        merged_ids = txn.replace("studies", unique).select("study_id")
        txn.replace(
            "trials", lookup_join(trials, merged_ids, ["study_id"], "left_semi")
        )


def append_new_studies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    folder: str = STUDY_FOLDER,
) -> DataFrame:
    """Append the studies uploaded by runs to the study archive.

    A resumed study is uploaded repeatedly, so the copy with the most trials is used. Names that
    already exist in the archive are rejected.

    A new store is initialized by linking the archive's files, without copying or modifying them.
    """
    artifacts = read_table(spark, data_dir, "run_artifacts")
    with Store(spark, output).transaction() as txn:
        for table in ("studies", "trials"):
            if table not in txn:
                txn.link(table, read_table(spark, data_dir, table))
        return append_uploads(txn, select_study_files(artifacts, folder, "uploaded_at"))


def append_uploads(txn: Transaction, files: DataFrame) -> DataFrame:
    """Append each file's first study with new ids and return the action taken per study name.

    ``imports`` tracks the source of each added study, so the same upload is reported as 'added' on
    every run but stored only once. Any other use of its name is reported as a 'conflict'.
    """
    decoded = decode_and_report(txn, files)
    order_by = ["n_trials", "uploaded_at", *FILE_KEY]
    uploads = decoded.studies.where("is_first")
    deduplicated = latest_per_key(
        uploads, ["study_name"], order_by, n_copies=count("*")
    )

    stored_studies = txn.read("studies")
    stored_trials = txn.read("trials")
    # Include the study ids of orphaned trials so that a new study never reuses one.
    ids = stored_trials.select("study_id", "trial_id").unionByName(
        stored_studies.select("study_id"), allowMissingColumns=True
    )
    max_study_id, max_trial_id = (
        ids.agg(F.max("study_id"), F.max("trial_id")).fillna(0).first()
    )
    new_studies = deduplicated.join(
        stored_studies.select("study_name").distinct(), "study_name", "left_anti"
    )
    studies, trials = _assign_new_ids(
        new_studies, decoded.trials, max_study_id, max_trial_id, *FILE_KEY
    )
    added = txn.append("studies", studies)
    txn.append("trials", trials)
    txn.append("imports", added.select("study_name", *FILE_KEY))

    imports = txn.read("imports").withColumn("action", lit("added"))
    return (
        deduplicated.join(imports, ["study_name", *FILE_KEY], "left")
        .fillna({"action": "conflict"})
        .select("study_name", "action", "n_copies", *FILE_KEY, "n_trials")
    )


def _load_latest_files(
    txn: Transaction,
    runs: DataFrame,
    data_dir: str,
    folder: str,
    artifact_root: str | None,
) -> DataFrame:
    """Select the latest file per experiment and path from metadata, then load only those files."""
    run_metadata = runs.select("run_id", "experiment_name", "start_time")

    def get_latest_keys(listing: DataFrame) -> DataFrame:
        latest = latest_per_key(listing, ["experiment_name", "path"], OVERWRITE_ORDER)
        return materialize(latest.select(*FILE_KEY, "experiment_name"))

    if artifact_root is not None:
        listing = list_run_files(txn, run_metadata, artifact_root)
        return read_artifacts(
            get_latest_keys(listing.where(is_study_file(folder))), artifact_root
        )
    artifacts = read_table(runs.sparkSession, data_dir, "run_artifacts")
    files = select_study_files(artifacts, folder).where(col("content").isNotNull())
    return files.join(
        get_latest_keys(lookup_join(files.drop("content"), run_metadata, ["run_id"])),
        [*FILE_KEY],
    )


def _reject_name_conflicts(
    txn: Transaction, studies: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    key = ["study_name"]
    duplicate_names = (
        studies.groupBy(*key).count().where(col("count") > 1).drop("count")
    )
    duplicates = lookup_join(
        studies.select(*key, *source_columns), duplicate_names, key, "left_semi"
    )
    conflicts = txn.replace("name_conflicts", duplicates)
    log_problem_counts(
        conflicts, "Study name is not unique", conflicts.columns, logging.ERROR
    )
    return lookup_join(studies, conflicts.select(*key).distinct(), key, "left_anti")


def _assign_new_ids(
    studies: DataFrame,
    trials: DataFrame,
    max_study_id: int,
    max_trial_id: int,
    *columns: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each file's first study and its trials in the archive schema, with new ids.

    Ids continue sequentially from the given maximums, ordered by study name.
    """
    with_unit_count = studies.withColumn("n", lit(1))
    with_offsets = with_running_sums(
        with_unit_count, [], ["study_name"], "n", "n_trials"
    )
    with_ids = materialize(
        with_offsets.withColumn("study_id", col("n_before") + max_study_id + 1)
    )
    study_lookup = with_ids.select(*FILE_KEY, "study_id", "n_trials_before")
    trial_id = col("n_trials_before") + col("ordinal") + max_trial_id + 1
    return (
        with_ids.select("study_id", *archived_study_columns(), *columns),
        lookup_join(trials.where("is_first"), study_lookup, FILE_KEY).select(
            trial_id.alias("trial_id"), "study_id", *archived_trial_columns()
        ),
    )
