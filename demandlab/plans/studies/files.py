"""Audit and query the study files uploaded as run artifacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size, when

from demandlab.functions.paths import STUDY_FOLDER, is_study_file
from demandlab.reporting import log_problem_counts
from demandlab.sources.store import Store, Transaction
from demandlab.sources.study_database import OK
from demandlab.sources.study_files import (
    StudyFiles,
    decode_files,
    distribution_kind,
    parse_distribution,
    stored_choice,
)
from demandlab.sources.tables import read_table

FILE_KEY = ("run_id", "path")


def select_study_files(
    artifacts: DataFrame, folder: str = STUDY_FOLDER, *columns: str
) -> DataFrame:
    """Filter artifacts to study files and select the file key, extra ``columns`` and content."""
    return artifacts.where(is_study_file(folder)).select(*FILE_KEY, *columns, "content")


def decode_and_report(txn: Transaction, files: DataFrame) -> StudyFiles:
    """Decode files; log those without a valid study and record them in ``rejected_files``."""
    decoded = decode_files(files)
    rejected = txn.replace("rejected_files", decoded.rejected)
    log_problem_counts(rejected, "Study file skipped", [*FILE_KEY, "status"])
    return decoded


def audit_study_files(
    spark: SparkSession, data_dir: str, *, folder: str = STUDY_FOLDER
) -> DataFrame:
    """Report the validation status of each study file before a merge.

    A merge skips invalid files and reads only the first study of each valid file. The audit shows
    which data would be dropped.
    """
    files = select_study_files(read_table(spark, data_dir, "run_artifacts"), folder)
    rejected, studies, _ = decode_files(files, with_trials=False)
    is_first = col("is_first")
    valid_files = studies.groupBy(*FILE_KEY).agg(
        lit(OK).alias("status"),
        count("*").alias("n_studies"),
        F.max(when(is_first, col("study_name"))).alias("first_study_name"),
        F.sum(when(is_first, col("n_trials"))).alias("n_first_trials"),
        F.sum(when(is_first, 0).otherwise(col("n_trials"))).alias("n_other_trials"),
    )
    return valid_files.unionByName(rejected, allowMissingColumns=True)


def read_study_trials(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    folder: str = STUDY_FOLDER,
) -> DataFrame:
    """Read the trials from all study files into a single DataFrame.

    Includes every study in a file, not just the first. Invalid files are recorded in
    ``rejected_files``.
    """
    return _read_trials(spark, data_dir, output, folder).select(
        *FILE_KEY,
        "study_name",
        "trial_number",
        col("directions")[0].alias("direction"),
        "state",
        col("values")[0].alias("value"),
        "started_at",
        "completed_at",
        *[
            size(name).alias(f"n_{name}")
            for name in ("values", "params", "intermediate")
        ],
        (size("user_attrs") + size("system_attrs")).alias("n_attrs"),
    )


def read_study_params(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    folder: str = STUDY_FOLDER,
) -> DataFrame:
    """Read trial parameters and their search ranges from all study files.

    Categorical values are stored as indices and are decoded to the corresponding choice.
    Invalid files are recorded in ``rejected_files``.
    """
    trial_key = [*FILE_KEY, "study_name", "trial_number"]
    params = (
        _read_trials(spark, data_dir, output, folder)
        .select(*trial_key, explode("params").alias("param_name", "param"))
        .withColumn("distribution", parse_distribution(col("param.distribution")))
        .withColumn("kind", distribution_kind(col("distribution")))
    )
    stored_value = col("param.stored")
    bounds = col("distribution.attributes")
    is_numeric = col("kind") != "categorical"
    is_categorical = col("kind") == "categorical"
    return params.select(
        *trial_key,
        "param_name",
        "kind",
        when(is_numeric, stored_value).alias("number_value"),
        when(is_categorical, stored_choice(col("distribution"), stored_value)).alias(
            "choice"
        ),
        when(is_numeric, bounds.low).alias("low"),
        when(is_numeric, bounds.high).alias("high"),
        when(is_numeric, bounds.log).alias("log_scale"),
    )


def _read_trials(
    spark: SparkSession, data_dir: str, output: str | None, folder: str
) -> DataFrame:
    files = select_study_files(read_table(spark, data_dir, "run_artifacts"), folder)
    with Store(spark, output).transaction() as txn:
        return decode_and_report(txn, files).trials
