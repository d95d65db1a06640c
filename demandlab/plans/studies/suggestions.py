"""Suggest new trials for each archived study whose job has a tuning config."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from demandlab.operators.joins import lookup_join
from demandlab.operators.proposals import adaptive_trials, random_trials
from demandlab.plans.configs import parse_configs
from demandlab.plans.studies.outcomes import with_loss
from demandlab.session import materialize, ensure_min_partitions
from demandlab.sources.tables import read_tables


def suggest_random_trials(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Suggest a full batch of random trials for each study, ignoring previous results.

    Random search is fully parallel and serves as the baseline for adaptive search.
    """
    tables = read_tables(spark, data_dir, "studies", "trials", "tuning_configs")
    requests = join_study_configs(*tables).withColumnRenamed("trial_count", "n_new")
    return _explode_settings(random_trials(ensure_min_partitions(requests), seed))


def suggest_adaptive_trials(
    spark: SparkSession, data_dir: str, *, n_trials: int = 8, seed: int = 42
) -> DataFrame:
    """Suggest ``n_trials`` new trials for each study based on its previous results.

    Once a study has some history, this finds good parameters in fewer trials than random search.
    """
    studies, trials, configs = read_tables(
        spark, data_dir, "studies", "trials", "tuning_configs"
    )
    requests = materialize(join_study_configs(studies, trials, configs))
    history = with_loss(studies, trials).where(col("value").isNotNull())
    proposals = adaptive_trials(
        requests.withColumn("n_new", lit(n_trials)), history, seed
    )
    return _explode_settings(proposals)


def join_study_configs(
    studies: DataFrame, trials: DataFrame, configs: DataFrame
) -> DataFrame:
    """Join studies to their job's ``search_space`` and ``trial_count``, and add ``next_number``."""
    job_configs = parse_configs(configs).select(
        "job_name", "search_space", "trial_count"
    )
    next_numbers = trials.groupBy("study_id").agg(
        (F.max("trial_number") + 1).alias("next_number")
    )
    study_metadata = (
        studies.select("study_id", "job_name")
        .join(next_numbers, "study_id", "left")
        .fillna(0)
    )
    return lookup_join(study_metadata, job_configs, ["job_name"]).drop("job_name")


def _explode_settings(proposals: DataFrame) -> DataFrame:
    return proposals.select("study_id", "trial_number", inline("settings"))
