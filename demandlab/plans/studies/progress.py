"""Study progress: learning curves, execution timelines and resume plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_filter,
    map_keys,
    stack,
    when,
)

from demandlab.functions.dates import seconds_between
from demandlab.functions.numbers import is_finite
from demandlab.functions.trials import TERMINAL_STATES
from demandlab.operators.joins import lookup_join
from demandlab.operators.quantiles import exact_median, rank_distinct_values
from demandlab.operators.ranking import with_running_sums
from demandlab.plans.configs import parse_configs
from demandlab.sources.tables import read_table, read_tables


def intermediate_value_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the intermediate values reported by trials, per study and step.

    The median at each step is the usual pruning threshold, and ``n_pruned_here`` counts the trials
    pruned at that step.
    """
    return compute_learning_curves(read_table(spark, data_dir, "trials"))


def compute_learning_curves(trials: DataFrame) -> DataFrame:
    """Compute the min, max and exact median of the finite values reported at each step."""
    curves = trials.select(
        "study_id",
        "state",
        map_filter("intermediate", lambda _, v: is_finite(v)).alias("curve"),
    )
    pruned_at = when(col("state") == "PRUNED", array_max(map_keys("curve")))
    points = curves.withColumn("pruned_at", pruned_at).select(
        "study_id", "pruned_at", explode("curve").alias("step", "value")
    )
    n_pruned = count_if(col("pruned_at") == col("step")).alias("pruned")
    return (
        rank_distinct_values(points, ["study_id", "step"], "value", n_pruned)
        .groupBy("study_id", "step")
        .agg(
            F.sum("n").alias("n_trials"),
            F.min("value").alias("min_value"),
            exact_median("value").alias("median_value"),
            F.max("value").alias("max_value"),
            F.sum("pruned").alias("n_pruned_here"),
        )
    )


def study_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the runtime and parallelism of each study.

    Mean parallelism is ``trial_seconds / busy_seconds``. Idle time is the wall-clock duration minus
    ``busy_seconds``.
    """
    return compute_trial_timeline(read_table(spark, data_dir, "trials"))


def compute_trial_timeline(trials: DataFrame) -> DataFrame:
    """Compute timing metrics with a sweep line over trial start and end events.

    Intervals are half-open: a trial that starts as another ends does not overlap it. Durations are
    the sum of end times minus the sum of start times, which avoids a lag or lead over events.
    """
    events = stack(lit(2), "started_at", lit(1), "completed_at", lit(-1))
    concurrency_deltas = (
        trials.where(col("completed_at") > col("started_at"))
        .select("study_id", events.alias("instant", "edge"))
        .groupBy("study_id", "instant")
        .agg(F.sum("edge").alias("change"), count_if(col("edge") > 0).alias("starts"))
    )
    active_before = col("change_before")
    active_after = active_before + col("change")
    epoch_seconds = seconds_between(lit("1970-01-01").cast("timestamp_ntz"), "instant")
    busy_boundary = when((active_after == 0) & (active_before > 0), epoch_seconds).when(
        (active_before == 0) & (active_after > 0), -epoch_seconds
    )
    return (
        with_running_sums(concurrency_deltas, ["study_id"], ["instant"], "change")
        .groupBy("study_id")
        .agg(
            F.sum("starts").alias("n_timed"),
            F.min("instant").alias("first_start"),
            F.max("instant").alias("last_end"),
            F.sum(-col("change") * epoch_seconds).cast("double").alias("trial_seconds"),
            F.sum(busy_boundary).cast("double").alias("busy_seconds"),
            F.max(active_after).alias("peak_parallel"),
        )
    )


def study_resume_plan(
    spark: SparkSession, data_dir: str, *, stale_seconds: int = 3600
) -> DataFrame:
    """Return the count of trials left to start and the next trial number per configured study.

    After an outage, this distinguishes stale trials from those that are still running.
    """
    tables = read_tables(spark, data_dir, "studies", "trials", "tuning_configs")
    return build_resume_plan(*tables, stale_seconds)


def build_resume_plan(
    studies: DataFrame, trials: DataFrame, configs: DataFrame, stale_seconds: int = 3600
) -> DataFrame:
    """Count ended, pending and stale trials against each study's target trial count.

    A running trial is stale if it has no start time, or started more than ``stale_seconds`` before
    the latest timestamp in the entire trials table.
    """
    targets = (
        parse_configs(configs).selectExpr("job_name", "trial_count as target").dropna()
    )
    latest_ts = trials.agg(F.max(greatest("started_at", "completed_at"))).scalar()
    state = col("state")
    is_timed_out = coalesce(
        seconds_between("started_at", latest_ts) > stale_seconds, lit(True)
    )
    trial_counts = (
        trials.withColumn("is_stale", (state == "RUNNING") & is_timed_out)
        .groupBy("study_id")
        .agg(
            count_if(state.isin(*TERMINAL_STATES)).alias("n_ended"),
            count_if("is_stale").alias("n_stale"),
            count_if(state.isin("RUNNING", "WAITING") & ~col("is_stale")).alias(
                "n_pending"
            ),
            (F.max("trial_number") + 1).alias("next_number"),
        )
    )
    n_to_start = expr("greatest(target - n_ended - n_pending, 0)").alias("n_to_start")
    return (
        lookup_join(studies.select("study_id", "job_name"), targets, ["job_name"])
        .join(trial_counts, "study_id", "left")
        .fillna(0)
        .select(
            "study_id",
            "target",
            "n_ended",
            "n_stale",
            "n_pending",
            n_to_start,
            "next_number",
        )
    )
