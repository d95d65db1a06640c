"""Study outcomes: best trials, optimization history, Pareto fronts and objective quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    least,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from demandlab.functions.numbers import is_finite
from demandlab.functions.text import format_params
from demandlab.functions.trials import maximizes, completed_trial_value, standing
from demandlab.operators.dominance import filter_non_dominated
from demandlab.operators.joins import lookup_join
from demandlab.operators.quantiles import approximate_quantiles
from demandlab.operators.ranking import with_running_min
from demandlab.sources.tables import read_tables

BUDGETS = (5, 10, 20, 30, 50)
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def with_loss(
    studies: DataFrame, trials: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join trials to their studies and add ``value`` and a lower-is-better ``loss``.

    Both are null for unscored trials. Trials without a matching study are dropped. Extra
    ``columns`` are selected from ``studies``.
    """
    study_metadata = studies.select(
        "study_id", maximizes().alias("maximizes"), *columns
    )
    loss = when(col("maximizes"), -col("value")).otherwise(col("value"))
    trial_values = trials.withColumn("value", completed_trial_value())
    return lookup_join(trial_values, study_metadata, ["study_id"]).withColumn(
        "loss", loss
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each study, with its objective value and parameters.

    Studies without a scored trial are included so that failed searches are not overlooked.
    """
    return summarize_study_outcomes(*read_tables(spark, data_dir, "studies", "trials"))


def summarize_study_outcomes(studies: DataFrame, trials: DataFrame) -> DataFrame:
    """Return one row per study with its trial counts and best trial.

    Pruned trials are never selected as best, and ties are broken by the lowest trial number.
    """
    outcomes = (
        with_loss(studies, trials)
        .groupBy("study_id")
        .agg(
            count("*").alias("n_trials"),
            count("value").alias("n_scored"),
            min_by(struct("trial_number", "value", "params"), standing()).alias("best"),
        )
    )
    return (
        studies.select("study_id", "study_name")
        .join(outcomes, "study_id", "left")
        .fillna(0)
        .select(
            "study_id",
            "study_name",
            "n_trials",
            "n_scored",
            col("best.trial_number").alias("best_number"),
            col("best.value").alias("best_value"),
            when(col("n_scored") > 0, format_params("best.params")).alias(
                "best_params"
            ),
        )
    )


def optimization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's running best objective value at every trial.

    A curve that is still improving at the end indicates that the search stopped too early.
    """
    return best_so_far(*read_tables(spark, data_dir, "studies", "trials"))


def best_so_far(studies: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute the running best trial per study, ordered by trial number."""
    ranked = with_loss(studies, trials).select(
        "study_id", "trial_number", "value", standing().alias("standing")
    )
    running_best = least("standing", "standing_before")
    return with_running_min(ranked, ["study_id"], ["trial_number"], "standing").select(
        "study_id",
        "trial_number",
        "value",
        running_best.value.alias("best_so_far"),
        running_best.trial_number.alias("best_number"),
        running_best.trial_number.eqNullSafe(col("trial_number")).alias("improved"),
    )


def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto front of each multi-objective study.

    These studies have no single best trial. A trial is dropped only if it is dominated: another is
    at least as good on every objective and better on at least one.
    """
    return select_pareto_optimal_trials(
        *read_tables(spark, data_dir, "studies", "trials")
    )


def select_pareto_optimal_trials(studies: DataFrame, trials: DataFrame) -> DataFrame:
    """Select non-dominated completed trials with one finite value per objective, keeping ties."""
    study_directions = studies.where(size("directions") >= 2).select(
        "study_id", "directions"
    )
    valid_trials = trials.where(
        (col("state") == "COMPLETE") & forall("objective_values", is_finite)
    )
    costs = zip_with(
        "objective_values",
        "directions",
        lambda v, direction: when(direction == "MAXIMIZE", -v).otherwise(v),
    )
    candidates = (
        lookup_join(valid_trials, study_directions, ["study_id"])
        .where(size("objective_values") == size("directions"))
        .select("study_id", "trial_number", "objective_values", costs.alias("costs"))
    )
    return filter_non_dominated(candidates, ["study_id"], "costs").drop("costs")


def trial_budget_curve(
    spark: SparkSession, data_dir: str, *, budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Measure how much worse each job's results would have been under smaller trial budgets.

    If small budgets already reach the final best, the configured trial count wastes compute.
    """
    return compute_budget_curve(
        *read_tables(spark, data_dir, "studies", "trials"), budgets
    )


def compute_budget_curve(
    studies: DataFrame, trials: DataFrame, budgets: Sequence[int] = BUDGETS
) -> DataFrame:
    """Compare each study's best loss within each budget to its overall best, aggregated by job."""
    loss = col("loss")
    best_per_budget = [
        struct(
            lit(budget).alias("budget"),
            F.min(when(col("trial_number") < budget, loss)).alias("early"),
        )
        for budget in sorted(set(budgets))
    ]
    early_loss = col("early")
    final_loss = col("final")
    return (
        with_loss(studies, trials, _job_name_or_empty())
        .where(col("value").isNotNull())
        .groupBy("job_name", "study_id")
        .agg(F.min(loss).alias("final"), array(*best_per_budget).alias("early_bests"))
        .select("job_name", "final", inline("early_bests"))
        .groupBy("job_name", "budget")
        .agg(
            count("*").alias("n_studies"),
            count(early_loss).alias("n_started"),
            count_if(early_loss == final_loss).alias("n_reached"),
            avg(try_divide(F.abs(early_loss - final_loss), F.abs(final_loss))).alias(
                "mean_gap"
            ),
        )
    )


def objective_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate percentiles of the trial objective values for each job.

    Percentiles show whether good results are typical of a search space or are outliers.
    """
    return estimate_objective_quantiles(
        *read_tables(spark, data_dir, "studies", "trials"), percents
    )


def estimate_objective_quantiles(
    studies: DataFrame, trials: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate objective quantiles over scored trials, by job and optimization direction."""
    direction = when(maximizes(), "MAXIMIZE").otherwise("MINIMIZE").alias("direction")
    trial_values = with_loss(studies, trials, _job_name_or_empty(), direction)
    group_cols = ["job_name", "direction"]
    probabilities = [pct / 100 for pct in percents]
    quantiles = approximate_quantiles(
        trial_values.where(col("value").isNotNull()), group_cols, "value", probabilities
    )
    return quantiles.select(
        *group_cols, lit([*percents])[col("index")].alias("pct"), "n", "quantile"
    )


def _job_name_or_empty() -> Column:
    return coalesce("job_name", lit("")).alias("job_name")
