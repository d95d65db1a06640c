"""Analyze how a study's objective varies with its hyperparameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    map_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from demandlab.functions.numbers import parse_decimal
from demandlab.functions.trials import first_objective, completed_trial_value
from demandlab.operators.joins import lookup_join
from demandlab.operators.quantiles import frequency_bin, rank_distinct_values
from demandlab.operators.ranking import with_running_sums
from demandlab.session import checkpoint, ensure_min_partitions
from demandlab.sources.tables import read_table

STUDY_PARAM_KEY = ("study_id", "param")
_RELATIVE_TOLERANCE = 1e-12


def explode_scored_params(trials: DataFrame) -> DataFrame:
    """Return one row per scored trial and non-null ``setting``, parsed as ``number`` if numeric."""
    trial_values = trials.select(
        "study_id", "trial_id", completed_trial_value().alias("value"), "params"
    )
    return (
        ensure_min_partitions(trial_values.where(col("value").isNotNull()))
        .select(
            "study_id", "trial_id", "value", explode("params").alias("param", "setting")
        )
        .where(col("setting").isNotNull())
        .withColumn("number", parse_decimal("setting"))
    )


def param_slices(spark: SparkSession, data_dir: str, *, n_bins: int = 5) -> DataFrame:
    """Return slice plot data: the objective across the range of each numeric parameter.

    If the best bin is at either boundary, the search range should be shifted.
    """
    return compute_param_slices(read_table(spark, data_dir, "trials"), n_bins)


def compute_param_slices(trials: DataFrame, n_bins: int = 5) -> DataFrame:
    """Aggregate the objective over equal-frequency bins of each study's numeric parameters."""
    ranked = rank_distinct_values(
        explode_scored_params(trials).where(col("number").isNotNull()),
        STUDY_PARAM_KEY,
        "number",
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return ranked.groupBy(*STUDY_PARAM_KEY, frequency_bin(n_bins).alias("bin")).agg(
        F.sum("n").alias("n_trials"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
    )


def param_contours(spark: SparkSession, data_dir: str, *, n_bins: int = 3) -> DataFrame:
    """Return contour plot data: the objective over each pair of a study's numeric parameters.

    The grid reveals parameter interactions, which :func:`param_slices` cannot show.
    """
    return compute_param_contours(read_table(spark, data_dir, "trials"), n_bins)


def compute_param_contours(trials: DataFrame, n_bins: int = 3) -> DataFrame:
    """Average the objective per pair of bins, pairing parameters only within the same trial."""
    numeric_params = explode_scored_params(trials).where(col("number").isNotNull())
    bins = rank_distinct_values(numeric_params, STUDY_PARAM_KEY, "number").select(
        *STUDY_PARAM_KEY, "number", frequency_bin(n_bins).alias("bin")
    )
    grid_cols = [
        col(side)[name].alias(f"{name}_{side}")
        for name in ("param", "bin")
        for side in ("a", "b")
    ]
    return (
        lookup_join(numeric_params, bins, [*STUDY_PARAM_KEY, "number"])
        .groupBy("study_id", "trial_id", "value")
        .agg(sort_array(collect_list(struct("param", "bin"))).alias("binned"))
        .select("*", posexplode("binned").alias("index", "a"))
        .withColumn("b", explode(F.slice("binned", col("index") + 2, F.size("binned"))))
        .groupBy("study_id", *grid_cols)
        .agg(count("*").alias("n_trials"), avg("value").alias("mean_value"))
    )


def param_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parallel coordinates for each scored trial, with one axis per hyperparameter.

    When plotted and coloured by ``value``, the lines show which parameter values good trials have
    in common.
    """
    return compute_parallel_coordinates(read_table(spark, data_dir, "trials"))


def compute_parallel_coordinates(trials: DataFrame) -> DataFrame:
    """Compute each value's ``position``: its mid-rank per study and parameter, scaled to [0, 1].

    Ranks put linear, logarithmic and categorical parameters on a common scale. Non-numeric values
    sort first, in code point order, followed by numeric values in ascending order.
    """
    category = when(col("number").isNull(), col("setting")).alias("word")
    param_values = explode_scored_params(trials).withColumn(
        "order", struct("number", category)
    )
    position = (col("n_before") + col("n") / 2) / col("n_overall")
    axis_positions = rank_distinct_values(
        param_values, STUDY_PARAM_KEY, "order"
    ).select(*STUDY_PARAM_KEY, "order", position.alias("position"))
    return lookup_join(
        param_values, axis_positions, [*STUDY_PARAM_KEY, "order"]
    ).select("study_id", "trial_id", "param", "setting", "position", "value")


def param_variance_explained(
    spark: SparkSession, data_dir: str, *, n_bins: int = 4, min_trials: int = 10
) -> DataFrame:
    """Score each hyperparameter with a one-way ANOVA of the objective.

    This is a fast, model-free measure of importance, but it does not capture interactions.
    """
    return compute_variance_explained(
        read_table(spark, data_dir, "trials"), n_bins, min_trials
    )


def compute_variance_explained(
    trials: DataFrame, n_bins: int = 4, min_trials: int = 10
) -> DataFrame:
    """Compute the ratio of between-group to total objective variance (eta squared) per parameter.

    Parameters with only numeric values are grouped into equal-frequency bins. All others are
    grouped by exact string value.
    """
    value_stats = checkpoint(
        explode_scored_params(trials)
        .groupBy(*STUDY_PARAM_KEY, "setting", "number")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    size = col("size")
    value_totals = value_stats.groupBy(*STUDY_PARAM_KEY, "number").agg(
        F.sum(size).alias("n"),
        F.sum(size * col("mean")).alias("total"),
        count_if(col("number").isNull()).alias("words"),
    )
    bins = with_running_sums(
        value_totals, STUDY_PARAM_KEY, ["number"], "n", "total", "words"
    ).select(
        *STUDY_PARAM_KEY,
        "number",
        frequency_bin(n_bins).alias("bin"),
        (col("words_overall") == 0).alias("is_numeric"),
        (col("total_overall") / col("n_overall")).alias("grand_mean"),
    )

    group_key = when(col("is_numeric"), col("bin").cast("string")).otherwise(
        col("setting")
    )
    deviation = col("mean") - col("grand_mean")
    group_stats = (
        lookup_join(value_stats, bins, [*STUDY_PARAM_KEY, "number"])
        .groupBy(*STUDY_PARAM_KEY, "is_numeric", group_key)
        .agg(
            F.sum(size).alias("size"),
            F.sum(size * deviation).alias("offsets"),
            F.sum(size * (col("variance") + deviation * deviation)).alias("squares"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    eta_squared = try_divide(
        F.sum(col("offsets") * col("offsets") / size), F.sum("squares")
    )
    is_defined = (count("*") > 1) & (F.min("least") < F.max("greatest"))
    explained = when(
        is_defined, when(eta_squared < _RELATIVE_TOLERANCE, 0.0).otherwise(eta_squared)
    )
    return (
        group_stats.groupBy(*STUDY_PARAM_KEY, "is_numeric")
        .agg(
            F.sum(size).alias("n"),
            count("*").alias("n_groups"),
            explained.alias("explained"),
        )
        .where(col("n") >= min_trials)
        .select(*STUDY_PARAM_KEY, "n", "is_numeric", "n_groups", "explained")
    )


def repeated_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameter combinations that a study evaluated more than once.

    Duplicates waste trials, and the spread of their values indicates the noise in the objective.
    """
    return find_duplicate_trials(read_table(spark, data_dir, "trials"))


def find_duplicate_trials(trials: DataFrame) -> DataFrame:
    """Group completed trials with identical parameters, compared as strings and ignoring order."""
    return (
        trials.where((col("state") == "COMPLETE") & (F.size("params") > 0))
        .groupBy("study_id", sort_array(map_entries("params")).alias("settings"))
        .agg(
            F.min("trial_number").alias("first_number"),
            F.max("trial_number").alias("last_number"),
            count("*").alias("n_trials"),
            F.min(first_objective()).alias("min_value"),
            F.max(first_objective()).alias("max_value"),
        )
        .where(col("n_trials") > 1)
        .drop("settings")
    )
