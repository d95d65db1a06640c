"""Hyperparameter importance from a surrogate model of each study (Hutter et al. 2014)."""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from demandlab.operators.boosting import TrainingSet, TreeSettings, settings_column
from demandlab.operators.joins import lookup_join
from demandlab.operators.quantiles import frequency_bin
from demandlab.operators.ranking import with_running_sums
from demandlab.plans.studies.parameters import STUDY_PARAM_KEY, explode_scored_params
from demandlab.session import checkpoint, materialize
from demandlab.sources.tables import read_tables

# Depth-2 trees combine at most two parameters, so main and pairwise effects explain them fully.
SURROGATE_SETTINGS = TreeSettings(
    n_trees=30, max_depth=2, learning_rate=0.2, min_leaf=3
)
N_LEVELS = 16
_EFFECT_TYPE = pa.struct({"axes": pa.list_(pa.int32()), "importance": pa.float64()})


def surrogate_param_importance(
    spark: SparkSession, data_dir: str, *, min_trials: int = 10
) -> DataFrame:
    """Estimate the importance of each study's hyperparameters and their pairwise interactions.

    Unimportant parameters can be held constant in the next search. See
    :func:`compute_param_importance` for the output columns.
    """
    return compute_param_importance(
        *read_tables(spark, data_dir, "studies", "trials"), min_trials
    )


def compute_param_importance(
    studies: DataFrame, trials: DataFrame, min_trials: int = 10
) -> DataFrame:
    """Fit boosted trees per study and decompose their variance with functional ANOVA (fANOVA).

    Rows with a null ``other_param`` are main effects. The rest are pairwise interaction effects,
    included only for pairs that the model combines. A study's ``importance`` values sum to 1, or
    are all 0 if no parameter has an effect. ``surrogate_r2`` measures how well the model fits the
    trials, and therefore how reliable the importances are.

    Only studies with at least ``min_trials`` scored trials are included. Every parameter set in
    any of those trials gets a row.
    """
    training_data, search_spaces, sparse_params = _encode_params(trials, min_trials)
    study_names = studies.select("study_id", "study_name")
    fit_requests = search_spaces.join(study_names, "study_id").withColumn(
        "settings", settings_column(SURROGATE_SETTINGS)
    )
    decompose_udf = arrow_udf(
        _decompose_variance, "array<struct<axes:array<int>,importance:double>>"
    )
    rmse_ratio = try_divide(element_at("train_rmse", -1), element_at("train_rmse", 1))
    fit_results = materialize(
        TrainingSet(training_data, ["study_id"], "trial_id", "value", binned=True)
        .fit(fit_requests)
        .withColumn("effects", decompose_udf("model.trees", "shares"))
        .withColumn("surrogate_r2", 1 - rmse_ratio * rmse_ratio)
        .select("study_id", "params", "effects", "n_trials", "surrogate_r2")
    )
    model_effects = fit_results.select("*", inline("effects")).select(
        "study_id",
        get("params", get("axes", 0)).alias("param"),
        get("params", get("axes", 1)).alias("other_param"),
        "n_trials",
        "importance",
    )
    effects = model_effects.unionByName(
        sparse_params.withColumn("importance", lit(0.0)), True
    )
    study_metadata = study_names.join(
        fit_results.select("study_id", "surrogate_r2"), "study_id", "left"
    )
    return lookup_join(effects, study_metadata, ["study_id"]).select(
        *study_names.columns, *model_effects.columns[1:], "surrogate_r2"
    )


def _encode_params(
    trials: DataFrame, min_trials: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encode parameter values as ordinal levels and compute each study's level frequencies.

    Levels are equal-frequency bins, with numeric values ordered by value and categorical values by
    mean objective. Missing values get one extra level. Parameters set in fewer than ``min_leaf``
    trials cannot appear in a tree, so they are excluded from the features and returned separately.
    """
    category = when(col("number").isNull(), col("setting"))
    param_values = (
        explode_scored_params(trials).withColumn("word", category).drop("setting")
    )
    value_key = [*STUDY_PARAM_KEY, "number", "word"]
    # Cast to single precision to mask rounding differences caused by summation order.
    mean = avg("value").cast("float").alias("mean")
    value_stats = param_values.groupBy(*value_key).agg(F.count("*").alias("n"), mean)
    ranked = with_running_sums(
        value_stats, STUDY_PARAM_KEY, ["number", "mean", "word"], "n"
    )
    levels = materialize(
        ranked.select(*value_key, "n", frequency_bin(N_LEVELS).alias("level"))
    )
    trial_levels = checkpoint(
        lookup_join(param_values, levels, value_key)
        .groupBy("study_id", "trial_id", "value")
        .agg(map_from_entries(collect_list(struct("param", "level"))).alias("levels"))
    )
    trial_counts = trial_levels.groupBy("study_id").agg(F.count("*").alias("n_trials"))
    level_weights = materialize(
        _compute_level_weights(
            levels, trial_counts.where(col("n_trials") >= min_trials)
        )
    )
    meets_min_leaf = col("n_set") >= SURROGATE_SETTINGS.min_leaf
    search_spaces = materialize(
        level_weights.where(meets_min_leaf)
        .groupBy("study_id", "n_trials")
        .agg(sort_array(collect_list(struct("param", "shares"))).alias("axes"))
        .selectExpr(
            "study_id", "n_trials", "axes.param as params", "axes.shares as shares"
        )
    )

    def get_level(param: Column) -> Column:
        return coalesce(col("levels")[param], lit(N_LEVELS)).cast("double")

    eligible_trials = lookup_join(
        trial_levels, search_spaces.select("study_id", "params"), ["study_id"]
    )
    features = transform("params", get_level).alias("features")
    sparse_params = level_weights.where(~meets_min_leaf).select(
        *STUDY_PARAM_KEY, "n_trials"
    )
    return (
        checkpoint(eligible_trials.select("study_id", "trial_id", "value", features)),
        search_spaces,
        sparse_params,
    )


def _compute_level_weights(levels: DataFrame, trial_counts: DataFrame) -> DataFrame:
    count_exprs = [expr(f"sum(if(level = {level}, n, 0))") for level in range(N_LEVELS)]
    histograms = levels.groupBy(*STUDY_PARAM_KEY).agg(
        array(*count_exprs).alias("counts"), F.sum("n").alias("n_set")
    )
    counts = array_append("counts", col("n_trials") - col("n_set"))
    shares = transform(counts, lambda count: count / col("n_trials")).alias("shares")
    return lookup_join(histograms, trial_counts, ["study_id"]).select(
        *STUDY_PARAM_KEY, "n_trials", "n_set", shares
    )


def _decompose_variance(forests: pa.Array, shares: pa.Array) -> pa.Array:
    pairs = zip(forests.to_pylist(), map(np.array, shares.to_pylist()))
    return pa.array([_compute_effects(*pair) for pair in pairs], pa.list_(_EFFECT_TYPE))


def _compute_effects(trees: list[dict], shares: np.ndarray) -> list[dict]:
    """Decompose model variance, assuming independent parameters with level weights ``shares``.

    A leaf is a product of indicator functions. Writing each as its mean plus a centred term and
    expanding the product gives the leaf's exact contribution to every effect.
    """
    effects = defaultdict(float, {(axis,): 0.0 for axis in range(len(shares))})
    for tree in trees:
        for masks, leaf_value in _iter_leaves(tree, 0, {}):
            means = {axis: shares[axis] @ mask for axis, mask in masks.items()}
            for degree in range(1, len(masks) + 1):
                for axes in itertools.combinations(sorted(masks), degree):
                    scale = leaf_value * math.prod(
                        means[axis] for axis in masks if axis not in axes
                    )
                    centred = [masks[axis] - means[axis] for axis in axes]
                    effects[axes] += scale * reduce(np.multiply.outer, centred)
    variances = {
        axes: np.sum(reduce(np.multiply.outer, shares[list(axes)]) * np.square(effect))
        for axes, effect in effects.items()
    }
    total = sum(variances.values()) or 1.0
    return [
        {"axes": axes, "importance": variance / total}
        for axes, variance in variances.items()
    ]


def _iter_leaves(tree: dict, node: int, masks: dict) -> Iterator[tuple[dict, float]]:
    """Yield the per-parameter level masks and the value of each leaf under ``node``."""
    left = tree["left"][node]
    axis = tree["feature"][node]
    if left == node:
        yield masks, tree["value"][node]
        return
    left_mask = np.arange(N_LEVELS + 1) <= tree["threshold"][node]
    for child, child_mask in ((left, left_mask), (left + 1, ~left_mask)):
        yield from _iter_leaves(
            tree, child, {**masks, axis: child_mask & masks.get(axis, True)}
        )
