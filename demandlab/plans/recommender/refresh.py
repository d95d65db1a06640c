"""Incremental updates to the serving model without full retraining."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    create_map,
    grouping,
    lit,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from demandlab.functions.numbers import is_finite
from demandlab.operators.factorization import BIAS, Machine, term_name
from demandlab.operators.joins import lookup_join
from demandlab.operators.least_squares import fit_ridge
from demandlab.plans.recommender.records import (
    SERVING_FIELDS,
    deduplicate_interactions,
    drop_missing_ids,
    read_service_model,
)
from demandlab.session import create_local_df, materialize, compute_num_partitions
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table

_GROUPS_PER_TASK = 2_000_000


def fm_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    n_steps: int = 10,
    learning_rate: float = 0.2,
) -> DataFrame:
    """Fine-tune the serving model on the current ratings with gradient descent.

    This is cheaper than retraining and preserves the model's set of terms. Returns the training
    error at each step.

    The refreshed model is saved as ``fm_weights``.
    """
    interactions = read_table(spark, data_dir, "interactions")
    model = read_service_model(spark, data_dir)
    refreshed, loss_history = warm_start(model, interactions, n_steps, learning_rate)
    with Store(spark, output).transaction() as txn:
        txn.replace("fm_weights", refreshed.terms)
    return loss_history


def warm_start(
    model: Machine,
    interactions: DataFrame,
    n_steps: int = 10,
    learning_rate: float = 0.2,
) -> tuple[Machine, DataFrame]:
    """Run ``n_steps`` of batch gradient descent, averaging gradients over each term's interactions.

    Returns the model, and its bias and training error before the first step and after each step.
    Interactions are aggregated and partitioned by user once; each step shuffles only terms.
    """
    spark = interactions.sparkSession
    model = model.apart_from("user_id")
    rating_stats = _aggregate_ratings(model, interactions)
    n_partitions = compute_num_partitions(spark, rating_stats.count(), _GROUPS_PER_TASK)
    rating_stats = (
        rating_stats.repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    loss_history = []
    try:
        # Materialize the cache: Spark only uses its partitioning and sort order once populated.
        rating_stats.count()
        for step in range(n_steps + 1):
            errors = _with_errors(rating_stats, model)
            if step < n_steps:
                updated_terms = materialize(
                    _apply_gradient_step(model, errors, learning_rate)
                )
                totals = updated_terms.where(col("term") == BIAS).first()
            else:
                totals = errors.agg(*_error_aggregates()).first()
            n, rmse = (totals.n, totals.rmse) if totals else (None, None)
            loss_history.append((step, n or 0, model.bias, rmse))
            if n and step < n_steps:
                model = Machine(
                    updated_terms.drop("n", "rmse"), model.n_factors, totals.weight
                )
                model = model.apart_from("user_id")
    finally:
        rating_stats.unpersist()
    return model, create_local_df(
        spark, loss_history, "step int, n bigint, bias double, rmse double"
    )


def _aggregate_ratings(model: Machine, interactions: DataFrame) -> DataFrame:
    """Aggregate the ratings of interactions that have the same terms, and therefore the same score.

    Games and devices without a term are mapped to null. This limits skew: no user has more rows
    than the model has games times devices, including the group with a null ``user_id``.
    """
    ratings = deduplicate_interactions(
        interactions.where(is_finite("rating")), *SERVING_FIELDS, "rating"
    )
    for name in ("game_id", "device"):
        known_values = model.terms_of(name).select(name, col(name).alias("known"))
        joined = lookup_join(ratings, known_values, [name], "left")
        ratings = joined.drop(name).withColumnRenamed("known", name)
    return materialize(
        ratings.groupBy(*SERVING_FIELDS).agg(
            count("*").alias("n"),
            avg("rating").alias("mean_rating"),
            var_pop("rating").alias("variance"),
        )
    )


def _with_errors(cells: DataFrame, model: Machine) -> DataFrame:
    # A numeric literal would be inlined by codegen, forcing recompilation and JIT warm-up at
    # every step. A map entry is passed as data instead.
    bias = create_map(lit(True), lit(model.bias))[col("n") > 0]
    combined = model.combine(cells, SERVING_FIELDS, partitioned_by="user_id")
    return combined.withColumn("error", col("weight") + bias - col("mean_rating"))


def _error_aggregates() -> list[Column]:
    rmse = F.expr("sqrt(sum(n * (error * error + variance)) / sum(n))")
    return [F.sum("n").alias("n"), rmse.alias("rmse")]


def _apply_gradient_step(
    model: Machine, errors: DataFrame, learning_rate: float
) -> DataFrame:
    """Return the terms after one gradient step, each with its pre-update ``n`` and ``rmse``.

    The bias covers all interactions and gets a row if the model had none. No other term is added.
    User sums are co-partitioned with user terms, so only the other terms' sums are shuffled.
    """
    gradient_exprs = {
        f"pull{index}": f"n * error * factors[{index}]"
        for index in range(model.n_factors)
    }
    sum_exprs = dict(
        n="n",
        errors="n * error",
        squares="n * (error * error + variance)",
        **gradient_exprs,
    )
    sums = [F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()]
    term_key = ["term", *SERVING_FIELDS]
    non_user_fields = SERVING_FIELDS[1:]
    is_bias = col("term") == BIAS
    is_user = col("term").eqNullSafe(term_name("user_id"))
    user_terms = model.terms.where(is_user).join(
        errors.groupBy("user_id").agg(*sums), "user_id", "left"
    )

    term_names = [
        when(grouping(name) == 0, term_name(name)) for name in non_user_fields
    ]
    sums_by_term = (
        errors.groupBy(*non_user_fields)
        .agg(*sums)
        .groupingSets([[], *[[name] for name in non_user_fields]], *non_user_fields)
        .agg(
            coalesce(*term_names, lit(BIAS)).alias("term"),
            *[F.sum(c).alias(c) for c in sum_exprs],
        )
        .where(
            reduce(or_, [col(name).isNotNull() for name in non_user_fields], is_bias)
        )
    )
    other_terms = model.terms.where(~is_user).unionByName(
        sums_by_term, allowMissingColumns=True
    )
    merge_aggs = [F.max(name).alias(name) for name in ("weight", "factors", *sum_exprs)]
    means = {
        "mean_error": F.expr("errors / n"),
        "pulls": when(
            col("n") > 0, array(*[col(name) / col("n") for name in gradient_exprs])
        ),
        "rmse": F.expr("sqrt(squares / n)"),
    }
    merged_dfs = (
        df.groupBy(*term_key).agg(*merge_aggs) for df in (user_terms, other_terms)
    )
    term_stats = DataFrame.union(*merged_dfs).withColumns(means)

    # "pulls" includes the factors of all terms in an interaction, so subtract the term's own
    # contribution to get its gradient.
    error = col("mean_error")
    updated_factors = zip_with(
        "factors",
        "pulls",
        lambda v, raw_grad: v - learning_rate * (raw_grad - v * error),
    )
    zeros = array_repeat(lit(0.0), model.n_factors)
    return term_stats.where(is_bias | col("weight").isNotNull()).select(
        *term_key,
        (zeroifnull("weight") - learning_rate * zeroifnull(error)).alias("weight"),
        coalesce(when(~is_bias, updated_factors), "factors", zeros).alias("factors"),
        "n",
        "rmse",
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Compute terms for new users who have rated games since the model was trained.

    The rest of the model stays fixed, so new users get personalized scores without waiting for
    retraining.
    """
    interactions = read_table(spark, data_dir, "interactions")
    return fold_in(read_service_model(spark, data_dir), interactions, penalty)


def fold_in(model: Machine, interactions: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Solve one ridge regression per new user against the fixed terms of the games they rated."""
    rated = drop_missing_ids(interactions).where(is_finite("rating"))
    new_user_ratings = lookup_join(
        rated, model.terms_of("user_id"), ["user_id"], "left_anti"
    )
    deduplicated = deduplicate_interactions(
        new_user_ratings, "user_id", "game_id", "rating"
    )
    features = [lit(1.0), *[col("factors")[index] for index in range(model.n_factors)]]
    residual = col("rating") - model.bias - col("weight")
    examples = lookup_join(deduplicated, model.terms_of("game_id"), ["game_id"])
    return fit_ridge(examples, ["user_id"], features, residual, penalty).select(
        "user_id",
        col("n").alias("n_ratings"),
        col("coefficients")[0].alias("weight"),
        F.slice("coefficients", 2, model.n_factors).alias("factors"),
    )
