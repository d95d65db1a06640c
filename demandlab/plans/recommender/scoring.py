"""Batch scoring and evaluation of the serving factorization machine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, when

from demandlab.functions.metrics import regression_metrics
from demandlab.functions.numbers import is_finite
from demandlab.operators.factorization import Machine
from demandlab.operators.quantiles import area_under_roc
from demandlab.plans.recommender.records import (
    SERVING_FIELDS,
    get_latest_attributes,
    deduplicate_interactions,
    is_liked,
    read_service_model,
)
from demandlab.sources.tables import read_table, read_tables


def fm_score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of every interaction with the serving model.

    ``n_terms`` counts how many of its user, game and device have a term in the model, which
    indicates how personalized the score is.
    """
    interactions = deduplicate_interactions(
        read_table(spark, data_dir, "interactions"), *SERVING_FIELDS
    )
    scored = read_service_model(spark, data_dir).score(interactions)
    return scored.select("interaction_id", "n_terms", "score")


def fm_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model against observed ratings.

    Metrics are reported overall and per segment to reveal user groups on which the model performs
    poorly.
    """
    interactions, users = read_tables(spark, data_dir, "interactions", "user_features")
    return compute_rating_metrics(
        read_service_model(spark, data_dir), interactions, users
    )


def compute_rating_metrics(
    model: Machine, interactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute regression metrics per current segment ('' if unknown) and overall (scope 'all')."""
    segments = get_latest_attributes(users, "user_id", ["segment"])
    scored = model.score(_select_rated_interactions(interactions), user_id=segments)
    # Add an all-null row so the rollup still emits the overall row when there are no ratings.
    padded = scored.select("segment", "rating", "score").unionByName(
        users.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    scope = when(grouping("segment") == 1, "all").otherwise("segment").alias("scope")
    return (
        padded.fillna({"segment": ""})
        .rollup("segment")
        .agg(scope, *regression_metrics("rating", "score"))
        .where((col("n") > 0) | (col("scope") == "all"))
        .fillna({"segment": ""})
        .select("scope", "segment", "n", "mse", "rmse", "mae", "r2")
    )


def fm_like_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per game how well the serving model ranks liked interactions above the rest.

    Popularity is constant within a game, so this isolates how well user preferences are modeled.
    """
    interactions = read_table(spark, data_dir, "interactions")
    return compute_like_auc(read_service_model(spark, data_dir), interactions)


def compute_like_auc(model: Machine, interactions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each game."""
    scored = model.score(
        _select_rated_interactions(interactions.where(col("game_id").isNotNull()))
    )
    renames = {"n_positive": "n_liked", "n_negative": "n_other"}
    return area_under_roc(scored, ["game_id"], "score", is_liked()).withColumnsRenamed(
        renames
    )


def _select_rated_interactions(interactions: DataFrame) -> DataFrame:
    return deduplicate_interactions(
        interactions.where(is_finite("rating")), *SERVING_FIELDS, "rating"
    )
