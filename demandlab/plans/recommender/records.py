"""Shared recommender helpers for preparing interactions, feature records and model terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from demandlab.functions.numbers import finite_or_null, is_finite
from demandlab.operators.factorization import Machine
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import latest_per_key
from demandlab.sources.schemas import SCHEMAS
from demandlab.sources.tables import read_table

FEATURE_TABLES = ("interactions", "user_features", "game_features")
VERSION_ORDER = ("event_time", "record_id")
USER_ATTRIBUTES = ("segment", "market", "balance")
GAME_ATTRIBUTES = ("game_type", "price")
NUMERIC_ATTRIBUTES = ("balance", "price")
SERVING_FIELDS = ("user_id", "game_id", "device")
MIN_LIKED_RATING = 4.0


def is_liked() -> Column:
    """Whether an interaction has a finite rating of at least ``MIN_LIKED_RATING``."""
    return is_finite("rating") & (col("rating") >= MIN_LIKED_RATING)


def deduplicate_interactions(
    interactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate interactions, selecting ``interaction_id`` and the given columns.

    Rows sharing an ``interaction_id`` are exact duplicates, so the other columns can be pruned
    before the shuffle.
    """
    return interactions.select("interaction_id", *columns).distinct()


def drop_missing_ids(interactions: DataFrame) -> DataFrame:
    """Drop interactions with a null ``user_id`` or ``game_id``."""
    return interactions.where(col("user_id").isNotNull() & col("game_id").isNotNull())


def select_rated_examples(interactions: DataFrame) -> DataFrame:
    """Return deduplicated interactions that have a user, a game and a finite rating."""
    rated = drop_missing_ids(interactions).where(is_finite("rating"))
    return deduplicate_interactions(rated, *SERVING_FIELDS, "rating")


def clean_feature_records(
    records: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Drop records with a null key or ``event_time`` and replace non-finite numbers with null."""
    columns = [
        finite_or_null(c).alias(c) if c in NUMERIC_ATTRIBUTES else c for c in attributes
    ]
    valid = records.where(col(key).isNotNull() & col("event_time").isNotNull())
    return valid.select(key, *VERSION_ORDER, *columns)


def get_latest_attributes(
    records: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the attributes of the latest record per key, even if they are null."""
    versions = clean_feature_records(records, key, attributes)
    return latest_per_key(versions, [key], VERSION_ORDER).select(key, *attributes)


def join_attributes(
    df: DataFrame, users: DataFrame, games: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left-join the latest values of the requested user and game attributes onto interactions."""
    dimensions = (
        (users, "user_id", USER_ATTRIBUTES),
        (games, "game_id", GAME_ATTRIBUTES),
    )
    for records, key, available in dimensions:
        if selected := [name for name in available if name in attributes]:
            df = lookup_join(
                df, get_latest_attributes(records, key, selected), [key], "left"
            )
    return df


def read_service_model(spark: SparkSession, data_dir: str) -> Machine:
    """Load the serving factorization machine from ``fm_weights``."""
    terms = read_table(spark, data_dir, "fm_weights")
    return Machine.from_terms(terms.select(*SCHEMAS["fm_weights"]))
