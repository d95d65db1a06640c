"""Features for interactions, user-game pairs and games."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    size,
    struct,
    when,
)

from demandlab.functions.dates import truncate_to_date, month_start
from demandlab.functions.numbers import finite_or_null
from demandlab.operators.joins import as_of_join, lookup_join
from demandlab.plans.recommender.records import (
    FEATURE_TABLES,
    GAME_ATTRIBUTES,
    USER_ATTRIBUTES,
    deduplicate_interactions,
    clean_feature_records,
    drop_missing_ids,
    join_attributes,
)
from demandlab.session import checkpoint
from demandlab.sources.tables import read_table, read_tables

# HyperLogLog sketches with 2^13 registers estimate distinct counts with about 1.2% standard error.
SKETCH_BITS = 13


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest user and game attributes to each interaction.

    Interactions with unknown users or games are kept with null attributes. For training on
    historical data, prefer :func:`point_in_time_features`.
    """
    interactions, users, games = read_tables(spark, data_dir, *FEATURE_TABLES)
    rating = finite_or_null("rating").alias("rating")
    events = deduplicate_interactions(interactions, "user_id", "game_id", rating)
    return join_attributes(events, users, games, (*USER_ATTRIBUTES, *GAME_ATTRIBUTES))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user and game attributes to each interaction as of its event time.

    This avoids data leakage: current attributes contain values that would not have been available
    at serving time.
    """
    return join_features_as_of(*read_tables(spark, data_dir, *FEATURE_TABLES))


def join_features_as_of(
    interactions: DataFrame, users: DataFrame, games: DataFrame
) -> DataFrame:
    """Join the latest user and game records at or before each interaction's ``event_time``."""

    def join_entity_as_of(
        events: DataFrame, entity: str, records: DataFrame, *attributes: str
    ) -> DataFrame:
        join_key = f"{entity}_id"
        record_id_col = f"{entity}_record_id"
        versions = clean_feature_records(records, join_key, attributes)
        renamed = versions.withColumnRenamed("record_id", record_id_col)
        return as_of_join(events, renamed, join_key, "event_time", record_id_col)

    events = checkpoint(
        deduplicate_interactions(interactions, "user_id", "game_id", "event_time")
    )
    with_users = join_entity_as_of(events, "user", users, "segment", "balance")
    with_games = join_entity_as_of(with_users, "game", games, *GAME_ATTRIBUTES)
    return with_games.drop("user_id", "game_id", "event_time")


def user_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the interaction history of each user-game pair.

    Counts, stakes, ratings and recency per pair are compact features for ranking models.
    """
    return compute_user_game_features(read_table(spark, data_dir, "interactions"))


def compute_user_game_features(interactions: DataFrame) -> DataFrame:
    """Aggregate plays, days, stakes and ratings per pair, with its share of the user's plays."""
    rating = finite_or_null("rating").alias("rating")
    events = deduplicate_interactions(
        drop_missing_ids(interactions),
        "user_id",
        "game_id",
        "event_time",
        "stake_cents",
        rating,
    )
    recency_key = when(
        col("rating").isNotNull(), struct("event_time", "interaction_id")
    )
    pair_stats = checkpoint(
        events.groupBy("user_id", "game_id").agg(
            count("*").alias("n_plays"),
            # The set is bounded by the date range and avoids a distinct count's second shuffle.
            size(collect_set(truncate_to_date("event_time")))
            .cast("bigint")
            .alias("n_days"),
            coalesce(F.sum("stake_cents"), lit(0)).alias("stake_cents"),
            count("rating").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            max_by("rating", recency_key).alias("last_rating"),
            F.min("event_time").alias("first_played"),
            F.max("event_time").alias("last_played"),
        )
    )
    user_totals = pair_stats.groupBy("user_id").agg(
        F.sum("n_plays").alias("user_plays")
    )
    play_share = (col("n_plays") / col("user_plays")).alias("play_share")
    return lookup_join(pair_stats, user_totals, ["user_id"]).select(
        *pair_stats.columns, play_share
    )


def game_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user counts for each game, per month and cumulatively.

    Reach is a popularity feature that a single highly active user cannot inflate, and it does not
    need to be exact.
    """
    return estimate_game_reach(read_table(spark, data_dir, "interactions"))


def estimate_game_reach(interactions: DataFrame) -> DataFrame:
    """Estimate reach with monthly HLL sketches, so the window merges one small sketch per month."""
    events = deduplicate_interactions(
        interactions.where(col("game_id").isNotNull()),
        "game_id",
        "user_id",
        month_start("event_time").alias("month_start"),
    )
    monthly_sketches = events.groupBy("game_id", "month_start").agg(
        count("*").alias("n_plays"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    cumulative_sketch = hll_union_agg("users").over(
        Window.partitionBy("game_id").orderBy("month_start")
    )
    return monthly_sketches.select(
        "game_id",
        "month_start",
        "n_plays",
        hll_sketch_estimate("users").alias("users_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )
