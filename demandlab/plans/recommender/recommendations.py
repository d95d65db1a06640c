"""Top-k game recommendations, ranking metrics and similar-user search."""

import itertools
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    explode,
    least,
    lit,
    log2,
    sequence,
)

from demandlab.operators.factorization import Machine, MachineSettings
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import top_per_group, with_positions
from demandlab.operators.retrieval import nearest_neighbors, recommend_top_items
from demandlab.plans.recommender.records import (
    FEATURE_TABLES,
    get_latest_attributes,
    drop_missing_ids,
    is_liked,
    select_rated_examples,
    read_service_model,
    join_attributes,
)
from demandlab.plans.recommender.training import (
    CORE_FIELDS,
    RATING_SETTINGS,
    fit_and_save,
)
from demandlab.session import checkpoint, materialize
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table, read_tables

CUTOFF = date(2025, 10, 1)
_USER_GAME_KEY = ["user_id", "game_id"]


def recommend_top_games(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unplayed games for each user in the serving model.

    Users missing from the model are handled by :func:`cold_start_recommendations`.
    """
    model = read_service_model(spark, data_dir)
    played = drop_missing_ids(read_table(spark, data_dir, "interactions"))
    return recommend(
        model, model.terms_of("user_id"), model.terms_of("game_id"), played, k
    )


def recommend(
    model: Machine, users: DataFrame, games: DataFrame, played: DataFrame, k: int = 10
) -> DataFrame:
    """Rank unplayed games per user. Users and games each need an id, ``weight`` and ``factors``."""
    return recommend_top_items(
        users.withColumn("weight", col("weight") + model.bias), games, played, k
    )


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: date = CUTOFF,
    k: int = 10,
    settings: MachineSettings = RATING_SETTINGS,
) -> DataFrame:
    """Train on data before the cutoff and publish the top unplayed games for every user.

    Users and games without ratings are scored by their attributes. The ``model`` and
    ``recommendations`` tables are replaced atomically in one transaction.
    """
    interactions, users, games = read_tables(spark, data_dir, *FEATURE_TABLES)
    before_cutoff = col("event_time") < lit(cutoff)
    history = drop_missing_ids(interactions).where(before_cutoff)
    feature_history = users.where(before_cutoff), games.where(before_cutoff)
    examples = checkpoint(
        join_attributes(select_rated_examples(history), *feature_history, CORE_FIELDS)
    )
    examples = examples.withColumns({"label": col("rating"), "is_train": lit(True)})

    def build_embeddings(
        model: Machine, records: DataFrame, key: str, attribute: str
    ) -> DataFrame:
        latest = get_latest_attributes(records.where(before_cutoff), key, [attribute])
        entities = records.select(key).dropna().distinct().join(latest, key, "left")
        return model.combine(entities, [key, attribute]).select(
            key, "weight", "factors"
        )

    with Store(spark, output).transaction() as txn:
        model = fit_and_save(txn, examples, CORE_FIELDS, settings)
        user_embeddings = materialize(
            build_embeddings(model, users, "user_id", "segment")
        )
        game_embeddings = build_embeddings(model, games, "game_id", "game_type")
        return txn.replace(
            "recommendations",
            recommend(model, user_embeddings, game_embeddings, history, k),
        )


def recommendation_ranking_metrics(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, k: int = 10
) -> DataFrame:
    """Evaluate recommendations as of a cutoff against games first played and liked afterwards.

    Rating errors say little about top-k quality; these per-user metrics measure it directly.
    """
    interactions = read_table(spark, data_dir, "interactions")
    return compute_ranking_metrics(
        read_service_model(spark, data_dir), interactions, cutoff, k
    )


def compute_ranking_metrics(
    model: Machine, interactions: DataFrame, cutoff: date = CUTOFF, k: int = 10
) -> DataFrame:
    """Compute per-user precision, recall and NDCG at ``k`` for recommendations as of the cutoff.

    A game is relevant if the user first played it on or after the cutoff and liked it. Users
    without a relevant game are omitted.
    """
    before_cutoff = col("event_time") < lit(cutoff)
    pairs = materialize(
        drop_missing_ids(interactions)
        .where(before_cutoff | is_liked())
        .groupBy(*_USER_GAME_KEY)
        .agg(bool_or(before_cutoff).alias("is_seen"))
    )
    relevant = pairs.where(~col("is_seen"))
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    users = materialize(model.terms_of("user_id").join(relevant_counts, "user_id"))
    recommendations = recommend(
        model, users, model.terms_of("game_id"), pairs.where("is_seen"), k
    )
    hits = (
        recommendations.join(relevant, _USER_GAME_KEY, "left_semi")
        .groupBy("user_id")
        .agg(count("*").alias("n_hits"), F.sum(1 / log2(col("rank") + 1)).alias("gain"))
    )
    idcg_by_rank = list(
        itertools.accumulate(1 / math.log2(rank + 2) for rank in range(k))
    )
    idcg = element_at(lit(idcg_by_rank), least("n_relevant", lit(k)).cast("int"))
    return (
        users.select("user_id", "n_relevant")
        .join(hits, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            "n_relevant",
            "n_hits",
            (col("n_hits") / k).alias(f"precision_at_{k}"),
            (col("n_hits") / col("n_relevant")).alias(f"recall_at_{k}"),
            (col("gain") / idcg).alias(f"ndcg_at_{k}"),
        )
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Recommend the most popular games in their segment to users missing from the model.

    Segment popularity is the fallback until the model has learned a user's own preferences.
    """
    interactions, users = read_tables(spark, data_dir, "interactions", "user_features")
    return recommend_popular_in_segment(
        read_service_model(spark, data_dir), interactions, users, k
    )


def recommend_popular_in_segment(
    model: Machine, interactions: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Rank each cold-start user's unplayed games by distinct player count in their segment.

    For a user who has played ``n`` games, the top ``k`` unplayed ones are in the segment's top
    ``n + k``. Only those are joined, so cost scales with interactions, not users times games.
    """
    known_users = model.terms_of("user_id").select(
        "user_id", lit(True).alias("is_known")
    )
    user_segments = materialize(
        get_latest_attributes(users, "user_id", ["segment"]).join(
            known_users, "user_id", "left"
        )
    )
    pairs = drop_missing_ids(interactions).select(*_USER_GAME_KEY).distinct()
    played = checkpoint(lookup_join(pairs, user_segments, ["user_id"]))
    player_counts = played.groupBy("segment", "game_id").agg(
        count("*").alias("n_players")
    )
    popularity_ranking = with_positions(
        player_counts.withColumn("order", -col("n_players")),
        ["segment"],
        ["order", "game_id"],
    )

    is_cold_start = col("is_known").isNull()
    n_candidates = coalesce("count", lit(0)) + k
    candidate_positions = (
        user_segments.where(is_cold_start)
        .join(played.where(is_cold_start).groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            "segment",
            explode(sequence(lit(0), n_candidates - 1)).alias("position"),
        )
    )
    candidates = lookup_join(
        candidate_positions, popularity_ranking, ["segment", "position"]
    ).join(played.where(is_cold_start), _USER_GAME_KEY, "left_anti")
    top_games = top_per_group(candidates, ["user_id"], ["position"], k)
    return top_games.select("user_id", "rank", "game_id", "n_players")


def similar_users_approx(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each user's approximate nearest neighbors by cosine similarity of latent factors.

    The neighbors are used for look-alike recommendations. Similarities are exact, but a few true
    neighbors may be missed.
    """
    return nearest_neighbors(read_service_model(spark, data_dir).terms_of("user_id"), k)
