"""Streaming jobs for user features, game popularity and model error metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sqrt,
    try_divide,
)

from demandlab.functions import parts
from demandlab.functions.dates import truncate_to_date
from demandlab.functions.numbers import finite_or_null
from demandlab.operators.factorization import Machine
from demandlab.operators.upserts import summed
from demandlab.plans.recommender.ingest import USERS
from demandlab.plans.recommender.records import (
    SERVING_FIELDS,
    deduplicate_interactions,
    read_service_model,
)
from demandlab.sources.store import Transaction
from demandlab.sources.tables import stream_table
from demandlab.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream

WINDOW_DAYS = 7
_WINDOW_KEY = ("game_id", "last_day")


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Ingest a stream of records into the user feature group.

    Updates are available for serving after one micro-batch. Returns each user's current record.
    """
    records = stream_table(spark, data_dir, USERS.table, pace.files_per_batch)
    return USERS.current(
        run_stream(USERS.updates_table, records, output, USERS.ingest, pace)
    ).select(
        "user_id",
        "record_id",
        "event_time",
        "segment",
        "market",
        finite_or_null("balance").alias("balance"),
        "n_versions",
    )


def stream_game_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Aggregate each game's plays, stakes and ratings over a seven-day window that slides daily.

    A full week smooths out day-of-week effects, making the totals usable as popularity features.
    """
    interactions = stream_table(spark, data_dir, "interactions", pace.files_per_batch)
    totals = summed(
        run_stream("game_activity", interactions, output, update_game_activity, pace),
        _WINDOW_KEY,
    )
    mean_rating = try_divide("rating_sum", "n_ratings")
    return totals.withColumn("mean_rating", mean_rating).drop("rating_sum")


def update_game_activity(change: Transaction, interactions: DataFrame) -> None:
    """Append per-window deltas to ``game_activity`` for interactions not yet in ``counted_plays``.

    Interactions are pre-aggregated by day, so only daily totals are exploded into the seven windows.
    """
    deduplicated = deduplicate_interactions(
        interactions.where(col("game_id").isNotNull()),
        "game_id",
        truncate_to_date("event_time").alias("day"),
        "stake_cents",
        finite_or_null("rating").alias("rating"),
    )
    new_interactions = change.append_new(
        "counted_plays",
        deduplicated,
        ["interaction_id"],
        parts.month_partition_key("day"),
    )
    daily_totals = new_interactions.groupBy("game_id", "day").agg(
        count("*").alias("n_plays"),
        coalesce(F.sum("stake_cents"), lit(0)).alias("stake_cents"),
        count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    window_deltas = (
        daily_totals.withColumn("offset", explode(lit(list(range(WINDOW_DAYS)))))
        .withColumn("last_day", date_add("day", "offset"))
        .drop("day", "offset")
    )
    change.append("game_activity", summed(window_deltas, _WINDOW_KEY))


def stream_rating_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Monitor the serving model's accuracy on the interaction stream.

    A steadily rising daily error indicates that the model should be refreshed or retrained.
    """
    interactions = stream_table(spark, data_dir, "interactions", pace.files_per_batch)
    update_fn = partial(update_rating_errors, model=read_service_model(spark, data_dir))
    totals = summed(
        run_stream("daily_errors", interactions, output, update_fn, pace), ["event_day"]
    )
    return totals.select(
        "event_day",
        "n_scored",
        (col("score_sum") / col("n_scored")).alias("mean_score"),
        "n_rated",
        sqrt(try_divide("squared_errors", "n_rated")).alias("rmse"),
        try_divide("absolute_errors", "n_rated").alias("mae"),
    )


def update_rating_errors(
    change: Transaction, interactions: DataFrame, model: Machine
) -> None:
    """Append scores for new interactions to ``scores`` and their daily sums to ``daily_errors``."""
    deduplicated = deduplicate_interactions(
        interactions,
        *SERVING_FIELDS,
        truncate_to_date("event_time").alias("event_day"),
        finite_or_null("rating").alias("rating"),
    )
    scored = model.score(deduplicated).select(
        "interaction_id", "event_day", "rating", "score"
    )
    new_scores = change.append_new(
        "scores", scored, ["interaction_id"], parts.month_partition_key("event_day")
    )
    error = col("score") - col("rating")
    deltas = new_scores.select(
        "event_day",
        lit(1).alias("n_scored"),
        col("score").alias("score_sum"),
        error.isNotNull().cast("int").alias("n_rated"),
        (error * error).alias("squared_errors"),
        F.abs(error).alias("absolute_errors"),
    )
    change.append("daily_errors", summed(deltas, ["event_day"]))
