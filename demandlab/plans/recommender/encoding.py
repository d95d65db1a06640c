"""Training data for factorization machines: sparse vectors, stable indexes and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from demandlab.functions.dates import month_start
from demandlab.functions.numbers import is_finite
from demandlab.functions.text import named_map
from demandlab.operators.joins import lookup_join
from demandlab.operators.ranking import with_positions
from demandlab.operators.splits import holdout_split
from demandlab.plans.recommender.records import (
    FEATURE_TABLES,
    NUMERIC_ATTRIBUTES,
    deduplicate_interactions,
    drop_missing_ids,
    select_rated_examples,
    join_attributes,
)
from demandlab.session import checkpoint
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table, read_tables

ONE_HOT_FIELDS = ("user_id", "game_id", "device", "segment", "game_type")


def fm_encode_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode rated interactions as the sparse vectors most factorization machine trainers expect.

    Saves ``examples`` and the ``feature_map`` that maps each index to its field and value.
    """
    interactions, users, games = read_tables(spark, data_dir, *FEATURE_TABLES)
    fields = (*ONE_HOT_FIELDS, *NUMERIC_ATTRIBUTES)
    examples = checkpoint(
        join_attributes(select_rated_examples(interactions), users, games, fields)
    )
    with Store(spark, output).transaction() as txn:
        mapping = txn.replace("feature_map", feature_map(examples))
        return txn.replace("examples", build_sparse_vectors(examples, mapping))


def feature_map(examples: DataFrame) -> DataFrame:
    """Assign a ``feature_index`` to each one-hot value, starting after the numeric features.

    Indexes are contiguous, ordered by field and then by ascending value. The map is a table rather
    than a model object because it grows with the number of users.
    """
    field_index = coalesce(
        *[when(col(c).isNotNull(), i) for i, c in enumerate(ONE_HOT_FIELDS)]
    )
    value_counts = (
        examples.groupingSets([[name] for name in ONE_HOT_FIELDS], *ONE_HOT_FIELDS)
        .agg(count("*").alias("n_examples"))
        .withColumn("block", field_index)
        .where(col("block").isNotNull())
    )
    return with_positions(value_counts, [], ["block", *ONE_HOT_FIELDS]).select(
        lit(list(ONE_HOT_FIELDS))[col("block")].alias("field"),
        *ONE_HOT_FIELDS,
        (col("position") + len(NUMERIC_ATTRIBUTES)).alias("feature_index"),
        "n_examples",
    )


def build_sparse_vectors(examples: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each example's non-zero entries by ascending index, skipping unmapped values."""
    entries = [(when(col(c) != 0, i), col(c)) for i, c in enumerate(NUMERIC_ATTRIBUTES)]
    for name in ONE_HOT_FIELDS:
        field_mapping = mapping.where(col("field") == name)
        indexes = field_mapping.select(
            name, col("feature_index").alias(f"{name}_index")
        )
        examples = lookup_join(examples, indexes, [name], "left")
        entries.append((col(f"{name}_index"), lit(1.0)))
    indexes = [index.cast("bigint") for index, _ in entries]
    values = [when(index.isNotNull(), value) for index, value in entries]
    return examples.select(
        "interaction_id",
        col("rating").alias("label"),
        lit(mapping.count() + len(NUMERIC_ATTRIBUTES))
        .cast("bigint")
        .alias("n_features"),
        array_compact(array(*indexes)).alias("feature_indices"),
        array_compact(array(*values)).alias("feature_values"),
    )


def extend_feature_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign stable, contiguous indexes to users and games.

    Saved models look up their parameters by these indexes, so new users and games are only ever
    appended.
    """
    return append_to_feature_index(
        read_table(spark, data_dir, "interactions"), Store(spark, output)
    )


def append_to_feature_index(interactions: DataFrame, store: Store) -> DataFrame:
    """Append new users and games to ``feature_index``, ordered by the month they first appear."""
    ids = named_map(user=col("user_id"), game=col("game_id"))
    entities = (
        interactions.select("event_time", explode(ids).alias("field", "entity_id"))
        .where(col("entity_id").isNotNull())
        .groupBy("field", "entity_id")
        .agg(month_start(F.min("event_time")).alias("first_month"))
    )
    with store.transaction() as txn:
        n_indexed = 0
        if "feature_index" in txn:
            existing = txn.read("feature_index")
            n_indexed = existing.count()
            entities = entities.join(existing, ["field", "entity_id"], "left_anti")
        indexed = with_positions(entities, [], ["first_month", "field", "entity_id"])
        index = (col("position") + n_indexed).alias("feature_index")
        txn.append("feature_index", indexed.select(*entities.columns, index))
    return store.read("feature_index")


def split_interactions_per_user(
    spark: SparkSession, data_dir: str, *, test_size: float = 0.25, seed: int = 42
) -> DataFrame:
    """Split rated interactions into training and validation sets, stratified by user.

    Every user has held-out interactions, so validation is not dominated by the most active users.
    """
    rated = drop_missing_ids(read_table(spark, data_dir, "interactions")).where(
        is_finite("rating")
    )
    examples = deduplicate_interactions(rated, "user_id")
    split = holdout_split(examples, "interaction_id", ["user_id"], test_size, seed)
    return split.selectExpr("interaction_id", "user_id", "n_rows as n_user", "split")
