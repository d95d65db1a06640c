"""Feature groups: the full history and the current record of users, games and interactions."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from demandlab.functions import parts
from demandlab.operators.ranking import latest_per_key
from demandlab.reporting import log_problem_counts
from demandlab.sources.schemas import validate_schema
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_table


class FeatureGroup(NamedTuple):
    """Storage settings for one input table. With ``grows``, history is partitioned by month."""

    name: str
    table: str
    key: str
    record_id: str = "record_id"
    also_required: tuple[str, ...] = ()
    grows: bool = True

    @property
    def has_versions(self) -> bool:
        """Whether a key can have several records. If not, the history is the current table."""
        return self.key != self.record_id

    @property
    def updates_table(self) -> str:
        """The table from which the current records are read."""
        return f"{self.name}_updates" if self.has_versions else f"{self.name}_history"

    def ingest(self, txn: Transaction, records: DataFrame) -> None:
        """Ingest one batch idempotently. Batches may arrive out of order.

        Appends to ``<name>_rejected``, ``<name>_history`` and, if versioned, ``<name>_updates``,
        which gets the batch's latest full record per key. Existing data is never rewritten.
        """
        validate_schema(records, self.table)
        required = [self.key, "event_time", *self.also_required]
        reason = coalesce(
            *[when(col(name).isNull(), f"{name} is null") for name in required]
        )
        invalid = (
            records.where(reason.isNotNull()).distinct().withColumn("reason", reason)
        )
        rejected = txn.append_new(f"{self.name}_rejected", invalid, [self.record_id])
        log_problem_counts(rejected, f"Records of {self.table} rejected", ["reason"])

        valid = records.where(reason.isNull()).distinct()
        month = parts.month_partition_key("event_time") if self.grows else None
        inserted = txn.append_new(
            f"{self.name}_history", valid, [self.record_id], month
        )
        if self.has_versions:
            updates = self._latest(inserted.withColumn("n_versions", lit(1)))
            txn.append(self.updates_table, updates)

    def current(self, updates: DataFrame) -> DataFrame:
        """Return the latest record per key from ``updates_table`` rows, with ``n_versions``."""
        if self.has_versions:
            return self._latest(updates)
        return updates.withColumn("n_versions", lit(1).cast("bigint"))

    def _latest(self, records: DataFrame) -> DataFrame:
        order_by = ["event_time", self.record_id]
        return latest_per_key(
            records, [self.key], order_by, n_versions=F.sum("n_versions")
        )


USERS = FeatureGroup("user", "user_features", key="user_id")
GAMES = FeatureGroup("game", "game_features", key="game_id", grows=False)
INTERACTIONS = FeatureGroup(
    "interaction",
    "interactions",
    key="interaction_id",
    record_id="interaction_id",
    also_required=("user_id", "game_id"),
)
FEATURE_GROUPS = (USERS, GAMES, INTERACTIONS)


def ingest_feature_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the user, game and interaction feature groups in one transaction.

    Training needs every version of a record and serving needs the latest, so both are stored.
    Returns the current record for every key.
    """
    inputs = [read_table(spark, data_dir, group.table) for group in FEATURE_GROUPS]
    store = Store(spark, output)
    with store.transaction() as txn:
        for group, records in zip(FEATURE_GROUPS, inputs):
            group.ingest(txn, records)
    current_records = [
        group.current(store.read(group.updates_table)).select(
            lit(group.name).alias("feature_group"),
            col(group.key).alias("entity_id"),
            col(group.record_id).alias("record_id"),
            "event_time",
            "n_versions",
        )
        for group in FEATURE_GROUPS
    ]
    return reduce(DataFrame.unionByName, current_records)
