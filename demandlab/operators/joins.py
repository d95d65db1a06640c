"""Lookup and as-of joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, count, struct

from demandlab.functions.numbers import row_hash
from demandlab.operators.ranking import top_per_group, with_running_max
from demandlab.session import materialize

MAX_INLINE_VERSIONS = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    No broadcast is forced. Spark broadcasts the lookup if its measured size allows; otherwise
    adaptive query execution (AQE) splits skewed partitions across tasks. AQE can only do so when
    both sides are shuffled solely for the join, which is not true of a plain join preceded or
    followed by an aggregation on the same key. The null-safe comparison gives the join its own
    shuffle keys, so skew handling still applies. Two consecutive lookups on the same key do share
    a shuffle; they need ``forceOptimizeSkewedJoin``, or a join on another key between them.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    max_inline_versions: int = MAX_INLINE_VERSIONS,
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's time.

    Ties go to the greatest ``tiebreak``. Null keys and times never match, and unmatched rows get
    nulls. Most keys have a short history, which is joined as one array and searched inline. For
    keys with a long history, rows and versions are unioned, sorted and forward-filled, which avoids
    pairing each row with every version of a hot key. In that case ``df`` is read more than once.
    """
    version_cols = [tiebreak, *versions.drop(key, time, tiebreak).columns]
    changes = (
        versions.where(col(key).isNotNull() & col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.max(struct(time, *version_cols)).alias("_version"))
    )
    # One version over the limit is enough to detect a long history; the rest need not be collected.
    is_long = count("*") > max_inline_versions
    histories = materialize(
        top_per_group(changes, [key], [time], max_inline_versions + 1)
        .groupBy(key)
        .agg(collect_list("_version").alias("_history"), is_long.alias("_long"))
    )

    def add_version_columns(probes: DataFrame, version: Column) -> DataFrame:
        matched_cols = [col("_match")[name].alias(name) for name in version_cols]
        return probes.withColumn("_match", version).select(*df.columns, *matched_cols)

    latest = array_max(F.filter("_history", lambda version: version[time] <= col(time)))
    joined = lookup_join(df, histories, [key], "left")
    inline_result = add_version_columns(
        joined.where(~col("_long").eqNullSafe(True)), latest
    )
    hot_keys = histories.where("_long").select(key)
    if hot_keys.isEmpty():
        return inline_result

    # Versions sort before rows with the same time. The hash lets those rows span range partitions.
    hot_keys = materialize(hot_keys)
    probes, events = (
        lookup_join(side, hot_keys, [key], "left_semi") for side in (df, changes)
    )
    probes = probes.withColumn("_probe", row_hash(df))
    timeline = probes.unionByName(events, allowMissingColumns=True)
    filled = with_running_max(timeline, [key], [time, "_probe"], "_version")
    hot_key_result = add_version_columns(
        filled.where(col("_probe").isNotNull()), col("_version_before")
    )
    return inline_result.unionByName(hot_key_result)
