"""Ranking and cumulative operators that never need a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from demandlab.functions.numbers import row_hash
from demandlab.session import checkpoint

_N_SALT_BUCKETS = 512


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep each key's row with the greatest ``order``, and add aggregates over all its rows.

    Uses an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    grouped = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Each task emits at most ``k`` rows per group. Spark applies the limit before the shuffle when
    ``k`` is within its window group limit threshold; a larger ``k`` is first applied per salt
    bucket.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def filter_top_k(candidates: DataFrame, *salt: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*by, *salt).orderBy(*order))
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(
            df.withColumn("_salt", row_hash(df) % _N_SALT_BUCKETS), "_salt"
        ).drop("_salt")
    return filter_top_k(df)


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_overall`` for each column.

    These are the sum over the group's preceding rows and the group total. ``order`` must be unique
    within each group; aggregate ties first.
    """

    def add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _scan(df, by, order, columns, F.sum, add)


def with_running_min(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_before``, the minimum non-null value over the group's preceding rows."""
    return _scan(df, by, order, [column], F.min, least).drop(f"{column}_overall")


def with_running_max(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_before``, the maximum non-null value over the group's preceding rows."""
    return _scan(df, by, order, [column], F.max, greatest).drop(f"{column}_overall")


def with_positions(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position``, a consecutive 0-based row number within each group, and ``group_size``."""
    counted = with_running_sums(df.withColumn("_row", lit(1)), by, order, "_row")
    renames = {"_row_before": "position", "_row_overall": "group_size"}
    return counted.drop("_row", *renames.values()).withColumnsRenamed(renames)


def _scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a cumulative aggregate as a two-level prefix scan.

    Range partitioning divides the rows into balanced slices, splitting large groups. A window runs
    within each slice, and offsets from the group's other slices are joined back. The checkpoint
    fixes the partition boundaries, which Spark would otherwise resample for each consumer.
    """
    if not by:
        single_group = df.withColumn("_whole", lit(0))
        return _scan(single_group, ["_whole"], order, columns, aggregate, combine).drop(
            "_whole"
        )

    partitioned = df.repartitionByRange(*by, *order)
    sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))

    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_cols, global_cols = {}, {}
    for name in columns:
        before = f"{name}_before"
        overall = f"{name}_overall"
        local_cols[before] = combine(aggregate(name).over(preceding_rows), lit(None))
        local_cols[overall] = aggregate(name).over(all_rows)
        global_cols[before] = combine(col(before), col("_before")[name])
        global_cols[overall] = coalesce(col("_overall")[name], col(overall))
    scanned = sliced.withColumns(local_cols)

    if sliced.rdd.getNumPartitions() > 1:
        # Only a slice's first and last groups can span slices: at most two offset rows per slice.
        offsets = broadcast(_compute_slice_offsets(sliced, by, columns, aggregate))
        scanned = scanned.join(offsets, struct(*by, "_slice") == col("_piece"), "left")
        scanned = scanned.withColumns(global_cols).drop(*offsets.columns)
    return scanned.drop("_slice")


def _compute_slice_offsets(
    sliced: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    aggregate: Callable[[Column | str], Column],
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate over its preceding slices and all slices."""
    group = Window.partitionBy(*by)
    preceding_slices = group.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced.groupBy(*by, "_slice").agg(
        *[aggregate(c).alias(c) for c in columns]
    )
    return subtotals.select(
        struct(*by, "_slice").alias("_piece"),
        count("*").over(group).alias("_n_slices"),
        struct(*[aggregate(c).over(preceding_slices).alias(c) for c in columns]).alias(
            "_before"
        ),
        struct(*[aggregate(c).over(group).alias(c) for c in columns]).alias("_overall"),
    ).where(col("_n_slices") > 1)
