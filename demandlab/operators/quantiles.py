"""Quantiles, equal-frequency bins and rank statistics per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from demandlab.operators.ranking import with_running_sums

SKETCH_ACCURACY = 2000


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles per group with mergeable sketches, to within a rank error of 0.05%.

    Returns one row per group and probability, with the probability's ``index``, the exact count
    ``n`` and the ``quantile``, which is always one of the group's values.
    """
    aggregated = df.groupBy(*by).agg(
        count(value).alias("n"),
        percentile_approx(value, list(probabilities), SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    return aggregated.select(
        *by, "n", posexplode("quantiles").alias("index", "quantile")
    )


def rank_distinct_values(
    df: DataFrame, by: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per group and distinct value, with the value's exact rank in the group.

    ``n`` counts the rows with the value, ``n_before`` those with a smaller value and ``n_overall``
    all rows in the group. Any extra ``aggregates`` are computed per value.
    """
    counts = df.groupBy(*by, value).agg(count("*").alias("n"), *aggregates)
    return with_running_sums(counts, by, [value], "n")


def frequency_bin(n_bins: int) -> Column:
    """Return the 0-based equal-frequency bin. Equal values share a bin.

    Expects the output of :func:`rank_distinct_values`.
    """
    return expr(f"{n_bins:d} * n_before div n_overall").cast("int")


def covers_position(position: Column) -> Column:
    """Return whether the value occupies the 0-based ``position`` in its sorted group.

    Expects the output of :func:`rank_distinct_values`.
    """
    return (col("n_before") <= position) & (position < col("n_before") + col("n"))


def exact_median(value: str) -> Column:
    """Return an aggregate for the exact median, averaging the two middle values for even counts.

    Expects the output of :func:`rank_distinct_values`.
    """
    lower = F.max(when(covers_position(expr("(n_overall - 1) div 2")), col(value)))
    upper = F.max(when(covers_position(expr("n_overall div 2")), col(value)))
    return lower / 2 + upper / 2


def area_under_roc(
    df: DataFrame, by: Sequence[str], score: str, positive: Column
) -> DataFrame:
    """Compute each group's exact ``auc`` from ranks, without a pairwise join.

    Tied scores count as half a concordant pair. ``auc`` is null unless both ``n_positive`` and
    ``n_negative`` are above 0.
    """
    counts = df.groupBy(*by, score).agg(
        count_if(positive).alias("positives"), count_if(~positive).alias("negatives")
    )
    concordant = col("positives") * (col("negatives_before") + col("negatives") / 2)
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return (
        with_running_sums(counts, by, [score], "negatives")
        .groupBy(*by)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(F.sum(concordant), n_positive.cast("double") * n_negative).alias(
                "auc"
            ),
        )
    )
