"""Aggregate expressions for prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

from demandlab.functions.numbers import as_column


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def regression_metrics(label: Column | str, prediction: Column | str) -> list[Column]:
    """Return the ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` aggregates.

    Rows with a null label or prediction are ignored. ``r2`` is null when all labels are equal.
    """
    error = as_column(prediction).cast("double") - as_column(label)
    scored_label = when(error.isNotNull(), as_column(label))
    mse = avg(error * error)
    return [
        count(error).alias("n"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(
            has_multiple_values(scored_label),
            1 - try_divide(mse, var_pop(scored_label)),
        ).alias("r2"),
    ]
