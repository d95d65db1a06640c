"""Column expressions for hyperparameter trials and their studies."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, struct, when

from demandlab.functions.numbers import as_column, finite_or_null

TERMINAL_STATES = ("COMPLETE", "PRUNED", "FAIL")


def first_objective() -> Column:
    """Return a trial's first objective value, or null if it is not finite."""
    return finite_or_null(get("objective_values", 0))


def completed_trial_value() -> Column:
    """Return the value used to rank a trial; null unless it completed with a finite value."""
    return when(col("state") == "COMPLETE", first_objective())


def maximizes() -> Column:
    """Check whether a study maximizes its first objective."""
    return get("directions", 0).eqNullSafe("MAXIMIZE")


def standing(loss: Column | str = "loss") -> Column:
    """Return a sort key that is smallest for the best trial and null for unscored trials.

    The struct includes ``trial_number`` and ``value``; ties are broken by lowest trial number.
    """
    loss = as_column(loss)
    return when(loss.isNotNull(), struct(loss.alias("loss"), "trial_number", "value"))
