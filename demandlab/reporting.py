"""Logging helpers for rows rejected by a job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

LOGGER = logging.getLogger("demandlab")
MAX_LOG_LINES = 20


def log_problem_counts(
    rejected_df: DataFrame,
    message: str,
    group_cols: Sequence[str],
    level: int = logging.WARNING,
) -> None:
    """Log rejected row counts grouped by ``group_cols``, most frequent first.

    The log is only a summary. Jobs write all rejected rows to a table in their store.
    """
    counts = (
        rejected_df.groupBy(*group_cols)
        .count()
        .orderBy(desc("count"), *group_cols)
        .take(MAX_LOG_LINES + 1)
    )
    for row in counts[:MAX_LOG_LINES]:
        details = ", ".join(f"{name}={row[name]!r}" for name in group_cols)
        LOGGER.log(level, "%s: %s (%d rows)", message, details, row["count"])
    if len(counts) > MAX_LOG_LINES:
        LOGGER.log(level, "%s: the job's store lists further cases", message)
