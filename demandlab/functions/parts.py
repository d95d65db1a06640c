"""Partition key expressions. Each returns a string that is safe to use as a directory name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5, regexp_replace, substring, trunc


def month_partition_key(time_col: str) -> Column:
    """Return a monthly partition key, so loading recent records does not rewrite older months."""
    return trunc(col(time_col).cast("date"), "month").cast("string")


def name_partition_key(name_col: str) -> Column:
    """Return a partition key per name. A hash suffix prevents case and punctuation collisions."""
    sanitized_name = substring(regexp_replace(name_col, "[^A-Za-z0-9]", "_"), 1, 40)
    return concat_ws("-", sanitized_name, substring(md5(name_col), 1, 12))
