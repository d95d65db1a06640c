"""Column expressions for numeric validation, parsing, clipping, rounding and hashing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

_UNSIGNED_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never null; supports Parquet pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clip a value to a range. Preserves nulls, unlike ``least`` and ``greatest``."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_scaled(value: Column | str, digits: int) -> Column:
    """Scale, round half to even and scale back. Unlike ``bround``, this matches NumPy."""
    scale = float(10**digits)
    return rint(as_column(value) * scale) / scale


def stable_id(*values: Column | str) -> Column:
    """Hash values to a deterministic, non-negative 62-bit id, with headroom for sequential ids."""
    return shiftrightunsigned(xxhash64(*values), 2)


def row_hash(df: DataFrame) -> Column:
    """Hash each row, excluding columns that contain maps, which Spark cannot hash."""
    return xxhash64(*[name for name, data_type in df.dtypes if "map<" not in data_type])


def parse_count(text: Column | str) -> Column:
    """Parse a digits-only positive integer; return null for anything else."""
    return nullif(_cast_if_matches(text, "[0-9]+", "bigint"), lit(0))


def parse_unsigned(text: Column | str) -> Column:
    """Parse digits with an optional decimal point; return null for anything else."""
    return _cast_if_matches(text, _UNSIGNED_PATTERN, "double")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign and exponent; return null for anything else."""
    number = _cast_if_matches(
        text, rf"[+-]?{_UNSIGNED_PATTERN}(?:[eE][+-]?[0-9]+)?", "double"
    )
    return when(F.abs(number) < math.inf, number)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    # A cast alone would also accept surrounding whitespace, "NaN", "0x1p3" and "1f".
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
