"""Column expressions for the string maps and JSON lists that store job and run parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    create_map,
    from_json,
    greatest,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    size,
    sort_array,
    transform,
    when,
)

from demandlab.functions.numbers import as_column

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _WHITESPACE_PATTERN
)
_STRING_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}(?:,{_WHITESPACE_PATTERN}{_STRING_PATTERN})*+)?\]{_WHITESPACE_PATTERN}\z"


def parse_string_list(text: Column | str) -> Column:
    """Parse a JSON list of strings; return null for anything else.

    ``from_json`` alone would also accept numbers, nulls, single quotes and trailing text.
    """
    text = as_column(text)
    return when(text.rlike(_STRING_LIST_PATTERN), from_json(text, "array<string>"))


def entry_count(collection: Column | str) -> Column:
    """Return the size of a map or array, or 0 if it is null."""
    return greatest(size(collection), lit(0))


def named_map(**values: Column) -> Column:
    """Build a map from keyword arguments."""
    return create_map(
        *[expr for name, value in values.items() for expr in (lit(name), value)]
    )


def drop_null_entries(params: Column | str) -> Column:
    """Drop map entries with null values; a null map becomes an empty map."""
    non_null_entries = map_filter(params, lambda _, value: value.isNotNull())
    return coalesce(non_null_entries, create_map().cast("map<string,string>"))


def merge_maps(preferred: Column, fallback: Column) -> Column:
    """Merge two maps; ``preferred`` takes precedence on duplicate keys."""
    fallback_only = map_filter(
        fallback, lambda key, _: ~map_contains_key(preferred, key)
    )
    return map_concat(preferred, fallback_only)


def format_params(params: Column | str) -> Column:
    """Format the non-null entries as ``name=value``, sorted by name and joined with ``;``."""
    entries = sort_array(map_entries(drop_null_entries(params)))
    return array_join(transform(entries, lambda e: concat_ws("=", e.key, e.value)), ";")
