"""Lookups on parallel key and value arrays, such as tags, that may contain duplicate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    get,
    map_from_arrays,
    reverse,
    transform,
)


def first_value(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the value for the first occurrence of `key`, or null if it is missing."""
    return get(values, array_position(keys, key).cast("int") - 1)


def last_value(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the value for the last occurrence of `key`. The arrays must have equal length."""
    return first_value(reverse(keys), reverse(values), key)


def to_map(keys: Column, values: Column) -> Column:
    """Build a map, dropping null keys and keeping the last value for duplicate keys."""
    distinct_keys = array_distinct(array_compact(keys))
    last_values = transform(distinct_keys, lambda key: last_value(keys, values, key))
    return map_from_arrays(distinct_keys, last_values)
