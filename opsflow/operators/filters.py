"""Row filters and validation rules, all of which Spark can push down to the scan."""

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, when

from opsflow.functions.times import parse_date_argument

DEFAULT_WINDOW = dt.timedelta(days=30)


def keep_values(
    df: DataFrame, column: Column, allowlist: Iterable[str] | None
) -> DataFrame:
    """Keep rows where `column` is in `allowlist`, or all rows if `allowlist` is None."""
    return df if allowlist is None else df.filter(column.isin(list(allowlist)))


def drop_values(df: DataFrame, column: Column, denylist: Iterable[str]) -> DataFrame:
    """Drop rows where `column` is in `denylist`. Nulls are kept."""
    return df.filter(column.isNull() | ~column.isin(list(denylist)))


def drop_patterns(
    df: DataFrame,
    column: Column,
    containing: Iterable[str],
    starting_with: Iterable[str] = (),
) -> DataFrame:
    """Drop rows where `column` is null or matches one of the literal substrings or prefixes."""
    patterns = [
        *map(_escape_regex, containing),
        *(rf"\A{_escape_regex(word)}" for word in starting_with),
    ]
    return df.filter(
        ~column.rlike("|".join(patterns)) if patterns else column.isNotNull()
    )


def in_date_window(
    date_col: Column, start: dt.date | str, end: dt.date | str | None = None
) -> Column:
    """Return whether `date_col` is in `[start, end)`. `end` defaults to 30 days after `start`."""
    start = parse_date_argument(start)
    end = start + DEFAULT_WINDOW if end is None else parse_date_argument(end)
    if end < start:
        raise ValueError(f"the date range ends on {end}, before it starts on {start}")
    return (date_col >= start) & (date_col < end)


def failed_rules(violations: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row violates, in order. Null conditions count as false."""
    return array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )


def first_failed_rule(violations: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row violates, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in violations.items()))


def _escape_regex(word: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in word)
