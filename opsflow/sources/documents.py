"""Query collections in a document store export.

An export has one row per document: its full path `document_name`, the last segment of that path
`document_id`, and its JSON payload `document_data`.
"""

import functools
import operator
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    split,
    startswith,
    substring_index,
    try_element_at,
)

from opsflow.operators import json_members

ROOT = "db/main/documents/"
NAME, DATA = "document_name", "document_data"
DOCUMENT_COLUMNS = (NAME, "document_id", DATA)

_PLACEHOLDER = re.compile(r"\{(\w+)(?::(.+))?}")


def collection(
    documents: DataFrame, pattern: str, **members: json_members.Member
) -> DataFrame:
    """Filter documents by path pattern, adding a column per placeholder and requested JSON member.

    In `users/{user_id}/{kind:history|actions}/{child_id}`, each placeholder matches one
    non-empty path segment, optionally restricted to the listed values.
    """
    allowed_segments, path_columns = [], {}
    for index, segment in enumerate(pattern.split("/"), start=ROOT.count("/")):
        if placeholder := _PLACEHOLDER.fullmatch(segment):
            path_columns[placeholder[1]] = expr(f"get(split({NAME}, '/'), {index})")
            allowed_segments.append(placeholder[2].split("|") if placeholder[2] else [])
        else:
            allowed_segments.append([segment])
    matched_df = documents.filter(_matches_path(allowed_segments))
    if members:
        matched_df = json_members.read(matched_df, DATA, **members)
    return matched_df.withColumns(path_columns)


def find_documents(
    documents: DataFrame,
    pattern: str,
    filters: Mapping[str, str],
    id_contains: str = "",
) -> DataFrame:
    """Find documents by path pattern, ID substring and equality filters on JSON members."""
    candidates_df = documents.filter(
        substring_index(NAME, "/", -1).contains(id_contains)
    )
    members = {
        f"_member_{index}": json_members.text(path)
        for index, path in enumerate(filters)
    }
    matched_df = collection(candidates_df, pattern, **members)
    for name, value in zip(members, filters.values()):
        matched_df = matched_df.filter(col(name) == value)
    return matched_df.drop(*members)


def document_name(*segments: Column | str) -> Column:
    """Build a full document name from path segments. Strings are literals, not column names."""
    return concat(lit(ROOT), concat_ws("/", *map(lit, segments)))


def collection_name() -> Column:
    """Return a document's parent collection: the second-to-last segment of its path."""
    return try_element_at(split(NAME, "/"), lit(-2)).alias("collection_name")


def with_document_columns(df: DataFrame, name: Column, data: Column) -> DataFrame:
    """Add the name, ID and data columns to rows that will be written as documents."""
    values = (name, substring_index(name, "/", -1), data)
    return df.withColumns(dict(zip(DOCUMENT_COLUMNS, values)))


def _matches_path(allowed_segments: list[list[str]]) -> Column:
    """Check each path segment against its allowed values. An empty list is a wildcard."""
    regex = "/".join(
        f"(?:{'|'.join(map(re.escape, values))})" if values else "[^/]++"
        for values in allowed_segments
    )
    # Prefix filters are pushed down to Parquet, which skips the row groups of other collections.
    prefixes = (
        startswith(NAME, lit(ROOT + segment)) for segment in allowed_segments[0] or [""]
    )
    return functools.reduce(operator.or_, prefixes) & col(NAME).rlike(
        rf"\A{ROOT}{regex}\z"
    )
