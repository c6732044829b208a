"""Extract known members of a JSON string column into typed columns.

    read(users, "document_data", org_id=text("orgId"), seen=integer_member("lastSignedIn._seconds"))

A column is null when its member is missing, null or of another type, or when the document is
not exactly one JSON object. Documents are parsed as variants for speed. A variant cannot preserve
duplicate keys, NaN or the original formatting of a decimal, so the few affected documents fall
back to the exact parser in `json_objects`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from opsflow.functions.sql_text import sql_array, sql_let, sql_literal
from opsflow.operators.columns import with_computed_once
from opsflow.operators.json_objects import parse_object_sql, token_sql, token_text_sql

# Placeholder for the member's token in the `Member.reading` SQL template.
_TOKEN = "<token>"


class _TokenLocator(NamedTuple):
    """SQL to extract a token from the variant `_tree` ('?' if inconclusive) and from `exact`."""

    quick: str
    exact: str


class Member(NamedTuple):
    """A member's token locator and the SQL template that converts the token to a typed value."""

    finder: _TokenLocator
    reading: str


def text(path: str) -> Member:
    """Extract the string, number or boolean at a dotted path as text."""
    return Member(_locate_token(path), token_text_sql(_TOKEN))


def texts(**paths: str) -> dict[str, Member]:
    """Extract several members as text, using the keywords as column names."""
    return {name: text(path) for name, path in paths.items()}


def string(path: str) -> Member:
    """Extract a string value."""
    return Member(_locate_token(path), _string_sql(_TOKEN))


def integer_member(path: str) -> Member:
    """Extract a 64-bit integer from a number or a string of digits."""
    digits = rf"regexp_substr({_TOKEN}, r'(?<=\A:)-?\d++\z|\A-?\d++(?=:)')"
    return Member(
        _locate_token(path),
        f"try_cast(if(contains({_TOKEN}, ':'), {digits}, {_TOKEN}) AS bigint)",
    )


def string_array_member(path: str) -> Member:
    """Extract an array of strings, replacing non-string elements with null."""
    elements = (
        f"from_json(if(startswith({_TOKEN}, '['), {_TOKEN}, NULL), 'array<string>')"
    )
    return Member(
        _locate_token(path),
        f"transform({elements}, element -> {_string_sql('element')})",
    )


def is_object() -> Member:
    """Check whether the document is exactly one JSON object. The result is never null."""
    return Member(_TokenLocator("'true'", "'true'"), f"{_TOKEN} IS NOT NULL")


def has(name: str) -> Member:
    """Check whether a top-level member exists, even if its value is null."""
    variant_sql = f"string(try_variant_get(_tree, {_variant_path(name)}) IS NOT NULL)"
    exact_sql = f"string(array_contains(exact.names, {sql_literal(':' + name)}))"
    return Member(_TokenLocator(variant_sql, exact_sql), f"{_TOKEN} <=> 'true'")


def read(df: DataFrame, source: str, **members: Member) -> DataFrame:
    """Add one column per keyword, extracted from the JSON string in column `source`."""
    locators = list(dict.fromkeys(member.finder for member in members.values()))
    variant_sql, exact_sql = map(sql_array, zip(*locators))

    # Detect trailing content with a sentinel (a hash of the full text) that must parse as item 1.
    parse_sql = f"try_parse_json('[' || {source} || ',' || xxhash64({source}) || ']')"
    is_fully_parsed = f"try_variant_get(_tree, '$[1]', 'bigint') = xxhash64({source})"
    variant_sql = (
        f"if(startswith({source}, '{{') AND {is_fully_parsed}, {variant_sql}, NULL)"
    )
    needs_fallback = f"""_quick IS NULL OR array_contains(_quick, '?')
                 OR (array_contains(_quick, '0') AND contains({source}, '-0'))"""
    exact_sql = sql_let(
        "exact", parse_object_sql("_unsure"), f"if(exact IS NULL, NULL, {exact_sql})"
    )

    parsed_df = with_computed_once(df, "_tree", expr(parse_sql))
    parsed_df = with_computed_once(parsed_df, "_quick", expr(variant_sql))
    parsed_df = parsed_df.withColumn(
        "_unsure", expr(f"if({needs_fallback}, {source}, NULL)")
    )
    parsed_df = with_computed_once(
        parsed_df, "_tokens", expr(f"if(_unsure IS NULL, _quick, {exact_sql})")
    )
    columns = {
        name: expr(
            member.reading.replace(_TOKEN, f"_tokens[{locators.index(member.finder)}]")
        )
        for name, member in members.items()
    }
    return parsed_df.withColumns(columns).drop("_tree", "_quick", "_unsure", "_tokens")


def _locate_token(path: str) -> _TokenLocator:
    type_sql = f"schema_of_variant(try_variant_get(_tree, {_variant_path(path)}))"
    value_sql = f"try_variant_get(_tree, {_variant_path(path)}, 'string')"
    tag_sql = (
        f"try_element_at(map('STRING', ':', 'BIGINT', '', 'BOOLEAN', ''), {type_sql})"
    )
    variant_sql = (
        f"coalesce({tag_sql} || {value_sql}, if({value_sql} IS NULL, NULL, '?'))"
    )
    return _TokenLocator(variant_sql, token_sql("exact", path))


def _variant_path(path: str) -> str:
    return sql_literal("$[0]" + "".join(f'["{name}"]' for name in path.split(".")))


def _string_sql(token: str) -> str:
    return f"if(startswith({token}, ':'), substr({token}, 2), NULL)"
