"""Exact parsing, inspection and editing of schemaless JSON objects, entirely in the JVM.

`from_json` on its own is too permissive for dirty exports: it ignores trailing content,
normalizes numbers (`1.50` becomes `1.5`), and returns the same text for an object and a string
containing that object. Each document is therefore preprocessed in two ways:

* Strings and numbers are tagged with a colon, `"abc"` as `":abc"` and `1.50` as `"1.50:"`. Every
  value then parses to a *token* that preserves its text and whose first character gives its type.
* The document is wrapped in an array and followed by a sentinel to detect trailing content.

`with_parsed_object` parses a column once, and the other functions take the parsed column's name.
For duplicate keys, the last value is used. NaN and the infinities are treated as numbers. To
extract a few known members, `json_members` is faster.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, concat, expr, lit

from opsflow.functions.sql_text import sql_array, sql_let, sql_literal
from opsflow.operators.columns import with_computed_once

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"-?+(?:(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|Infinity)|NaN"
# Capture groups: the text since the previous match, then a string body or a non-key number.
_NEXT_STRING_OR_NUMBER = (
    rf'\G((?>[^"0123456789NI-]*))(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
)
# Capture groups: a string's parts before and after its tag, or a number without tag and quotes.
_TAGGED_STRING_OR_NUMBER = rf'("):({_STRING_BODY}")|"([^":]++):"'
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'error')"""


def with_parsed_object(
    df: DataFrame, source: str, output_col: str, numbers_as_strings: bool = False
) -> DataFrame:
    """Parse `source` into `output_col`, which is null unless it is exactly one JSON object."""
    return with_computed_once(
        df, output_col, expr(parse_object_sql(source, numbers_as_strings))
    )


def parse_object_sql(source: str, numbers_as_strings: bool = False) -> str:
    """Return SQL that parses an object into tagged `names` and `tokens`, in reverse order."""
    object_sql = """if(
        frame.error IS NULL AND size(frame.items) = 2 AND frame.items[1]['end'] = ''
            AND frame.items[0] IS NOT NULL,
        named_struct('names', reverse(map_keys(frame.items[0])),
                     'tokens', reverse(map_values(frame.items[0]))),
        NULL)"""
    return sql_let(
        "frame",
        _parse_wrapped_sql(source, "map<string,string>", numbers_as_strings),
        object_sql,
    )


def json_kind(source: str) -> Column:
    """Return the type of the single JSON value in column `source`, or null for invalid JSON."""
    is_valid = """frame.error IS NULL AND size(frame.items) = 2 AND frame.items[1] = '{"end":""}'"""
    type_sql = f"if({is_valid}, {token_kind_sql('frame.items[0]')}, NULL)"
    return expr(sql_let("frame", _parse_wrapped_sql(source, "string"), type_sql))


def members(parsed_col: str, lower_case: bool = False) -> Column:
    """Return all top-level members as an array of (`name`, `token`) structs.

    With `lower_case`, names are lowercased, so those that differ only in case are deduplicated.
    """
    name_sql = "lower(substr(tagged, 2))" if lower_case else "substr(tagged, 2)"
    members_sql = (
        f"zip_with(names, {parsed_col}.tokens, (name, token) -> struct(name, token))"
    )
    deduplicated_sql = f"""if(
        size(array_distinct(names)) = size(names),
        {members_sql},
        filter({members_sql}, (member, place) -> array_position(names, member.name) = place + 1))"""
    names_sql = f"transform({parsed_col}.names, tagged -> {name_sql})"
    return expr(sql_let("names", names_sql, deduplicated_sql))


def token_kind_sql(token: str) -> str:
    """Return SQL for a token's type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return f"""CASE coalesce(left({token}, 1), 'n')
                   WHEN ':' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
                   WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
                   ELSE 'number'
               END"""


def token_sql(parsed_col: str, path: str) -> str:
    """Return SQL for the token at a dotted path; null if the member is missing or null."""
    name, *nested_names = path.split(".")
    token = _lookup_token_sql(parsed_col, sql_literal(f":{name}"))
    for nested_name in nested_names:
        token = f"from_json({token}, '`:{nested_name}` string').`:{nested_name}`"
    return token


def token_text_sql(token: str) -> str:
    """Return SQL for the text of a string, number or boolean token; null for other types."""
    return f"""CASE WHEN startswith({token}, ':') THEN substr({token}, 2)
                    WHEN substr({token}, 1, 1) NOT IN ('{{', '[') THEN replace({token}, ':', '')
               END"""


def token_json_sql(token: str) -> str:
    """Return SQL that serializes a token as JSON."""
    return f"""CASE WHEN startswith({token}, ':') THEN {_quote_sql(f"substr({token}, 2)")}
                    WHEN substr({token}, 1, 1) IN ('{{', '[')
                        THEN regexp_replace({token}, r'{_TAGGED_STRING_OR_NUMBER}', '$1$2$3')
                    ELSE coalesce(replace({token}, ':', ''), 'null')
               END"""


def quote_json_string(source: str) -> Column:
    """Encode column `source` as a JSON string, or as JSON null if the value is null."""
    return expr(_quote_sql(source))


def select_entries(
    parsed_col: str, names: Sequence[str], absent: object = None
) -> Column:
    """Return the named members as `build_json_object` entries, using `absent` for missing ones."""
    token = _lookup_token_sql(parsed_col, "':' || name")
    return expr(
        f"""transform({sql_array(map(sql_literal, names))}, name -> {_quote_sql("name")} || ':' || if(
            array_contains({parsed_col}.names, ':' || name),
            {token_json_sql(token)},
            {sql_literal(json.dumps(absent))}))"""
    )


def entries_except(parsed_col: str, names: Sequence[str]) -> Column:
    """Return all members except `names` as `build_json_object` entries, in document order."""
    return expr(
        f"""reverse(array_compact(zip_with({parsed_col}.names, {parsed_col}.tokens, (name, token) -> if(
            array_contains({sql_array(map(sql_literal, names))}, substr(name, 2)),
            NULL,
            {_quote_sql("substr(name, 2)")} || ':' || {token_json_sql("token")}))))"""
    )


def entries(values: Mapping[str, object]) -> Column:
    """Create `build_json_object` entries from constants and columns of serialized JSON."""

    def build_entry(name: str, value: object) -> Column:
        if isinstance(value, Column):
            return concat(lit(f"{json.dumps(name)}:"), value)
        return lit(f"{json.dumps(name)}:{json.dumps(value)}")

    return array(*(build_entry(name, value) for name, value in values.items()))


def build_json_object(*entry_lists: Column) -> Column:
    """Concatenate the given entries into a serialized JSON object."""
    return concat(lit("{"), array_join(concat(*entry_lists), ","), lit("}"))


def _parse_wrapped_sql(
    source: str, item_type: str, numbers_as_strings: bool = False
) -> str:
    replacement = '$1":$2$3"' if numbers_as_strings else '$1"$3:$2"'
    tagged_sql = (
        f"regexp_replace({source}, r'{_NEXT_STRING_OR_NUMBER}', '{replacement}')"
    )
    # The input cannot collide with the sentinel, because every string in a document is tagged.
    return f"""from_json('{{"items":[' || {tagged_sql} || ',{{"end":""}}]}}',
                         'items array<{item_type}>, error string', {_STRICT_JSON_OPTIONS})"""


def _lookup_token_sql(parsed_col: str, tagged_name: str) -> str:
    return f"get({parsed_col}.tokens, int(array_position({parsed_col}.names, {tagged_name})) - 1)"


def _quote_sql(value_sql: str) -> str:
    return f"trim(BOTH '[]' FROM to_json(array({value_sql})))"
