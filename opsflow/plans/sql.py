"""DuckDB SQL fragments shared by the `sql` modules of several packages."""

ROOT = "db/main/documents/"


def strict_date(expr: str) -> str:
    """Build SQL that parses a `yyyy-MM-dd` string as a date, returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')
                     THEN try_cast({expr} AS DATE) END"""


def json_text(path: str, document: str = "body") -> str:
    """Build SQL that extracts a scalar JSON field as text, or null for objects and arrays."""
    return f"""CASE WHEN json_type({document}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')
                    THEN json_extract_string({document}, '$.{path}') END"""


def json_string(path: str, document: str = "body") -> str:
    """Build SQL that extracts a JSON string field, or null for any other type."""
    return f"""CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR'
                    THEN json_extract_string({document}, '$.{path}') END"""


def json_integer(path: str, document: str = "body") -> str:
    """Build SQL that extracts a JSON integer, or a string containing one, as a BIGINT."""
    return (
        rf"try_cast(regexp_extract({json_text(path, document)}, '^-?\d+$') AS BIGINT)"
    )


def json_object(expr: str) -> str:
    """Build SQL that returns `expr` if it is a valid JSON object, and null otherwise."""
    return rf"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{') THEN {expr} END"


def select_documents(path_pattern: str, table: str = "store_documents") -> str:
    """Build a subquery for documents matching `path_pattern`, where `*` matches one segment.

    The result includes the path segments as `piece` and the validated JSON object as `body`.
    """
    return f"""(
        SELECT *, string_split(document_name, '/')[4:] AS piece,
               {json_object("document_data")} AS body
        FROM {table}
        WHERE regexp_full_match(document_name, '{ROOT}{path_pattern.replace("*", "[^/]+")}'))"""
