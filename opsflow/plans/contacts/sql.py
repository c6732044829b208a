"""DuckDB SQL equivalents of the contact queries."""

_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"


def epoch_ms(text: str) -> str:
    """Return SQL that converts an ISO date or timestamp to epoch milliseconds, or null if invalid.

    The conversion uses the wall-clock time and ignores any UTC offset.
    """
    return f"""CASE WHEN regexp_full_match({text}, '{_ISO_DATE_PATTERN}')
               THEN epoch_ms(try_strptime({text}[:19], ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])) END"""


CONTACT_PROPERTIES = f"""
WITH pairs AS (
    SELECT *, coalesce(contains(property, '_date') AND content <> '', false) AS is_date
    FROM contact_exports UNPIVOT INCLUDE NULLS (
        content FOR property IN (COLUMNS(* EXCLUDE (record_id, technical_contact_email)))))
SELECT record_id, technical_contact_email AS email, property,
       if(is_date, ({epoch_ms("content")})::VARCHAR, content) AS property_value,
       is_date AND property_value IS NULL AS bad_date
FROM pairs WHERE technical_contact_email IS NOT NULL
"""

URL_ROOTS = """
SELECT page_id, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
                     THEN lower(split_part(url, '://', 1)) || regexp_extract(url, '://[^/?#]*')
                END AS url_root
FROM pages
"""
