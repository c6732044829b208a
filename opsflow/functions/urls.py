"""Lenient URL parsing. `parse_url` rejects the spaces and invalid characters in real-world URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    try_url_decode,
)

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*+://"


def url_root(url: Column) -> Column:
    """Return the lowercase scheme and unmodified authority; null if the URL has no `scheme://`."""
    scheme = lower(regexp_substr(url, lit(_SCHEME)))
    return concat(scheme, regexp_extract(url, rf"{_SCHEME}([^/?#]*+)", 1))


def query_parameter(url: Column, name: str) -> Column:
    """Extract and decode a query parameter's first non-empty value; null if absent or malformed."""
    pattern = rf"\A[^#?]*+\?(?:[^#]*?&)??\Q{name}\E=([^&#]++)"
    return try_url_decode(nullif(regexp_extract(url, pattern, 1), lit("")))
