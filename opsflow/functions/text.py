"""String cleanup: whitespace trimming, person name parsing and identifier truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat,
    get,
    left,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

# PostgreSQL's column name length limit, and the length that longer names are truncated to.
MAX_NAME_BYTES = 63
TRUNCATED_NAME_BYTES = 62

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; `trim` removes only spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def fit_name(name: Column, keep_distinct: bool = False) -> Column:
    """Truncate a name at a character boundary if it exceeds the database column name limit.

    With `keep_distinct`, truncated names are suffixed with a hash of the full name.
    """
    suffix = concat(lit("_"), left(sha2(name, 256), lit(10))) if keep_distinct else ""
    max_prefix_bytes = TRUNCATED_NAME_BYTES - F.length(lit(suffix))
    valid_lengths = F.filter(
        sequence(lit(1), max_prefix_bytes),
        lambda length: octet_length(left(name, length)) <= max_prefix_bytes,
    )
    truncated = concat(left(name, size(valid_lengths)), lit(suffix))
    return when(octet_length(name) > MAX_NAME_BYTES, truncated).otherwise(name)


def split_person_name(name: Column) -> dict[str, Column]:
    """Parse "Last, First M" into `first_name`, `last_name` and `user_id`; all null if no comma.

    For example, "O'Neil-Day Jr., Mary-Jo K" yields Mary-Jo, ONeilDayJr and MaryJoONeilDayJr.
    """
    parts = split(strip(when(name.contains(","), name)), ",")
    last_name = translate(get(parts, 0), " -.'", "")
    first_name = substring_index(strip(get(parts, 1)), " ", 1)
    user_id = translate(concat(first_name, last_name), "-", "")
    return {"user_id": user_id, "first_name": first_name, "last_name": last_name}


def file_stem(name: Column) -> Column:
    """Sanitize a file name by replacing unsafe characters with `_`."""
    return regexp_replace(name, r"[^\w-]", "_")


def seeded_code(length: int, seed: int, *key_cols: Column) -> Column:
    """Hash `seed` and `key_cols` into a deterministic alphanumeric code of up to 42 characters."""
    digest = unhex(sha2(to_json(struct(lit(seed), *key_cols)), 256))
    return substring(translate(base64(digest), "+/", "xy"), 1, length)
