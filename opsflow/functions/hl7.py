"""Column expressions for extracting values from raw HL7 v2 segments.

Segments are split on `|` into fields (field 0 is the segment name), fields on `~` into repetitions,
and repetitions on `^` into components. Values are returned verbatim, with no trimming or
unescaping. Each segment is read from the column matching its lowercase name.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, lit, split, startswith, when

_POSITION_CODE = re.compile(r"([A-Z0-9]+)-([0-9]{1,9})\.([1-9][0-9]{0,8})")


class Position(NamedTuple):
    """The position of a component in a message, such as `PID-11.4`."""

    segment: str
    field: int
    component: int

    @classmethod
    def parse(cls, code: str) -> "Position | None":
        """Parse a position code, returning None if it is malformed."""
        match = _POSITION_CODE.fullmatch(code)
        return cls(match[1].lower(), int(match[2]), int(match[3])) if match else None


def value(code: str) -> Column:
    """Extract the last non-empty value across repetitions at a position such as `PID-11.4`.

    Returns null if there is no such value or the segment does not start with its name.
    """
    position = Position.parse(code)
    if position is None:
        raise ValueError(f"{code!r} is not an HL7 position like 'PID-11.4'")
    segment, field_no, component_no = position
    segment_sql = (
        f"if(startswith(`{segment}`, '{segment.upper()}|'), `{segment}`, NULL)"
    )
    field_sql = rf"get(split({segment_sql}, r'\|'), {field_no})"

    def build_component_sql(repetition_sql: str) -> str:
        return rf"get(split({repetition_sql}, r'\^'), {component_no - 1})"

    # Few fields repeat, so the first branch is the fast path. Spark reuses its splits per segment.
    last_value_sql = build_component_sql(f"substring_index({field_sql}, '~', -1)")
    all_values_sql = f"transform(split({field_sql}, '~'), repetition -> {build_component_sql('repetition')})"
    return expr(f"""CASE WHEN {last_value_sql} <> '' THEN {last_value_sql}
                 WHEN contains({field_sql}, '~')
                     THEN try_element_at(filter({all_values_sql}, part -> part <> ''), -1)
            END""")


def values(**codes: str) -> list[Column]:
    """Extract multiple values, aliased by keyword: `values(state="PID-11.4")`."""
    return [value(code).alias(name) for name, code in codes.items()]


def has_valid_segment_name(segment: str) -> Column:
    """Check whether a segment starts with its uppercase name and `|`, as parsing requires."""
    return startswith(segment, lit(f"{segment.upper()}|"))


def is_malformed_segment(segment: str) -> Column:
    """Check whether a segment is non-empty but cannot be parsed."""
    return (col(segment) != "") & ~has_valid_segment_name(segment)


def fields(segment: str) -> Column:
    """Split a segment into fields, with its name at index 0; null if the name is invalid."""
    return split(when(has_valid_segment_name(segment), col(segment)), r"\|")


def field_repetitions(segment: str, field_no: int) -> Column:
    """Return all repetitions of a field as an array."""
    return split(get(fields(segment), field_no), "~")


def components(repetition: Column) -> Column:
    """Split a repetition into an array of components, preserving empty ones."""
    return split(repetition, r"\^")


def merge_components(field: str) -> Column:
    """Merge a field column's repetitions, keeping the last non-empty value of each component."""
    return expr(_merge_components_sql(field))


def cells(segment: str, numbered_repetitions: bool = False) -> Column:
    """Flatten a segment's non-empty components into an array of `key`/`value` structs.

    Keys are position codes. With `numbered_repetitions`, repetitions after the first get a key
    suffix (`~2`, `~3`, etc.); otherwise the last non-empty value across repetitions is used.
    """

    def build_cells_sql(components_sql: str, suffix_sql: str = "''") -> str:
        key_sql = f"concat('{segment.upper()}-', f, '.', c + 1, {suffix_sql})"
        cell_sql = f"if(part = '', NULL, named_struct('key', {key_sql}, 'value', part))"
        return f"transform({components_sql}, (part, c) -> {cell_sql})"

    field_cells_sql = build_cells_sql(_merge_components_sql("field"))
    if numbered_repetitions:
        repetition_cells_sql = build_cells_sql(
            r"split(repetition, r'\^')", "if(r = 0, '', '~' || (r + 1))"
        )
        field_cells_sql = f"flatten(transform(split(field, '~'), (repetition, r) -> {repetition_cells_sql}))"
    segment_sql = f"if(startswith(`{segment}`, '{segment.upper()}|'), `{segment}`, '')"
    lambda_sql = f"(field, f) -> if(f = 0 OR field = '', array(), {field_cells_sql})"
    return expr(
        rf"array_compact(flatten(transform(split({segment_sql}, r'\|'), {lambda_sql})))"
    )


def _merge_components_sql(field: str) -> str:
    return rf"""if(
        contains({field}, '~'),
        aggregate(split({field}, '~'), cast(array() AS array<string>), (merged, repetition) ->
            zip_with(merged, split(repetition, r'\^'), (old, new) -> if(new <> '', new, old))),
        split({field}, r'\^'))"""
