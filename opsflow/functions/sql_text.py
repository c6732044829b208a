"""Helpers for the few expressions that are built as SQL strings.

Building an expression from `Column` objects requires one JVM call per node, which takes seconds
for a wide table. The equivalent SQL string requires a single call.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(content: str) -> str:
    """Escape and quote `content` as a SQL string literal."""
    return "'" + content.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(items: Iterable[str], item_type: str = "string") -> str:
    """Build an array of SQL expressions, cast so it keeps its element type when empty."""
    return f"cast(array({', '.join(items)}) AS array<{item_type}>)"


def sql_let(name: str, value: str, body: str) -> str:
    """Build a let expression that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
