"""Test span replacement against a left-to-right reference scan."""

import random

from pyspark.sql.functions import col, format_string

from opsflow.llm.spans import replace_spans
from tests.support import collect_sorted_rows, table

SCHEMA = "id int, text string, spans array<struct<start: long, end: long>>"


def brute_force(text: str, spans: list[tuple[int, int]]) -> str:
    parts, max_end = [], 0
    for start, end in spans:
        if start >= max_end:
            parts += [text[max_end:start], f"<{start}>"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def test_replaces_overlapping_nested_and_adjacent_spans_in_unicode_text(spark):
    rng, rows = random.Random(3), []
    for row_id in range(300):
        text = "".join(rng.choices("ab é\n語😀\ufeff\ufffe\0", k=rng.randint(1, 30)))
        starts = sorted(rng.choices(range(len(text)), k=rng.randint(0, 6)))
        spans = [(start, min(start + rng.randint(1, 9), len(text))) for start in starts]
        rows.append((row_id, text, spans))
    replaced_col = replace_spans(
        col("text"), col("spans"), lambda span: format_string("<%d>", span.start)
    )
    expected = [(row_id, brute_force(text, spans)) for row_id, text, spans in rows]
    assert (
        collect_sorted_rows(
            table(spark, SCHEMA, rows).select("id", replaced_col.alias("cut"))
        )
        == expected
    )


def test_text_without_spans_is_unchanged(spark):
    rows = [(0, None, []), (1, "", []), (2, "kept", None), (3, None, [(0, 1)])]
    replaced_col = replace_spans(col("text"), col("spans")).alias("cut")
    assert collect_sorted_rows(
        table(spark, SCHEMA, rows).select("id", replaced_col)
    ) == [row[:2] for row in rows]


def test_handles_long_text_with_many_spans(spark):
    df = spark.range(300_000, 300_001).selectExpr(
        "repeat('é keep cut', id) AS text",
        "transform(sequence(1, id), n -> struct(10 * n - 3 AS start, 10 * n AS end)) AS spans",
    )
    replaced_df = df.select(replace_spans(col("text"), col("spans")))
    assert replaced_df.first()[0] == "é keep " * 300_000
