"""Locating pattern matches in texts and cutting spans out, with built-in functions only.

Offsets count code points from 0, and a span's end is exclusive.
"""

import codecs
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

CONTEXT_CHARS = 48

# Decoding drops one leading byte order mark, so each piece is given one to keep any of its own.
_WIDE, _WIDE_BYTES = "UTF-32", 4


def locate_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """One row for each leftmost, non-overlapping match of each named pattern in `text`.

    Returns the other columns of `texts`, the pattern's name as `kind`, `value`, `start` and `end`,
    and the `CONTEXT_CHARS` characters `before` and `after`, as far as the neighbouring match.
    A running sum over the gaps between matches gives the offsets, so a text is scanned at most
    twice per pattern, however many matches it has, and is not shuffled.
    """
    others = [name for name in texts.columns if name != "text"]
    found = concat(
        *(_extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    rows = texts.select(*others, posexplode(found).alias("place", "match"))
    so_far = Window.partitionBy("doc_id").orderBy("place")
    # Every pattern's steps, with the gap after its last match, add up to a return to the start.
    end = F.sum("match.step").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    located = rows.select(*others, "match.*", end.alias("end")).filter(
        "value IS NOT NULL"
    )
    return located.withColumn("start", col("end") - length("value")).drop("step")


def replace_spans(
    text: Column,
    spans: Column,
    filler: Callable[[Column], Column] = lambda span: lit(""),
) -> Column:
    """Replace each span, sorted by `start`, with its `filler`. Overlapping spans get one.

    The work is linear however many spans there are. Pieces are cut from a copy of the text in
    fixed-width characters, and a span overlaps none before it if as many have ended as began.
    """

    def join_pieces(wide: Column, ends: Column) -> Column:
        def piece_up_to(span: Column, place: Column) -> Column:
            begin = coalesce(get(ends, place - 1), lit(0))
            kept = substring(
                wide, _WIDE_BYTES * begin + 1, _WIDE_BYTES * (span.start - begin)
            )
            kept = decode(concat(lit(codecs.BOM_UTF32_BE), kept), _WIDE)
            return when(span.start >= begin, concat(kept, filler(span)))

        rest = substr(text, element_at(ends, -1) + 1)
        return concat(array_join(transform(spans, piece_up_to), ""), rest)

    def with_ends(wide: Column) -> Column:
        return evaluate_once(
            sort_array(spans.getField("end")), lambda ends: join_pieces(wide, ends)
        )

    return when(
        size(spans) > 0, evaluate_once(encode(text, _WIDE), with_ends)
    ).otherwise(text)


def with_spans_replaced(
    docs: DataFrame, found: DataFrame, filler: Callable[[Column], Column]
) -> DataFrame:
    """All columns of `docs`, after `cut_spans` with the `spans` that `found` has for a `doc_id`."""
    rows = docs.select("doc_id", struct("*").alias("doc")).join(found, "doc_id", "left")
    text = replace_spans(col("doc.text"), col("spans"), filler)
    return rows.select(col("doc").withField("text", text).alias("doc")).select("doc.*")


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated once even if a lambda refers to it."""
    return get(transform(array(value), use), 0)


def _extract_matches(kind: str, pattern: str) -> Column:
    def describe(values: Column, gaps: Column) -> Column:
        def match(gap: Column, place: Column) -> Column:
            value = get(values, place)
            return struct(
                lit(kind).alias("kind"),
                value.alias("value"),
                right(gap, lit(CONTEXT_CHARS)).alias("before"),
                left(get(gaps, place + 1), lit(CONTEXT_CHARS)).alias("after"),
                (length(gap) + coalesce(length(value), -length("text"))).alias("step"),
            )

        return transform(gaps, match)

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", pattern)).otherwise(array())
        return evaluate_once(gaps, lambda bound: describe(values, bound))

    return evaluate_once(regexp_extract_all("text", lit(pattern), 0), with_gaps)
