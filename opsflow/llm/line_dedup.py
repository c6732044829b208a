"""Deleting repeated runs of lines across a corpus by winnowing, with built-in functions only.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting".

1. The least line hash of every window is a *fingerprint*. A window is as long as the shortest run
   worth deleting, so two copies of such a run are sure to share a fingerprint.
2. Positions are joined on their fingerprints, and those that match no other position are dropped.
3. Each match is extended to the left and to the right. All positions of a fingerprint are extended
   together, by hashing in their neighbours, so a line in a third of the corpus forms no pairs.
4. Of equal extended matches all but the first are deleted. They overlap to cover longer runs.

Only hashes and positions are shuffled until the texts are rewritten.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from opsflow.llm.corpus import deduplicate_by_doc_id, select_texts
from opsflow.storage import materialize

# A line that is not blank, with the blank lines before it and, at the end of a text, after it.
_LINE_PATTERN = r"\G(\s*+[^\n]++(?:\s*+\z)?)\n?"
_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineDedupRules:
    """A repeated run is deleted if it has `min_lines` lines, or `min_words` words in fewer."""

    min_lines: int = 3
    min_words: int = 50


def find_repeated_runs(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Each document's `text` without the runs of lines that stood earlier in the corpus.

    Earlier means in a smaller `doc_id`, or higher up in the same text. Lines are compared without
    the white space around them. Blank lines are not counted, and go with the line that follows.
    `removed_lines` numbers the deleted lines from 0, and `n_removed` counts them.

    A null text comes back empty, as does a copy of an earlier document that is long enough. Rows
    without an id are left out, and rows that share one are one document, not copies.
    """
    texts = select_texts(docs)
    joined = texts.join(_find_removed_lines(texts, rules), "doc_id", "left")
    removed = coalesce("removed_lines", array())
    return joined.select(
        "doc_id",
        _remove_lines(col("text"), col("removed_lines")).alias("text"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
    )


def drop_repeated_runs(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """All columns, with texts as in `find_repeated_runs`. A document that loses every line goes.

    A document that loses nothing, one with a null or empty text included, is unchanged.
    """
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", struct("*").alias("doc"))
    removed = col("removed_lines")
    rewritten = col("doc").withField("text", _remove_lines(col("doc.text"), removed))
    joined = rows.join(_find_removed_lines(docs, rules), "doc_id", "left")
    remaining = joined.filter(removed.isNull() | (size(removed) < col("n_lines")))
    return remaining.select(rewritten.alias("doc")).select("doc.*")


def _find_removed_lines(texts: DataFrame, rules: LineDedupRules) -> DataFrame:
    """The sorted `removed_lines`, and `n_lines`, of each document that has a repeated run."""
    prints = materialize(
        _winnow_fingerprints(_hash_lines(texts), rules), "fingerprints"
    )
    shared = (
        prints.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    matched = prints.join(materialize(shared, "shared-fingerprints"), "fingerprint")
    extended = matched.select("doc_id", "n_lines", inline("extensions"))
    extended = materialize(extended, "extended-matches")

    position = struct("doc_id", "first_line")
    firsts = extended.groupBy("run").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    firsts = materialize(firsts.filter("n > 1").drop("n"), "first-runs")
    later = extended.join(firsts, "run").filter(position != col("first"))
    line = explode(sequence("first_line", "last_line")).alias("line")
    by_document = later.select("doc_id", "n_lines", line).groupBy("doc_id", "n_lines")
    return by_document.agg(array_sort(collect_set("line")).alias("removed_lines"))


def _split_lines(text: Column) -> Column:
    return regexp_extract_all(text, lit(_LINE_PATTERN))


def _hash_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(_split_lines(col("text"))).alias("line", "content")
    )
    content = btrim("content", lit(_WHITE_SPACE))
    words = size(split(content, r"\s+"))
    return lines.select(
        "doc_id", "line", xxhash64(content).alias("hash"), words.alias("words")
    )


def _winnow_fingerprints(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """The lines that are the rightmost minimum of a window, with their `extensions` to each."""
    document = Window.partitionBy("doc_id")
    shifts = range(1 - rules.min_lines, rules.min_lines)
    around = [
        lead(struct("hash", "words"), by).over(document.orderBy("line"))
        for by in shifts
    ]
    lines = lines.withColumns(
        {"around": array(*around), "n_lines": count("*").over(document)}
    )

    def extension(left: int, right: int) -> Column:
        near = {by: col("around")[shifts.index(by)] for by in range(-left, right + 1)}
        own = col("hash")
        least = [
            own < line.hash if by > 0 else own <= line.hash for by, line in near.items()
        ]
        words = reduce(add, (line.words for line in near.values()))
        is_window = lit(len(near) == rules.min_lines) | (words >= rules.min_words)
        run = struct(
            xxhash64(*(line.hash for line in near.values())).alias("run"),
            (col("line") - left).alias("first_line"),
            (col("line") + right).alias("last_line"),
        )
        return when(reduce(and_, least, is_window), run)

    reaches = [
        (a, b) for a in range(rules.min_lines) for b in range(rules.min_lines - a)
    ]
    extensions = [extension(left, right) for left, right in reaches]
    return lines.filter(coalesce(*extensions).isNotNull()).select(
        "doc_id",
        "n_lines",
        col("hash").alias("fingerprint"),
        array_compact(array(*extensions)).alias("extensions"),
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def flags_up_to(line: Column, place: Column) -> Column:
        kept_before = line - coalesce(get(removed, place - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(None).cast("boolean"), kept_before), True)

    gone = flatten(transform(removed, flags_up_to))
    kept = zip_with(
        _split_lines(text), gone, lambda line, flag: when(flag.isNull(), line)
    )
    return when(removed.isNull(), text).otherwise(array_join(kept, "\n"))
