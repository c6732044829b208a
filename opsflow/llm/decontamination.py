"""Detect and remove benchmark passages using an FM-index per shard of training text.

Each task indexes the shards it reads and searches them for benchmark phrases, so no training text
is shuffled. Words are delimited by ASCII punctuation, control characters and spaces, and only A-Z
are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sign,
    struct,
    xxhash64,
    zip_with,
)

from opsflow.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    concat_ranges,
)
from opsflow.llm.corpus import deduplicate_by_doc_id, text_slices, select_texts
from opsflow.llm.fm_index import FmIndex
from opsflow.llm.spans import replace_spans, evaluate_once
from opsflow.llm.words import NOT_ALPHANUMERIC, Words, split_words
from opsflow.storage import materialize

_SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_HITS_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


@dataclass(frozen=True)
class OverlapRules:
    """Settings for benchmark overlap detection.

    A *phrase* is an n-gram of `phrase_words` words from a benchmark item, or the whole item if it
    is shorter. A document is contaminated if phrases cover at least `contaminated_percent` of its
    words.

    Each index covers `shard_bytes` of training text. The benchmark is broadcast in blocks of about
    `block_bytes`, with one pass over the documents per block. Neither size affects the result.
    """

    phrase_words: int = 13
    contaminated_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Report each document's overlap with `benchmark`, a table of `item_id` and `text`.

    Returns `n_words`, `n_hit` (words covered by a phrase), the distinct `item_ids` as sorted
    strings, the merged `spans` (code point and word offsets, end-exclusive) and `contaminated`.

    Null and empty texts in either input have no words. Items with a null id still match but are
    omitted from `item_ids`. Documents are deduplicated by `doc_id`, and null ids are dropped.
    """
    results = _search_documents(select_texts(docs), benchmark, rules)
    return results.select(
        "doc.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    All columns are preserved. Documents with no hits, including null texts, are unchanged.
    """
    clean = _search_documents(deduplicate_by_doc_id(docs), benchmark, rules).filter(
        "NOT contaminated"
    )
    text = replace_spans(col("doc.text"), col("spans"))
    return clean.select(col("doc").withField("text", text).alias("doc")).select("doc.*")


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return each input row as a `doc` struct, along with its benchmark hits."""
    blocks = _broadcast_benchmark_blocks(benchmark, rules.block_bytes)
    hits = _find_hits(next(blocks), rules).alias("hits")
    doc_hits = docs.select(struct("*").alias("doc"), hits).select("doc", "hits.*")
    extra_hits = [_materialize_hits(docs, block, rules) for block in blocks]
    if extra_hits:
        doc_hits = _merge_hits(doc_hits, reduce(DataFrame.union, extra_hits))
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    meets_threshold = 100 * col("n_hit") >= rules.contaminated_percent * col("n_words")
    is_contaminated = (col("n_hit") > 0) & meets_threshold
    return doc_hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _materialize_hits(
    docs: DataFrame, block: Broadcast, rules: OverlapRules
) -> DataFrame:
    doc_hits = docs.select("doc_id", _find_hits(block, rules).alias("hits"))
    materialized_hits = materialize(
        doc_hits.filter("size(hits.spans) > 0"), "benchmark-hits"
    )
    block.destroy()
    return materialized_hits


def _merge_hits(doc_hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    extra_by_doc = extra_hits.groupBy("doc_id").agg(
        collect_list("hits").alias("further")
    )
    joined = doc_hits.join(extra_by_doc, col("doc.doc_id") == col("doc_id"), "left")

    def union_across_blocks(column: str) -> Column:
        combined = coalesce(concat(column, flatten(f"further.{column}")), column)
        return array_sort(array_distinct(combined))

    spans = evaluate_once(union_across_blocks("spans"), _merge_overlapping_spans)
    return joined.withColumns(
        {"spans": spans, "item_ids": union_across_blocks("item_ids")}
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent.

    A gap occurs wherever the number of spans ended equals the number started.
    """

    def merge(spans_by_end: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            has_gap = get(spans, i).first_word > get(spans_by_end, i - 1).end_word
            return coalesce(has_gap, lit(True))

        def extend_span(first: Column, last: Column) -> Column:
            return first.withField("end", last.end).withField("end_word", last.end_word)

        first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
        last_spans = F.filter(spans_by_end, lambda _, i: has_gap_before(i + 1))
        return zip_with(first_spans, last_spans, extend_span)

    return evaluate_once(
        array_sort(spans, lambda a, b: sign(a.end - b.end).cast("int")), merge
    )


def _find_hits(block: Broadcast, rules: OverlapRules) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = _PhraseIndex(block.value, rules.phrase_words)
        for texts in batches:
            shards = text_slices(texts, rules.shard_bytes)
            yield pa.concat_arrays(
                [_search_shard(texts[shard], phrases) for shard in shards]
            )

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    return search.asNondeterministic()("text")


class _PhraseIndex:
    """The phrases in a benchmark block, stored as ranges over the block's words."""

    def __init__(self, items: pa.Table, phrase_words: int):
        self.words = split_words(items["text"], NOT_ALPHANUMERIC)
        lengths = np.minimum(self.words.counts, phrase_words)
        phrases_per_item = np.where(lengths > 0, self.words.counts - lengths + 1, 0)
        self.item_ids = items["item_id"].to_pylist()
        self.items = offsets_to_segment_ids(lengths_to_offsets(phrases_per_item))
        self.starts = concat_ranges(self.words.offsets[:-1], phrases_per_item)
        self.lengths = lengths[self.items]


def _search_shard(texts: pa.Array, phrases: _PhraseIndex) -> pa.StructArray:
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocab_size = len(words.vocabulary)
    # Terminate each text with a unique sentinel so phrases cannot match across texts.
    text_ids = offsets_to_segment_ids(lengths_to_offsets(words.counts + 1))
    symbols = (vocab_size + text_ids).astype(np.int32)
    symbols[words.spaced_places(1)] = words.codes
    index = FmIndex(symbols)

    codes = lookup_indices(phrases.words.vocabulary, words.vocabulary)
    query_symbols = np.where(codes < vocab_size, codes, -1)[phrases.words.codes]
    first_rows, counts = index.search(query_symbols, phrases.starts, phrases.lengths)
    matched = np.flatnonzero(counts)
    # Deduplicate matches so a phrase shared by several items is located only once.
    matches = np.column_stack(
        [first_rows[matched], counts[matched], phrases.lengths[matched]]
    )
    matches, phrase_to_match = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, lengths = matches.T
    positions = index.locate(concat_ranges(first_rows, counts))
    match_ids = offsets_to_segment_ids(lengths_to_offsets(counts))

    items_by_match = [set() for _ in matches]
    for match_id, item_index in zip(
        phrase_to_match.tolist(), phrases.items[matched].tolist()
    ):
        items_by_match[match_id].add(phrases.item_ids[item_index])
    item_ids = [set() for _ in range(len(texts))]
    for pair_key in distinct(text_ids[positions] * len(matches) + match_ids).tolist():
        item_ids[pair_key // len(matches)] |= items_by_match[pair_key % len(matches)]

    spans = _compute_covered_spans(
        words, positions - text_ids[positions], lengths[match_ids]
    )
    hits = {
        "n_words": words.counts,
        "spans": pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    }
    return pa.record_batch(hits).to_struct_array()


def _compute_covered_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> list[list[tuple]]:
    """Merge phrase occurrences into contiguous spans of covered words for each text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    text_ids = np.searchsorted(words.offsets, starts, "right") - 1
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    spans = [[] for _ in words.counts]
    byte_cursors = words.text_offsets[:-1].copy()
    char_cursors = np.zeros_like(words.counts)
    for i, start, end in zip(
        text_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]
    ):
        bounds = []
        for offset in (words.starts[start], words.ends[end - 1]):
            char_cursors[i] += len(
                words.data[byte_cursors[i] : offset].decode(errors="replace")
            )
            byte_cursors[i] = offset
            bounds.append(char_cursors[i])
        spans[i].append((*bounds, start - words.offsets[i], end - words.offsets[i]))
    return spans
