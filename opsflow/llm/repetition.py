"""Quality filters for short and repetitive documents, based on a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from opsflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)
from opsflow.llm.corpus import deduplicate_by_doc_id, text_slices, select_texts
from opsflow.llm.suffixes import build_lcp_array, build_suffix_array
from opsflow.llm.words import Words, byte_membership_mask, split_words, encode_utf8

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_maximal_repeats long, covered_chars long, longest_repeat long"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy to pass the repetition filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. In addition, maximal repeats of at least `passage_words` words may cover at
    most `max_covered_percent` of the characters in words, and no repeat may be longer than
    `max_repeat_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 20
    max_covered_percent: int = 30
    max_repeat_words: int = 250

    def base_failed(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def kept(self, metrics: Column) -> Column:
        coverage_ok = (
            100 * metrics.covered_chars <= self.max_covered_percent * metrics.word_chars
        )
        repeat_length_ok = metrics.longest_repeat <= self.max_repeat_words
        return ~self.base_failed(metrics) & coverage_ok & repeat_length_ok


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each document's `repetition_metrics` with the `base_failed` and `kept` flags.

    Null and empty texts get 0 for every metric and fail. Rows with a null `doc_id` are dropped,
    and the rest are deduplicated by `doc_id`. No text is shuffled.
    """
    metrics = col("measures")
    metrics_df = select_texts(docs).withColumn(
        "measures", repetition_metrics("text", rules)
    )
    flags = rules.base_failed(metrics).alias("base_failed"), rules.kept(metrics).alias(
        "kept"
    )
    return metrics_df.select("doc_id", "measures.*", *flags)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the documents that `evaluate_repetition` marks as `kept`, with all their columns."""
    return deduplicate_by_doc_id(docs).filter(
        rules.kept(repetition_metrics("text", rules))
    )


def repetition_metrics(text: Column | str, rules: RepetitionRules) -> Column:
    """Compute a struct of repetition metrics over the whitespace-separated words of a text.

    - `n_words`, `word_chars`: the number of words and the number of code points in them.
    - `n_symbols`: the number of characters that belong to `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a trigram that occurs at least twice.
    - `n_maximal_repeats`: the number of occurrences of repeated passages that are not contained in
      a longer repeated passage. `covered_chars` is the size of their union.
    - `longest_repeat`: the length of the longest repeated word sequence. Occurrences may overlap.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics_udf(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_metrics(texts[rows], rules.passage_words)
            for rows in text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    return compute_metrics_udf(text)


def _compute_metrics(texts: pa.Array, passage_words: int) -> pa.StructArray:
    words = split_words(texts, fold_case=False)
    word_lens = _chars_per_word(words)
    repeat_lens = _longest_repeat_lengths(words)
    # A repeat is not maximal if it is a suffix of the repeat starting at the previous word.
    is_maximal = (repeat_lens >= passage_words) & (np.diff(repeat_lens, prepend=0) >= 0)
    symbol_positions = np.flatnonzero(byte_membership_mask(words.data, SYMBOLS))
    in_short_repeat = _union(repeat_lens * (repeat_lens >= SHORT_REPEAT_WORDS))
    metrics = {
        "n_words": words.counts,
        "word_chars": reduce_segments(word_lens, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in encode_utf8(texts)],
        "n_repeat_words": reduce_segments(in_short_repeat, words.offsets),
        "n_maximal_repeats": reduce_segments(is_maximal, words.offsets),
        "covered_chars": reduce_segments(
            word_lens * _union(repeat_lens * is_maximal), words.offsets
        ),
        "longest_repeat": reduce_segments(repeat_lens, words.offsets, np.maximum),
    }
    return pa.record_batch(metrics).to_struct_array()


def _longest_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word.

    This is the depth of the innermost LCP interval containing the word's suffix. Each text gets a
    disjoint alphabet and its own sentinel, so one suffix array covers the whole batch.
    """
    positions = words.spaced_places(1)
    symbols = offsets_to_segment_ids(lengths_to_offsets(words.counts + 1)) * (
        len(words.vocabulary) + 1
    )
    symbols[positions] += words.codes + 1
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lens = np.empty_like(lcp)
    repeat_lens[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lens[positions]


def _union(span_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any span, given the span length starting at each."""
    positions = np.arange(len(span_lengths))
    return np.maximum.accumulate(positions + span_lengths) > positions


def _chars_per_word(words: Words) -> np.ndarray:
    continuations = np.flatnonzero(
        byte_membership_mask(words.data, _UTF8_CONTINUATIONS)
    )
    extra_bytes = np.bincount(
        np.searchsorted(words.ends, continuations), minlength=len(words.ends)
    )
    return words.ends - words.starts - extra_bytes


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
