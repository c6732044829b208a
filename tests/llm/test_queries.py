"""Test the built-in queries on the sample corpus against brute-force references."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from opsflow.llm import queries
from opsflow.llm.line_dedup import LineDedupRules
from opsflow.llm.tokens import ID_DTYPE
from tests.llm import test_decontamination, test_line_dedup, test_personal_data
from tests.llm.support import split_words
from tests.llm.test_repetition import repeated_starts
from tests.llm.test_tokens import encode_texts
from tests.support import collect_sorted_rows, sample_dir, read_sample_rows


@pytest.fixture(scope="module")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }


def digest(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_personal_data_spans(spark, small_dir, texts):
    actual = collect_sorted_rows(queries.personal_data_spans(spark, small_dir))
    for row, (doc_id, text) in zip(actual, texts.items(), strict=True):
        spans = test_personal_data.brute_force(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in test_personal_data.PII_PATTERNS
        ]
        span_labels = [f"{kind}:{start}:{end}" for kind, start, end, *_ in spans]
        assert row[:6] == (doc_id, *counts, digest(span_labels)) and {*span_labels} <= {
            *row[6].split(",")
        }


def test_benchmark_contamination(spark, small_dir, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(small_dir, "benchmark")
    ]
    actual = collect_sorted_rows(queries.benchmark_contamination(spark, small_dir))
    for row, (doc_id, text) in zip(actual, texts.items(), strict=True):
        n_words, n_hit_words, item_ids, _, is_contaminated = (
            test_decontamination.brute_force(text, items, 13)
        )
        assert row[:6] == (
            doc_id,
            n_words,
            n_hit_words,
            len(item_ids),
            digest(item_ids),
            is_contaminated,
        )
    assert any(row[5] for row in actual)


def test_repetition_quality(spark, small_dir, texts):
    metrics_df = queries.repetition_quality(spark, small_dir)
    actual = collect_sorted_rows(metrics_df, "doc_id", "n_repeat_words", "base_failed")
    for row, (doc_id, text) in zip(actual, texts.items(), strict=True):
        words = split_words(text)
        n_repeat_words = len(
            {
                start + offset
                for start in repeated_starts(words, 3)
                for offset in range(3)
            }
        )
        assert row == (
            doc_id,
            n_repeat_words,
            len(words) < 50 or 2 * n_repeat_words > len(words),
        )


def test_packed_sequences(spark, small_dir, texts):
    ids_by_doc = dict(
        zip(texts, encode_texts(queries.PACKING_TOKENIZER, list(texts.values())))
    )
    segments = queries.packed_sequences(spark, small_dir).collect()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        token_ids = np.array(ids_by_doc[segment.doc_id], ID_DTYPE)
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        assert (segment.doc_tokens, segment.offset) == (
            len(token_ids),
            sequence_lengths[segment.sequence_id],
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.96 * 4096 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 4096


def test_deduplicated_lines(spark, small_dir, texts):
    expected = test_line_dedup.brute_force(list(texts.values()), LineDedupRules())
    actual = collect_sorted_rows(queries.deduplicated_lines(spark, small_dir))
    assert actual == [(*row[:3], ",".join(map(str, row[3]))) for row in expected]


def test_language_model_scores(spark, small_dir, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    n_train_tokens = sum(
        len(split_words(texts[doc_id])) + 1 for doc_id in texts if not held_out[doc_id]
    )
    scores_df = queries.language_model_scores(spark, small_dir)
    actual = collect_sorted_rows(
        scores_df, "doc_id", "held_out", "train_tokens", "bits_per_byte"
    )
    assert [row[:3] for row in actual] == [
        (*assignment, n_train_tokens) for assignment in held_out.items()
    ]
    assert (
        np.median(
            [
                bits_per_byte
                for _, is_held_out, _, bits_per_byte in actual
                if is_held_out
            ]
        )
        < 3
    )
