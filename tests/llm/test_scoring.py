"""Test language model scores against reference models that score one symbol at a time."""

import math
import random
from collections import Counter, defaultdict

import pytest

from opsflow.llm.ppm import train_ppm
from opsflow.llm.scoring import score_documents, train_unigrams
from tests.llm.support import make_corpus, ascii_lower, random_text, split_words
from tests.support import explain_plan, collect_sorted_rows

ORDER = 3


def get_symbols_with_context(text: str | None) -> list[tuple[bytes, int]]:
    """Return a (preceding context, symbol) pair for each byte and for the end-of-text marker."""
    padded = b"\xfe" * ORDER + (text or "").encode() + b"\xff"
    return [(padded[i - ORDER : i], padded[i]) for i in range(ORDER, len(padded))]


def reference_ppm(train_texts: list[str | None]):
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in get_symbols_with_context(text)
    ):
        for start in range(ORDER + 1):
            trie[context[start:]][symbol] += 1

    def get_probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie[context[start:]] for start in range(ORDER + 1))
        ):
            total = len(counts) + sum(
                2 * n - 1 for byte, n in counts.items() if byte not in excluded
            )
            if symbol in counts:
                return escape_prob * (2 * counts[symbol] - 1) / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (255 - len(excluded))

    return get_probability


def test_scores_match_reference_models(spark):
    rng = random.Random(16)
    train_texts = [
        *(random_text(rng, n_words, 300) for n_words in range(60)),
        None,
        "a\x00b",
    ]
    texts = [
        *train_texts,
        "",
        "unseen 😀\x00",
        random_text(rng, 50),
        "BÉD béd",
        random_text(rng, 130_000, 400),
    ]
    get_probability = reference_ppm(train_texts)
    for context in (b"dok", b"?ok", b"???"):
        assert sum(
            get_probability(context, s) for s in range(256) if s != 0xFE
        ) == pytest.approx(1)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1

    train_df = make_corpus(spark, train_texts)
    models = train_unigrams(train_df), train_ppm(train_df, ORDER)
    scores_df = score_documents(make_corpus(spark, texts), *models)
    assert "hashpartitioning(shard" not in explain_plan(scores_df)
    actual = collect_sorted_rows(scores_df)
    for row, (doc_id, text) in zip(actual, enumerate(texts), strict=True):
        tokens, symbol_counts = [*split_words(ascii_lower(text)), None], Counter(
            get_symbols_with_context(text)
        )
        score = sum(
            n * math.log10(get_probability(*pair)) for pair, n in symbol_counts.items()
        )
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        bits = -score / math.log10(2)
        expected = (
            doc_id,
            len(tokens),
            n_known,
            counts.total(),
            base_score,
            score,
            bits / symbol_counts.total(),
        )
        assert row == pytest.approx(expected, rel=1e-9)


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = make_corpus(spark, [])
    models = train_unigrams(empty_df), train_ppm(empty_df)
    assert collect_sorted_rows(score_documents(empty_df, *models)) == []
    (untrained_scores,) = collect_sorted_rows(
        score_documents(make_corpus(spark, ["ab"]), *models), "base_score", "score"
    )
    assert untrained_scores == pytest.approx((0, -3 * math.log10(255)))
