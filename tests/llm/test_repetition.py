"""Test the repetition filter against brute-force n-gram counts."""

import random
from collections import Counter

from opsflow.llm.repetition import RepetitionRules, drop_repetitive, evaluate_repetition
from tests.llm.support import make_corpus, random_text, split_words
from tests.support import explain_plan, collect_sorted_rows


def repeated_starts(words: list[str], ngram_size: int) -> list[int]:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]


def brute_force(text: str | None, passage_words: int) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest_repeats, ngram_size = {}, 1
    while starts := repeated_starts(words, ngram_size):
        longest_repeats |= dict.fromkeys(starts, ngram_size)
        ngram_size += 1

    def get_covered_positions(ngram_size: int) -> set[int]:
        return {
            start + offset
            for start in repeated_starts(words, ngram_size)
            for offset in range(ngram_size)
        }

    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(get_covered_positions(3)),
        sum(
            n >= max(passage_words, longest_repeats.get(i - 1, 0))
            for i, n in longest_repeats.items()
        ),
        sum(len(words[i]) for i in get_covered_positions(passage_words)),
        ngram_size - 1,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "é😀 ", "b\n", "#|\t", "\n", " \r\n", "c d "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=size))
        for size in range(80)
    ]
    texts += [None, "", " \n \n", texts[-1]]
    metrics_df = evaluate_repetition(
        make_corpus(spark, texts), RepetitionRules(passage_words=5)
    )
    expected = [(doc_id, *brute_force(text, 5)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(metrics_df.drop("base_failed", "kept")) == expected


def test_each_threshold_rejects_documents_independently(spark):
    rng = random.Random(2)
    passage = random_text(rng, 40)
    long_passage = random_text(rng, 251)
    texts = {
        "clean": random_text(rng, 50),
        "quotes itself once": f"{passage} {random_text(rng, 400)} {passage}",
        "very long": random_text(rng, 200_000, vocabulary=10**6),
        "short": random_text(rng, 49),
        "null": None,
        "very long loop": "spam " * 200_000,
        "much covered": f"{passage} {random_text(rng, 100)} {passage}",
        "one long repeat": f"{long_passage} {random_text(rng, 3000)} {long_passage}",
    }
    docs = make_corpus(spark, list(texts.values()))
    flags = [
        row[1:]
        for row in collect_sorted_rows(
            evaluate_repetition(docs), "doc_id", "base_failed", "kept"
        )
    ]
    assert flags == [(False, True)] * 3 + [(True, False)] * 3 + [(False, False)] * 2

    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(0,), (1,), (2,)]


def test_computes_metrics_once_without_shuffle(spark, data_dir):
    plan = explain_plan(
        drop_repetitive(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("measure(") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(evaluate_repetition(make_corpus(spark, []))) == []
