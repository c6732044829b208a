"""Test winnowing-based line deduplication against a reference that tracks every run of lines."""

import random

import pytest

from opsflow.llm.line_dedup import (
    LineDedupRules,
    drop_repeated_runs,
    find_repeated_runs,
)
from tests.llm.support import make_corpus, random_text
from tests.support import collect_sorted_rows


def brute_force(texts: list[str], rules: LineDedupRules) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line.strip() for line in lines[start:end])
                n_words = len(" ".join(run).split())
                if run in seen and (
                    len(run) >= rules.min_lines or n_words >= rules.min_words
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, deduplicated_text, len(removed_indices), sorted(removed_indices))
        )
    return results


@pytest.mark.parametrize("rules", [LineDedupRules(3, 7), LineDedupRules(5, 12)])
def test_repeated_runs_match_brute_force(spark, rules):
    rng = random.Random(6)
    lines = [random_text(rng, n_words) for n_words in (1, 1, 1, 2, 2, 3, 4, 7)]
    lines += [f"  {lines[0]}\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    assert collect_sorted_rows(
        find_repeated_runs(make_corpus(spark, texts), rules)
    ) == brute_force(texts, rules)


def test_removes_duplicate_runs_and_preserves_layout(spark):
    rng = random.Random(7)
    passage = random_text(rng, 51)
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    texts = [
        f"\nHeader\n\n{passage}\n",
        f"Header\nown\n\n{passage}\n\nend\n\n",
        long_text,
        long_text,
        f"preface\n{long_text}",
        "Header",
        None,
        "",
        " \n",
    ]
    docs = make_corpus(spark, texts)
    deduplicated_df = drop_repeated_runs(docs)
    expected = dict(enumerate(texts)) | {1: "Header\nown\n\nend\n\n", 4: "preface"}
    del expected[3]
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == [*expected.items()]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_repeated_runs(make_corpus(spark, []))) == []
