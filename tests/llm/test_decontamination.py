"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from opsflow.llm.decontamination import OverlapRules, decontaminate, find_contamination
from tests.llm.support import make_corpus, ascii_lower, random_text
from tests.support import explain_plan, collect_sorted_rows, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    matches = list(WORD.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = WORD.findall(ascii_lower(item))
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                item_ids.add(item_id)
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (matches[a].start(), matches[b].end(), a, b + 1) for a, b in zip(starts, ends)
    ]
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 250}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(3)
    items = [
        (item_id, random_text(rng, rng.randint(3, 12), 5)) for item_id in range(5, 17)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (None, "no id"),
        (5, "same id"),
        (30, items[0][1]),
        items[1],
    ]
    texts = [
        random_text(rng, n_words, 5).replace(" ", rng.choice(" ,\n"))
        for n_words in range(0, 300, 4)
    ]
    texts += [None, "", "no", "id", "😀 No-ID, SAME id"]
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    rules = OverlapRules(phrase_words=4, **sizes)
    actual = collect_sorted_rows(
        find_contamination(make_corpus(spark, texts), benchmark, rules)
    )
    assert actual == [
        (doc_id, *brute_force(text, items, 4)) for doc_id, text in enumerate(texts)
    ]


def test_drops_contaminated_documents_and_strips_matches_from_the_rest(spark):
    rng = random.Random(4)
    item = random_text(rng, 20)
    before = random_text(rng, 300_000)
    after = random_text(rng, 10)
    twelve_words = item.rsplit(" ", 8)[0]
    texts = [
        f"{before} {item}. {after} {item}",
        f"{item} {after}",
        twelve_words,
        None,
        "",
    ]
    docs = make_corpus(spark, texts)
    cleaned_df = decontaminate(docs, table(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert (
        cleaned_df.columns == docs.columns
        and explain_plan(cleaned_df).count("search(") == 1
    )
    expected = [(0, f"{before} . {after} "), (2, twelve_words), (3, None), (4, "")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_handles_empty_corpus_and_benchmark(spark):
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    assert (
        collect_sorted_rows(find_contamination(make_corpus(spark, []), empty_benchmark))
        == []
    )
    assert collect_sorted_rows(
        find_contamination(make_corpus(spark, ["a"]), empty_benchmark)
    ) == [(0, 1, 0, [], [], False)]
