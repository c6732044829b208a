"""Test secret scanning on held-out findings. All credentials are synthetic."""

import random
import string

import pytest

from opsflow.llm.secret_scan import (
    RandomForestConfig,
    build_dictionary,
    find_candidates,
    scan_secrets,
    extract_shape_features,
    train_filter,
    build_word_automaton,
)
from tests.llm.support import make_corpus
from tests.support import collect_sorted_rows, table

WORDS = "your token goes here example value change this sample".split()
FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)


def finding(rng: random.Random) -> tuple:
    """Generate a secret, or a false positive identifiable only by its value, context or path."""
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    key = rng.choice(["apiKey", "password"])
    path = "deploy/app.env"
    variant = rng.randrange(5)
    if variant == 2:
        value = "_".join(rng.sample(WORDS, 4))
    elif variant == 3:
        key = rng.choice(["checksum", "commit"])
    elif variant == 4:
        path = "tests/fixtures.py"
    return (
        value,
        path,
        f'{rng.choice(WORDS)} {key} = "',
        f'" {rng.choice(WORDS)}',
        variant < 2,
    )


@pytest.fixture(scope="module")
def secret_filter(spark):
    rng = random.Random(18)
    rows = [
        *(finding(rng) for _ in range(500)),
        (None, None, None, None, False),
        (None,) * 5,
    ]
    return train_filter(
        table(spark, FINDINGS_SCHEMA, rows),
        WORDS,
        RandomForestConfig(trees=10, depth=6),
    )


def test_filters_false_positives_in_held_out_texts(spark, secret_filter):
    rng = random.Random(19)
    held_out = [finding(rng) for _ in range(300)]
    rows = [
        (doc_id, f"é {row[2]}{row[0]}{row[3]}", row[1])
        for doc_id, row in enumerate(held_out)
    ]
    docs = table(spark, "doc_id long, text string, file string", rows)
    actual = collect_sorted_rows(scan_secrets(docs, secret_filter, path="file"))
    assert [rows[doc_id][1][start:end] for doc_id, start, end, *_ in actual] == [
        row[0] for row in held_out
    ]
    assert (
        sum(row[-1] == expected[-1] for row, expected in zip(actual, held_out)) >= 294
    )


def test_handles_edge_case_rows_and_empty_input(spark, secret_filter):
    line = 'password = "q7Zx9LmP2vRt8KwB4nHs"'
    texts = [line, None, "", "a" * 500_000 + " plain words", "word " * 200_000 + line]
    findings_df = scan_secrets(make_corpus(spark, texts), secret_filter)
    assert collect_sorted_rows(findings_df, "doc_id", "start") == [
        (0, 12),
        (4, 1_000_012),
    ]
    assert (
        collect_sorted_rows(scan_secrets(make_corpus(spark, []), secret_filter)) == []
    )


def test_candidates_are_long_non_word_tokens_and_assigned_values(spark):
    text = "pwd: hunter2!x see https://a.example/b internationalisation or ab12ab12ab12ab12== n=5"
    actual = collect_sorted_rows(find_candidates(make_corpus(spark, [text])), "value")
    assert actual == [("ab12ab12ab12ab12==",), ("hunter2!x",)]


def test_builds_dictionary_from_corpus_and_computes_coverage(spark):
    dictionary = build_dictionary(
        make_corpus(spark, ["Token token my my key zebra zebra 123", None]), 2
    )
    assert dictionary == ["token", "zebra"]
    length, entropy, coverage, *transitions = extract_shape_features(
        "myTOKEN1", build_word_automaton(dictionary)
    )
    assert (length, entropy, coverage, sum(transitions)) == (8, 3, 5 / 8, 7 / 8)


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="false positives"):
        train_filter(table(spark, FINDINGS_SCHEMA, [("x", "", "", "", True)]), [])
