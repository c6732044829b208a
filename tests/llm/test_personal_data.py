"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from opsflow.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import make_corpus
from tests.support import collect_sorted_rows, table

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEEDS_ONLY = BootstrapConfig(passes=0)


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(), 1.0, True)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_well_formed_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = """a.b@c.example @ x_ . - + 1 025 256 0001 10.0.0.1 4111111111111111 é😀 %""".split()
    fragments += [" ", "\n", "+1 (555) 010-9999", "5500 0000 0000 0004"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
    ] + [None, ""]
    spans_df = find_personal_data(make_corpus(spark, texts), SEEDS_ONLY)
    well_formed = collect_sorted_rows(
        spans_df.selectExpr("doc_id", "filter(spans, span -> span.well_formed)")
    )
    assert well_formed == [
        (doc_id, brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    runs = [unit * 100_000 for unit in ("1", "a", "1 ", "a.", "1-")]
    texts = [f"{run} a@b.example" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "a@b.c " * 20_000,
    ]
    span_counts_df = find_personal_data(
        make_corpus(spark, texts), SEEDS_ONLY
    ).selectExpr("doc_id", "size(spans)")
    assert [count for _, count in collect_sorted_rows(span_counts_df)] == [1] * 6 + [
        20_000
    ]


def test_bootstrapping_finds_unseen_identifiers_over_multiple_passes(spark):
    seed_texts = [f"Please ring +1 555 010 00{i:02d}" for i in range(30)]
    first_hop_texts = [f"Please ring 555-01{i:02d}" for i in range(12)]
    new_context_texts = [f"Our fax: 555-01{i:02d}" for i in range(12)]
    badge_texts = [f"badge ZX{i:04d}" for i in range(9)]
    ambiguous_texts = ["see +1 555 010 0001", "see 2020-2021"] * 20
    texts = [
        "Our fax: 777 8888!",
        "Invoice 123-4567",
        None,
        *badge_texts,
        *seed_texts,
        *first_hop_texts,
        *new_context_texts,
    ]
    seeds = table(
        spark,
        "kind string, value string",
        [("staff", text[6:]) for text in badge_texts[1:]],
    )
    docs = make_corpus(spark, texts + ambiguous_texts)
    redacted_df = redact_personal_data(docs, seeds=seeds)
    assert redacted_df.columns == docs.columns
    redacted_by_id = dict(collect_sorted_rows(redacted_df, "doc_id", "text"))
    expected = ["Our fax: [phone]!", "Invoice 123-4567", None, "badge [staff]"]
    assert [redacted_by_id[doc_id] for doc_id in range(4)] == expected
    other_expected = {
        "Please ring [phone]",
        "Our fax: [phone]",
        "see [phone]",
        "see 2020-2021",
    }
    assert set(redacted_by_id.values()) == {*expected, *other_expected}


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_personal_data(make_corpus(spark, []))) == []
