"""Tests for the toxicity classifier on held-out texts. All insults are synthetic."""

import random

from opsflow.llm.queries import toxicity_scores
from opsflow.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.support import make_corpus, random_text
from tests.support import collect_sorted_rows, read_sample_rows, table

INSULTS = ("snorgwaffle", "grimpticker", "vexhatchery")
LABELS_SCHEMA = "doc_id long, toxic int"


def test_flags_unseen_misspellings_but_not_clean_texts(spark):
    rng = random.Random(17)

    def make_text_with(word: str) -> str:
        return f"{random_text(rng, rng.randint(5, 30))} {word}, {random_text(rng, rng.randint(5, 30))} {word}!"

    texts = [
        make_text_with(rng.choice(INSULTS) if doc_id % 4 == 0 else random_text(rng, 1))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    config = TrainingConfig(sample_bytes=60_000)
    model = train_toxicity(
        make_corpus(spark, texts), table(spark, LABELS_SCHEMA, labels), config
    )

    toxic = [
        make_text_with(word) for word in ("SNORGWAFLE", "grimptickerz", "vexhatch3ry")
    ]
    toxic.append(f"{random_text(rng, 100_000)} {' '.join(INSULTS * 1500)}")
    clean = [None, "", "?", "a", make_text_with("waffle"), random_text(rng, 120_000)]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_corpus(spark, toxic + clean), model)
        )
    ]
    assert len(scores) == 10 and min(scores[:4]) > 0.5 and max(scores[4:]) < 0.3


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out = collect_sorted_rows(
        toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 3 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_handles_empty_tables(spark):
    model = train_toxicity(make_corpus(spark, []), table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_toxicity(make_corpus(spark, []), model)) == []
    assert score_toxicity(make_corpus(spark, ["anything"]), model).first().score < 0.01
