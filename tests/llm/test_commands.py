"""End-to-end tests for the text CLI commands. Addresses, credentials and insults are synthetic."""

import random

import pytest

from opsflow.llm.commands import main
from opsflow.llm.ppm import train_ppm
from opsflow.llm.queries import TOKEN_FILE_TOKENIZER
from opsflow.llm.scoring import score_documents
from opsflow.llm.tokens import resolve_tokenizer_path
from tests.llm.support import make_corpus, random_text
from tests.llm.test_secret_scan import FINDINGS_SCHEMA, finding
from tests.llm.test_tokens import encode_texts, unpack_token_ids
from tests.llm.test_toxicity import LABELS_SCHEMA
from tests.support import collect_sorted_rows, table


class Workspace:
    """A directory of Parquet tables. In a command line, `@name` expands to that table's path."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def write(self, name: str, df) -> None:
        df.write.parquet(f"{self._folder}/{name}")

    def read(self, name: str):
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def run(self, command: str) -> None:
        main(command.replace("@", f"{self._folder}/").split(), self._spark)


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path)


def test_filter_commands_chain_and_preserve_columns(spark, work):
    rng = random.Random(30)
    first, second, passage, item = (
        random_text(rng, n_words) for n_words in (40, 30, 12, 15)
    )
    texts = [
        f"{first} a@b.example\n{passage}",
        f"{passage}\n{second}",
        f"{second} too",
        item,
        "short",
    ]
    work.write("docs", make_corpus(spark, texts))
    work.write("items", table(spark, "item_id long, text string", [(1, item)]))
    work.run("drop-repetitive --docs @docs --output @varied --min-words 5")
    work.run("drop-repeated-lines --docs @varied --output @fresh --min-words 10")
    work.run("drop-near-duplicates --docs @fresh --output @unique")
    work.run("decontaminate --docs @unique --benchmark @items --output @clean")
    work.run("redact-personal-data --docs @clean --output @redacted")
    assert work.read("redacted").columns == work.read("docs").columns
    expected = [(0, f"{first} [email]\n{passage}"), (1, second)]
    assert collect_sorted_rows(work.read("redacted"), "doc_id", "text") == expected


def test_similar_pairs_writes_pairs_and_members(spark, work):
    work.write("docs", make_corpus(spark, ["a b c", "A B C", "a b c d", "x"]))
    work.run("similar-pairs --docs @docs --output @join --shingle-words 1 --percent 70")
    assert collect_sorted_rows(work.read("join/pairs")) == [(0, 2, 0.75)]
    assert collect_sorted_rows(work.read("join/members")) == [
        (0, 3, 0),
        (1, 3, 0),
        (2, 4, 2),
        (3, 1, 3),
    ]


def test_saved_secret_filter_redacts_only_secrets(spark, work):
    rng = random.Random(31)
    value = "q7Zx9LmP2vRt8KwB4nHs"
    texts = [f'é password = "{value}" here', f'checksum = "{value}"', None]
    work.write(
        "docs", make_corpus(spark, texts).selectExpr("*", "'deploy/app.env' AS file")
    )
    work.write(
        "findings", table(spark, FINDINGS_SCHEMA, [finding(rng) for _ in range(300)])
    )
    work.run("find-secret-candidates --docs @docs --output @candidates")
    assert collect_sorted_rows(work.read("candidates"), "doc_id", "value") == [
        (0, value),
        (1, value),
    ]
    work.run("train-secret-filter --docs @docs --findings @findings --model @model")
    work.run(
        "redact-secrets --docs @docs --model @model --path-column file --output @redacted"
    )
    expected = ['é password = "[secret]" here', *texts[1:]]
    assert collect_sorted_rows(work.read("redacted"), "doc_id", "text") == list(
        enumerate(expected)
    )
    assert work.read("redacted").columns == work.read("docs").columns


@pytest.mark.parametrize("labelled", [0, 150])
def test_saved_toxicity_classifier_learns_from_labels(spark, work, labelled):
    rng = random.Random(32)
    texts = [random_text(rng, 20) + " snorgwaffle" * 2 * (i % 2) for i in range(200)]
    work.write("docs", make_corpus(spark, texts))
    work.write(
        "labels", table(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(labelled)])
    )
    work.run("train-toxicity --docs @docs --labels @labels --model @model")
    work.run("score-toxicity --docs @docs --model @model --output @scores")
    flagged_ids = [
        doc_id
        for doc_id, score in collect_sorted_rows(work.read("scores"))
        if score > 0.5
    ]
    assert flagged_ids == (list(range(1, 200, 2)) if labelled else [])


@pytest.mark.parametrize("order", [0, 6])
def test_saved_language_model_scores_match_in_memory_model(spark, work, order):
    docs = make_corpus(spark, [random_text(random.Random(33), 50), "é", None])
    work.write("docs", docs)
    work.run(f"train-language-model --docs @docs --model @model --order {order}")
    work.run("score-language --docs @docs --model @model --output @scores")
    assert collect_sorted_rows(work.read("scores")) == collect_sorted_rows(
        score_documents(docs, train_ppm(docs, order))
    )


def test_packs_writes_and_reads_token_ids(spark, work):
    texts = ["one two three", "four"]
    first_ids, second_ids = encode_texts(TOKEN_FILE_TOKENIZER, texts)
    options = f"--docs @docs --tokenizer {resolve_tokenizer_path(TOKEN_FILE_TOKENIZER)} --end-id 2"
    work.write("docs", make_corpus(spark, texts))
    work.run(f"pack {options} --window 8 --pad-id 1 --output @packed")
    assert [unpack_token_ids(row.ids) for row in work.read("packed").collect()] == [
        [*first_ids, *second_ids, 1, 1]
    ]
    work.run(f"write-tokens {options} --output @tokens")
    work.run(
        "read-tokens --folder @tokens --first-doc-id 1 --last-doc-id 9 --report @read"
    )
    assert [
        (row.start, unpack_token_ids(row.ids)) for row in work.read("read").collect()
    ] == [(4, second_ids)]
