"""Test each corpus pipeline stage on documents it should keep or drop."""

import random

import corpus_pipeline
from opsflow.storage import materialize
from tests.llm.support import make_corpus, random_text
from tests.support import collect_sorted_rows, table


def write_benchmark(spark, directory, items: list) -> None:
    table(spark, "item_id long, text string", items).write.parquet(
        f"{directory}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(20)
    first, second, passage, item = (
        random_text(rng, n_words) for n_words in (300, 200, 60, 20)
    )
    texts = {
        "clean": f"{first}\n{passage}",
        "shares a passage": f"{passage}\n{second}",
        "very long": random_text(rng, 30_000),
        "contaminated": f"{random_text(rng, 100)} {item}",
        "near copy": f"{first} changed\n{passage} changed",
        "exact copy": f"{first}\n{passage}",
        "repetitive": f"{item} " * 9,
        "null": None,
        "empty": "",
    }
    write_benchmark(spark, tmp_path, [(1, item)])
    docs = make_corpus(spark, list(texts.values())).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    columns = docs.columns
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, (6, 5, 4, 3), strict=True):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns and collect_sorted_rows(docs, "doc_id") == [
            (i,) for i in range(expected_count)
        ]
    assert collect_sorted_rows(docs.filter("doc_id = 1"), "text", "n_chars") == [
        (second, len(second))
    ]
    token_counts_df = (
        packing_stage(spark, docs, str(tmp_path))
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [
        n_tokens == n_packed
        for _, n_tokens, n_packed in collect_sorted_rows(token_counts_df)
    ] == [True] * 3


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
