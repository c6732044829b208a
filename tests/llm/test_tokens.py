"""Test tokenization, sequence packing and token files against tokenizing each full text directly."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from opsflow.llm import tokens
from opsflow.llm.grammar import compress
from opsflow.llm.pack_plan import (
    enumerate_exact_fills,
    plan_packing,
    solve_repeat_counts,
)
from opsflow.llm.packing import pack_documents
from opsflow.llm.queries import (
    PACKING_TOKENIZER,
    TOKEN_FILE_TOKENIZER,
    token_file_round_trip,
)
from opsflow.llm.token_files import read_token_files, write_token_files
from opsflow.llm.tokens import ID_DTYPE, Encoder, resolve_tokenizer_path
from tests.llm.support import make_corpus, random_text
from tests.support import collect_sorted_rows, sample_dir, read_sample_rows

TEXT_FRAGMENTS = [
    *"aB1é.,!$)'s \n\t\r\x1c\x85\xa0 　́Σİß😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def make_edge_case_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [random_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(400)]
    return [*texts, None, "", texts[0], random_text(rng, 20_000)]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_DTYPE).tolist()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(10)
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str(), 2)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)
    ]
    for texts in (
        mixed_texts[:3000],
        mixed_texts,
        make_edge_case_texts(10),
        [None],
        ["a"],
        ["", ""],
    ):
        ((ids, offsets),) = encoder.encode([pa.array(texts, pa.string())])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            name, texts
        )


def test_prefix_space_tokenizer_encodes_without_chunking():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKEN_FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ((ids, _),) = Encoder(tokenizer.to_str(), 2).encode([pa.array(["Yes, no.\nMaybe"])])
    assert ids.tolist() == [*tokenizer.encode("Yes, no.\nMaybe").ids, 2]


def test_solver_satisfies_least_squares_optimality_conditions():
    fills = enumerate_exact_fills(16, 3)
    length_counts = np.random.default_rng(11).integers(0, 500, 17)
    assert len(fills) == 30 and set(fills.sum(axis=1)) == {16}

    def count_tokens_by_length(rows: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(row, minlength=17) * np.arange(17) for row in rows]
        )

    selected_fills, repeat_counts = solve_repeat_counts(fills, length_counts)
    residual = length_counts * np.arange(17) - repeat_counts @ count_tokens_by_length(
        selected_fills
    )
    assert (
        repeat_counts.min() >= 0
        and (count_tokens_by_length(fills) @ residual).max() < 1e-3
    )
    assert np.abs(count_tokens_by_length(selected_fills) @ residual).max() < 1e-3


@pytest.mark.parametrize(
    ("window", "typical"), [(4096, 700), (4096, 9), (1000, 300), (7, 2)]
)
def test_packing_plan_fills_windows_without_overflow(window, typical):
    samples = np.random.default_rng(12).lognormal(np.log(typical), 0.8, 30_000)
    lengths = -np.sort(-(samples.astype(int) % window + 1))
    plan = plan_packing(np.bincount(lengths, minlength=window + 1))
    sequence_lengths = np.bincount(plan.sequences_of(np.arange(len(lengths))), lengths)
    assert (
        len(sequence_lengths) == plan.n_sequences
        and 0 < sequence_lengths.min()
        and sequence_lengths.max() <= window
    )
    assert sequence_lengths.mean() > 0.98 * window
    assert plan.n_solved > 0.7 * plan.n_sequences or typical * 100 < window


@pytest.mark.usefixtures("many_partitions")
def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = make_edge_case_texts(13)
    packing = pack_documents(
        make_corpus(spark, texts),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        2,
        window=256,
    )
    sequences = {
        row[0]: row[1:] for row in collect_sorted_rows(packing.sequences(pad_id=7))
    }
    reconstructed = defaultdict(list)
    layout_lengths = defaultdict(dict)
    for doc_id, start, length, _, sequence_id, offset in collect_sorted_rows(
        packing.layout()
    ):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += unpack_token_ids(sequences[sequence_id][0])[
            offset : offset + length
        ]
        layout_lengths[sequence_id][offset] = length
    assert list(reconstructed.values()) == encode_texts(PACKING_TOKENIZER, texts)
    for sequence_id, (ids, segment_lengths) in sequences.items():
        assert layout_lengths[sequence_id] == dict(
            zip(np.cumsum([0, *segment_lengths]), segment_lengths)
        )
        assert unpack_token_ids(ids)[sum(segment_lengths) :] == [7] * (
            256 - sum(segment_lengths)
        )
    assert sum(map(len, reconstructed.values())) > 0.98 * 256 * len(sequences)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([[5], [5] * 9, [70_000, 1], [1, 2, 3] * 5]), min_size=1),
    st.data(),
)
def test_grammar_expands_any_token_range(parts, data):
    ids = np.concatenate(parts).astype(ID_DTYPE)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_grammar_supports_nested_rules_and_ids_over_16_bits():
    assert len(compress(np.full(100_000, 3, ID_DTYPE)).sequence) < 30
    ids = np.tile(np.random.default_rng(14).permutation(60_000), 6).astype(ID_DTYPE)
    grammar = compress(ids)
    assert (
        len(grammar.sequence) < len(ids) / 10
        and (grammar.expand(0, len(ids)) == ids).all()
    )


def test_token_files_support_full_and_range_reads_in_doc_id_order(spark, output):
    texts = make_edge_case_texts(15)
    texts_by_id = {3 * i - 50: text for i, text in reversed([*enumerate(texts)])}
    tokenizer_path = resolve_tokenizer_path(TOKEN_FILE_TOKENIZER)
    write_token_files(
        make_corpus(spark, texts_by_id), output, tokenizer_path, 2, shard_bytes=2000
    )
    ids = encode_texts(TOKEN_FILE_TOKENIZER, texts)
    all_rows = list(
        zip(sorted(texts_by_id), np.cumsum([0, *map(len, ids)]), map(len, ids), ids)
    )
    for bounds, expected in {
        (): all_rows,
        (-45, 10): all_rows[2:21],
        (2, 3): [],
    }.items():
        actual = collect_sorted_rows(read_token_files(spark, output, *bounds))
        assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == expected


def test_sample_corpus_round_trips_through_token_files(spark):
    texts = [
        row["text"] for row in read_sample_rows(sample_dir("sf0.001"), "documents")
    ]
    expected = [
        zlib.crc32(np.array(ids, ID_DTYPE))
        for ids in encode_texts(TOKEN_FILE_TOKENIZER, texts)
    ]
    actual = collect_sorted_rows(
        token_file_round_trip(spark, sample_dir("sf0.001")), "doc_id", "ids_crc32"
    )
    assert actual == list(enumerate(expected))


def test_empty_input_round_trips_through_token_files(spark, output):
    write_token_files(
        make_corpus(spark, []), output, resolve_tokenizer_path(TOKEN_FILE_TOKENIZER), 2
    )
    assert collect_sorted_rows(read_token_files(spark, output)) == []
