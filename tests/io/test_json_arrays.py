"""Tests for reading JSON arrays in chunks. All inputs, valid or malformed, are synthetic."""

import gzip
import json
import random

import pytest

from opsflow.sources.json_arrays import read_array_chunks
from tests.support import collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1501"}):
        yield


def random_value(rng: random.Random, depth: int = 0) -> object:
    def random_string() -> str:
        return "".join(
            rng.choices(['"', "\\", "},{", *"{}[],:\n é😀"], k=rng.randrange(6))
        )

    kind = rng.randrange(4 if depth < 3 else 2)
    size = rng.randrange(4)
    if kind < 2:
        return rng.choice([random_string(), random_string(), 1.5, None])
    children = [random_value(rng, depth + 1) for _ in range(size)]
    return children if kind == 2 else {random_string(): value for value in children}


def read_chunks_by_file(
    spark, folder, block_bytes: int
) -> dict[str, list[tuple[int, str]]]:
    chunks_df = read_array_chunks(spark, [str(folder)], block_bytes)
    chunks_by_file = {}
    for file, offset, content in collect_sorted_rows(
        chunks_df, "file", "elements_before", "content"
    ):
        chunks_by_file.setdefault(file.rpartition("/")[2], []).append((offset, content))
    return chunks_by_file


@pytest.mark.parametrize("block_bytes", [1, 200])
def test_chunks_preserve_elements_and_order_across_formats(
    spark, tmp_path, block_bytes
):
    rng = random.Random(3)
    elements = [random_value(rng) for _ in range(300)]
    elements[100:100] = [{"longer than a split": '"},{' * 900}, "x" * 4000]
    compact = json.dumps(elements, separators=(",", ":"), ensure_ascii=False).encode()
    files = {
        "compact.json": compact,
        "indented.json": json.dumps(elements, indent=1).replace("\n", "\r\n").encode(),
        "packed.json.gz": gzip.compress(compact),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_by_file = read_chunks_by_file(spark, tmp_path, block_bytes)
    assert chunks_by_file.keys() == files.keys()
    for chunks in chunks_by_file.values():
        parsed = []
        for offset, content in chunks:
            assert offset == len(parsed)
            parsed += json.loads(content)
        assert parsed == elements and len(chunks) > 20


def test_chunking_does_not_mask_malformed_json(spark, tmp_path):
    items = ",".join(['{"a":1}'] * 3)
    malformed = [
        f"[{items}",
        f"[{items},]",
        f"[,{items}]",
        f"[{items},,{items}]",
        f"[{items}{items}]",
    ]
    malformed += [f'[{items},{{"a":"}},{items}]', f"[{items}][{items}]", items]
    for i, text in enumerate(malformed):
        (tmp_path / f"{i}.json").write_text(text)
    chunks_by_file = read_chunks_by_file(spark, tmp_path, block_bytes=1)
    assert len(chunks_by_file) == len(malformed)
    for chunks in chunks_by_file.values():
        with pytest.raises(json.JSONDecodeError):
            for _, content in chunks:
                json.loads(content)
