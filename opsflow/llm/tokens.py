"""Encode batches of text as token ids using a Hugging Face `tokenizers` file."""

import os
import string
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from opsflow.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from opsflow.llm.corpus import BATCH_BYTES, split_batches
from opsflow.llm.words import byte_membership_mask, encode_utf8

# Operators output token ids as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

# The concatenated token ids of several texts, and the start offset of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# These limits keep a lookup under a million distinct chunks, where Arrow's hash table grows 4x.
_REMEMBERED_BYTES = 32 << 20
_LOOKUP_BATCH_SIZE = 18 << 20
_CHUNKS_PER_CALL = 100
_CONTROLS_AND_SPACE = bytes(range(0x21))
_PUNCTUATION = b".,;:!?#$%&*)"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# The leading-space markers used by byte-level and SentencePiece vocabularies.
_SPACE_MARKERS = ("Ġ", "▁")
_PROBE_TEXT = (
    "It's 12,5 km.  Far?\n\n  Él said: no, unquestionably not!\tBye... ok (a*b) c$\n"
)


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that produces the same ids but caches them per distinct text chunk.

    Tokenizers that split text into words never merge a word with trailing whitespace, or a letter
    with trailing punctuation. Texts are split at these boundaries and each chunk's ids are stored
    in a bounded cache. If splitting changes the ids of a probe text, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._cuts_texts = end_id, True
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_DTYPE)
        self._places = np.empty((0, 2), np.int32)

        # Flag end-of-word tokens, or start-of-word tokens if there is no end-of-word suffix.
        vocabulary = self._tokenizer.get_vocab()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKERS)
            )
            for token in vocabulary
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " and ".join(
            ["", *(token.content for token in added_tokens), ""]
        )
        ((ids, _),) = self.encode([pa.array([probe])])
        self._cuts_texts = [ids[:-1].tolist()] == self._run([probe])

    def encode(self, text_batches: Sequence[pa.Array]) -> Iterator[Encoded]:
        """Yield token ids and offsets for each batch, appending the end id to every text."""
        chunk_batches, chunk_offsets = zip(*map(self._cut, text_batches))
        for codes, text_offsets in zip(self._codes(chunk_batches), chunk_offsets):
            starts, lengths = self._places.take(codes, axis=0).T
            offsets = lengths_to_offsets(lengths)[text_offsets]
            ids = np.insert(
                self._ids.take(concat_ranges(starts, lengths)),
                offsets[1:],
                self._end_id,
            )
            yield ids, offsets + np.arange(len(offsets))

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        encoded = encode_utf8(texts)
        data = b"".join(encoded)
        text_offsets = lengths_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            is_boundary[2:-1] = _chunk_boundary_mask(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(offsets, np.frombuffer(data, np.uint8))
        return chunks, np.searchsorted(offsets, text_offsets)

    def _codes(self, chunk_batches: Sequence[pa.BinaryArray]) -> list[np.ndarray]:
        """Return each chunk's cache index, tokenizing and caching any new chunks."""
        while (
            self._chunks.nbytes + self._ids.nbytes + self._places.nbytes
            > _REMEMBERED_BYTES
        ):
            # Evict the newest chunks, since frequent ones tend to be cached early.
            n_retained = len(self._chunks) * 3 // 4
            self._chunks, (starts, lengths) = (
                self._chunks[:n_retained],
                self._places[:n_retained].T,
            )
            self._ids = self._ids[concat_ranges(starts, lengths)]
            self._places = np.column_stack(
                [lengths_to_offsets(lengths)[:-1], lengths]
            ).astype(np.int32)
        n_cached = len(self._chunks)
        dict_encoded = pa.chunked_array(
            [self._chunks, *chunk_batches]
        ).dictionary_encode()
        if len(dict_encoded):
            self._chunks = dict_encoded.chunks[-1].dictionary
            self._learn(
                self._chunks[n_cached:].cast(pa.string()).to_numpy(zero_copy_only=False)
            )
        codes = pa.chunked_array(
            [part.indices for part in dict_encoded.chunks], pa.int32()
        )
        starts = n_cached + lengths_to_offsets([len(batch) for batch in chunk_batches])
        return [
            codes.slice(start, len(batch)).to_numpy()
            for start, batch in zip(starts, chunk_batches)
        ]

    def _learn(self, chunks: np.ndarray) -> None:
        is_word = np.array(
            [chunk[0] == " " and chunk[1:].isalpha() for chunk in chunks], bool
        )
        is_word &= self._cuts_texts
        word_indices = np.flatnonzero(is_word)
        other_indices = np.flatnonzero(~is_word)
        encodings = [
            *map(
                self._encode_together, batched(chunks[word_indices], _CHUNKS_PER_CALL)
            ),
            *map(self._encode_apart, batched(chunks[other_indices], _CHUNKS_PER_CALL)),
        ]
        offsets = lengths_to_offsets(
            np.concatenate(
                [[len(self._ids)], *(np.diff(bounds) for _, bounds in encodings)]
            )
        )
        spans = np.empty((len(chunks), 2), np.int32)
        spans[np.append(word_indices, other_indices)] = np.column_stack(
            [offsets[1:-1], np.diff(offsets[1:])]
        )
        self._places = np.concatenate([self._places, spans])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encodings)])

    def _encode_together(self, words: Sequence[str]) -> Encoded:
        """Encode plain words as one string to halve the cost, then split at word-boundary tokens."""
        ids = np.array(self._run(["".join(words)])[0], ID_DTYPE)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return ids, (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )

    def _encode_apart(self, chunks: Sequence[str]) -> Encoded:
        id_lists = pa.array(self._run(chunks), pa.large_list(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _run(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class BroadcastEncoder:
    """A broadcast tokenizer. Each worker builds one `Encoder` and reuses it across tasks."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, end_id)}
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[pa.RecordBatch, Encoded]]:
        """Split batches by `max_bytes` of `text` and yield each sub-batch with its token ids."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(*worker_state["arguments"])
        for batch in split_batches(batches, max(max_bytes, _LOOKUP_BATCH_SIZE)):
            sub_batches = list(split_batches([batch], max_bytes))
            yield from zip(
                sub_batches,
                worker_state["encoder"].encode(
                    [sub_batch["text"] for sub_batch in sub_batches]
                ),
            )
        # Release unused memory, since this worker may sit idle while other stages' workers run.
        pa.default_memory_pool().release_unused()


def _chunk_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask over `data[2:]` marking the bytes at which a new chunk may start."""
    non_ascii = np.frombuffer(data, np.uint8)[1:-1] >= 0x80
    maybe_unicode_space = (
        non_ascii & byte_membership_mask(data, _UNICODE_SPACE_BYTES)[:-2]
    )
    after_space = (
        byte_membership_mask(data, _CONTROLS_AND_SPACE)[1:-1] | maybe_unicode_space
    )
    after_letter = byte_membership_mask(data, string.ascii_letters.encode())[1:-1]
    at_space = byte_membership_mask(data, b" \n")[2:]
    at_punctuation = byte_membership_mask(data, _PUNCTUATION)[2:]
    return (at_space & ~after_space) | (at_punctuation & after_letter)
