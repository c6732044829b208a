"""Vectorized word splitting for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from opsflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    `data` holds the UTF-8 texts, each followed by a newline, and `text_offsets` holds their start
    offsets. Word `i` is `data[starts[i]:ends[i]]`, or `vocabulary[codes[i]]`. Text `t` contains the
    words from `offsets[t]` (inclusive) to `offsets[t + 1]` (exclusive).
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.BinaryArray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def frequencies(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word that is stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def spaced_places(self, padding: int) -> np.ndarray:
        """Return each word's position in a sequence with `padding` empty slots after every text."""
        return np.arange(len(self.codes)) + padding * offsets_to_segment_ids(
            self.offsets
        )


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `members`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[np.frombuffer(members, np.uint8)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    fold_case: bool = True,
) -> Words:
    """Split texts on `separators`, which must include newline. `fold_case` lowercases ASCII only."""
    encoded = encode_utf8(texts)
    data = b"\n".join([*encoded, b""])
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    in_word = ~byte_membership_mask(data, separators)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    word_bytes = (data.lower() if fold_case else data).translate(None, separators)
    words = to_binary_array(
        lengths_to_offsets(ends - starts), np.frombuffer(word_bytes, np.uint8)
    )
    dict_encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    codes = dict_encoded.indices.to_numpy()
    return Words(
        data, text_offsets, starts, ends, offsets, codes, dict_encoded.dictionary
    )
