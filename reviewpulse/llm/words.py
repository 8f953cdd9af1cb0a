"""Vectorized tokenization and hashing that avoid creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets

# Lookup tables for ``bytes.translate`` that flag the bytes allowed in a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` holds each text's words as indices into ``distinct``.

    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    distinct: pa.StringArray
    codes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def spread(self, word_values: np.ndarray) -> RaggedArray:
        """Map one value per distinct word to every occurrence of that word."""
        return self.codes.holding(word_values[self.codes.values])


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must be non-null."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets.astype(np.int64) - offsets[0])


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of ``word_bytes``."""
    data = text_bytes(texts)
    is_word_byte = np.frombuffer(data.values.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = _to_string_array(
        data.values[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, data.offsets)
    )
    return Words(encoded.dictionary, codes, starts, ends)


def split_into_chunks(data: RaggedArray, is_boundary: np.ndarray) -> pa.ListArray:
    """Split each text into chunks that start at its first byte and at each boundary byte."""
    is_start = np.append(is_boundary, True)
    is_start[data.offsets] = True
    starts = np.flatnonzero(is_start)
    list_offsets = np.searchsorted(starts, data.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, _to_string_array(data.values, starts))


def dictionary_encode_chunks(
    batches: list[pa.ListArray],
) -> tuple[pa.StringArray, RaggedArray]:
    """Return the distinct chunks in first-seen order, and each text as indices into them."""
    chunks = pa.chunked_array([batch.values for batch in batches])
    encoded = chunks.dictionary_encode().combine_chunks()
    sizes = np.concatenate([batch.value_lengths().to_numpy() for batch in batches])
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), sizes_to_offsets(sizes)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash each word together with up to ``ngram_size - 1`` preceding words in its text."""
    ngrams = hashes
    for _ in range(ngram_size - 1):
        ngrams = hashes.holding(hashes.values + mix_hashes(ngrams.lagged(0).values))
    return ngrams


def lookup(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)
