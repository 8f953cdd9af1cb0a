"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewpulse.llm.batches import Batches, coalesce_batches
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets, iter_row_spans
from reviewpulse.llm.words import (
    SPACE,
    split_into_chunks,
    dictionary_encode_chunks,
    text_bytes,
)

_TEXT_BYTES_PER_BATCH = 16 * 2**20
_WORDS_PER_CALL = 256
_WORDS_PER_PART = 2**19
# A worker resets its cache of words and token ids once it exceeds this size.
_REMEMBERED_BYTES = 48 * 2**20
_EMPTY_WORD_TABLE = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.int32())}
).empty_table()
_TRAILING_PUNCTUATION = ".,"


@dataclass(frozen=True)
class BytePairTokenizer:
    """A tokenizer and the byte length of each token, indexed by token id."""

    tokenizer: Tokenizer
    widths: np.ndarray
    # The word cache is part of the broadcast value, so it persists across tasks on a worker.
    remembered: dict[str, pa.Table] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        """Load a tokenizer, raising ``ValueError`` if it cannot encode text word by word.

        As in ``tokenizers``, a special token's string in the text is encoded as that token.
        """
        tokenizer = Tokenizer.from_file(path)
        if not _splits_at_words(json.loads(tokenizer.to_str())):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        widths = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            widths[token_id] = len(token)
        for token_id, added in tokenizer.get_added_tokens_decoder().items():
            widths[token_id] = len(added.content.encode())
        return cls(tokenizer, widths)

    def encode(
        self, batches: Batches, eos_id: int
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield ``doc_id`` values and token ids in row order, appending ``eos_id`` to each row."""
        for rows in coalesce_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, codes = dictionary_encode_chunks(
                [_split_into_words(chunk) for chunk in rows["text"].chunks]
            )
            ids_by_word = self._ids_of(words)
            doc_ids = rows["doc_id"].combine_chunks()
            for span in iter_row_spans(codes.offsets, _WORDS_PER_PART):
                yield doc_ids[span], codes.part(span).expanded(ids_by_word).appended(
                    eos_id
                )

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        """Return token ids for distinct words, encoding only those not in this worker's cache."""
        cache = self.remembered.pop("table", _EMPTY_WORD_TABLE)
        positions = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), positions, assume_unique=True)
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        cached_ids = RaggedArray.of_arrow(
            cache["ids"].filter(positions >= 0).combine_chunks()
        )
        ids = RaggedArray.stack([cached_ids, new_ids]).take(
            np.argsort(np.append(positions[positions >= 0], misses))
        )
        new_cache = pa.concat_tables(
            [cache, pa.table({"word": new_words, "ids": new_ids.to_arrow()})]
        )
        if new_cache.nbytes > _REMEMBERED_BYTES:
            new_cache = pa.table({"word": words, "ids": ids.to_arrow()})
        self.remembered["table"] = new_cache
        return ids

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode concatenated words in chunks, recovering word boundaries from token widths."""
        data = text_bytes(words)
        starts = data.offsets[:-1]
        is_chunk_start = np.zeros(len(data.values), bool)
        is_chunk_start[starts] = ~_word_starts(data.values)[starts]
        is_chunk_start[starts[::_WORDS_PER_CALL]] = True
        chunks = split_into_chunks(
            RaggedArray(data.values, data.offsets[[0, -1]]), is_chunk_start
        ).values
        encoded = (
            self.tokenizer.encode(chunk.as_py(), add_special_tokens=False)
            for chunk in chunks
        )
        ids = RaggedArray.stack(
            [RaggedArray.of_lists([encoding.ids]) for encoding in encoded]
        ).values
        return RaggedArray(
            ids, np.searchsorted(sizes_to_offsets(self.widths[ids]), data.offsets)
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries that no token can span.

    A boundary is a space after a visible character, or a period or comma after a-z. In UTF-8,
    all non-ASCII whitespace begins with the byte C2, E1, E2 or E3.
    """
    spaces = np.flatnonzero(data == SPACE)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_start = np.zeros(len(data), bool)
    is_start[spaces] = (
        (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    for char in _TRAILING_PUNCTUATION:
        positions = np.flatnonzero(data == ord(char))
        prev1 = data.take(positions - 1, mode="clip")
        is_start[positions] = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    return is_start


def _split_into_words(texts: pa.Array) -> pa.ListArray:
    data = text_bytes(texts)
    return split_into_chunks(data, _word_starts(data.values))


def _splits_at_words(spec: dict) -> bool:
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        required.items() <= (spec["pre_tokenizer"] or {}).items()
        and not any(spec[step] for step in ("normalizer", "truncation", "padding"))
        and not spec["model"].get("dropout")
        and not any(
            {" ", *_TRAILING_PUNCTUATION} & set(added["content"])
            or added["lstrip"]
            or added["rstrip"]
            for added in spec["added_tokens"]
        )
    )
