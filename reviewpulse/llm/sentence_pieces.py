"""SentencePiece encoding via a corpus-wide lookup table of distinct words, and decoding.

No piece spans a word and the whitespace markers that follow it, so a text's ids are the
concatenated ids of its marker-prefixed words. Encoding has three steps:

1. Each block of documents is dictionary-encoded into its distinct words and their codes.
2. The words are hash-partitioned into buckets. Each bucket tokenizes its distinct words once,
   however many blocks request them, and emits a response for each block.
3. The responses are joined back to their blocks without shuffling the blocks, and each code is
   replaced by its word's ids.

Words are deduplicated per block, so frequent words do not become hot keys. They are shuffled as one
compressed list per block and bucket, since a row per word would be several times the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewpulse.llm.batches import (
    Batches,
    coalesce_batches,
    select_id_and_text,
    broadcast_model,
)
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets, iter_row_spans
from reviewpulse.llm.staging import stage_bucketed
from reviewpulse.llm.words import (
    SPACE,
    split_into_chunks,
    hash_strings,
    dictionary_encode_chunks,
    text_bytes,
)
from reviewpulse.session import shuffle_partitions

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 24 * 2**20
# A bucket whose compressed requests exceed this size processes them in chunks.
_CHUNK_BYTES = 8 * 2**20
_WORDS_PER_CALL = 2**16

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_words binary, positions binary, buckets binary,"
    " requests array<struct<bucket: int, words: binary>>"
)


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece model. Its marker-prefixed words represent the marker as a space."""

    processor: SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a model, raising ``ValueError`` if it does not support word-by-word encoding."""
        processor = SentencePieceProcessor(model_file=path)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(f"pieces of {path} cross whitespace markers")
        if processor.normalize("a") != f"{WORD_BOUNDARY_MARKER}a":
            raise ValueError(
                f"{path} puts no whitespace marker before a text's first word"
            )
        return cls(processor)

    def marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it before every run of markers."""
        normalized = [
            self.processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        utf8_bytes = text_bytes(pa.array(normalized, pa.string()))
        is_marker = utf8_bytes.values == SPACE
        return split_into_chunks(utf8_bytes, is_marker & ~np.roll(is_marker, 1))

    def segment(self, words: pa.Array) -> RaggedArray:
        """Return each word's ids. Its first marker is stripped, as SentencePiece adds it back."""
        marker_only_ids = [self.processor.piece_to_id(WORD_BOUNDARY_MARKER)]
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            stripped_words = [
                word[1:] for word in words.slice(start, _WORDS_PER_CALL).to_pylist()
            ]
            encoded = self.processor.encode(stripped_words, num_threads=1)
            chunks.append(
                RaggedArray.of_lists([ids or marker_only_ids for ids in encoded])
            )
        return RaggedArray.stack(chunks)


def encode_documents(
    docs: DataFrame,
    model: SentencePieceModel,
    add_end: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row, matching whole-text encoding without sampling.

    A null or empty text produces only the EOS id. Duplicate rows and rows with a null id are
    encoded like any other, and empty input returns an empty DataFrame.
    """
    get_model = broadcast_model(model)
    n_buckets = shuffle_partitions(docs.sparkSession)
    blocks_df = select_id_and_text(docs).mapInArrow(
        partial(_split_into_blocks, get_model, n_buckets, block_bytes), _BLOCK_SCHEMA
    )
    staged_df = stage_bucketed(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    end_id = model.processor.eos_id() if add_end else None

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(requests, "words", _CHUNK_BYTES):
            yield _encode_requests(get_model(), chunk)

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _assemble_documents(block, responses, end_id)

    responses_df = (
        staged_df.select("block", F.inline("requests"))
        .groupBy("bucket")
        .applyInArrow(encode_bucket, "block long, bucket int, sizes binary, ids binary")
    )
    cogrouped = (
        staged_df.drop("requests")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(assemble_block, "doc_id long, ids array<int>")


def decode_ids(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""
    get_model = broadcast_model(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        processor = get_model().processor
        texts = (
            processor.decode(row.tolist()) or ""
            for row in RaggedArray.of_arrow(id_lists)
        )
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(ids)


def _split_into_blocks(
    model: Callable[[], SentencePieceModel],
    n_buckets: int,
    block_bytes: int,
    batches: Batches,
) -> Batches:
    for block in coalesce_batches(batches, "text", block_bytes):
        words, codes = dictionary_encode_chunks(
            [model().marked_words(chunk) for chunk in block["text"].chunks]
        )
        buckets = (hash_strings(words) % np.uint64(n_buckets)).astype(np.int32)
        indices_by_bucket = RaggedArray(
            np.argsort(buckets, kind="stable"), sizes_to_offsets(np.bincount(buckets))
        )
        requests = [
            (bucket, _compress_words(words.take(word_indices)))
            for bucket, word_indices in enumerate(indices_by_bucket)
            if len(word_indices)
        ]
        request_type = pa.struct({"bucket": pa.int32(), "words": pa.binary()})
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "n_words": [_compress_ints(codes.sizes)],
                "positions": [_compress_codes(codes.values)],
                "buckets": [_compress_ints(buckets)],
                "requests": pa.array([requests], pa.list_(request_type)),
            }
        )


def _encode_requests(model: SentencePieceModel, requests: pa.Table) -> pa.RecordBatch:
    distinct_words, request_codes = dictionary_encode_chunks(
        [_decompress_words(words.as_py()) for words in requests["words"]]
    )
    ids_by_word = model.segment(distinct_words)
    responses = map(ids_by_word.take, request_codes)
    sizes, ids = zip(
        *(
            (_compress_ints(response.sizes), _compress_ints(response.values))
            for response in responses
        )
    )
    keys = {name: requests[name].combine_chunks() for name in ("block", "bucket")}
    return pa.record_batch(keys | {"sizes": sizes, "ids": ids})


def _assemble_documents(
    block: pa.Table, responses: pa.Table, end_id: int | None
) -> pa.Table:
    (row,) = block.to_pylist()
    ids_in_bucket_order = RaggedArray.stack(
        [
            RaggedArray(
                _decompress_ints(response["ids"]),
                sizes_to_offsets(_decompress_ints(response["sizes"])),
            )
            for response in responses.sort_by("bucket").to_pylist()
        ]
    )
    ids_by_word = ids_in_bucket_order.take(
        np.argsort(np.argsort(_decompress_ints(row["buckets"]), kind="stable"))
    )
    codes = RaggedArray(
        _decompress_codes(row["positions"]),
        sizes_to_offsets(_decompress_ints(row["n_words"])),
    )
    chunks = (
        codes.part(row_slice).expanded(ids_by_word)
        for row_slice in iter_row_spans(codes.offsets, _WORDS_PER_CALL)
    )
    ids = [
        (chunk if end_id is None else chunk.appended(end_id)).to_arrow()
        for chunk in chunks
    ]
    return pa.table(
        {"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.chunked_array(ids)}
    )


def _compress_words(words: pa.Array) -> bytes:
    """Join and compress words. They never contain the marker character, so it is a safe delimiter."""
    return zstandard.compress(
        WORD_BOUNDARY_MARKER.join(words.to_numpy(zero_copy_only=False)).encode()
    )


def _decompress_words(compressed: bytes) -> pa.ListArray:
    return pa.array(
        [zstandard.decompress(compressed).decode().split(WORD_BOUNDARY_MARKER)]
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle integers before compressing, since their high-order bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.flatten().view("<i4")


def _compress_codes(codes: np.ndarray) -> bytes:
    """Compress dictionary codes. New codes are sequential, so first occurrences are stored as 0."""
    is_new = np.diff(np.maximum.accumulate(codes), prepend=np.int32(-1)) > 0
    return _compress_ints(np.where(is_new, 0, codes + 1))


def _decompress_codes(compressed: bytes) -> np.ndarray:
    codes = _decompress_ints(compressed) - 1
    is_new = codes < 0
    codes[is_new] = np.arange(np.count_nonzero(is_new))
    return codes
