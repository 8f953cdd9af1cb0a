"""Test lossless round trips for rANS blocks and token files. All corruption is simulated."""

import random
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reviewpulse.llm import queries
from reviewpulse.llm.rans import CorruptBlockError, FrequencyTable
from reviewpulse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    token_checksum,
    make_documents_df,
    edge_case_rows,
    prose,
    sorted_reprs,
)
from tests.support import rows


def skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000, 1_300_001])
def test_blocks_round_trip(count):
    for ids in (skewed_ids(count), np.full(count, 3)):
        table = FrequencyTable.of_counts(np.bincount(ids, minlength=5))
        assert np.array_equal(table.decode(table.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy():
    ids = skewed_ids(1_000_000)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert len(FrequencyTable.of_counts(counts).encode(ids)) < 1.03 * entropy_bytes


def test_range_is_decoded_from_nearest_checkpoint(monkeypatch):
    ids = skewed_ids(1_300_001)
    table = FrequencyTable.of_counts(np.bincount(ids))
    block = table.encode(ids)
    decode_calls = []
    decode_segment = FrequencyTable._decode_segment
    monkeypatch.setattr(
        FrequencyTable,
        "_decode_segment",
        lambda *args: decode_calls.append(decode_segment(*args)),
    )
    assert np.array_equal(table.decode(block, 700_000, 700_100), ids[700_000:700_100])
    assert len(decode_calls) == 1


def test_detects_corruption_and_mismatched_frequency_tables():
    ids = skewed_ids(3000)
    table = FrequencyTable.of_counts(np.bincount(ids))
    block = table.encode(ids)
    bit_flipped_blocks = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in (0, 9, 40, 900)
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError, match="checksum"):
            table.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        FrequencyTable.of_counts(np.bincount(ids) + 1).decode(block)
    with pytest.raises(ValueError, match="no slot"):
        FrequencyTable.of_counts(np.array([5, 0, 1])).encode(np.array([0, 1]))


def test_edge_case_rows_are_stored_in_order(
    spark, many_partitions, tmp_path, byte_pairs, library_ids
):
    rng = random.Random(1)
    path = tmp_path / "odd [name]"
    records = [*edge_case_rows(), *((n * 10**15, prose(rng, 20)) for n in range(1, 60))]
    write_token_files(
        make_documents_df(spark, records), str(path), byte_pairs, end_id=0
    )
    starts, doc_ids, ids = zip(
        *rows(read_token_files(spark, str(path)), "start", "doc_id", "ids")
    )
    assert sorted_reprs(zip(doc_ids, ids)) == sorted_reprs(
        (n, library_ids(t) + [0]) for n, t in records
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == [0, *accumulate(map(len, ids[:-1]))]

    files = [
        pq.ParquetFile(file).read() for file in sorted(path.glob("blocks/*/*.parquet"))
    ]
    stored_doc_ids = [
        n for file in files for block in file["doc_ids"].to_pylist() for n in block
    ]
    assert len(files) > 1 and stored_doc_ids == list(doc_ids)

    token_stream = list(chain(*ids))
    parts = rows(read_token_range(spark, str(path), 17, len(token_stream) - 300))
    assert (
        parts[0][0] == 17
        and [n for _, part in parts for n in part] == token_stream[17:-300]
    )


def test_empty_corpus_is_readable_and_not_overwritten(spark, tmp_path, byte_pairs):
    write_token_files(make_documents_df(spark, []), str(tmp_path), byte_pairs, end_id=0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), byte_pairs, end_id=0
        )
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_query_matches_reference_tokenizer(
    spark, library_ids, sample_dir, sample_texts
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = library_ids(text) + [0]
        expected.append((doc_id, start, len(ids), token_checksum(ids)))
        start += len(ids)
    assert rows(queries.token_file_round_trip(spark, sample_dir)) == expected
