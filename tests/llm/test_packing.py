"""Test bin completion against exhaustive search and packed sequences against source documents."""

import random
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from pyspark.sql import functions as F

from reviewpulse.llm import queries
from reviewpulse.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from reviewpulse.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from reviewpulse.session import create_local_df
from tests.llm.support import (
    token_checksum,
    make_documents_df,
    edge_case_rows,
    sorted_reprs,
)
from tests.support import rows


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimising (bin count, last bin load) for every subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        prev_states = (
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, used + s) if used + s <= capacity else (n + 1, s)
                for n, used, s in prev_states
            )
        )
    return best[-1][0]


def reference_chunks(doc_id, ids: list[int], capacity: int) -> list[tuple]:
    ends = sorted(range(len(ids), 0, -capacity))
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, n, start, end - start, ids[start:end]) for n, (start, end) in spans
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, *span in rows(packed_df, "sequence_id", "offset", "length"):
        sequences[sequence_id].append(span)
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_small_problems_are_solved_optimally():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 31, 100])
        max_size = rng.choice([capacity // 2, capacity // 2, capacity])
        sizes = [
            rng.randint(capacity // 6, max_size) for _ in range(rng.randint(1, 11))
        ]
        bins = pack_bins(sizes, capacity)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= capacity
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved


def test_bin_completion_beats_best_fit_on_large_problem():
    rng = random.Random(2)
    sizes = [rng.randint(200, 500) for _ in range(6000)]
    incumbent = best_fit_decreasing(sizes, 1024)
    lower_bound = bin_count_lower_bound(sizes, 1024)
    bins = pack_bins(sizes, 1024)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1024
    assert len(bins) - lower_bound < (len(incumbent) - lower_bound) / 2
    assert pack_bins(sizes, 1024, steps_per_item=0) == incumbent


@pytest.mark.parametrize("records", [[], edge_case_rows()], ids=["no rows", "odd rows"])
def test_sequences_contain_every_chunk_at_its_offset(
    spark, byte_pairs, library_ids, records
):
    chunks_df = chunk_documents(
        make_documents_df(spark, records), byte_pairs, end_id=2, capacity=47
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"offset": F.lit("old"), "row": F.lit("extra")}), 47
    )
    expected = [reference_chunks(n, library_ids(text) + [2], 47) for n, text in records]
    assert sorted_reprs(rows(packed_df, *chunks_df.columns)) == sorted_reprs(
        chain(*expected)
    )
    assert packed_df.columns == [*chunks_df.columns, "row", "sequence_id", "offset"]
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert validate_and_count_sequences(packed_df, 47) == len(sequences)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids


def test_splitting_into_subproblems_adds_few_sequences(spark, many_partitions):
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(4000)]
    records = [(n, 0, length) for n, length in enumerate(lengths)]
    chunks_df = create_local_df(spark, records, "doc_id long, piece int, length long")
    packed_df = pack_pieces(chunks_df, 100, pieces_per_problem=500)
    assert (
        validate_and_count_sequences(packed_df, 100)
        <= bin_count_lower_bound(lengths, 100) + 8
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = create_local_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(chunks_df, 10)


def test_query_packs_all_documents_no_worse_than_best_fit(
    spark, library_ids, sample_dir, sample_texts
):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = sorted(
        (*chunk, token_checksum(ids))
        for doc_id, text in sample_texts.items()
        for *chunk, ids in reference_chunks(doc_id, library_ids(text) + [2], 1024)
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    lengths = [chunk[3] for chunk in expected]
    assert validate_and_count_sequences(packed_df, 1024) <= len(
        best_fit_decreasing(lengths, 1024)
    )
