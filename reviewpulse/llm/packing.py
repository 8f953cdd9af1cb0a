"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.batches import Batches, select_id_and_text, broadcast_model
from reviewpulse.llm.bin_completion import pack_bins
from reviewpulse.llm.byte_pairs import BytePairTokenizer
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets
from reviewpulse.llm.staging import stage
from reviewpulse.operators.ranking import rank_all

PIECES_PER_PROBLEM = 2**15


def chunk_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. It is split only if it
    exceeds ``capacity``, in which case every piece after the first is full length. A null or empty
    text yields one piece containing ``end_id``. Duplicate rows and rows with a null id are
    processed normally.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_tokenizer = broadcast_model(tokenizer)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for doc_ids, token_ids in get_tokenizer().encode(batches, end_id):
            n_splits, remainder = np.divmod(token_ids.sizes - 1, capacity)
            doc_idx = RaggedArray(
                np.repeat(np.arange(len(token_ids)), n_splits + 1),
                sizes_to_offsets(n_splits + 1),
            )
            ends = remainder[doc_idx.values] + 1 + doc_idx.places() * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx.values),
                    "piece": doc_idx.places().astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": RaggedArray(
                        token_ids.values, sizes_to_offsets(lengths)
                    ).to_arrow(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids array<int>"
    return select_id_and_text(docs).mapInArrow(tokenize_and_chunk, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_problem: int = PIECES_PER_PROBLEM
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Pieces are ranked by length, then ``doc_id`` and ``piece``, and
    partitioned round-robin into bin packing subproblems of bounded size. Each subproblem thus has
    the length distribution of the full corpus, and solving them independently adds about one
    sequence each. Only lengths are sent to the solver; the other columns are shuffled once. Empty
    input returns an empty DataFrame.
    """
    row_struct = F.struct("*").alias("row")
    numbered = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "piece",
        "length",
        row_struct,
    )
    staged = stage(numbered)
    is_valid_length = F.col("length").between(1, capacity)
    n_pieces, n_valid = staged.agg(F.count("*"), F.count_if(is_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        return _assign_sequences(group.sort_by("rank_no"), capacity)

    n_problems = max(1, math.ceil(n_pieces / pieces_per_problem))
    problem_id = (F.col("rank_no") % n_problems).cast("int").alias("problem")
    assignments = (
        rank_all(staged.drop("row"), ["length", "doc_id", "piece", "row_no"])
        .select("rank_no", "row_no", "length", problem_id)
        .repartitionById(n_problems, "problem")
        .groupBy("problem")
        .applyInArrow(pack_group, "row_no long, sequence_id long, offset long")
    )
    return staged.join(assignments.hint("shuffle_hash"), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids``, plus its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_sequences(ranked_pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack pieces into sequences, using each first piece's rank as a globally unique sequence id."""
    bins = RaggedArray.of_lists(
        pack_bins(ranked_pieces["length"].to_pylist(), capacity)
    )
    packed_pieces = ranked_pieces.take(
        np.argsort(np.argsort(bins.values, kind="stable"))
    )
    bin_starts = bins.offsets[bins.owners()]
    token_offsets = sizes_to_offsets(bins.values)
    return pa.table(
        {
            "row_no": packed_pieces["row_no"],
            "sequence_id": packed_pieces["rank_no"].take(bin_starts),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
        }
    )
