"""Test that encoding via the distinct-word table matches SentencePiece's IDs and decoded text."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from reviewpulse.llm import queries, sentence_pieces
from reviewpulse.llm.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_documents,
)
from reviewpulse.llm.vocabularies import vocabulary_path
from tests.llm.support import make_documents_df, edge_case_rows, sorted_reprs
from tests.support import evaluate, final_plan, collect_tuples, rows


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel.load(vocabulary_path(queries.SENTENCEPIECE_MODEL))


@pytest.mark.parametrize("block_bytes", [60, 2**20], ids=["many blocks", "few blocks"])
def test_edge_cases_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab é▁  \n", k=rng.randrange(40))) for _ in range(150)
    ]
    records = [
        *edge_case_rows(),
        *enumerate(random_texts, 100),
        (99, "a" + " " * 37 + "b"),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, records), model, block_bytes=block_bytes
    )
    expected = [
        (n, model.processor.encode(text or "", add_eos=True)) for n, text in records
    ]
    assert sorted_reprs(
        collect_tuples(encoded_df.withColumn("text", decode_ids("ids", model)))
    ) == sorted_reprs(
        (doc_id, ids, model.processor.decode(ids)) for doc_id, ids in expected
    )


def test_encode_and_decode_handle_empty_and_null_input(spark, model):
    assert rows(encode_documents(make_documents_df(spark, []), model)) == []
    assert rows(
        encode_documents(make_documents_df(spark, [(1, None)]), model, add_end=False)
    ) == [(1, [])]
    assert evaluate(
        spark, lambda ids: decode_ids(ids, model), [None, []], "array<int>"
    ) == ["", ""]


def test_only_words_and_their_ids_are_shuffled(spark, model):
    plan = final_plan(
        encode_documents(make_documents_df(spark, [(1, "to be or not to be")]), model)
    )
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_word_shared_across_blocks_is_segmented_once(model, monkeypatch):
    segmented_words = []
    segment = SentencePieceModel.segment

    def segment_spy(self, words):
        segmented_words.extend(words.to_pylist())
        return segment(self, words)

    monkeypatch.setattr(SentencePieceModel, "segment", segment_spy)
    words_by_block = [[" to", " be"], [" be", " or"], [" to"]]
    words = [
        sentence_pieces._compress_words(pa.array(block)) for block in words_by_block
    ]
    requests = pa.table({"block": [0, 1, 2], "bucket": [0] * 3, "words": words})
    sentence_pieces._encode_requests(model, requests)
    assert segmented_words == [" to", " be", " or"]


def test_query_digests_match_sentencepiece(spark, model, sample_dir, sample_texts):
    def compute_digests(text: str) -> tuple:
        ids = model.processor.encode(text, add_eos=True)
        outputs = (" ".join(map(str, ids)), model.processor.decode(ids))
        return len(ids), *(sha256(output.encode()).hexdigest() for output in outputs)

    expected = sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    )
    assert rows(queries.sentencepiece_round_trip(spark, sample_dir)) == expected
