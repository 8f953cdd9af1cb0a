"""Test the vectorised text helpers against regular expressions and the tokenizers library."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewpulse.llm.batches import coalesce_batches, split_batches, rebatch_by_group
from reviewpulse.llm.byte_pairs import BytePairTokenizer
from reviewpulse.llm.minhash import MinHash
from reviewpulse.llm.queries import BYTE_PAIR_MODEL
from reviewpulse.llm.vocabularies import vocabulary_path
from reviewpulse.llm.words import split_words
from tests.llm.support import prose, get_shingles

TEXT_FRAGMENTS = [
    *"aB'sé1.,数🙂  \t\n\x0b\x1c\u0085\u00a0\u2003\u3000",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def to_sliced_array(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@hypothesis_settings
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(to_sliced_array(texts))
    actual = [words.distinct.take(codes).to_pylist() for codes in words.codes]
    assert actual == [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]


@hypothesis_settings
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    sizes = MinHash(shingle_words=2).shingle_sets(to_sliced_array(texts)).sizes
    assert sizes.tolist() == [len(get_shingles(text, 2)) for text in texts]


@hypothesis_settings
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(byte_pairs, library_ids, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": to_sliced_array(texts)}
    )
    actual = [row.tolist() for _, ids in byte_pairs.encode([batch], 7) for row in ids]
    assert actual == [library_ids(text) + [7] for text in texts]


def test_word_cache_size_is_bounded(library_ids, monkeypatch):
    monkeypatch.setattr("reviewpulse.llm.byte_pairs._REMEMBERED_BYTES", 3000)
    tokenizer = BytePairTokenizer.load(vocabulary_path(BYTE_PAIR_MODEL))
    rng = random.Random(0)
    for text in (prose(rng, 30) for _ in range(20)):
        ((_, ids),) = tokenizer.encode(
            [pa.record_batch({"doc_id": [1], "text": [text]})], 7
        )
        assert ids.values.tolist() == library_ids(text) + [7]
        assert tokenizer.remembered["table"].nbytes <= 3000


def test_rejects_tokenizer_with_normaliser():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(vocabulary_path("word_bpe_49k.json"))


def test_batch_size_is_bounded_without_splitting_long_rows():
    batch = pa.record_batch({"text": ["a" * 40, "b" * 40, "c" * 500, "", "d"]})
    assert [part.num_rows for part in split_batches([batch], "text", 100)] == [2, 1, 2]
    assert [
        part.num_rows for part in coalesce_batches([batch, batch[3:]], "text", 100)
    ] == [2, 1, 4]


def test_groups_spanning_batches_are_merged():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3, 4], [5])
    ]
    groups = [
        group.tolist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1, 1], [2, 2, 2], [3], [4], [5]]
