"""Test that the lookup table is balanced and stable, and shard assignment needs no shuffle."""

from collections import Counter

import pytest

from reviewpulse.llm import queries
from reviewpulse.llm.sharding import (
    TABLE_SIZE,
    _preference_order,
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import make_documents_df, edge_case_rows, sorted_reprs
from tests.support import final_plan, rows


def test_slots_are_assigned_round_robin_in_preference_order():
    names, size = ["a", "b", "c"], 31
    preferences = {name: list(_preference_order(name, size)) for name in names}
    shard_by_slot = {}
    for i in range(size):
        name = names[i % 3]
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    assert build_lookup_table(names[::-1], size) == [
        shard_by_slot[slot] for slot in range(size)
    ]


def test_slot_counts_match_weights_within_one_slot():
    unweighted_counts = Counter(build_lookup_table(make_shard_names(100))).values()
    assert max(unweighted_counts) - min(unweighted_counts) == 1
    weighted_counts = Counter(build_lookup_table({"small": 1, "large": 3}))
    assert weighted_counts["small"] == pytest.approx(TABLE_SIZE / 4, abs=1)


def test_adding_shard_moves_few_slots_between_existing_shards():
    *old_shards, new_shard = make_shard_names(21)
    pairs = zip(
        build_lookup_table(old_shards),
        build_lookup_table([*old_shards, new_shard]),
        strict=True,
    )
    assert (
        sum(after not in (before, new_shard) for before, after in pairs)
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a"], 9), (["a"], 2**31 - 1), ({"a": 0}, 7), (list("abc"), 2)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_does_not_shuffle(spark):
    sharded_df = assign_shards(spark.range(8000), make_shard_names(4), key="id")
    assert "hashpartitioning" not in final_plan(sharded_df)
    assert all(
        1850 < count < 2150 for _, count in rows(sharded_df.groupBy("shard").count())
    )


@pytest.mark.parametrize("records", [[], edge_case_rows()], ids=["no rows", "odd rows"])
def test_rows_are_written_to_shards_by_key(spark, tmp_path, records):
    names = ["007", "a b", "x=y"]
    written_df = write_shards(
        make_documents_df(spark, records), str(tmp_path / "out"), names, table_size=101
    )
    assert sorted_reprs(rows(written_df, "doc_id", "text")) == sorted_reprs(records)
    assignments = set(rows(written_df, "doc_id", "slot", "shard"))
    table = build_lookup_table(names, 101)
    assert len(assignments) == len({doc_id for doc_id, _ in records})
    assert all(table[slot] == shard for _, slot, shard in assignments)


@pytest.mark.parametrize("key", ["slot", "shard"])
def test_shard_key_can_be_an_overwritten_column(spark, key):
    ids_df = spark.range(50)
    names = make_shard_names(4)
    actual_df = assign_shards(
        ids_df.withColumn(key, ids_df.id), names, key, table_size=101
    )
    expected_df = assign_shards(ids_df, names, "id", table_size=101)
    assert rows(actual_df, "id", "slot", "shard") == rows(
        expected_df, "id", "slot", "shard"
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir, sample_texts):
    doc_ids, shards = zip(
        *rows(queries.lookup_table_shards(spark, sample_dir), "doc_id", "shard")
    )
    assert list(doc_ids) == sorted(sample_texts)
    assert set(shards) == set(make_shard_names(queries.N_SHARDS))
