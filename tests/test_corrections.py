"""Test that file rollback and quarantine reprocessing are idempotent and keep tables consistent."""

from reviewpulse.jobs import runs
from reviewpulse.jobs.corrections import reprocess_quarantined_reviews, roll_back_files
from reviewpulse.schemas import REJECTED_REVIEWS
from reviewpulse.session import create_local_df
from tests import example
from tests.support import utc_timestamp, write_landing_file, make_review, rows


def test_file_rollback_reverts_all_changes(spark, store, landing, landing_dir, scorer):
    bad_reviews = [
        make_review("r1", rating=2),
        make_review("r9", product_id="X9", country="PT"),
        make_review(None),
    ]
    write_landing_file(landing_dir, "mistake", bad_reviews)
    runs.replay_files(store, landing, ["mistake"], scorer, utc_timestamp("12:00"))
    example.land_first_batch(landing_dir)
    example.land_second_batch(landing_dir)
    runs.replay_files(
        store, landing, ["1.jsonl", "2.jsonl"], scorer, example.FIRST_CLOCK
    )
    files_df = create_local_df(spark, [("mistake",)], "batch_file string")
    for expected_ids in ([("r1",), ("r9",)], []):
        assert rows(roll_back_files(store, files_df), "review_id") == expected_ids
        example.assert_complete(store)


def test_repaired_reviews_are_inserted_once_and_removed_from_quarantine(
    store, landing, landing_dir, scorer
):
    reviews = [
        make_review("r1"),
        make_review("r2", product_name=None, country="ESP"),
        make_review("r3", product_id="X9", product_name=None, country="ESP"),
        make_review("r4", rating=0),
    ]
    write_landing_file(landing_dir, "a", reviews)
    runs.replay_files(store, landing, ["a"], scorer)
    for expected_outcomes in (
        [("r2", "inserted"), ("r3", "refused")],
        [("r3", "refused")],
    ):
        assert (
            rows(reprocess_quarantined_reviews(store, scorer), "review_id", "outcome")
            == expected_outcomes
        )
    assert rows(
        store.quarantine(REJECTED_REVIEWS).read(), "review_id", "country", "violations"
    ) == [
        ("r3", "ESP", "product_name"),
        ("r4", "ES", "rating"),
    ]
    fact_rows = rows(store.facts.read(), "product_name", "country")
    assert fact_rows == [("Kettle", "ES"), ("Kettle", None)]
    assert rows(store.products.read(), "total_reviews") == [(2,)]
