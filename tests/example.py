"""Two synthetic batches and the expected store contents, computed by hand."""

from reviewpulse.operators.summaries import cast_rating_to_double
from reviewpulse.schemas import REJECTED_REVIEWS
from tests.support import utc_timestamp, write_landing_file, make_review, rows

_RACKET = {
    "product_id": "X2",
    "product_name": "Racket",
    "category": "Sport",
    "country": "FR",
}

FIRST_BATCH = [
    make_review("r1"),
    make_review("r1"),
    make_review("r2", rating=1, review_text="BAD", timestamp="2026-05-01T10:59:59Z"),
    make_review(
        "r3",
        rating=3,
        review_text="ok",
        timestamp="2026-05-01T13:00:00+02:00",
        **_RACKET
    ),
    make_review("r4", rating=6, **_RACKET),
    make_review(None, rating=4, **_RACKET),
]
SECOND_BATCH = [
    make_review("r1", rating=1, review_text="awful", timestamp="2026-05-01T09:00:00Z"),
    make_review(
        "r5",
        rating=4,
        review_text="very good",
        country="FR",
        timestamp="2026-05-01T10:30:00Z",
    ),
]
FIRST_CLOCK = utc_timestamp("13:00:00")
SECOND_CLOCK = utc_timestamp("13:00:10")


def land_first_batch(landing_dir) -> None:
    write_landing_file(landing_dir, "1.jsonl", FIRST_BATCH, "13:00:00")


def land_second_batch(landing_dir) -> None:
    write_landing_file(landing_dir, "2.jsonl", SECOND_BATCH, "13:00:10")


def assert_complete(store) -> None:
    assert rows(store.facts.read(), "review_id", "review_text", "sentiment_score") == [
        ("r1", "good", 0.4588),
        ("r2", "bad", -0.5423),
        ("r3", "ok", 0.0258),
        ("r5", "very good", 0.5095),
    ]
    assert rows(cast_rating_to_double(store.products.read()).drop("last_updated")) == [
        ("X1", "Kettle", "Home", 3, 3.33, 0.142, 2, 0, 1),
        ("X2", "Racket", "Sport", 1, 3.0, 0.0258, 0, 1, 0),
    ]
    assert rows(cast_rating_to_double(store.hours.read())) == [
        (utc_timestamp("10:00"), "Home", 3, 0.142, 3.33),
        (utc_timestamp("11:00"), "Sport", 1, 0.0258, 3.0),
    ]
    assert rows(store.countries.read()) == [("ES", 2, -0.0418), ("FR", 2, 0.2677)]
    assert rows(store.archive.read(), "review_id") == [
        ("r1",),
        ("r1",),
        ("r2",),
        ("r3",),
        ("r5",),
    ]
    rejected_df = store.quarantine(REJECTED_REVIEWS).read()
    assert rows(rejected_df, "review_id", "review_text", "violations") == [
        ("r4", "Good", "rating"),
        (None, "Good", "review_id"),
    ]
