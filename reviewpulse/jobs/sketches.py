"""Incrementally update the daily user sketches from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.derived import IncrementalAggregate
from reviewpulse.reports.estimates import daily_user_sketches, merge_user_sketches
from reviewpulse.sources.layout import by_date
from reviewpulse.sources.store import Store


def update_user_sketches(store: Store) -> DataFrame:
    """Merge the facts stored since the last call into the sketches, and return all sketches."""
    partition_spec = by_date(F.col("run_date"))
    sketches = IncrementalAggregate(
        store, "daily_users", daily_user_sketches, merge_user_sketches, partition_spec
    )
    sketches.update(store.facts.version())
    return sketches.table.read()
