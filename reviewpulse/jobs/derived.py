"""Mergeable aggregates of the fact table, updated incrementally from appended rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from reviewpulse.sources.layout import PartitionSpec
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment, Table, Version


def version_marker(version: Version) -> Increment:
    """Return a marker recording that a derived table is up to date with this source version."""
    return Increment(version.table_id, version.number)


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate of all facts, persisted in the store under ``name``.

    Tracks the last processed fact table version, so each fact is counted exactly once across
    failures and retries. If ``slicing`` is set, only partitions with new facts are rewritten.
    """

    store: Store
    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    slicing: PartitionSpec | None = None

    @cached_property
    def table(self) -> Table:
        schema = self.aggregate(self.store.facts.read(Version())).schema
        return self.store.state(self.name, schema, self.slicing)

    def recompute(self, facts_version: Version) -> None:
        """Recompute the aggregate from all facts at the given version."""
        self._save(
            self.table.version(),
            self.aggregate(self.store.facts.read(facts_version)),
            facts_version,
        )

    def update(self, facts_version: Version) -> None:
        """Merge in unprocessed facts, or recompute in full if the fact table was rewritten."""
        base_version = self.table.version()
        last_processed = base_version.last_increments.get(facts_version.table_id, 0)
        if last_processed >= facts_version.number:
            return
        new_facts = (
            self.store.facts.appended(since=last_processed, until=facts_version)
            if last_processed
            else None
        )
        if new_facts is None:
            self._save(
                base_version,
                self.aggregate(self.store.facts.read(facts_version)),
                facts_version,
            )
            return
        updates = self.aggregate(new_facts)
        partitions = self.table.slices_of(updates)
        self._save(
            base_version,
            self.merge(self.table.read_slices(base_version, partitions), updates),
            facts_version,
            partitions,
        )

    def _save(
        self,
        base_version: Version,
        df: DataFrame,
        facts_version: Version,
        partitions: set[str] | None = None,
    ) -> None:
        try:
            self.table.succeed(
                base_version, df, version_marker(facts_version), partitions
            )
        except FileExistsError:
            # A concurrent run committed first; retry from the version it processed.
            self.update(facts_version)
