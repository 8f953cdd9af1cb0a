"""The aggregation job: keep the three summary tables in sync with the fact table.

Each summary has a state table of running totals, tagged with the last processed fact table
version. An update therefore reads only newly appended facts and rewrites only the affected
partitions (product buckets and weeks). Each write is idempotent, so an update can resume
after a crash.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.derived import IncrementalAggregate, version_marker
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.merge import upsert
from reviewpulse.operators.summaries import (
    BY_HOUR,
    BY_PRODUCT,
    PRODUCT_METRICS,
    SUMMARIES,
    Summary,
)
from reviewpulse.operators.validation import violations
from reviewpulse.schemas import VIOLATIONS
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Table

log = logging.getLogger(__name__)

# Merges existing rows with newly computed ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def refresh_summaries(
    store: Store,
    summaries: Sequence[Summary] = SUMMARIES,
    keep_product_names: bool = False,
) -> None:
    """Recompute summaries and their totals from all facts, ignoring saved incremental state.

    With ``keep_product_names``, existing products keep their stored name and category.
    Nothing is written if the fact table is empty.
    """
    if store.facts.read().isEmpty():
        log.warning("the fact table is empty, so there is nothing to summarise")
        return
    merge_fns = {summary: _get_default_merge(summary) for summary in summaries}
    if keep_product_names and BY_PRODUCT in merge_fns:
        merge_fns[BY_PRODUCT] = partial(
            upsert, keys=BY_PRODUCT.spec.key, update=PRODUCT_METRICS
        )
    _recompute(store, merge_fns)


def rebuild_summaries(store: Store) -> None:
    """Recompute and overwrite all summaries, dropping rows with no matching facts."""
    _recompute(store, dict.fromkeys(SUMMARIES, _overwrite))


def update_summaries(store: Store) -> None:
    """Update all summaries incrementally, reading only unprocessed facts."""
    facts_version = store.facts.version()

    def update_summary(summary: Summary) -> None:
        totals = _get_totals_aggregate(store, summary)
        totals.update(facts_version)
        if not totals.table.is_empty():
            _publish(
                store,
                summary,
                totals.table,
                _get_default_merge(summary),
                changes_only=True,
            )

    run_concurrently(
        store.spark, *(partial(update_summary, summary) for summary in SUMMARIES)
    )


def quarantined_groups(store: Store, summary: Summary) -> Table:
    """Return the table of groups that violate a summary's constraints, such as a null country."""
    return store.quarantine(summary.spec.plus(VIOLATIONS))


def _get_totals_aggregate(store: Store, summary: Summary) -> IncrementalAggregate:
    partition_spec = store.table(summary.spec).slicing
    return IncrementalAggregate(
        store, summary.spec.name, summary.totals, summary.merge, partition_spec
    )


def _overwrite(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return fresh


def _get_default_merge(summary: Summary) -> MergeFunction:
    """Return overwrite for the hourly summary, otherwise upsert, which keeps keys without facts."""
    return _overwrite if summary is BY_HOUR else partial(upsert, keys=summary.spec.key)


def _recompute(store: Store, merge_fns: Mapping[Summary, MergeFunction]) -> None:
    facts_version = store.facts.version()

    def recompute_summary(summary: Summary) -> None:
        totals = _get_totals_aggregate(store, summary)
        totals.recompute(facts_version)
        _publish(store, summary, totals.table, merge_fns[summary], changes_only=False)

    run_concurrently(
        store.spark, *(partial(recompute_summary, summary) for summary in merge_fns)
    )


def _publish(
    store: Store,
    summary: Summary,
    totals: Table,
    merge_fn: MergeFunction,
    changes_only: bool,
) -> None:
    """Merge metrics into the summary table; with ``changes_only``, only for changed partitions."""
    version = totals.version()

    def write(table: Table, merge_fn: MergeFunction, predicate: Column) -> None:
        last_processed = table.version().last_increments.get(version.table_id, 0)
        partitions = (
            totals.slices_changed(last_processed, version) if changes_only else None
        )

        def merge_metrics(stored: DataFrame) -> DataFrame:
            metrics = summary.figures(totals.read_slices(version, partitions))
            validated = metrics.withColumn(VIOLATIONS.name, violations(summary.spec))
            return merge_fn(stored, validated.where(predicate))

        table.rewrite(
            merge_metrics, version_marker(version) if changes_only else None, partitions
        )

    passes_validation = F.col(VIOLATIONS.name) == ""
    steps = [partial(write, store.table(summary.spec), merge_fn, passes_validation)]
    # The fact table already enforces the product summary's constraints.
    if summary is not BY_PRODUCT:
        steps.append(
            partial(
                write,
                quarantined_groups(store, summary),
                _overwrite,
                ~passes_validation,
            )
        )
    run_concurrently(store.spark, *steps)
