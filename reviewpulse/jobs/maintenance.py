"""Table maintenance. Rewrites are atomic: readers see the old table until the new one is complete.

After the facts are rescored or rebuilt, the next ``update_summaries`` recomputes its totals.
Both jobs write extra audit columns to the fact table, which other readers ignore.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.dedup import first_per_key
from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import (
    DOUBLE,
    FACTS,
    LONG,
    REJECTED_REVIEWS,
    REJECTED_MESSAGES,
    FACTS_WITH_LINEAGE,
    Field,
)
from reviewpulse.sources.files import repartition_for_parallelism
from reviewpulse.sources.store import Store
from reviewpulse.sources.table import Increment, OvertakenError

INCREMENTS_PER_MERGE = 64

_RESCORED_SCHEMA = FACTS_WITH_LINEAGE.plus(
    Field("old_score", DOUBLE), Field("old_label")
)
_REBUILT_SCHEMA = FACTS_WITH_LINEAGE.plus(Field("n_copies", LONG))


class UnsafeRebuildError(RuntimeError):
    """Raised when a rebuild could lose data. Directly loaded or imported facts are not archived."""


def rescore_facts(store: Store, scorer: Scorer) -> DataFrame:
    """Recompute each stored review's score and label with ``scorer``, changing nothing else.

    Returns the written facts with their ``old_score`` and ``old_label``.
    """
    table = store.table(_RESCORED_SCHEMA)
    audit_columns = {
        "old_score": F.col("sentiment_score"),
        "old_label": F.col("sentiment_label"),
    }
    table.rewrite(
        lambda facts: scorer.clean_and_score(
            repartition_for_parallelism(facts).withColumns(audit_columns)
        )
    )
    return table.read()


def rebuild_facts(store: Store, force: bool = False) -> DataFrame:
    """Rebuild the fact table from the archive. Overwriting a non-empty table requires ``force``.

    Returns the written facts with ``n_copies``, the number of archived copies of each review.
    """

    def restore_from_archive(existing: DataFrame) -> DataFrame:
        if not (force or existing.isEmpty()):
            raise UnsafeRebuildError(
                "the fact table has rows, which the archive may lack"
            )
        return deduplicate_archive(store.archive.read())

    table = store.table(_REBUILT_SCHEMA)
    table.rewrite(restore_from_archive)
    return table.read()


def deduplicate_archive(archived: DataFrame) -> DataFrame:
    """Return the earliest archived copy of each review as a fact row, with ``n_copies``."""
    reviews = archived.withColumnRenamed("review_text_clean", "review_text").drop(
        "run_date"
    )
    n_copies = F.count("*").alias("n_copies")
    deduplicated = first_per_key(
        reviews, FACTS.key, ["processed_at", "batch_file"], n_copies
    )
    return deduplicated.withColumn("run_id", F.lit(None).cast("string"))


def compact_store(store: Store) -> None:
    """Compact the small files left by incremental writes. Safe to run while streams are active."""
    store.archive.compact()
    compact_append_tables(store)


def compact_append_tables(store: Store) -> None:
    """Compact the fact, log and quarantine tables, whose parts every micro-batch has to list."""
    quarantines = map(store.quarantine, (REJECTED_REVIEWS, REJECTED_MESSAGES))
    for table in (store.facts, store.errors, store.runs, store.uploads, *quarantines):
        with suppress(OvertakenError):
            table.merge_small_parts()


def compact_if_due(store: Store, increment: Increment) -> None:
    """Compact every ``INCREMENTS_PER_MERGE`` micro-batches to limit each table's part count."""
    if (increment.number + 1) % INCREMENTS_PER_MERGE == 0:
        compact_append_tables(store)
