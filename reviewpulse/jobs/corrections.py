"""Data corrections: roll back ingested files and reprocess quarantined reviews."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.maintenance import deduplicate_archive
from reviewpulse.jobs.scoring import insert_facts
from reviewpulse.jobs.summaries import rebuild_summaries, update_summaries
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.batches import ARRIVAL_ORDER, with_event_time
from reviewpulse.operators.merge import prune_by_keys, new_rows
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.skew import skew_safe_join
from reviewpulse.operators.summaries import BY_PRODUCT
from reviewpulse.operators.validation import is_valid, violations
from reviewpulse.schemas import FACTS, REJECTED_REVIEWS
from reviewpulse.sources.scratch import materialize
from reviewpulse.sources.store import Store

INSERTED = "inserted"
DUPLICATE = "duplicate"
REFUSED = "refused"

# Free text is still usable when truncated, but truncating an ID or code changes its meaning.
_TRUNCATE_IF_TOO_LONG = ("product_name", "category", "review_text")
_NULL_IF_TOO_LONG = ("user_id", "country")


def roll_back_files(store: Store, file_names: DataFrame) -> DataFrame:
    """Roll back the files listed in ``batch_file``, as if they had never been ingested.

    Each removed fact is replaced by the earliest remaining archived copy of that review, if any.
    Returns the removed facts. Safe to retry after a failure.
    """
    files = materialize(file_names.select("batch_file").distinct())

    def filter_to_files(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, files, ["batch_file"], "left_semi")

    def exclude_files(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, files, ["batch_file"], "left_anti")

    def apply_rollback(facts: DataFrame) -> DataFrame:
        removed_keys = filter_to_files(facts).select(*FACTS.key)
        candidates = prune_by_keys(store.archive.read(), removed_keys, FACTS.key)
        replacements = deduplicate_archive(
            candidates.join(removed_keys, list(FACTS.key), "left_semi")
        )
        return exclude_files(facts).unionByName(replacements.drop("n_copies"))

    removed_facts = filter_to_files(store.facts.read())
    store.archive.withdraw(files)
    if not removed_facts.isEmpty():
        store.facts.rewrite(apply_rollback)
    run_concurrently(
        store.spark,
        lambda: store.quarantine(REJECTED_REVIEWS).rewrite(exclude_files),
        lambda: rebuild_summaries(store),
    )
    return removed_facts


def reprocess_quarantined_reviews(
    store: Store, scorer: Scorer, processed_at: datetime | None = None
) -> DataFrame:
    """Repair quarantined reviews that have an ID and a rating; insert those that pass validation.

    A missing product name is filled from the product's latest fact. Text over its length limit is
    truncated after scoring, and a user ID or country over its limit is set to null. Rows that are
    still invalid stay quarantined with their original values and the remaining violations.
    Returns the repaired rows with their ``outcome``.
    """
    quarantine = store.quarantine(REJECTED_REVIEWS)
    facts = store.facts.read()
    repairable = quarantine.read().where(is_valid()).withColumn("held", F.struct("*"))
    repaired = materialize(
        _repair_reviews(scorer.clean_and_score(with_event_time(repairable)), facts)
        .withColumn("processed_at", F.lit(processed_at or datetime.now(UTC)))
        .withColumns(
            {"violations": violations(FACTS), "row_no": F.monotonically_increasing_id()}
        )
    )
    passes_validation = F.col("violations") == ""
    new_facts = materialize(
        new_rows(facts, repaired.where(passes_validation), FACTS.key, ARRIVAL_ORDER)
    )
    insert_facts(store, new_facts, ARRIVAL_ORDER)
    updated_record = (
        F.col("held").withField("violations", F.col("violations")).alias("held")
    )
    rejected = (
        repaired.where(~passes_validation).select(updated_record).select("held.*")
    )
    original_rows = repaired.select("held.*")
    run_concurrently(
        store.spark,
        lambda: quarantine.rewrite(
            lambda existing: existing.exceptAll(original_rows).union(rejected)
        ),
        lambda: update_summaries(store),
    )
    new_row_flags = new_facts.select("row_no", F.lit(True).alias("is_new"))
    outcome = (
        F.when(~passes_validation, REFUSED)
        .when(F.col("is_new"), INSERTED)
        .otherwise(DUPLICATE)
    )
    return repaired.join(new_row_flags, "row_no", "left").select(
        "batch_file", outcome.alias("outcome"), *FACTS.columns
    )


def _repair_reviews(scored: DataFrame, facts: DataFrame) -> DataFrame:
    max_lengths = {field.name: field.max_length for field in FACTS.fields}
    missing_name_ids = (
        scored.where(F.isnull("product_name")).select("product_id").distinct()
    )
    products = BY_PRODUCT.of(prune_by_keys(facts, missing_name_ids, ["product_id"]))
    name_lookup = products.select(
        "product_id", F.col("product_name").alias("known_name")
    )
    enriched = skew_safe_join(scored, name_lookup, ["product_id"], "left").withColumns(
        {
            "product_name": F.coalesce("product_name", "known_name"),
            "review_text": F.col("review_text_clean"),
        }
    )
    truncated = {
        name: F.substring(name, 1, max_lengths[name]) for name in _TRUNCATE_IF_TOO_LONG
    }
    nullified = {
        name: F.when(F.length(name) <= max_lengths[name], F.col(name))
        for name in _NULL_IF_TOO_LONG
    }
    return enriched.withColumns(truncated | nullified).withColumn(
        "review_text_clean", F.col("review_text")
    )
