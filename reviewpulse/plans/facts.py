"""Plans for loading, replaying and repairing the fact table, its archive and the error log."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.functions.names import archive_key
from reviewpulse.jobs import errors, loading, maintenance, runs
from reviewpulse.jobs.scoring import score_files
from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.operators.messages import split_by_verdict, with_verdict
from reviewpulse.operators.scoring import Scorer
from reviewpulse.plans.workspace import EXPORT_NAME_BY_TABLE, Workspace
from reviewpulse.reports.agreement import label_changes
from reviewpulse.schemas import ERROR_LOG, FACTS, TableSpec
from reviewpulse.sources.store import SERVED_TABLES, Store

# Replayed rows get a fixed processing time to keep the plan's result deterministic.
REPLAY_CLOCK = datetime(2026, 5, 1, tzinfo=UTC)


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the serving tables, load their exports, and show that initialization is idempotent."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store

    def load_export(spec: TableSpec) -> int:
        initial_count = store.table(spec).read().count()
        store.table(spec).append(workspace.read(EXPORT_NAME_BY_TABLE[spec]))
        return initial_count

    def describe_table(spec: TableSpec, rows_at_creation: int) -> DataFrame:
        df = store.table(spec).read()
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(rows_at_creation).cast("long").alias("rows_at_creation"),
            F.count("*").alias("rows_after_restart"),
        )

    store.create()
    initial_counts = run_concurrently(
        spark, *(partial(load_export, spec) for spec in SERVED_TABLES)
    )
    store.create()
    return reduce(DataFrame.union, map(describe_table, SERVED_TABLES, initial_counts))


def score_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed file as of its landing time and return the fact table."""
    workspace = Workspace(spark, data_dir)
    return score_all_landed(workspace, workspace.scorer).read_facts()


def score_batches_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score like ``score_landed_batches``, but skip any file that contains a rejected review."""
    workspace = Workspace(spark, data_dir)
    return score_all_landed(workspace, workspace.scorer, strict=True).read_facts()


def insert_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after loading the parsed batches; each review's first write wins."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store_with(FACTS)
    loading.load_reviews(store, workspace.spread("raw_reviews"))
    return store.facts.read().select(
        "review_id", "product_id", "rating", "event_ts", "processed_at", "batch_file"
    )


def insert_batches_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each parsed batch all-or-nothing and return its status and row counts."""
    workspace = Workspace(spark, data_dir)
    return loading.load_batches_strictly(
        workspace.store_with(FACTS), workspace.spread("raw_reviews")
    )


def run_requested_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every run request and return the run log."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store_with(FACTS)
    runs.run_requests(
        store,
        workspace.filled_landing(),
        workspace.read("run_requests"),
        workspace.scorer,
    )
    return store.runs.read()


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the automatic requests, replay every file, and return the reviews each pass inserted."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store_with(FACTS)
    landing = workspace.filled_landing()
    files = workspace.upload_log()
    initial_version = store.facts.version()
    auto_requests = workspace.read("run_requests").where(F.col("origin") == "auto")
    runs.run_requests(store, landing, auto_requests, workspace.scorer)
    pre_replay_version = store.facts.version()
    if not files.isEmpty():
        runs.replay_files(store, landing, files, workspace.scorer, REPLAY_CLOCK)
    columns = ("review_id", "batch_file", "rating", "sentiment_score", "processed_at")
    auto_facts = store.facts.appended(initial_version.number, until=pre_replay_version)
    replayed_facts = store.facts.appended(pre_replay_version.number)
    return auto_facts.selectExpr(*columns, "false AS from_replay").union(
        replayed_facts.selectExpr(*columns, "true AS from_replay")
    )


def archive_scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the requested runs' archive, keeping each batch's latest copy per day."""
    archived = _archived_store(Workspace(spark, data_dir)).archive.read()
    key_columns = ["run_date", "batch_file"]
    return archived.select(
        *key_columns,
        archive_key(*key_columns).alias("archive_key"),
        *archived.drop(*key_columns).columns,
    )


def rebuild_facts_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the archive alone, with each review's archived copy count."""
    store = _archived_store(Workspace(spark, data_dir))
    return maintenance.rebuild_facts(store).select(*FACTS.columns, "n_copies")


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all stored reviews with the current lexicon and return the old and new results."""
    workspace = Workspace(spark, data_dir)
    return label_changes(
        maintenance.rescore_facts(workspace.store_with(FACTS), workspace.scorer)
    )


def record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rejected messages and requests with no matching landed file, and return the error log."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store_with(ERROR_LOG)
    _, rejected = split_by_verdict(with_verdict(workspace.read("review_messages")))
    requests = runs.with_run_status(
        workspace.read("run_requests"), workspace.upload_log()
    )
    errors.record_failures(
        store, errors.message_failures(rejected).union(runs.request_failures(requests))
    )
    return store.errors.read()


def score_all_landed(
    workspace: Workspace, scorer: Scorer, strict: bool = False
) -> Store:
    """Seed a store with the exported facts, then score every landed file as of its landing time."""
    store = workspace.store_with(FACTS)
    files = workspace.upload_log()
    if not files.isEmpty():
        score_files(
            store, workspace.filled_landing(), files, scorer, F.col("landed_at"), strict
        )
    return store


def _archived_store(workspace: Workspace) -> Store:
    """Backfill the archive, automatic runs first so that manual reruns overwrite their copies."""
    landing = workspace.filled_landing()
    requests = workspace.read("run_requests")
    is_automatic = F.col("origin") == "auto"
    for origin_filter in (is_automatic, ~is_automatic):
        runs.backfill_archive(
            workspace.store.archive,
            landing,
            requests.where(origin_filter),
            workspace.scorer,
        )
    return workspace.store
