"""Plans that replay historical data through the streaming jobs, restarting each job mid-replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.jobs.runs import run_requests
from reviewpulse.operators.batches import ARRIVAL_ORDER
from reviewpulse.operators.summaries import cast_rating_to_double
from reviewpulse.plans.facts import REPLAY_CLOCK
from reviewpulse.plans.workspace import Workspace
from reviewpulse.reports.intake import with_name_parts
from reviewpulse.schemas import TableSpec
from reviewpulse.sources.landing import MAX_FILES_PER_INCREMENT, Landing
from reviewpulse.sources.object_archive import ObjectArchive
from reviewpulse.streaming import dedup, monitors
from reviewpulse.streaming.archiving import land_and_archive
from reviewpulse.streaming.job import StreamJob
from reviewpulse.streaming.replay import replay, split_into_chunks
from reviewpulse.streaming.scoring import full_flow, watch_landing
from reviewpulse.streaming.triggers import ingest_and_run


def stream_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store files as they land, then return the stored product summary."""
    workspace = Workspace(spark, data_dir)
    job = watch_landing(
        workspace.landing,
        workspace.checkpoint,
        workspace.store,
        workspace.scorer,
        workspace.upload_log(),
    )
    for files in split_into_chunks(
        workspace.read("landed_files"), ARRIVAL_ORDER, MAX_FILES_PER_INCREMENT
    ):
        workspace.landing.write(files)
        job.drain()
    return cast_rating_to_double(workspace.store.products.read())


def messages_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run queued messages through the full pipeline and return the stored hourly summary."""
    workspace = Workspace(spark, data_dir)
    replay(
        workspace.read("review_messages"),
        "received_at",
        lambda stream: full_flow(
            stream,
            workspace.checkpoint,
            workspace.landing,
            workspace.store,
            workspace.scorer,
        ),
    )
    return cast_rating_to_double(workspace.store.hours.read())


def land_and_run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and process messages as batch files, then replay every file and compare row counts."""
    workspace = Workspace(spark, data_dir)
    store = workspace.store
    landing = workspace.landing
    replay(
        workspace.read("review_messages"),
        "received_at",
        lambda stream: ingest_and_run(
            stream, workspace.checkpoint, landing, store, workspace.scorer
        ),
    )
    files = with_name_parts(landing.listing())
    initial_version = store.runs.version()
    replay_requests = files.select(
        F.concat(F.lit("replay-"), "batch_file").alias("run_id"),
        F.col("batch_file").alias("input_file"),
        F.lit(REPLAY_CLOCK).alias("requested_at"),
    )
    if not files.isEmpty():
        landing.require(files)
        run_requests(store, landing, replay_requests, workspace.scorer)
    initial_runs = store.runs.read(initial_version).withColumnRenamed(
        "input_file", "batch_file"
    )
    replay_runs = store.runs.appended(initial_version.number).selectExpr(
        "input_file AS batch_file",
        "rows_read AS replay_rows_read",
        "rows_inserted AS replay_rows_inserted",
    )
    line_counts = (
        landing.read_lines().groupBy("batch_file").agg(F.count("*").alias("n_lines"))
    )
    run_metrics = initial_runs.drop("run_id", "run_status").join(
        replay_runs, "batch_file"
    )
    return (
        files.drop("size_bytes")
        .join(line_counts, "batch_file")
        .join(run_metrics, "batch_file", "left")
    )


def land_and_archive_in_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, score and archive queued messages without file renames, then return the archive."""
    workspace = Workspace(spark, data_dir)
    landing = Landing(spark, workspace.folder / "bucket/landing", renames=False)
    archive = ObjectArchive(spark, workspace.folder / "bucket/archive")

    def build_job(stream: DataFrame) -> StreamJob:
        return land_and_archive(
            stream,
            workspace.checkpoint,
            landing,
            archive,
            workspace.store,
            workspace.scorer,
        )

    replay(workspace.read("review_messages"), "received_at", build_job)
    return archive.read()


def stream_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid arrival of each review, regardless of how late duplicates arrive."""
    workspace = Workspace(spark, data_dir)
    reviews = workspace.read("raw_reviews").select(*dedup.FIRST_ARRIVALS.columns)
    return _streamed(
        workspace, reviews, "landed_at", dedup.first_arrivals, dedup.FIRST_ARRIVALS
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued messages, bytes and validation results per minute."""
    workspace = Workspace(spark, data_dir)
    messages = workspace.read("review_messages")
    return _streamed(
        workspace,
        messages,
        "received_at",
        monitors.ingest_health,
        monitors.INGEST_HEALTH,
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per category, counting late reviews in their event-time hour."""
    workspace = Workspace(spark, data_dir)
    return cast_rating_to_double(
        _streamed_facts(workspace, monitors.hourly_sentiment, monitors.LIVE_HOURS)
    )


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each category."""
    return _streamed_facts(
        Workspace(spark, data_dir), monitors.live_kpis, monitors.LIVE_KPIS
    )


def stream_negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour sliding windows in which a product had a burst of negative reviews."""
    workspace = Workspace(spark, data_dir)
    return _streamed_facts(
        workspace, monitors.negative_bursts, monitors.NEGATIVE_BURSTS
    )


def _streamed_facts(
    workspace: Workspace, build_job: Callable[..., StreamJob], output: TableSpec
) -> DataFrame:
    facts = workspace.read("stored_reviews").drop(
        "product_name", "user_id", "review_text", "country"
    )
    return _streamed(workspace, facts, "processed_at", build_job, output)


def _streamed(
    workspace: Workspace,
    df: DataFrame,
    time_column: str,
    build_job: Callable[..., StreamJob],
    output: TableSpec,
) -> DataFrame:
    replay(
        df,
        time_column,
        lambda stream: build_job(stream, workspace.checkpoint, workspace.store),
    )
    return workspace.store.table(output).read()
