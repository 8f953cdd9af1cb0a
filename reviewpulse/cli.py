"""Score product reviews and keep their summaries."""

from __future__ import annotations

import argparse
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.jobs import (
    corrections,
    lexicons,
    maintenance,
    publishing,
    runs,
    scoring,
    summaries,
)
from reviewpulse.jobs.tasks import RetryPolicy
from reviewpulse.operators.messages import BATCH_MESSAGES
from reviewpulse.operators.scoring import Scorer
from reviewpulse.reports import dashboard, intake
from reviewpulse.session import build_session, create_local_df
from reviewpulse.sources import queue
from reviewpulse.sources.database import Database
from reviewpulse.sources.landing import MAX_FILES_PER_INCREMENT, Landing
from reviewpulse.sources.lexicon import read_upload
from reviewpulse.sources.object_archive import ObjectArchive
from reviewpulse.sources.store import Store
from reviewpulse.streaming.archiving import land_and_archive
from reviewpulse.streaming.ingest import ingest
from reviewpulse.streaming.job import TRIGGER_SECONDS, StreamJob
from reviewpulse.streaming.scoring import full_flow, watch_landing
from reviewpulse.streaming.triggers import ingest_and_run

PASSWORD_VARIABLE = "REVIEWPULSE_DB_PASSWORD"


@dataclass(frozen=True)
class Invocation:
    """Command context: the parsed CLI options and the resources built from them."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def lexicon(self) -> DataFrame:
        return lexicons.current_lexicon(self.store)

    @property
    def scorer(self) -> Scorer:
        return Scorer(self.lexicon)

    @property
    def messages(self) -> DataFrame:
        if self.options.kafka:
            return queue.read_kafka_messages(self.spark, *self.options.kafka)
        return queue.read_folder_messages(self.spark, self.options.messages)

    def serve(self, job: StreamJob) -> None:
        """Run a streaming job once over the available data, or until SIGINT or SIGTERM."""
        if self.options.once:
            job.drain()
            job.finish()
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        job.run_until(stop_event, self.options.every)


def _cmd_init(call: Invocation) -> None:
    """Create the store's tables, leaving existing ones untouched."""
    call.store.create()


def _cmd_ingest(call: Invocation) -> None:
    """Land queue messages as JSON Lines files, and if asked start a logged run for each."""
    options = call.options
    build_job = partial(ingest_and_run, scorer=call.scorer) if options.run else ingest
    locations = (options.checkpoint, call.landing, call.store)
    call.serve(build_job(call.messages, *locations, max_lines=options.max_lines))


def _cmd_archive(call: Invocation) -> None:
    """Land queue messages and archive their scored reviews, both on object storage."""
    options = call.options
    landing = Landing(call.spark, options.landing, renames=False)
    locations = (
        options.checkpoint,
        landing,
        ObjectArchive(call.spark, options.archive),
        call.store,
    )
    call.serve(
        land_and_archive(call.messages, *locations, call.scorer, options.max_lines)
    )


def _cmd_watch(call: Invocation) -> None:
    """Score and store each new landed file, keeping the summaries current."""
    checkpoint = call.options.checkpoint
    max_files = call.options.max_files
    call.serve(
        watch_landing(
            call.landing, checkpoint, call.store, call.scorer, None, max_files
        )
    )


def _cmd_flow(call: Invocation) -> None:
    """Run the whole flow, from queue messages to summaries."""
    checkpoint = call.options.checkpoint
    max_lines = call.options.max_lines
    job = full_flow(
        call.messages, checkpoint, call.landing, call.store, call.scorer, max_lines
    )
    call.serve(job)


def _cmd_score(call: Invocation) -> None:
    """Score and store the named files, without touching the summaries."""
    files = call.options.files
    strict = call.options.strict
    scoring.score_files(call.store, call.landing, files, call.scorer, strict=strict)


def _cmd_run(call: Invocation) -> None:
    """Score and store one file, then update the summaries, retrying each step once."""
    retry_policy = RetryPolicy(pause_seconds=call.options.retry_pause)
    runs.run_file(
        call.store, call.landing, call.options.file, call.scorer, retry_policy
    )


def _cmd_replay(call: Invocation) -> None:
    """Process the named files again and update the summaries."""
    runs.replay_files(call.store, call.landing, call.options.files, call.scorer)


def _cmd_refresh(call: Invocation) -> None:
    """Recompute the summaries from all facts."""
    summaries.refresh_summaries(
        call.store, keep_product_names=call.options.keep_product_names
    )


def _cmd_files(call: Invocation) -> None:
    """List the landing folder."""
    files_df = intake.with_name_parts(call.landing.listing())
    print(f"{files_df.count()} files")
    files_df.orderBy("batch_file", ascending=False).show(
        call.options.rows, truncate=False
    )


def _cmd_preview(call: Invocation) -> None:
    """Show the row count, schema and first rows of the named files."""
    print(intake.preview(call.landing.read_files(call.options.files)))


def _cmd_dashboard(call: Invocation) -> None:
    """Print the dashboard's panels."""
    store = call.store
    products_df = store.products.read()
    feed_df = dashboard.recent_feed(store.facts.read())
    panels = {
        "Key figures": dashboard.kpis(products_df, feed_df),
        "Most reviewed products": dashboard.top_products(products_df),
        "Labels of the most reviewed products": dashboard.label_breakdown(products_df),
        "Labels in the recent feed": dashboard.feed_labels(feed_df),
        "By hour and category": dashboard.timeline(store.hours.read()),
        "By country": dashboard.ranked_countries(
            store.countries.read(), call.options.rows
        ),
        "Recent reviews": dashboard.feed_display(feed_df),
    }
    for title, panel_df in panels.items():
        print(title)
        panel_df.show(call.options.rows, truncate=False)


def _cmd_publish(call: Invocation) -> None:
    """Copy the summaries, and the facts if asked, to a relational database."""
    credentials = {
        "user": call.options.user,
        "password": os.environ.get(PASSWORD_VARIABLE),
    }
    database = Database(
        call.spark, call.options.url, {k: v for k, v in credentials.items() if v}
    )
    publishing.publish_summaries(call.store, database)
    if call.options.facts_since is not None:
        published_version = publishing.publish_facts(
            call.store, database, call.options.facts_since
        )
        print(f"facts published up to version {published_version}")


def _cmd_load_lexicon(call: Invocation) -> None:
    """Merge a file of tab-separated tokens and weights into the store's lexicon."""
    lexicons.import_lexicon_upload(
        call.store, read_upload(call.spark, call.options.file), call.lexicon
    )


def _cmd_learn_lexicon(call: Invocation) -> None:
    """Learn word weights from the ratings of the stored facts, for adopt-lexicon."""
    lexicons.learn_lexicon(call.store, call.store.read_facts())


def _cmd_adopt_lexicon(call: Invocation) -> None:
    """Add the learned words to the store's lexicon, which later runs score with."""
    learned_weights_df = call.store.learned_lexicon.read()
    if learned_weights_df.isEmpty():
        raise SystemExit(
            "error: no weights have been learned; run learn-lexicon on enough facts"
        )
    lexicons.merge_learned_weights(call.store, learned_weights_df, call.lexicon)


def _cmd_withdraw(call: Invocation) -> None:
    """Take the named files out of the facts, the archive and the summaries."""
    files_df = create_local_df(
        call.spark, [(name,) for name in call.options.files], "batch_file string"
    )
    print(
        f"{corrections.roll_back_files(call.store, files_df).count()} facts withdrawn"
    )


def _cmd_readmit(call: Invocation) -> None:
    """Repair quarantined reviews and store those that then pass."""
    corrections.reprocess_quarantined_reviews(call.store, call.scorer).groupBy(
        "outcome"
    ).count().show()


def _cmd_rescore(call: Invocation) -> None:
    """Rescore all facts with the current lexicon and update the summaries."""
    maintenance.rescore_facts(call.store, call.scorer)
    summaries.update_summaries(call.store)


def _cmd_rebuild(call: Invocation) -> None:
    """Restore a lost fact table from the archive and update the summaries."""
    maintenance.rebuild_facts(call.store, call.options.force)
    summaries.update_summaries(call.store)


def _cmd_compact(call: Invocation) -> None:
    """Merge the small files of the facts, the archive and the logs."""
    maintenance.compact_store(call.store)


_OPTIONS = {
    "--store": {"required": True, "help": "root folder of the store"},
    "--landing": {"required": True, "help": "folder of JSON Lines files"},
    "--archive": {"required": True, "help": "address of the archive on object storage"},
    "files": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "names as the files command lists them",
    },
    "file": {"metavar": "FILE"},
    "--checkpoint": {"required": True, "help": "folder for this stream's progress"},
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--every": {"type": float, "default": TRIGGER_SECONDS, "metavar": "SECONDS"},
    "--max-lines": {
        "type": int,
        "default": BATCH_MESSAGES,
        "help": "lines per landed file",
    },
    "--max-files": {
        "type": int,
        "default": MAX_FILES_PER_INCREMENT,
        "help": "files per increment",
    },
    "--run": {"action": "store_true", "help": "score each file once it has landed"},
    "--force": {"action": "store_true", "help": "even if the fact table has rows"},
    "--strict": {
        "action": "store_true",
        "help": "one refused review fails its whole file",
    },
    "--retry-pause": {
        "type": float,
        "default": RetryPolicy.pause_seconds,
        "metavar": "SECONDS",
    },
    "--keep-product-names": {"action": "store_true", "help": "update only the figures"},
    "--rows": {"type": int, "default": 15, "help": "rows to print"},
    "--url": {"required": True, "help": "JDBC address"},
    "--user": {
        "help": f"database user, whose password is read from ${PASSWORD_VARIABLE}"
    },
    "--facts-since": {
        "type": int,
        "metavar": "VERSION",
        "help": "0 publishes all facts",
    },
}
_STREAM_OPTIONS = ("--store", "--landing", "--checkpoint", "--once", "--every")
_COMMANDS: dict[str, tuple[Callable[[Invocation], None], tuple[str, ...]]] = {
    "init": (_cmd_init, ("--store",)),
    "ingest": (_cmd_ingest, (*_STREAM_OPTIONS, "--max-lines", "--run")),
    "archive": (_cmd_archive, (*_STREAM_OPTIONS, "--archive", "--max-lines")),
    "watch": (_cmd_watch, (*_STREAM_OPTIONS, "--max-files")),
    "flow": (_cmd_flow, (*_STREAM_OPTIONS, "--max-lines")),
    "score": (_cmd_score, ("--store", "--landing", "--strict", "files")),
    "run": (_cmd_run, ("--store", "--landing", "--retry-pause", "file")),
    "replay": (_cmd_replay, ("--store", "--landing", "files")),
    "refresh": (_cmd_refresh, ("--store", "--keep-product-names")),
    "files": (_cmd_files, ("--landing", "--rows")),
    "preview": (_cmd_preview, ("--landing", "files")),
    "dashboard": (_cmd_dashboard, ("--store", "--rows")),
    "publish": (_cmd_publish, ("--store", "--url", "--user", "--facts-since")),
    "load-lexicon": (_cmd_load_lexicon, ("--store", "file")),
    "learn-lexicon": (_cmd_learn_lexicon, ("--store",)),
    "adopt-lexicon": (_cmd_adopt_lexicon, ("--store",)),
    "withdraw": (_cmd_withdraw, ("--store", "files")),
    "readmit": (_cmd_readmit, ("--store",)),
    "rescore": (_cmd_rescore, ("--store",)),
    "rebuild": (_cmd_rebuild, ("--store", "--force")),
    "compact": (_cmd_compact, ("--store",)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if action in (_cmd_ingest, _cmd_archive, _cmd_flow):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--messages", help="folder of messages in Parquet files"
            )
            source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Arguments are validated before Spark is started."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(Invocation(spark or build_session(), options))
    except (FileNotFoundError, maintenance.UnsafeRebuildError) as error:
        raise SystemExit(f"error: {error}") from error
