"""Execution context for a plan: input tables plus a fresh store and landing folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from reviewpulse import schemas
from reviewpulse.operators.scoring import Scorer
from reviewpulse.sources.datasets import Dataset
from reviewpulse.sources.files import Folder
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.scratch import create_scratch_folder
from reviewpulse.sources.store import Store

# Maps each stored table to the export that holds its existing rows.
EXPORT_NAME_BY_TABLE = {
    schemas.FACTS: "stored_reviews",
    schemas.PRODUCT_SUMMARY: "stale_product_summary",
    schemas.HOURLY_SUMMARY: "stale_hourly_summary",
    schemas.COUNTRY_SUMMARY: "stale_country_summary",
    schemas.ERROR_LOG: "job_errors",
}


class Workspace(Dataset):
    """A dataset with a writable scratch folder. Components are initialised lazily."""

    @cached_property
    def folder(self) -> Folder:
        return create_scratch_folder(self.spark, "workspace")

    @property
    def checkpoint(self) -> str:
        return self.folder / "checkpoint"

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.folder / "store")

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer(self.read("sentiment_lexicon"))

    @cached_property
    def landing(self) -> Landing:
        landing = Landing(self.spark, self.folder / "landing")
        landing.folder.create()
        return landing

    def filled_landing(self) -> Landing:
        """Write each row of ``landed_files`` as a file and return the landing folder."""
        self.landing.write(self.read("landed_files"))
        return self.landing

    def upload_log(self) -> DataFrame:
        """Return the landing timestamp of each file."""
        return self.read("landed_files").select("batch_file", "landed_at")

    def store_with(self, *tables: schemas.TableSpec) -> Store:
        """Return the store with ``tables`` seeded from their exports, without copying rows."""
        for spec in tables:
            self.store.table(spec).adopt(self.path(EXPORT_NAME_BY_TABLE[spec]))
        return self.store
