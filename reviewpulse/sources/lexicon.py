"""Readers for user-supplied TSV lexicons and the bundled starter lexicon."""

from __future__ import annotations

from decimal import Decimal
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators.ranking import rank_all
from reviewpulse.schemas import LEXICON
from reviewpulse.session import create_local_df
from reviewpulse.sources.files import escape_glob


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line_no`` (1-based) and ``line`` columns."""
    lines_df = spark.read.text(escape_glob(path)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
    )
    numbered_df = rank_all(lines_df, ["block", "place_in_block"])
    return numbered_df.select(F.col("rank_no").alias("line_no"), "line")


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Load a small English and Spanish sentiment lexicon for use until a full one is loaded."""
    text = (
        resources.files(__package__).joinpath("starter_lexicon.tsv").read_text("utf-8")
    )
    groups = (
        line.split("\t") for line in text.splitlines() if not line.startswith("#")
    )
    entries = [
        (token, kind, Decimal(weight))
        for kind, weight, words in groups
        for token in words.split()
    ]
    return create_local_df(spark, entries, LEXICON.schema)
