"""Validate an uploaded lexicon file and merge it into the scorer's lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.schemas import MAX_WEIGHT, VALENCE, WEIGHT

_PLAIN_NUMBER = r"^-?\d+(\.\d{1,3})?\z"


def parse_upload(lines: DataFrame) -> DataFrame:
    """Add ``token``, ``weight`` and ``problem`` to rows of ``line_no`` and ``line``.

    Each line holds a tab-separated token and weight; extra fields are ignored. ``problem`` is
    the rejection reason, or null for a valid line.
    """
    fields = F.split("line", "\t")
    token = F.lower(F.trim(F.get(fields, 0)))
    raw_weight = F.trim(F.get(fields, 1))
    weight = F.when(raw_weight.rlike(_PLAIN_NUMBER), raw_weight.try_cast(WEIGHT))
    problem = (
        F.when(token == "", "no_token")
        .when(token.startswith("#"), "comment")
        .when(raw_weight.isNull(), "no_weight")
        .when(weight.isNull() | (F.abs(weight) > MAX_WEIGHT), "bad_weight")
    )
    return lines.withColumns({"token": token, "weight": weight, "problem": problem})


def merge_upload(lexicon: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Upsert the valid lines from ``parse_upload`` into the lexicon as valence words.

    Duplicate tokens use their last valid line. Boosters, negators and contrast words are left
    unchanged, since turning one into a valence word would change the score of nearby words.
    """
    valid_by_token = parsed_df.where(F.isnull("problem")).groupBy("token")
    return merge_weights(
        lexicon, valid_by_token.agg(F.max_by("weight", "line_no").alias("weight"))
    )


def merge_weights(lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    """Upsert valence ``weights`` into the lexicon; ``from_upload`` flags the upserted entries."""
    updates_df = weights.select(
        "token", F.col("weight").cast(WEIGHT).alias("new_weight")
    )
    kind = F.coalesce("kind", F.lit(VALENCE))
    from_upload = F.isnotnull("new_weight") & (kind == VALENCE)
    return lexicon.join(updates_df, "token", "full_outer").select(
        "token",
        kind.alias("kind"),
        F.when(from_upload, F.col("new_weight"))
        .otherwise(F.col("weight"))
        .alias("weight"),
        from_upload.alias("from_upload"),
    )


def find_invalid_weights(weights: DataFrame) -> DataFrame:
    """Return tokens that are null, empty or duplicated, or whose weight is null or out of range."""
    is_valid_row = (F.col("token") != "") & (F.abs("weight") <= MAX_WEIGHT)
    is_valid_token = ((F.count("*") == 1) & (F.count_if(is_valid_row) == 1)).alias(
        "is_sound"
    )
    return (
        weights.groupBy("token")
        .agg(is_valid_token)
        .where("NOT is_sound")
        .select("token")
    )
