"""Row-level validation and column constraint checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.text import MAX_CLEANING_GROWTH, clean_text
from reviewpulse.schemas import (
    FACTS,
    MAX_RATING,
    MIN_RATING,
    REVIEW_COLUMNS,
    Field,
    TableSpec,
)


def has_id() -> Column:
    """Check that ``review_id`` is not null. An empty string counts as an ID."""
    return F.isnotnull("review_id")


def has_valid_rating(
    min_rating: int = MIN_RATING, max_rating: int = MAX_RATING
) -> Column:
    """Check that ``rating`` is in range. A null rating evaluates to false."""
    return F.isnotnull("rating") & F.col("rating").between(min_rating, max_rating)


def is_valid() -> Column:
    """Check that a review has an ID and a valid rating, as required before deduplication."""
    return has_id() & has_valid_rating()


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have an ID and a rating in range."""
    return reviews.where(is_valid())


def violations(spec: TableSpec) -> Column:
    """Return the comma-separated names of columns that violate constraints; empty if none."""
    return _format_violations(
        {field.name: _violates_constraints(field) for field in spec.fields}
    )


def raw_review_violations() -> Column:
    """Return the fact table ``violations`` for a review that is not yet cleaned or scored."""
    fields = {
        field.name: field for field in FACTS.fields if field.name in REVIEW_COLUMNS
    }
    checks = {name: _violates_constraints(field) for name, field in fields.items()}
    # The limit applies to the cleaned text; skip cleaning when the text is too short to exceed it.
    max_length = fields["review_text"].max_length
    checks["review_text"] = (
        F.octet_length("review_text") > max_length // MAX_CLEANING_GROWTH
    ) & (F.length(clean_text("review_text")) > max_length)
    return _format_violations(checks)


def split_by_violations(
    df: DataFrame, violations_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unchanged valid rows and rejected rows with a ``violations`` column."""
    rejected = df.withColumn("violations", violations_col).where(
        F.col("violations") != ""
    )
    return df.where(violations_col == ""), rejected


def _violates_constraints(field: Field) -> Column:
    is_invalid = F.isnull(field.name) if field.required else F.lit(False)
    if field.max_length is not None:
        is_invalid |= F.length(field.name) > field.max_length
    if field.allowed:
        is_invalid |= ~F.col(field.name).isin(*field.allowed)
    return is_invalid


def _format_violations(checks: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in checks.items())
    )
