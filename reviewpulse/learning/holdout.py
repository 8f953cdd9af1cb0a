"""The holdout split. Holdout reviews must be excluded from all model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def split_holdout(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training and holdout sets by ID, so the split is stable across runs."""
    is_holdout = F.substring("review_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
    return facts.where(~is_holdout), facts.where(is_holdout)
