"""Exact means using fixed-point arithmetic.

A floating-point average depends on the order in which partitions are summed, and can fall
on either side of a rounding tie. Scores are therefore summed as integers scaled by 10,000 and
divided once, so that full recomputes, incremental updates and streaming give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SCALE = 10_000
RATING_SCALE = 100

# Slightly above 0.5, so that a tie which binary floating point stores just below
# its decimal value still rounds away from zero.
_ROUNDING_OFFSET = 0.5 + 1e-11


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def score_units(score: Column | str = "sentiment_score") -> Column:
    """Convert a score to an integer scaled by ``SCORE_SCALE``. NaN becomes null."""
    scaled = F.nanvl(score, F.lit(None).cast("double")) * SCORE_SCALE
    return (scaled + F.signum(scaled) * _ROUNDING_OFFSET).cast("long")


def divide_half_up(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, ties away from zero; null if ``count`` is 0."""
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return integer_divide(total * 2 + rounding_offset, F.when(count > 0, count * 2))


def mean_score_from_sum(scaled_sum: Column, count: Column) -> Column:
    """Compute the mean score to 4 decimal places from the sum and count of ``score_units``."""
    return divide_half_up(scaled_sum, count) / SCORE_SCALE


def mean_rating_from_sum(rating_sum: Column, count: Column) -> Column:
    """Compute the mean rating to 2 decimal places from the sum and count of ratings."""
    return divide_half_up(rating_sum * RATING_SCALE, count) / RATING_SCALE


def mean_score(score: Column | str = "sentiment_score") -> Column:
    """Aggregate non-null scores into their exact mean, rounded to 4 decimal places."""
    scaled_score = score_units(score)
    return mean_score_from_sum(F.sum(scaled_score), F.count(scaled_score))


def mean_rating(rating: Column | str = "rating") -> Column:
    """Aggregate non-null ratings into their exact mean, rounded to 2 decimal places."""
    return mean_rating_from_sum(F.sum(rating), F.count(rating))
