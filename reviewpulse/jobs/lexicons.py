"""Jobs that write the store's lexicons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.jobs.tasks import run_concurrently
from reviewpulse.learning.holdout import split_holdout
from reviewpulse.learning.lexicon import learn_weights, rating_correlation
from reviewpulse.operators.lexicon import (
    merge_upload,
    merge_weights,
    parse_upload,
    find_invalid_weights,
)
from reviewpulse.schemas import SKIPPED_LEXICON_LINES
from reviewpulse.sources.lexicon import starter_lexicon
from reviewpulse.sources.store import Store

log = logging.getLogger(__name__)


def current_lexicon(store: Store) -> DataFrame:
    """Return the default lexicon: the stored one if it exists, otherwise the bundled one."""
    return (
        store.lexicon.read()
        if store.lexicon.version().parts
        else starter_lexicon(store.spark)
    )


def import_lexicon_upload(
    store: Store, lines: DataFrame, lexicon: DataFrame
) -> dict[str, int]:
    """Merge an uploaded file into ``lexicon`` and save it; return skipped line counts by problem.

    Skipped lines stay quarantined until the next upload.
    """
    parsed = parse_upload(lines)
    skipped = parsed.where(F.isnotnull("problem"))
    problem_counts, *_ = run_concurrently(
        store.spark,
        lambda: dict(skipped.groupBy("problem").count().collect()),
        lambda: store.quarantine(SKIPPED_LEXICON_LINES).replace(skipped),
        lambda: store.lexicon.replace(merge_upload(lexicon, parsed)),
    )
    log.info("skipped lexicon lines: %s", problem_counts)
    return problem_counts


def learn_lexicon(store: Store, facts: DataFrame) -> float | None:
    """Fit a lexicon to ratings and save it; return its rating correlation on the holdout set."""
    training, holdout = split_holdout(facts)
    store.learned_lexicon.replace(learn_weights(training))
    correlation = rating_correlation(holdout, store.learned_lexicon.read())
    log.info(
        "held-out correlation of the learned lexicon with ratings: %s", correlation
    )
    return correlation


def merge_learned_weights(
    store: Store, weights: DataFrame, lexicon: DataFrame, scale: float = 0.4
) -> None:
    """Merge learned ``weights`` into ``lexicon`` and save the result as the store's lexicon.

    Existing tokens keep their weights. New weights are scaled down because they were fitted to a
    review's mean weight, whereas the scorer sums them. Raises ``ValueError`` on any invalid entry.
    """
    if invalid_entry := find_invalid_weights(weights).first():
        raise ValueError(
            f"the token {invalid_entry.token!r} has no single usable weight"
        )
    scaled = weights.withColumn("weight", F.col("weight") * scale)
    store.lexicon.replace(
        merge_weights(lexicon, scaled.join(lexicon, "token", "left_anti"))
    )
