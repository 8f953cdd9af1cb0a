"""Test the full rule model against hand-computed valence sums and the core rules."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from reviewpulse.operators.scoring import Scorer
from reviewpulse.plans.sentiment import score_full_rule_model, score_sentiment
from reviewpulse.schemas import LEXICON
from reviewpulse.session import create_local_df
from tests.support import LEXICON_ENTRIES, rows

VALENCE = {
    "good": "1.9",
    "bad": "-2.5",
    "kind": "2.4",
    "no": "-1.2",
    "bomb": "-2.2",
    "die": "-2.9",
}
VALENCE |= {"doubt": "-1.5", "stop": "-1.2", "ok": "1.2"}
ENGLISH_LEXICON = [
    (word, "valence", Decimal(weight)) for word, weight in VALENCE.items()
] + [
    ("very", "booster", Decimal("0.293")),
    ("but", "contrast", Decimal(0)),
    *((word, "negator", Decimal(0)) for word in ("not", "never", "without")),
]

EXPECTED_VALENCE_SUMS = {
    "": 0,
    "the lid was good.": 1.9,
    "the lid was kind": 2.4,
    "the lid was kind of good": 1.9 - 0.293,
    "it has never been good": 1.9 * -0.74,
    "it has never been this good!": 1.9 * 1.25 + 0.292,
    "never so bad": -2.5 * 1.25,
    "without doubt good": -1.5 * -0.74 + 1.9,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "no": -1.2,
    "no good": 1.9 * -0.74,
    "no lid or good": -1.2 + 1.9 * -0.74,
    "that lid is the bomb": 3,
    "the bomb": -2.2,
    "a lid to die for": -2.9,
    "a lid to die for good": -2.9 + 3,
    "by the bus stop": 0,
    "good but not very good": 1.9 * 0.5 + (1.9 + 0.293) * -0.74 * 1.5,
    "ok": 1.2,
    "ok.": 0,
    "not . , . good": 1.9,
}


def make_texts_df(spark, texts):
    indexed_df = create_local_df(
        spark, list(enumerate(texts)), "n int, review_text_clean string"
    )
    return indexed_df.repartition(2)


def test_scores_idioms_and_fixed_phrases(spark):
    scorer = Scorer(create_local_df(spark, ENGLISH_LEXICON, LEXICON.schema))
    scored_df = scorer.score_with_phrases(make_texts_df(spark, EXPECTED_VALENCE_SUMS))
    assert dict(rows(scored_df, "review_text_clean", "sentiment_score")) == {
        text: round(x / math.sqrt(x * x + 15), 4)
        for text, x in EXPECTED_VALENCE_SUMS.items()
    }


def test_full_model_matches_core_rules_for_texts_without_phrases(spark, scorer):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices([*LEXICON_ENTRIES, "lid"], k=rng.randrange(12)))
        for _ in range(1500)
    ]
    df = make_texts_df(spark, texts)
    assert rows(scorer.score_with_phrases(df)) == rows(scorer.score(df))


def test_full_model_preserves_all_rows_and_nearly_all_labels(spark, sample_dir):
    full_df, core_df = (
        plan(spark, sample_dir) for plan in (score_full_rule_model, score_sentiment)
    )
    pairs = list(zip(rows(full_df), rows(core_df), strict=True))
    assert all(full_row[:3] == core_row[:3] for full_row, core_row in pairs)
    assert sum(
        full_row[-1] == core_row[-1] for full_row, core_row in pairs
    ) > 0.97 * len(pairs)
    assert full_df.where(F.abs("sentiment_score") > 1).isEmpty()
