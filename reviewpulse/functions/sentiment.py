"""Rule-based sentiment scoring and labelling from a text's ``terms``.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014. Values are integers scaled by ``SentimentRules.unit``,
so sums are exact and a text whose valences cancel out scores exactly 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.functions.means import integer_divide
from reviewpulse.functions.terms import (
    WEIGHT_SCALE,
    array_sum,
    bind_once,
    first_contrast_position,
    is_kind,
    weight_of,
)
from reviewpulse.functions.text import count_char
from reviewpulse.schemas import BOOSTER, NEGATIVE, NEGATOR, NEUTRAL, POSITIVE, VALENCE

LABEL_THRESHOLD = 0.05
NEUTRAL_RATING = 3


@dataclass(frozen=True)
class SentimentRules:
    """Model parameters, defaulting to the published VADER values."""

    # Decay factors for a booster's weight at distances of 1, 2 and 3 tokens ahead.
    booster_reach: tuple[Fraction, ...] = (
        Fraction(1),
        Fraction("0.95"),
        Fraction("0.9"),
    )
    negation: Fraction = Fraction("-0.74")
    before_contrast: Fraction = Fraction("0.5")
    after_contrast: Fraction = Fraction("1.5")
    per_exclamation: Fraction = Fraction("0.292")
    max_exclamations: int = 4
    per_question: Fraction = Fraction("0.18")
    max_questions: int = 3
    many_questions: Fraction = Fraction("0.96")
    # A valence sum x is normalized to the score x / sqrt(x^2 + damping).
    damping: int = 15

    @property
    def unit(self) -> int:
        """The fixed-point scale: a common denominator of every value these rules can produce."""
        emphasis_weights = (
            self.per_exclamation,
            self.per_question,
            self.many_questions,
        )
        return (
            lcm(WEIGHT_SCALE, *(weight.denominator for weight in emphasis_weights))
            * lcm(*(decay.denominator for decay in self.booster_reach))
            * self.negation.denominator ** len(self.booster_reach)
            * lcm(self.before_contrast.denominator, self.after_contrast.denominator)
        )


def token_values(terms: Column, rules: SentimentRules) -> Column:
    """Return each token's valence after boosters, negators and contrast; null if it has none."""
    scale = lcm(rules.before_contrast.denominator, rules.after_contrast.denominator)

    def score_tokens(terms: Column, contrast_pos: Column) -> Column:
        def score_token(term: Column, index: Column) -> Column:
            factor = (
                F.when(contrast_pos == 0, scale)
                .when(index < contrast_pos, int(rules.before_contrast * scale))
                .otherwise(int(rules.after_contrast * scale))
            )
            valence = integer_divide(
                _apply_modifiers(term, terms, index, rules) * factor, scale
            )
            return F.when(is_kind(term, VALENCE), valence)

        return F.transform(terms, score_token)

    return bind_once(
        terms,
        lambda bound: bind_once(
            first_contrast_position(bound), lambda pos: score_tokens(bound, pos)
        ),
    )


def _apply_modifiers(
    term: Column, terms: Column, index: Column, rules: SentimentRules
) -> Column:
    """Apply preceding boosters and negators, nearest first, to the term weight at ``index``."""
    scale = rules.unit // WEIGHT_SCALE
    lookback_steps = F.array(
        *(
            F.struct(
                F.lit(distance).alias("distance"),
                F.lit(int(decay * scale)).alias("scale"),
            )
            for distance, decay in enumerate(rules.booster_reach, start=1)
        )
    )

    def apply_modifier(acc: Column, step: Column) -> Column:
        prev_term = F.get(terms, index - step["distance"])
        boost = weight_of(prev_term) * step["scale"]
        negated = integer_divide(
            acc * rules.negation.numerator, rules.negation.denominator
        )
        return (
            F.when(
                is_kind(prev_term, BOOSTER),
                acc + F.when(acc < 0, -boost).otherwise(boost),
            )
            .when(is_kind(prev_term, NEGATOR), negated)
            .otherwise(acc)
        )

    return F.aggregate(lookback_steps, weight_of(term) * scale, apply_modifier)


def punctuation_emphasis(text: Column, rules: SentimentRules) -> Column:
    """Return the magnitude that exclamation and question marks add to a valence sum."""
    exclamation_boosts = [
        n * rules.per_exclamation for n in range(rules.max_exclamations + 1)
    ]
    multi_question_boosts = [
        n * rules.per_question for n in range(2, rules.max_questions + 1)
    ]
    question_boosts = [0, 0, *multi_question_boosts, rules.many_questions]

    def get_boost(char: str, boosts_by_count: list) -> Column:
        lookup = F.lit([int(boost * rules.unit) for boost in boosts_by_count]).cast(
            "array<long>"
        )
        return F.get(
            lookup, F.least(count_char(text, char), F.lit(len(boosts_by_count) - 1))
        )

    return get_boost("!", exclamation_boosts) + get_boost("?", question_boosts)


def normalize_score(total: Column, text: Column, rules: SentimentRules) -> Column:
    """Add punctuation emphasis to a valence sum and normalize it to [-1, 1] at 4 decimal places."""

    def normalize(total: Column) -> Column:
        emphasised = (
            total + F.signum(total) * punctuation_emphasis(text, rules)
        ) / rules.unit
        score = bind_once(
            emphasised, lambda x: F.round(x / F.sqrt(x * x + rules.damping), 4)
        )
        return F.when(total == 0, 0.0).otherwise(score)

    return bind_once(total, normalize)


def sentiment_score(terms: Column, text: Column, rules: SentimentRules) -> Column:
    """Return the sentiment score of cleaned text; 0 if it has no valence words."""
    return normalize_score(array_sum(token_values(terms, rules)), text, rules)


def sentiment_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Label a score positive if >= ``threshold`` and negative if <= ``-threshold``.

    All other scores, including null and NaN, are neutral.
    """
    return (
        F.when(F.isnan(score), NEUTRAL)
        .when(score >= threshold, POSITIVE)
        .when(score <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def rating_label(rating: Column) -> Column:
    """Map a star rating to a sentiment label."""
    return (
        F.when(rating > NEUTRAL_RATING, POSITIVE)
        .when(rating < NEUTRAL_RATING, NEGATIVE)
        .when(rating == NEUTRAL_RATING, NEUTRAL)
    )
