"""The full rule-based model: the core rules of ``sentiment``, plus English idioms and set phrases.

Token kinds come from the lexicon, as in the core rules. Floating-point arithmetic is applied
in token order, so a score depends only on its own text. These rules were written without access
to the model's Python package or lexicon, and have not been validated against its output.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.functions.sentiment import SentimentRules, normalize_score
from reviewpulse.functions.terms import (
    WEIGHT_SCALE,
    bind_once,
    first_contrast_position,
    is_kind,
    weight_of,
)
from reviewpulse.functions.text import PUNCTUATION
from reviewpulse.schemas import BOOSTER, NEGATOR, VALENCE

# Phrases that override the weight of a valence word that starts, ends or closely follows them.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Dampener bigrams, and the adjustment each adds to the following valence word.
DAMPENER_PHRASES = {"just enough": -0.293, "kind of": -0.293, "sort of": -0.293}

# "Never so good" and "this good" intensify a word by this factor instead of negating it.
INTENSIFIER_WORDS = ("so", "this")
INTENSIFIER_FACTOR = 1.25

# A word of up to this many characters keeps its punctuation, as it may be an emoticon.
_MAX_EMOTICON_LENGTH = 2

# Candidate idiom spans, as inclusive (start, end) offsets from the word; the first match is used.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_DAMPENER_SPANS = ((-3, -2), (-2, -1))


def phrase_tokens(text: Column | str) -> Column:
    """Tokenize cleaned text for the full model, keeping punctuation-only tokens."""

    def strip_token(word: Column) -> Column:
        stripped = F.btrim(word, F.lit(PUNCTUATION))
        return bind_once(
            stripped,
            lambda s: F.when(F.length(s) > _MAX_EMOTICON_LENGTH, s).otherwise(word),
        )

    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^ ]+"), 0),
        strip_token,
    )


def phrase_score(
    words: Column, terms: Column, text: Column, rules: SentimentRules
) -> Column:
    """Score cleaned text with the full model, given its ``phrase_tokens`` and their terms."""

    def sum_valences(inputs: Column) -> Column:
        contrast_pos = inputs["contrast_no"]

        def score_token(term: Column, index: Column) -> Column:
            factor = (
                F.when(contrast_pos == 0, 1.0)
                .when(index < contrast_pos, float(rules.before_contrast))
                .otherwise(float(rules.after_contrast))
            )
            valence = _TokenContext(
                inputs["words"], inputs["terms"], index, rules
            ).value()
            return F.when(is_kind(term, VALENCE), valence * factor).otherwise(0.0)

        return F.aggregate(
            F.transform(inputs["terms"], score_token),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    input_struct = F.struct(
        words.alias("words"),
        terms.alias("terms"),
        first_contrast_position(terms).alias("contrast_no"),
    )
    return normalize_score(
        bind_once(input_struct, sum_valences) * rules.unit, text, rules
    )


@dataclass(frozen=True)
class _TokenContext:
    """The context window of a valence word, with neighbours accessed by relative offset."""

    words: Column
    terms: Column
    place: Column
    rules: SentimentRules

    def value(self) -> Column:
        valence = self._own_weight()
        for distance in range(1, len(self.rules.booster_reach) + 1):
            valence = self._after_modifier(valence, distance)
        return F.when(self._phrase(0, 1) == "kind of", 0.0).otherwise(
            self._after_idioms(valence) * self._least_factor()
        )

    def _own_weight(self) -> Column:
        """Return the word's base weight, adjusted for "no".

        If "no" is itself a valence word, it negates following ones instead of being scored.
        """

        def is_no(offset: int) -> Column:
            return (self._word(offset) == "no") & self._has_valence(offset)

        weight = weight_of(self._term(0)) / WEIGHT_SCALE
        is_negated = (
            is_no(-1) | is_no(-2) | (is_no(-3) & self._word(-1).isin("or", "nor"))
        )
        return (
            F.when(is_negated, weight * float(self.rules.negation))
            .when(is_no(0) & self._has_valence(1), 0.0)
            .otherwise(weight)
        )

    def _after_modifier(self, valence: Column, distance: int) -> Column:
        term = self._term(-distance)
        word = self._word(-distance)
        decay = float(self.rules.booster_reach[distance - 1])
        weight = weight_of(term) / WEIGHT_SCALE
        boost = F.when(is_kind(term, BOOSTER), weight * decay).otherwise(0.0)
        words_between = F.array(
            F.lit(""), *(self._word(-offset) for offset in range(1, distance))
        )
        is_intensified = (word == "never") & F.arrays_overlap(
            words_between, F.lit(list(INTENSIFIER_WORDS))
        )
        if distance == len(self.rules.booster_reach):
            is_intensified |= self._word(-1).isin(*INTENSIFIER_WORDS)
        factor = (
            F.when(~self._is_plain(-distance), 1.0)
            .when(is_intensified, INTENSIFIER_FACTOR)
            .when((word == "without") & F.array_contains(words_between, "doubt"), 1.0)
            .when(is_kind(term, NEGATOR), float(self.rules.negation))
            .otherwise(1.0)
        )
        return bind_once(
            valence, lambda v: (v + F.when(v < 0, -1).otherwise(1) * boost) * factor
        )

    def _after_idioms(self, valence: Column) -> Column:
        """Apply idioms and dampeners, only if there is a non-valence word at offset -3."""
        is_eligible = self._is_plain(-3)
        idiom_weight = F.coalesce(*(self._worth(IDIOMS, span) for span in _IDIOM_SPANS))
        dampener = F.coalesce(
            *(self._worth(DAMPENER_PHRASES, span) for span in _DAMPENER_SPANS)
        )
        return F.coalesce(F.when(is_eligible, idiom_weight), valence) + F.coalesce(
            F.when(is_eligible, dampener), F.lit(0.0)
        )

    def _least_factor(self) -> Column:
        """Return the negation factor after "least" (except "at least" or "very least"), else 1."""
        is_set_phrase = F.coalesce(self._word(-2), F.lit("")).isin("at", "very")
        is_negated = (self._word(-1) == "least") & self._is_plain(-1) & ~is_set_phrase
        return F.when(is_negated, float(self.rules.negation)).otherwise(1.0)

    def _worth(self, weights: Mapping[str, float], span: tuple[int, int]) -> Column:
        return F.from_json(F.lit(json.dumps(weights)), "map<string,double>")[
            self._phrase(*span)
        ]

    def _phrase(self, start: int, end: int) -> Column:
        return F.array_join(
            F.slice(self.words, self.place + (start + 1), end - start + 1), " "
        )

    def _is_plain(self, offset: int) -> Column:
        return self._word(offset).isNotNull() & ~self._has_valence(offset)

    def _has_valence(self, offset: int) -> Column:
        return is_kind(self._term(offset), VALENCE).eqNullSafe(True)

    def _word(self, offset: int) -> Column:
        return F.get(self.words, self.place + offset)

    def _term(self, offset: int) -> Column:
        return F.get(self.terms, self.place + offset)
