"""Terms: the lexicon entries of a text's tokens, encoded as an array of one integer per token.

A term is bit-packed: the low three bits hold the entry's kind and the rest hold its weight
scaled by 1,000. Out-of-vocabulary tokens are null. Using integers avoids the struct copy that
Spark makes for each element when iterating over an array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.schemas import BOOSTER, CONTRAST, NEGATOR, VALENCE

WEIGHT_SCALE = 1_000

# Kind codes start at 1. Any other kind is encoded as 0: in the lexicon, but with no effect.
_KINDS = (VALENCE, BOOSTER, NEGATOR, CONTRAST)
_KIND_BITS = 3


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return F.get(F.transform(F.array(value), func), 0)


def array_sum(values: Column) -> Column:
    """Sum an array of integers, skipping nulls."""
    zero = F.lit(0).cast("long")
    return F.aggregate(values, zero, lambda acc, x: F.coalesce(x + acc, acc))


def encode_term(kind: Column, weight: Column) -> Column:
    """Encode a lexicon entry as a term. Only valence words and boosters have a weight."""
    scaled = F.when(
        kind.isin(VALENCE, BOOSTER), F.round(weight * WEIGHT_SCALE)
    ).otherwise(0)
    return (
        scaled * 2**_KIND_BITS + F.array_position(F.lit(list(_KINDS)), kind)
    ).cast("int")


def is_kind(term: Column, kind: str) -> Column:
    return term.bitwiseAND(2**_KIND_BITS - 1) == _kind_code(kind)


def weight_of(term: Column) -> Column:
    """Extract a term's weight, scaled by ``WEIGHT_SCALE``."""
    return F.shiftright(term, _KIND_BITS).cast("long")


def first_contrast_position(terms: Column) -> Column:
    """Return the 1-based position of the first contrast word; 0 if there is none."""
    return F.array_position(terms, _kind_code(CONTRAST))


def valence_weights(terms: Column) -> Column:
    """Return the weights of the valence words, including duplicates."""
    return F.transform(F.filter(terms, lambda term: is_kind(term, VALENCE)), weight_of)


def term_counts(terms: Column) -> dict[str, Column]:
    """Return the ``n_tokens`` and ``n_valence`` columns. Both counts include duplicates."""
    arrays_by_name = {"n_tokens": terms, "n_valence": valence_weights(terms)}
    return {name: F.size(array).cast("long") for name, array in arrays_by_name.items()}


def _kind_code(kind: str) -> int:
    return _KINDS.index(kind) + 1
