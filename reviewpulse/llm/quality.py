"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

See McMahan et al., *Ad Click Prediction: a View from the Trenches* (KDD 2013). N-grams are built
from both lowercased words and word shapes ("Hello!!" has the shape "Aa!!"), so the model detects
all-caps text, runs of symbols and repetition even in out-of-vocabulary words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reviewpulse.llm.batches import byte_spans, map_texts, broadcast_model
from reviewpulse.llm.labelled import LabelledTexts
from reviewpulse.llm.logistic import sigmoid
from reviewpulse.llm.ragged import RaggedArray
from reviewpulse.llm.words import hash_strings, mix_hashes, ngram_hashes, split_words

FEATURE_BITS = 20
MIN_QUALITY_SCORE = 0.5

_NGRAM_WIDTHS = (1, 2)
_BLANK_FEATURE = 0
# The intercept is fixed so that out-of-distribution text, such as another script, is kept.
_PRIOR_BIAS = 0.5
_WORD_SHAPE_PATTERNS = {"a": r"[\p{Ll}\p{Lo}\p{M}]+", "A": r"\p{Lu}+", "0": r"\p{N}+"}


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed feature. The L1 penalty keeps it sparse."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, values = hashed_ngrams(texts)
        products = features.holding(self.weights[features.values] * values.values)
        return sigmoid(_PRIOR_BIAS + products.sums())


def hashed_ngrams(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct feature indices and their values, sqrt(count / word count).

    Values do not grow with text length. A text without words gets a single indicator feature.
    """
    words = split_words(texts)
    shapes = words.distinct
    for replacement, pattern in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    tokens = words.spread(hash_strings(pc.utf8_lower(words.distinct)))
    is_repeat = tokens.values == tokens.lagged(0).values
    shape_tokens = tokens.holding(
        mix_hashes(words.spread(hash_strings(shapes)).values + is_repeat)
    )
    row_prefixes = np.arange(len(texts) + 1) << FEATURE_BITS
    token_row_prefixes = row_prefixes[tokens.owners()]
    keys = [row_prefixes[:-1][tokens.sizes == 0] + _BLANK_FEATURE]
    for sequence in (tokens, shape_tokens):
        for ngram_size in _NGRAM_WIDTHS:
            buckets = ngram_hashes(sequence, ngram_size).values >> np.uint64(
                64 - FEATURE_BITS
            )
            keys.append(token_row_prefixes + buckets.view(np.int64))
    distinct_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    feature_idx = (distinct_keys % 2**FEATURE_BITS).astype(np.int32)
    features = RaggedArray(feature_idx, np.searchsorted(distinct_keys, row_prefixes))
    values = np.sqrt(counts / np.maximum(tokens.sizes, 1)[features.owners()]).astype(
        np.float32
    )
    return features, features.holding(values)


def fit_quality_model(
    sample: LabelledTexts,
    epochs: int = 4,
    learning_rate: float = 2.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> QualityModel:
    """Fit the model with online FTRL-Proximal. With an empty sample, every text passes."""
    gradient_sums, squared_sums = np.zeros((2, 2**FEATURE_BITS))

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        linear_term = gradient_sums[features]
        quadratic_term = (
            smoothing + np.sqrt(squared_sums[features])
        ) / learning_rate + l2
        return (linear_term.clip(-l1, l1) - linear_term) / quadratic_term

    examples = [
        example
        for span in byte_spans(sample.texts)
        for example in zip(
            *hashed_ngrams(sample.texts[span]), sample.labels[span], strict=True
        )
    ]
    for features, values, label in examples * epochs:
        weights = compute_weights(features)
        old_squared_sums = squared_sums[features]
        gradient = (sigmoid(_PRIOR_BIAS + np.sum(weights * values)) - label) * values
        new_squared_sums = old_squared_sums + gradient**2
        gradient_sums[features] += (
            gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(old_squared_sums))
            / learning_rate
            * weights
        )
        squared_sums[features] = new_squared_sums
    return QualityModel(compute_weights(slice(None)).astype(np.float32))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality.

    Null and blank texts all get the same score.
    """
    get_model = broadcast_model(model)
    return map_texts(text, lambda texts: pa.array(get_model().scores(texts)), "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Only ``text`` is scored."""
    return docs.where(quality_score("text", model) >= min_score)
