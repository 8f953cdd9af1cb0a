"""Detect toxic spans and score documents with a word-level conditional random field (CRF).

Only document-level labels are available, so training first derives token labels. A word in a
toxic document is labelled toxic if the word, a prefix or its suffix is a *cue feature*: one that
is significantly overrepresented in toxic documents and rare in clean ones. The CRF is trained on
those labels. Its marginals give the toxic spans, and their sum, calibrated on the document
labels, gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from reviewpulse.llm.batches import byte_spans, map_texts, broadcast_model
from reviewpulse.llm.crf import LinearChainCRF, TokenSequences, train
from reviewpulse.llm.labelled import LabelledTexts
from reviewpulse.llm.logistic import fit_logistic, sigmoid
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets
from reviewpulse.llm.token_labels import label_tokens
from reviewpulse.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_strings,
    mix_hashes,
    split_words,
    text_bytes,
)

FEATURE_BITS = 20
REJECT_THRESHOLD = 0.7

_PREFIX_LENGTHS = (4, 5)
_SUFFIX_LENGTH = 4
# Non-ASCII characters trimmed from words: quotes, dashes, ellipsis, inverted marks, no-break space.
_UNICODE_PUNCTUATION = "‘’‚“”„«»–—…¡¿\u00a0"
_BIAS_FEATURE = 0
_PRIOR_LOGIT = -8.0
_TRAINING_BATCHES = 24
_MIN_CLEAN_WORDS = 1000

_ASSESSMENT_SCHEMA = (
    "score double, spans array<struct<start: long, stop: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters and the calibration coefficients that map its marginals to a score."""

    weights: np.ndarray
    transitions: np.ndarray
    false_alarm_rate: float
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC)
        crf = LinearChainCRF(self.weights, self.transitions)
        marginals = crf.marginals(_to_feature_indices(_extract_word_features(words)))
        scores = sigmoid(
            _calibration_features(marginals, self.false_alarm_rate) @ self.calibration
        )
        spans = _extract_toxic_spans(texts, words, marginals)
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def fit_toxicity(sample: LabelledTexts, epochs: int = 3) -> ToxicityModel:
    """Label tokens, then train and calibrate the CRF. With no toxic examples, it flags nothing."""
    batch_bytes = sample.texts.nbytes // _TRAINING_BATCHES + 1
    feature_batches = [
        _extract_word_features(split_words(sample.texts[row_slice], ALPHANUMERIC))
        for row_slice in byte_spans(sample.texts, batch_bytes)
    ]
    batches = list(
        zip(
            map(_to_feature_indices, feature_batches),
            label_tokens(feature_batches, sample.labels),
            strict=True,
        )
    )
    crf = LinearChainCRF(np.zeros(2**FEATURE_BITS), np.zeros((2, 2)))
    crf.weights[_BIAS_FEATURE] = _PRIOR_LOGIT
    train(crf, batches * epochs)
    marginals = RaggedArray.stack(
        [crf.marginals(sequences) for sequences, _ in batches]
    )
    clean_marginals = marginals.take(np.flatnonzero(~sample.labels)).values
    # Rule of three: allow for three false positives even if the sample contains none.
    false_alarm_rate = float(np.sum(clean_marginals**2) + 3) / max(
        len(clean_marginals), _MIN_CLEAN_WORDS
    )
    calibration = fit_logistic(
        _calibration_features(marginals, false_alarm_rate), sample.labels
    )
    return ToxicityModel(
        crf.weights.astype(np.float32), crf.transitions, false_alarm_rate, calibration
    )


def assess_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct with the text's overall ``score`` (0 to 1) and its toxic ``spans``.

    A span is a run of words with a toxicity probability of at least 0.5. It has ``start`` and
    ``stop`` as zero-based code point offsets, and its maximum ``probability``. A null or blank
    text has no spans and scores the same as a text without toxic words.
    """
    get_model = broadcast_model(model)
    return map_texts(text, lambda texts: get_model().assess(texts), _ASSESSMENT_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged."""
    return docs.where(assess_toxicity("text", model)["score"] < threshold)


def _extract_word_features(words: Words) -> TokenSequences:
    """Compute 64-bit feature hashes of each normalized word, its prefixes and its suffix."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION)
    affixes = [
        pc.utf8_slice_codeunits(normalized, 0, length) for length in _PREFIX_LENGTHS
    ]
    affixes.append(pc.utf8_slice_codeunits(normalized, -_SUFFIX_LENGTH))
    hashes = [hash_strings(normalized)]
    for affix_index, affix in enumerate(affixes):
        encoded = affix.dictionary_encode()
        hashes.append(
            mix_hashes(hash_strings(encoded.dictionary) + affix_index)[
                encoded.indices.to_numpy()
            ]
        )
    return TokenSequences(words.codes, np.column_stack(hashes))


def _to_feature_indices(spelled: TokenSequences) -> TokenSequences:
    features = (spelled.features >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return TokenSequences(spelled.tokens, np.insert(features, 0, _BIAS_FEATURE, axis=1))


def _calibration_features(
    marginals: RaggedArray, false_alarm_rate: float
) -> np.ndarray:
    """Build per-text features: an intercept and the presence, count and percentage of toxic words.

    To keep low probabilities and false positives from accumulating in very long texts, marginals
    are squared and their sum is shrunk when clean text of the same length could account for it.
    """
    sum_squares = marginals.holding(marginals.values**2).sums()
    expected_count = sum_squares**2 / (
        sum_squares + false_alarm_rate * np.maximum(marginals.sizes, 1)
    )
    percent = 100 * expected_count / np.maximum(marginals.sizes, 1)
    return np.column_stack(
        [
            np.ones(len(marginals)),
            -np.expm1(-expected_count),
            np.log1p(expected_count),
            np.log1p(percent),
        ]
    )


def _extract_toxic_spans(
    texts: pa.Array, words: Words, marginals: RaggedArray
) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals.values >= 0.5)
    row_indices = np.searchsorted(marginals.offsets, toxic_indices, "right") - 1
    # Adding the row index leaves a gap between texts, so spans never cross a text boundary.
    span_starts = np.flatnonzero(np.diff(toxic_indices + row_indices, prepend=-2) > 1)
    span_ends = np.append(span_starts, len(toxic_indices))[1:] - 1
    data = text_bytes(texts)
    continuation_offsets = np.flatnonzero((data.values & 0xC0) == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(data.offsets[row_indices[span_starts]])
    fields = {
        "start": to_code_point_offsets(words.starts[toxic_indices[span_starts]])
        - text_starts,
        "stop": to_code_point_offsets(words.ends[toxic_indices[span_ends]])
        - text_starts,
        "probability": np.maximum.reduceat(
            marginals.values[toxic_indices], span_starts
        ),
    }
    offsets = sizes_to_offsets(
        np.bincount(row_indices[span_starts], minlength=len(texts))
    )
    spans = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
