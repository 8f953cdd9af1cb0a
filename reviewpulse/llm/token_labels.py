"""Derive token-level labels from document-level labels (weak supervision)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reviewpulse.llm.crf import TokenSequences
from reviewpulse.llm.ragged import RaggedArray, sizes_to_offsets
from reviewpulse.llm.words import lookup, ngram_hashes

# Minimum ratio of a cue feature's frequency in positive documents to that in negative ones.
MIN_LIFT = 10
MIN_DOCUMENTS = 3
# Maximum expected false discovery rate among cue features with the same occurrence count.
MAX_FALSE_SHARE = 0.05

_DUPLICATE_NGRAM_SIZE = 4


def label_tokens(
    batches: Sequence[TokenSequences], labels: np.ndarray
) -> list[np.ndarray]:
    """Label a token positive if its document is positive and it has a cue feature.

    ``batches`` holds the labelled documents in order. A token's first feature identifies its word.
    """
    if not batches:
        return []
    cue_features = _find_cue_features(batches, labels)
    doc_offsets = sizes_to_offsets([len(batch.tokens) for batch in batches])
    return [
        (lookup(cue_features, batch.features) >= 0).any(axis=1)[batch.tokens.values]
        & labels[doc_offset + batch.tokens.owners()]
        for batch, doc_offset in zip(batches, doc_offsets)
    ]


def _find_cue_features(
    batches: Sequence[TokenSequences], labels: np.ndarray
) -> np.ndarray:
    """Return the sorted features that are significantly associated with the positive label.

    Each word counts once per document, and near-duplicate positive documents are excluded.
    """
    is_original = _non_duplicate_mask(batches, labels)
    doc_offsets = sizes_to_offsets([len(batch.tokens) for batch in batches])
    type_offsets = sizes_to_offsets([len(batch.features) for batch in batches])
    doc_ids, type_ids = [], []
    for batch, doc_offset, type_offset in zip(batches, doc_offsets, type_offsets):
        token_doc_ids = batch.tokens.owners() + doc_offset
        pairs = (token_doc_ids << 32 | batch.tokens.values + type_offset)[
            is_original[token_doc_ids]
        ]
        unique_pairs, _ = np.unique(pairs, return_counts=True)
        doc_ids.append((unique_pairs >> 32).astype(np.int32))
        type_ids.append(unique_pairs.astype(np.int32))
    doc_ids, type_ids = np.concatenate(doc_ids), np.concatenate(type_ids)
    feature_columns = np.concatenate([batch.features for batch in batches]).T
    return np.sort(
        np.concatenate(
            [
                _select_significant_features(column, type_ids, doc_ids, labels)
                for column in feature_columns
            ]
        )
    )


def _non_duplicate_mask(
    batches: Sequence[TokenSequences], labels: np.ndarray
) -> np.ndarray:
    """Return a mask that excludes positive documents that mostly repeat earlier positive ones.

    Otherwise, every rare word in a duplicated document would look like a cue feature.
    """
    positive_ngrams = []
    doc_offsets = sizes_to_offsets([len(batch.tokens) for batch in batches])
    for batch, doc_offset in zip(batches, doc_offsets):
        tokens = batch.tokens.take(
            np.flatnonzero(labels[doc_offset : doc_offset + len(batch.tokens)])
        )
        positive_ngrams.append(
            ngram_hashes(
                tokens.holding(batch.features[tokens.values, 0]), _DUPLICATE_NGRAM_SIZE
            )
        )
    ngrams = RaggedArray.stack(positive_ngrams)
    _, first_indices, inverse = np.unique(
        ngrams.values, return_index=True, return_inverse=True
    )
    is_new = ngrams.owners()[first_indices[inverse]] == ngrams.owners()
    is_original = ~labels
    is_original[labels] = 2 * ngrams.holding(is_new).sums() >= ngrams.sizes
    return is_original


def _select_significant_features(
    feature_by_type: np.ndarray,
    type_ids: np.ndarray,
    doc_ids: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return one column's features that are significantly overrepresented in positive documents."""
    features, inverse = np.unique(feature_by_type, return_inverse=True)
    feature_ids = inverse.astype(np.int32)[type_ids]
    is_positive = labels[doc_ids]
    if is_positive.all() or not is_positive.any():
        return features[:0]
    positive_rate = is_positive.mean()
    total_counts = np.bincount(feature_ids, minlength=len(features))
    positive_counts = np.bincount(feature_ids[is_positive], minlength=len(features))
    feature_doc_pairs, _ = np.unique(
        feature_ids[is_positive].astype(np.int64) << 32 | doc_ids[is_positive],
        return_counts=True,
    )
    is_candidate = (
        np.bincount(feature_doc_pairs >> 32, minlength=len(features)) >= MIN_DOCUMENTS
    ) & (
        positive_counts / positive_rate
        >= MIN_LIFT * (total_counts - positive_counts) / (1 - positive_rate)
    )
    n = total_counts[is_candidate]
    k = positive_counts[is_candidate]
    log_factorials = np.append(0, np.cumsum(np.log(np.arange(total_counts.max()) + 1)))
    log_binom_coeff = log_factorials[n] - log_factorials[k] - log_factorials[n - k]
    binom_pmf = np.exp(
        log_binom_coeff + k * np.log(positive_rate) + (n - k) * np.log1p(-positive_rate)
    )
    expected_false_positives = binom_pmf * np.bincount(total_counts)[n]
    n_candidates = np.bincount(n)[n]
    return features[is_candidate][
        expected_false_positives <= MAX_FALSE_SHARE * n_candidates
    ]
