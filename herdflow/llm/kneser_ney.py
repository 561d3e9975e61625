"""Two interpolated Kneser-Ney bigram models, one per class, with partially pooled counts.

With fully separate counts, sampling noise on rare words in the smaller class would outweigh the
few discriminative n-grams. A word or bigram therefore keeps its per-class counts only if the
difference between classes is statistically significant. All others use the pooled counts in both
models, and both models back off to the pooled continuation counts.

Words are 64-bit hashes. ``BOUNDARY_TOKEN`` marks the start and end of every text.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from herdflow.llm.words import hash_pairs

BOUNDARY_TOKEN = 0
DISCOUNT = 0.75
FALSE_DISCOVERY_RATE = 0.02
# Fraction of the pooled counts added to per-class counts, so that none is zero.
POOLED_WEIGHT = 0.01
# N-grams that occur in fewer texts than this are excluded from significance testing.
MIN_TEXTS = 3
_VOTE_SCALE = 1 << 16


def compute_vote_weight(occurrences: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
    """Return the weight of a text's vote for associating an n-gram with the text's class.

    Long texts contain many rare words by chance, so the weight uses relative frequency. The square
    root stops a single repetitive text from dominating. Weights are integers, so sums are exact.
    """
    return np.ceil(np.sqrt(occurrences / num_tokens) * _VOTE_SCALE).astype(np.int64)


@dataclass(frozen=True)
class ClassModels:
    """Model parameters with one row per class. The last column is for unknown words and bigrams."""

    words: np.ndarray
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: np.ndarray
    bigram_probabilities: np.ndarray

    @classmethod
    def estimate(cls, words: pa.Table, bigrams: pa.Table) -> "ClassModels":
        """Estimate both models from aggregated word and bigram statistics.

        Both tables have ``count_0``, ``votes_0`` and ``squares_0`` (squared votes), summed over the
        texts of class 0, and likewise for class 1. ``words`` also has ``word`` and its number of
        distinct predecessors: ``contexts_0``, ``contexts_1`` and the pooled ``contexts``.
        ``bigrams`` also has ``context`` and ``word``. The probability mass of missing bigrams is
        assigned to the backoff distribution.
        """
        vocab = pd.Index(_to_uint64_hashes(words["word"]))
        contexts, targets = (
            vocab.get_indexer(_to_uint64_hashes(bigrams[name]))
            for name in ("context", "word")
        )
        in_vocab = (contexts >= 0) & (targets >= 0)
        bigrams, contexts, targets = (
            bigrams.filter(in_vocab),
            contexts[in_vocab],
            targets[in_vocab],
        )
        vote_proportions = _compute_class_proportions(
            _stack_class_columns(words, "votes")
        )
        significant_words, significant_bigrams = (
            _differs_significantly(table, vote_proportions)
            for table in (words, bigrams)
        )

        pooled = words["contexts"].to_numpy()
        per_class = _stack_class_columns(words, "contexts")
        scales = np.where(
            significant_words,
            _compute_class_scale_factors(
                per_class, _compute_class_proportions(per_class)
            ),
            1,
        )
        discounted = scales * (pooled - DISCOUNT) / (scales @ pooled)[:, None]
        pooled_probs = (np.append(pooled, 0) + 1) / (pooled.sum() + len(pooled) + 1)
        word_probs = _pad_with_unknown(discounted, 0) + np.outer(
            1 - discounted.sum(axis=1), pooled_probs
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.array([np.bincount(contexts, row, len(vocab)) for row in values])

        word_counts = _stack_class_columns(words, "count")
        bigram_counts = _stack_class_columns(bigrams, "count")
        proportions = _compute_class_proportions(word_counts)
        pooled = bigram_counts.sum(axis=0)
        word_scales = np.where(
            significant_words, _compute_class_scale_factors(word_counts, proportions), 1
        )
        scales = np.where(
            significant_bigrams,
            _compute_class_scale_factors(bigram_counts, proportions),
            word_scales[:, contexts] * word_scales[:, targets],
        )
        pruned_counts = (word_counts - sum_by_context(bigram_counts)).sum(axis=0)
        context_totals = sum_by_context(scales * pooled) + word_scales * pruned_counts
        bigram_probs = scales * (pooled - DISCOUNT) / context_totals[:, contexts]
        return cls(
            vocab.to_numpy(),
            word_probs.astype(np.float32),
            _pad_with_unknown(1 - sum_by_context(bigram_probs), 1).astype(np.float32),
            hash_pairs(
                _to_uint64_hashes(bigrams["context"]),
                _to_uint64_hashes(bigrams["word"]),
            ),
            _pad_with_unknown(bigram_probs, 0).astype(np.float32),
        )

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) per class, for every word except the first."""
        word_index, bigram_index = self._indexes
        word_ids = word_index.get_indexer(words)
        bigram_ids = bigram_index.get_indexer(hash_pairs(words[:-1], words[1:]))
        backoff = self.backoff_weights.take(word_ids[:-1], axis=1)
        backoff *= self.word_probabilities.take(word_ids[1:], axis=1)
        return self.bigram_probabilities.take(bigram_ids, axis=1) + backoff

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self.words), pd.Index(self.bigrams)


def _compute_class_scale_factors(
    counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return factors that convert pooled counts to per-class counts scaled to the full corpus."""
    return counts / proportions / counts.sum(axis=0) + POOLED_WEIGHT


def _differs_significantly(ngrams: pa.Table, proportions: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams whose class votes deviate significantly from ``proportions``.

    Uses a G-test with the Benjamini-Hochberg correction for multiple testing. Weighted votes are
    first rescaled to Kish's effective sample size.
    """
    votes = _stack_class_columns(ngrams, "votes")
    effective_counts = votes * (
        votes.sum(axis=0) / _stack_class_columns(ngrams, "squares").sum(axis=0)
    )
    tested = np.flatnonzero(effective_counts.sum(axis=0) >= MIN_TEXTS)
    observed = effective_counts[:, tested]
    half_g = (
        observed
        * np.log(np.maximum(observed, 1) / (proportions * observed.sum(axis=0)))
    ).sum(axis=0)
    p_values = np.array([math.erfc(root) for root in np.sqrt(half_g.clip(0)).tolist()])
    ranked = np.sort(p_values)
    passing = ranked[
        ranked * len(ranked) <= FALSE_DISCOVERY_RATE * np.arange(1, len(ranked) + 1)
    ]
    is_significant = np.zeros(effective_counts.shape[1], bool)
    is_significant[tested] = p_values <= passing.max(initial=-1)
    return is_significant


def _to_uint64_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.array([table[f"{prefix}_{label}"].to_numpy() for label in (0, 1)])


def _compute_class_proportions(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) / counts.sum()


def _pad_with_unknown(values: np.ndarray, fill_value: float) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, 1)), constant_values=fill_value)
