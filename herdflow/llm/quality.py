"""Text quality classification using a few interpretable rules over text statistics."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from herdflow.llm.rule_ensemble import RuleEnsemble
from herdflow.llm.sampling import sample_per_label
from herdflow.llm.tasks import apply_text_udf
from herdflow.llm.words import Words, byte_class, hash_pairs

QUALITY_THRESHOLD = 0.7
SHORT_WORD_BYTES = 3

# Features that measure the fraction of a text's bytes in a given byte class.
_BYTE_CLASS_FEATURES = {
    "letter_share": byte_class(rb"[A-Za-z\x80-\xff]"),
    "capital_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "punctuation_share": byte_class(rb"[.,;:?]"),
    "symbol_share": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
_WORD_STATISTICS = (
    "words",
    "words_per_line",
    "mean_word_bytes",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
)
STATISTICS_TYPE = pa.struct(
    {name: pa.float64() for name in (*_BYTE_CLASS_FEATURES, *_WORD_STATISTICS)}
)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1 using ``text_statistics``. ``str(model.rules)`` lists the rules."""

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 10_000,
        penalty: float = 3e-4,
    ) -> "QualityModel":
        """Train on ``labels`` (``doc_id``, and ``label``: 1 for high quality and 0 for low).

        Uses at most ``max_per_class`` examples per label; see ``sample_per_label``. With no
        negative examples every text scores 1, and with only negative examples every text scores 0.
        """
        sample = sample_per_label(docs, labels, max_per_class)
        featurized = sample.select(
            "doc_id", "label", "weight", text_statistics("text").alias("of")
        )
        examples = featurized.toArrow().sort_by("doc_id").flatten()
        targets = examples["label"].to_numpy()
        if targets.all() or not targets.any():
            return cls(RuleEnsemble(math.inf if targets.all() else -math.inf, {}))
        features = {
            name: examples[f"of.{name}"].to_numpy() for name in STATISTICS_TYPE.names
        }
        return cls(
            RuleEnsemble.fit(features, targets, examples["weight"].to_numpy(), penalty)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality. It is never null and depends only on the text."""
        return self.rules.probability(text_statistics(text))

    def keep_good(
        self, docs: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, preserving duplicates and all columns."""
        return docs.where(self.score("text") >= min_score)


def text_statistics(text: Column | str) -> Column:
    """Compute a ``STATISTICS_TYPE`` struct for the text. All fields are 0 for empty text.

    Words are split on whitespace. ``stutter_share`` measures consecutive duplicate words. A word
    or trigram counts as repeated if it occurs anywhere earlier in the text.
    """
    return apply_text_udf(_compute_statistics, STATISTICS_TYPE, text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    hashes = words.hashes()
    text_indices = words.owners
    lengths = words.ends - words.starts

    def count_bytes(class_table: bytes) -> np.ndarray:
        mask = np.frombuffer(words.data.translate(class_table), np.uint8)
        return np.add.reduceat(mask, words.text_bounds[:-1], dtype=np.uint32)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(words.counts, 1)

    def find_repeats(indices: np.ndarray, ngram_hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(indices << 40 | (ngram_hashes >> 24).astype(np.int64))
        return keys[1:][keys[1:] == keys[:-1]] >> 40

    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams = hash_pairs(hash_pairs(hashes[:-2], hashes[1:-1]), hashes[2:])
    in_same_text = text_indices[2:] == text_indices[:-2]
    text_bytes = np.maximum(np.diff(words.text_bounds) - 1, 1)
    stats = {
        name: count_bytes(class_table) / text_bytes
        for name, class_table in _BYTE_CLASS_FEATURES.items()
    } | {
        "words": words.counts.astype(float),
        "words_per_line": words.counts / count_bytes(byte_class(rb"\n")),
        "mean_word_bytes": mean_per_word(text_indices, lengths),
        "short_word_share": mean_per_word(text_indices, lengths <= SHORT_WORD_BYTES),
        "stutter_share": mean_per_word(text_indices[1:][repeats_previous]),
        "repeated_word_share": mean_per_word(find_repeats(text_indices, hashes)),
        "repeated_trigram_share": mean_per_word(
            find_repeats(text_indices[2:][in_same_text], trigrams[in_same_text])
        ),
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTICS_TYPE.names], type=STATISTICS_TYPE
    )
