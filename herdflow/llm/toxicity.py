"""Toxicity scoring from the likelihood ratio of toxic and non-toxic language models.

Both are Kneser-Ney models over lowercased words; see ``kneser_ney``. Longer words are preceded by
their stems as extra tokens, so that rare inflections of an insult still count. The log-likelihood
ratio is normalized by the token count. A long text takes the maximum over all its passages, so that
harmless text can't dilute a toxic part. A logistic regression fitted to the training examples
calibrates the result into a probability. Only the training examples are shuffled.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.kneser_ney import BOUNDARY_TOKEN, ClassModels, compute_vote_weight
from herdflow.llm.logistic import fit_lasso_logistic
from herdflow.llm.sampling import sample_per_label
from herdflow.llm.tasks import Batches, map_batches, rebatch_by_size, apply_text_udf
from herdflow.llm.words import Words, lengths_to_offsets, hash_pairs, expand_ranges

STEM_BYTES = (4, 6)
PASSAGE_TOKENS = 256
_CALIBRATION_PENALTY = 1e-4
_RESOLUTION = 2.0**-24
_SIGNATURE_WORDS = 5
_SUM_FIELDS = ("count", "votes", "squares")


@dataclass(frozen=True)
class ToxicityModel:
    """Models toxicity log odds as ``intercept + slope * mean log-likelihood ratio``."""

    models: Broadcast | None
    intercept: float
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 5000,
        max_ngrams: int = 500_000,
    ) -> "ToxicityModel":
        """Fit the model on ``labels`` (``doc_id``, and ``label``: 1 for toxic, 0 for non-toxic).

        Uses at most ``max_per_class`` examples per label; see ``sample_per_label``. Exact and most
        near duplicates are removed, since their words would otherwise all seem typical of a class.
        The models keep the most frequent words and repeated bigrams, up to ``max_ngrams`` of each.
        With no toxic examples every text scores 0, and with only toxic ones every text scores 1.
        """
        signature = apply_text_udf(
            _compute_minhash_signatures, pa.int64(), "text"
        ).alias("signature")
        with_signatures = sample_per_label(docs, labels, max_per_class).select(
            "*", signature
        )
        deduplicated = with_signatures.groupBy("label", "weight", "signature").agg(
            F.min("text").alias("text")
        )
        examples = materialize(deduplicated, "examples")
        classes = {row.label for row in examples.select("label").distinct().collect()}
        if len(classes) < 2:
            return cls(None, math.inf if classes == {1} else -math.inf)
        class_models = ClassModels.estimate(*_count_expressions(examples, max_ngrams))
        models = docs.sparkSession.sparkContext.broadcast(class_models)
        scored = examples.select(
            _log_likelihood_ratio(models, "text"), "label", "weight"
        ).toArrow()
        ratios, targets, weights = (column.to_numpy() for column in scored.columns)
        scale = (
            abs(np.median(ratios[targets == 1]) - np.median(ratios[targets == 0]))
            or 1.0
        )
        intercept, slopes = fit_lasso_logistic(
            ratios / scale, targets, weights, _CALIBRATION_PENALTY
        )
        return cls(models, intercept, float(slopes[0] / scale))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, never null and independent of other rows.

        A text with no words has a log-likelihood ratio of 0, as if equally likely in both models.
        """
        linear_term = (
            self.slope * _log_likelihood_ratio(self.models, text)
            if self.models
            else F.lit(0.0)
        )
        return 1 / (1 + F.exp(-self.intercept - linear_term))


def _log_likelihood_ratio(models: Broadcast, text: Column | str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, text_indices = _tokenize_with_boundaries(texts)
        non_toxic_probs, toxic_probs = models.value.probabilities(tokens)
        lengths = np.bincount(text_indices)
        return pa.array(
            _compute_max_passage_means(np.log(toxic_probs / non_toxic_probs), lengths)
            * (lengths > 1)
        )

    return apply_text_udf(score_batch, pa.float64(), text)


def _compute_max_passage_means(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's maximum rolling mean over ``PASSAGE_TOKENS``, or its mean if shorter."""
    # Fixed-point sums are exact, so a text's result doesn't depend on earlier texts in the batch.
    prefix_sums = lengths_to_offsets((values / _RESOLUTION).astype(np.int64))
    offsets = lengths_to_offsets(lengths)
    window_sizes = np.minimum(lengths, PASSAGE_TOKENS)
    window_counts = lengths - window_sizes + 1
    starts = expand_ranges(offsets[:-1], window_counts)
    window_sums = (
        prefix_sums[starts + np.repeat(window_sizes, window_counts)]
        - prefix_sums[starts]
    )
    return (
        np.maximum.reduceat(window_sums, lengths_to_offsets(window_counts)[:-1])
        * _RESOLUTION
        / window_sizes
    )


def _tokenize_with_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem and word hashes of all texts, and the text index of each bigram.

    A ``BOUNDARY_TOKEN`` precedes and follows each text.
    """
    terms = Words.terms(texts)
    stem_counts = np.searchsorted(STEM_BYTES, terms.ends - terms.starts)
    tokens = np.repeat(terms.hashes(), stem_counts + 1)
    word_offsets = lengths_to_offsets(stem_counts + 1)
    for i, stem_size in enumerate(STEM_BYTES):
        long_indices = np.flatnonzero(stem_counts > i)
        stems = replace(
            terms,
            starts=terms.starts[long_indices],
            ends=terms.starts[long_indices] + stem_size,
        )
        tokens[word_offsets[long_indices] + i] = stems.hashes()
    text_offsets = word_offsets[terms.bounds]
    return np.insert(tokens, text_offsets, BOUNDARY_TOKEN), np.repeat(
        np.arange(len(texts)), np.diff(text_offsets) + 1
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return the minimum word-shingle hash of each text, which near duplicates usually share."""
    terms = Words.terms(texts)
    signatures = []
    for word_hashes in np.split(terms.hashes(), terms.bounds[1:-1]):
        shingles = word_hashes
        for length in range(1, min(_SIGNATURE_WORDS, len(word_hashes))):
            shingles = hash_pairs(shingles[:-1], word_hashes[length:])
        signatures.append(shingles.min(initial=2**64 - 1))
    return pa.array(np.array(signatures, np.uint64).view(np.int64))


def _compute_partial_counts(batches: Batches) -> Batches:
    """Pre-aggregate ``_SUM_FIELDS`` per label for bigrams and, with a null context, unigrams."""
    keys = ["context", "word", "label"]
    count_agg = ([], "count_all")
    for batch in rebatch_by_size(batches):
        hashes, text_indices = _tokenize_with_boundaries(batch["text"])
        tokens = hashes.view(np.int64)
        labels = batch["label"].take(text_indices)
        for context in (tokens[:-1], pa.nulls(len(text_indices), pa.int64())):
            occurrences = pa.table(
                [context, tokens[1:], labels, text_indices], [*keys, "text"]
            )
            per_text = occurrences.group_by(
                [*keys, "text"], use_threads=False
            ).aggregate([count_agg])
            counts = per_text["count_all"].to_numpy()
            lengths = np.bincount(text_indices)
            votes = compute_vote_weight(counts, lengths[per_text["text"].to_numpy()])
            stats = pa.table(
                [*per_text.select(keys), counts, votes, votes**2], [*keys, *_SUM_FIELDS]
            )
            totals = stats.group_by(keys, use_threads=False).aggregate(
                [(name, "sum") for name in _SUM_FIELDS]
            )
            yield from totals.rename_columns([*keys, *_SUM_FIELDS]).to_batches()


def _count_expressions(
    examples: DataFrame, max_ngrams: int
) -> tuple[pa.Table, pa.Table]:
    """Build the unigram and bigram count tables for ``ClassModels.estimate``."""
    schema = "context long, word long, label int, count long, votes long, squares long"
    partial_counts = map_batches(examples, _compute_partial_counts, schema)
    class_columns = {
        f"{name}_{label}": F.when(F.col("label") == label, F.col(name)).otherwise(0)
        for name in _SUM_FIELDS
        for label in (0, 1)
    }
    sums = (F.sum(column).alias(name) for name, column in class_columns.items())
    counts = materialize(
        partial_counts.groupBy("context", "word").agg(*sums), "expressions"
    )

    is_bigram = F.col("context").isNotNull()
    total_count = F.col("count_0") + F.col("count_1")
    unigrams = counts.groupBy("word").agg(
        *(F.sum(F.when(~is_bigram, F.col(name))).alias(name) for name in class_columns),
        *(
            F.count_if(is_bigram & (F.col(f"count_{label}") > 0)).alias(
                f"contexts_{label}"
            )
            for label in (0, 1)
        ),
        F.count_if(is_bigram).alias("contexts"),
    )
    bigrams = counts.where(is_bigram & (total_count > 1)).orderBy(
        total_count.desc(), "context", "word"
    )
    return (
        unigrams.orderBy(total_count.desc(), "word").limit(max_ngrams).toArrow(),
        bigrams.limit(max_ngrams).toArrow(),
    )
