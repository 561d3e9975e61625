"""Score texts with a hidden Markov language model trained on a full corpus.

States emit symbols: one per frequent word, and one per suffix bucket of rare words. A symbol's
probability is split among its words by their add-one smoothed counts, and each suffix bucket
reserves one pseudo-count for unseen words. The model therefore covers the full vocabulary while
broadcasting only a bounded part of it; counts for the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.hidden_markov import HiddenMarkov
from herdflow.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    sum_vectors,
    select_texts,
)
from herdflow.llm.vocabulary import (
    NUM_SUFFIX_BUCKETS,
    TOKENIZED_BATCH_BYTES,
    Alphabet,
    count_tokens,
    split_tokens,
)
from herdflow.llm.words import lengths_to_offsets, unflatten_bytes, flatten_bytes

# Training restarts the chain after this many tokens, which bounds the memory of a backward pass.
TRAINING_SEGMENT_LENGTH = 256
_TRAINING_BATCH_BYTES = 1 << 19
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, path_score double, log_counts double, infrequent array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """An HMM language model. ``shares`` holds each symbol's total add-one smoothed word count."""

    counts: DataFrame
    alphabet: Broadcast
    shares: np.ndarray
    chain: HiddenMarkov
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 16,
        folds: int = 8,
        passes: int = 1,
        symbols: int = 1 << 14,
        broadcast_tokens: int = 1 << 19,
    ) -> "LanguageModel":
        """Train with Baum-Welch on all tokens in ``docs``, which may be empty.

        The first pass splits the corpus into ``folds`` mini-batches and updates the model after
        each, which converges much faster than a single update. It is followed by ``passes``
        full-batch updates. At most ``symbols`` words are assigned a dedicated symbol.
        """
        if symbols + NUM_SUFFIX_BUCKETS > 1 << 16:
            raise ValueError(
                f"at most {(1 << 16) - NUM_SUFFIX_BUCKETS} words can have their own symbols"
            )
        texts = select_texts(docs)
        counts = count_tokens(texts)
        alphabet = Alphabet.of(counts, broadcast_tokens, symbols)
        alphabet_bc = docs.sparkSession.sparkContext.broadcast(alphabet)
        totals = sum_vectors(
            counts, partial(_compute_symbol_totals, alphabet_bc), 2 * len(alphabet)
        )
        occurrences, distinct_words = totals.reshape(2, -1)
        pseudo_counts = distinct_words + (
            np.arange(len(alphabet)) >= alphabet.own_symbols
        )

        encoded = map_batches(
            texts.select("text"),
            partial(_split_into_segments, alphabet_bc),
            "symbols binary",
        )
        fold = F.pmod(F.xxhash64("symbols"), folds).alias("fold")
        segments = materialize(encoded.select(fold, "symbols"), "symbols")
        hmm = HiddenMarkov.random(states, occurrences + pseudo_counts)
        fold_dfs = [segments.where(F.col("fold") == i) for i in range(folds)]
        for train_df in fold_dfs + [segments] * passes:
            expected = _compute_expected_counts(train_df.select("symbols"), hmm)
            hmm = (
                HiddenMarkov.from_counts(expected, pseudo_counts)
                if expected.any()
                else hmm
            )
        token_totals = round(occurrences.sum()), round(distinct_words.sum())
        return cls(counts, alphabet_bc, occurrences + pseudo_counts, hmm, *token_totals)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with a null ID.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10
        probabilities of the full text: ``score`` from the HMM, exact over all state paths, and
        ``base_score`` from an add-one unigram model. A null or empty text has only its end token.
        """
        # A word's probability is its count plus one, times this model's emission per unit count.
        unit_hmm = replace(
            self.chain, emissions=self.chain.emissions / self.shares[:, None]
        )
        score_paths = partial(_score_paths, self.alphabet, unit_hmm)
        scores = map_batches(select_texts(docs), score_paths, _PARTIAL_SCORES_SCHEMA)
        scores = materialize(
            scores.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        infrequent_tokens = scores.select("row", F.explode("infrequent").alias("token"))
        infrequent_stats = (
            infrequent_tokens.join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("logs")
        num_tokens = F.col("n_tokens")
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        doc_stats = scores.withColumn("infrequent", F.size("infrequent"))
        return doc_stats.join(infrequent_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (num_tokens - F.col("infrequent") + F.zeroifnull("known")).alias("n_known"),
            (log_counts - num_tokens * math.log10(smoothed_total)).alias("base_score"),
            (log_counts + F.col("path_score")).alias("score"),
        )


def _compute_symbol_totals(
    alphabet_bc: Broadcast, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield per-symbol occurrence counts concatenated with per-symbol distinct word counts."""
    num_symbols = len(alphabet_bc.value)
    for batch in rebatch_by_size(batches, "token", TOKENIZED_BATCH_BYTES):
        symbols, _ = alphabet_bc.value.look_up(batch["token"])
        occurrences = np.bincount(symbols, batch["count"], minlength=num_symbols)
        yield np.append(occurrences, np.bincount(symbols, minlength=num_symbols))


def _split_into_segments(alphabet_bc: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", TOKENIZED_BATCH_BYTES):
        tokens, lengths = split_tokens(batch["text"])
        symbols = alphabet_bc.value.look_up(tokens.dictionary)[0][tokens.indices]
        offsets = lengths_to_offsets(lengths).tolist()
        starts = [
            i
            for a, b in zip(offsets, offsets[1:])
            for i in range(a, b, TRAINING_SEGMENT_LENGTH)
        ]
        byte_offsets = np.array([*starts, len(symbols)]) * symbols.itemsize
        yield pa.record_batch({"symbols": unflatten_bytes(symbols, byte_offsets)})


def _compute_expected_counts(segments: DataFrame, hmm: HiddenMarkov) -> np.ndarray:
    def run_e_step(batches: Batches) -> Iterator[np.ndarray]:
        for batch in rebatch_by_size(batches, "symbols", _TRAINING_BATCH_BYTES):
            data, offsets = flatten_bytes(batch["symbols"])
            yield hmm.expected_counts(
                np.frombuffer(data, "<u2"), np.diff(offsets) // 2
            ).ravel()

    return sum_vectors(segments, run_e_step, math.prod(hmm.counts_shape)).reshape(
        hmm.counts_shape
    )


def _score_paths(
    alphabet_bc: Broadcast, hmm: HiddenMarkov, batches: Batches
) -> Batches:
    """Compute partial scores and list the infrequent tokens whose counts are joined in later."""
    for batch in rebatch_by_size(batches, "text", TOKENIZED_BATCH_BYTES):
        tokens, lengths = split_tokens(batch["text"])
        symbols, counts = alphabet_bc.value.look_up(tokens.dictionary)
        codes = tokens.indices.to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        infrequent = np.flatnonzero((counts == 0).take(codes))
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "path_score": hmm.log_likelihoods(symbols.take(codes), lengths),
            "log_counts": np.add.reduceat(
                np.log10(counts + 1).take(codes), offsets[:-1]
            ),
            "infrequent": pa.ListArray.from_arrays(
                np.searchsorted(infrequent, offsets),
                tokens.dictionary.take(codes[infrequent]),
            ),
        }
        yield pa.record_batch(columns)
