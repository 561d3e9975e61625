"""Exact token counts for a corpus, and a bounded alphabet that maps tokens to model symbols.

Texts are tokenized by lowercasing A-Z and splitting on ASCII whitespace. Each text is followed by
one end-of-text token, represented by the empty string.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.tasks import Batches, map_batches, rebatch_by_size
from herdflow.llm.words import flatten_bytes

TOKENIZED_BATCH_BYTES = 8 << 20
# Rare words are bucketed by suffix, with one shared symbol per bucket.
NUM_SUFFIX_BUCKETS = 509
# Words below this count have too little data to justify a dedicated symbol.
MIN_SYMBOL_COUNT = 8


def split_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast("string")), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return (
        tokens.flatten().dictionary_encode(),
        tokens.value_lengths().to_numpy().astype(np.int64),
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Materialize the ``count`` of each distinct ``token``, using map-side pre-aggregation."""

    def count_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", TOKENIZED_BATCH_BYTES):
            tokens, _ = split_tokens(batch["text"])
            counts = np.bincount(tokens.indices)
            yield pa.record_batch({"token": tokens.dictionary, "count": counts})

    partial_counts = map_batches(
        texts.select("text"), count_partition, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )


@dataclass(frozen=True)
class Alphabet:
    """The most frequent tokens and their counts. The top ``own_symbols`` get dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    @classmethod
    def of(cls, counts: DataFrame, max_tokens: int, max_symbols: int) -> "Alphabet":
        """Build an alphabet using the lowest count threshold that keeps at most ``max_tokens``."""
        histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
        top_bins = histogram.orderBy(F.desc("count")).limit(max_tokens).toArrow()
        thresholds = top_bins["count"].to_numpy()[
            np.cumsum(top_bins["tokens"]) <= max_tokens
        ]
        top_tokens = counts.where(
            F.col("count") >= int(thresholds.min(initial=2**63 - 1))
        ).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        frequencies = top_tokens["count"].to_numpy()
        num_dedicated_symbols = min(
            max_symbols, int((frequencies >= MIN_SYMBOL_COUNT).sum())
        )
        return cls(
            top_tokens["token"].combine_chunks().cast("string"),
            frequencies,
            num_dedicated_symbols,
        )

    def __len__(self) -> int:
        return self.own_symbols + NUM_SUFFIX_BUCKETS

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Out-of-vocabulary tokens have a count of 0."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        data, offsets = flatten_bytes(tokens)
        padded = np.frombuffer(bytes(2) + data, np.uint8)
        lengths = np.diff(offsets)
        last_byte = padded[offsets[1:] + 1]
        second_last_byte = padded[offsets[1:]].astype(np.int32)
        suffix_buckets = (
            second_last_byte * (lengths > 1) * 256 + last_byte * (lengths > 0)
        ) % NUM_SUFFIX_BUCKETS
        symbols = np.where(
            ranks < self.own_symbols, ranks, self.own_symbols + suffix_buckets
        )
        return symbols.astype("<u2"), np.append(self.counts, 0)[ranks]
