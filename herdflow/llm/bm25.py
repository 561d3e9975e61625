"""A BM25 inverted index over one shard of a corpus, weighted by corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from herdflow.llm.tasks import rebatch_by_size, sum_vectors
from herdflow.llm.words import Words, lengths_to_offsets, expand_ranges

K1, B = 1.2, 0.75
# Terms are bucketed by the high bits of their hash to bound the broadcast size.
BUCKET_BITS = 20
# A posting packs the high bits of a term hash with a document index in this many low bits.
_TEXT_BITS = 20
_TEXT_MASK = (1 << _TEXT_BITS) - 1


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per term bucket, and mean document length in terms."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        def count_terms(batch: pa.RecordBatch) -> np.ndarray:
            postings, term_freqs = _build_postings(batch)
            batch_counts = np.bincount(
                _get_bucket_ids(postings), minlength=(1 << BUCKET_BITS) + 2
            )
            batch_counts[-2:] = len(batch), term_freqs.sum()
            return batch_counts

        size = (1 << BUCKET_BITS) + 2
        counts = sum_vectors(
            docs.select("text"),
            lambda batches: map(count_terms, rebatch_by_size(batches)),
            size,
        )
        num_docs, num_terms = counts[-2:]
        doc_freqs = np.minimum(counts[:-2], num_docs)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_terms, 1) / max(num_docs, 1))


class ShardIndex:
    """Scores a shard's documents against one document's ``query_terms`` highest-weighted terms."""

    def __init__(
        self, shard: pa.RecordBatch, corpus_stats: CorpusStatistics, query_terms: int
    ):
        postings, term_freqs = _build_postings(shard)
        doc_indices = (postings & _TEXT_MASK).astype(np.int64)
        doc_lengths = np.bincount(doc_indices, term_freqs, len(shard))
        length_norm = K1 * (1 - B + B * doc_lengths / corpus_stats.mean_length)
        _, list_lengths = _run_length_encode(postings >> _TEXT_BITS)
        # A term that occurs in only one document cannot match a neighbour.
        shared = np.flatnonzero(np.repeat(list_lengths > 1, list_lengths))
        postings = postings[shared]
        term_freqs = term_freqs[shared]
        doc_indices = doc_indices[shared]
        saturation = term_freqs * (K1 + 1) / (term_freqs + length_norm[doc_indices])
        self._size, self._texts = len(shard), doc_indices
        self._weights = corpus_stats.idf[_get_bucket_ids(postings)] * saturation
        self._list_lengths = list_lengths[list_lengths > 1]
        self._list_starts = lengths_to_offsets(self._list_lengths)[:-1]
        self._query_terms = query_terms
        # Sort each document's posting lists by descending weight via a packed (doc, weight, list) key.
        list_ids = np.repeat(np.arange(len(self._list_lengths)), self._list_lengths)
        inverted_weights = (
            (1 - self._weights / self._weights.max(initial=1)) * 0x3FFF
        ).astype(np.int64)
        self._lists_of_texts = (
            np.sort(doc_indices << 43 | inverted_weights << 29 | list_ids)
            & (1 << 29) - 1
        )
        self._text_bounds = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(shard))
        ).tolist()

    def scores(self, doc_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the document at ``doc_index`` as the query."""
        start, end = self._text_bounds[doc_index : doc_index + 2]
        query = self._lists_of_texts[start : min(start + self._query_terms, end)]
        hits = expand_ranges(self._list_starts[query], self._list_lengths[query])
        return np.bincount(self._texts[hits], self._weights[hits], self._size)


def _build_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term, document) postings, sorted by term, and their term frequencies."""
    if len(batch) > 1 << _TEXT_BITS:
        raise ValueError(f"a shard may hold at most {1 << _TEXT_BITS} documents")
    posting_chunks, doc_offset = [], 0
    for chunk in rebatch_by_size([batch]):
        terms = Words.terms(chunk["text"])
        doc_indices = (terms.owners + doc_offset).astype(np.uint64)
        posting_chunks.append(terms.hashes() >> _TEXT_BITS << _TEXT_BITS | doc_indices)
        doc_offset += len(chunk)
    return _run_length_encode(np.sort(np.concatenate(posting_chunks)))


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return values.take(bounds[:-1]), np.diff(bounds)


def _get_bucket_ids(postings: np.ndarray) -> np.ndarray:
    return (postings >> 64 - BUCKET_BITS).astype(np.int64)
