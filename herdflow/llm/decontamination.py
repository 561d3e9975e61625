"""Detect benchmark contamination in documents using approximate matching.

Texts are compared as word sequences, ignoring case and punctuation. A document matches an item if
it has a span whose word-level edit distance to the item is at most ``edit_share`` times the item's
length. Candidates come from ``cgk.WindowIndex`` and are verified exactly, so there are no false
positives. Exact matches are always found; approximate matches are found with ``target_recall``.

The search does not shuffle documents. The benchmark is indexed and broadcast in blocks of
``block_bytes``, and the documents are scanned once per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.cgk import WindowIndex
from herdflow.llm.tasks import ROW_BYTES, apply_text_udf, whole_text
from herdflow.llm.words import Words

_MATCH_FIELDS = ("item_id", "item_words", "edits", "start_word", "end_word")
MATCHES_TYPE = pa.list_(pa.struct({name: pa.int64() for name in _MATCH_FIELDS}))


@dataclass(frozen=True)
class Decontamination:
    """Searches documents for the items in ``benchmark`` (columns ``item_id`` and ``text``).

    Items or documents with no words never match, and an empty benchmark yields no matches. Null
    IDs are passed through. Each document row is searched independently, including duplicates.
    """

    benchmark: DataFrame
    edit_share: float = 0.2
    target_recall: float = 0.95
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 <= self.edit_share < 1:
            raise ValueError("edit_share must be at least 0 and less than 1")

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return one row per matching (document, benchmark item) pair.

        Columns are ``doc_id``, ``item_id``, ``item_words``, the edit distance ``edits``, and the
        closest span, from ``start_word`` to ``end_word`` (exclusive). Ties go to the earliest span.
        """
        dfs = (
            docs.select("doc_id", F.inline(matches))
            for matches in self._matches_per_block()
        )
        return _union_all(dfs)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item, preserving all columns.

        The first block is applied as a filter. Each later block runs as a separate job that writes
        only the digests of contaminated documents for an anti join, so the corpus is never
        rewritten and no task loads more than one block.
        """
        match_columns = self._matches_per_block()
        filtered_df = docs.where(F.size(next(match_columns)) == 0)
        digest = F.sha2(F.concat_ws(":", F.xxhash64("doc_id"), whole_text("text")), 256)
        rejected_dfs = [
            materialize(
                docs.where(F.size(matches) > 0).select(digest.alias("digest")),
                "rejected",
            )
            for matches in match_columns
        ]
        if not rejected_dfs:
            return filtered_df
        keyed_df = filtered_df.select(
            digest.alias("digest"), F.struct("*").alias("row")
        )
        return keyed_df.join(_union_all(rejected_dfs), "digest", "anti").select("row.*")

    def _matches_per_block(self) -> Iterator[Column]:
        items = self.benchmark.select(F.col("item_id").cast("long"), whole_text("text"))
        block, size = [], 0
        for item_id, text in items.toLocalIterator():
            if size >= self.block_bytes:
                yield self._matches(block)
                block, size = [], 0
            block.append((item_id, text))
            size += len(text) + ROW_BYTES
        yield self._matches(block)

    def _matches(self, items: Sequence[tuple[int, str]]) -> Column:
        block = _IndexedItemBlock(
            list(dict.fromkeys(items)), self.edit_share, self.target_recall
        )
        block_bc = self.benchmark.sparkSession.sparkContext.broadcast(block)
        return apply_text_udf(
            lambda texts: block_bc.value.matches(texts), MATCHES_TYPE, "text"
        )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.union(right), dfs)


class _IndexedItemBlock:
    """A block of benchmark items and its search index."""

    def __init__(
        self, items: Sequence[tuple[int, str]], edit_share: float, target_recall: float
    ):
        words = Words.terms(pa.array([text for _, text in items], pa.string()))
        hashes = words.hashes()
        non_empty = np.flatnonzero(words.counts)
        self.item_ids = [items[i][0] for i in non_empty]
        self.edit_limits = np.floor(words.counts[non_empty] * edit_share + 1e-9).astype(
            int
        )
        sequences = [hashes[words.bounds[i] : words.bounds[i + 1]] for i in non_empty]
        self.index = (
            WindowIndex(sequences, self.edit_limits, target_recall)
            if sequences
            else None
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        best = [{} for _ in range(len(texts))]
        for text_idx, item_idx, match in (
            self._verified(Words.terms(texts)) if self.index else ()
        ):
            best[text_idx][item_idx] = min(match, best[text_idx].get(item_idx, match))
        rows = [
            [
                (self.item_ids[i], len(self.index.item(i)), *by_item[i])
                for i in sorted(by_item)
            ]
            for by_item in best
        ]
        return pa.array(rows, MATCHES_TYPE)

    def _verified(
        self, words: Words
    ) -> Iterator[tuple[int, int, tuple[int, int, int]]]:
        hashes = words.hashes()
        span_batches = (
            self._stretches(words, *batch) for batch in self.index.candidates(hashes)
        )
        for text_idx, i, start, end in chain.from_iterable(span_batches):
            item = self.index.item(i)
            span = hashes[start:end]
            max_edits = self.edit_limits[i]
            # Lower bound: each item word missing from the span costs at least one edit.
            if len(set(item.tolist()).difference(span.tolist())) <= max_edits:
                edits, match_start, match_end = find_closest_span(item, span)
                if edits <= max_edits:
                    offset = start - words.bounds[text_idx]
                    yield text_idx, i, (edits, offset + match_start, offset + match_end)

    def _stretches(self, words: Words, items, positions, starts) -> Iterator[list[int]]:
        """Return (text index, item index, start, end) spans to verify, merging overlapping ones."""
        padding = self.edit_limits
        lengths = np.diff(self.index.bounds)
        starts = np.maximum(
            starts - padding[items], words.bounds[words.owners_of(positions)]
        )
        items, starts = np.divmod(np.sort(items << 32 | starts), 1 << 32)
        texts = words.owners_of(starts)
        ends = np.minimum(
            starts + (lengths + 2 * padding)[items], words.bounds[texts + 1]
        )
        is_new_span = np.ones(len(texts), bool)
        is_new_span[1:] = (
            (np.diff(texts) != 0) | (np.diff(items) != 0) | (starts[1:] > ends[:-1])
        )
        span_columns = (
            values[is_new_span].tolist() for values in (texts, items, starts)
        )
        return zip(*span_columns, ends[np.roll(is_new_span, -1)].tolist())


def find_closest_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the span of ``words`` closest to ``item``."""
    # Each dynamic programming cell is encoded as ``cost * cost_scale + span start``.
    cost_scale = len(words) + 1
    row = np.arange(cost_scale)
    insertion_costs = row * cost_scale
    for word in item:
        substitution_costs = row[:-1] + cost_scale * (words != word)
        row = row + cost_scale
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), cost_scale), end
