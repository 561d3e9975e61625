"""Pack documents into training sequences so that related documents share a context window.

Documents are sorted by a MinHash of their terms, which groups those with similar vocabulary, and
then split into shards of bounded size. Each shard gets a BM25 index. A window starts with a seed
document and is filled with the seed's highest-scoring unused neighbours. The neighbour that
overflows the window is split, and its remainder seeds the next window.

The texts are shuffled once. Only the last sequence of each range partition can be incomplete.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.llm.bm25 import CorpusStatistics, ShardIndex
from herdflow.llm.sampling import compute_range_boundaries
from herdflow.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    apply_text_udf,
    select_texts,
)
from herdflow.llm.tokenizing import BroadcastEncoder
from herdflow.llm.words import Words, lengths_to_offsets, unflatten_bytes, mix64

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# Per-document overhead when sizing shards, since every query scores all documents in a shard.
_DOCUMENT_BYTES = 512
_SORT_KEY_TYPE = pa.struct({"key": pa.int64(), "range": pa.int32()})


def pack(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    window: int = 1024,
    query_terms: int = 32,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack ``docs`` and return one row per document piece, with ``ids`` as little-endian uint32.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``, giving
    ``doc_tokens`` tokens (one for a null or empty text). A piece holds ``length`` of those tokens,
    beginning at ``start``, and is placed at ``offset`` in its sequence. Sequences have no gaps and
    at most ``window`` tokens. Sequence IDs are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null ID. Ties between neighbours are
    broken by position in the shard, so the result does not depend on the input partitioning.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    encoder = BroadcastEncoder(spark, tokenizer, end_id)
    corpus_stats_bc = spark.sparkContext.broadcast(CorpusStatistics.of(texts))
    # Range partitions vary in size; leave headroom so that most still fit in one shard.
    boundaries = compute_range_boundaries(
        texts, shard_bytes * 2 // 3, _sort_key_column(np.empty(0, np.int64))["key"]
    )
    keyed_df = texts.withColumn("place", _sort_key_column(boundaries)).select(
        "doc_id", "text", "place.*"
    )
    partitioned_df = keyed_df.repartitionById(len(boundaries) + 1, F.col("range"))

    def pack_partition(batches: Batches) -> Batches:
        num_packed = 0
        for shard in rebatch_by_size(batches, "text", shard_bytes, _DOCUMENT_BYTES):
            ids, offsets = encoder.get().encode(shard["text"])
            index = ShardIndex(shard, corpus_stats_bc.value, query_terms)
            order = compute_packing_order(
                index, np.diff(offsets).tolist(), window, num_packed % window
            )
            yield _split_into_pieces(shard, ids, offsets, order, window, num_packed)
            num_packed += len(ids)

    return map_batches(
        partitioned_df.sortWithinPartitions("key", "doc_id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("piece")
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped_df.select(
        "sequence_id",
        F.aggregate("piece.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("piece.doc_id").alias("doc_ids"),
        F.col("piece.offset").alias("offsets"),
    )


def compute_packing_order(
    index: ShardIndex, lengths: list[int], window: int, offset: int
) -> list[int]:
    """Return a shard's greedy packing order, starting ``offset`` tokens into the first window."""
    order, used_mask = [0], np.zeros(len(lengths))
    used_mask[0], offset = -np.inf, offset + lengths[0]
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) + used_mask
        offset = offset % window
        while offset < window and len(order) < len(lengths):
            best_idx = int(scores.argmax())
            scores[best_idx] = used_mask[best_idx] = -np.inf
            order.append(best_idx)
            offset += lengths[best_idx]
    return order


def _sort_key_column(boundaries: np.ndarray) -> Column:
    return apply_text_udf(
        partial(_compute_sort_keys, boundaries),
        _SORT_KEY_TYPE,
        "text",
        F.col("doc_id").cast("string"),
    )


def _compute_sort_keys(
    boundaries: np.ndarray, texts: pa.Array, names: pa.Array
) -> pa.Array:
    """Return each document's sort key and range partition.

    The key is two MinHashes, salted with a hash of the ID to split up large groups of duplicates.
    """
    terms = Words.terms(texts)
    id_words = Words.split(names)
    hash_halves = terms.hashes().view(np.uint32).reshape(-1, 2)
    has_terms = terms.counts > 0
    keys = np.zeros(len(texts), np.uint64)
    keys[id_words.owners] = id_words.hashes() >> 34
    for hashes, shift in zip(hash_halves.T, (46, 30)):
        min_hashes = np.minimum.reduceat(hashes, terms.bounds[:-1][has_terms]).astype(
            np.uint64
        )
        keys[has_terms] |= mix64(min_hashes) >> 48 << shift
    keys = keys.astype(np.int64)
    partition_ids = np.searchsorted(boundaries, keys, "right").astype(np.int32)
    return pa.StructArray.from_arrays([keys, partition_ids], type=_SORT_KEY_TYPE)


def _split_into_pieces(
    shard: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    order: list[int],
    window: int,
    num_packed: int,
) -> pa.RecordBatch:
    """Concatenate documents after ``num_packed`` earlier tokens and split at window boundaries."""
    packed_ids = np.concatenate(
        [ids[offsets[i] : offsets[i + 1]] for i in order], dtype="<u4"
    )
    doc_tokens = np.diff(offsets)[order]
    doc_offsets = lengths_to_offsets(doc_tokens)
    split_points = np.union1d(
        doc_offsets, np.arange(-num_packed % window, len(packed_ids), window)
    )
    doc_indices = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
    sequence_indices, sequence_offsets = np.divmod(
        num_packed + split_points[:-1], window
    )
    columns = {
        "doc_id": shard["doc_id"].take(order).take(doc_indices),
        "start": split_points[:-1] - doc_offsets[doc_indices],
        "length": np.diff(split_points),
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": shard["range"][0].as_py() << 32 | sequence_indices,
        "offset": sequence_offsets,
        "ids": unflatten_bytes(packed_ids, split_points * packed_ids.itemsize),
    }
    return pa.record_batch(columns)
