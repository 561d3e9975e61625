"""Near-duplicate document grouping by the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates cost the same as one document. The top
levels of the ``vantage_trees`` are built on a sample and partition the fingerprints into shards
that overlap at their boundaries. Each shard builds its subtree, runs an exact search for close
pairs, and emits at most one edge per fingerprint. The groups are the resulting connected components.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from herdflow.folders import materialize
from herdflow.llm.components import connected_components, build_spanning_forest
from herdflow.llm.sampling import hash_sample
from herdflow.llm.tasks import Batches, map_batches, apply_text_udf, whole_text
from herdflow.llm.vantage_trees import (
    NUM_TREES,
    Tree,
    find_close_pairs,
    get_tree_metrics,
)
from herdflow.llm.words import Words, flatten_bytes, expand_ranges

SHINGLE_SEED = 42
SAMPLES_PER_SHARD = 48
MAX_SHARDS_PER_TREE = 1 << 15
_ROUTING_BATCH_SIZE = 1 << 20
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the text's SimHash fingerprint as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words (or all words of a shorter text) joined by spaces. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. Text with no words gives 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text
    )


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents within ``max_distance`` bits by ``simhash``, with no false negatives.

    Each shard has about ``shard_size`` members, which affects partitioning but not the groups.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 20_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

        ``component_id`` is the smallest id in the row's connected component, and is null only if
        all ids in the component are null. Texts with no words are all treated as duplicates.
        """
        fingerprints = materialize(
            docs.select("doc_id", self._fingerprint()), "fingerprints"
        )
        representatives = self._least_in_group(fingerprints, F.col("doc_id"))
        joined = fingerprints.join(
            representatives.withColumnRenamed("least", "component_id"), "fingerprint"
        )
        return joined.select("doc_id", "fingerprint", "component_id")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per group, keeping the smallest ``doc_id`` and all columns.

        Null ids sort last, and ties are broken by a hash of the text.
        """
        key = F.concat_ws(":", "doc_id", F.xxhash64(whole_text("text"))).alias("key")
        fingerprints = materialize(
            docs.select("doc_id", key, self._fingerprint()), "fingerprints"
        )
        representatives = self._least_in_group(
            fingerprints, F.struct(F.isnull("doc_id"), "doc_id", "key")
        )
        keyed_docs = docs.select(key, F.struct("*").alias("row"))
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduplicated = keyed_docs.withColumn("copy_no", row_number).where("copy_no = 1")
        return deduplicated.join(
            representatives.select("least.key").distinct(), "key", "semi"
        ).select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges that connect all near-duplicates among distinct ``fingerprint`` values."""
        count = fingerprints.count()
        max_distance = self.max_distance
        num_shards = min(count // self.shard_size, MAX_SHARDS_PER_TREE)
        sample = hash_sample(
            fingerprints, num_shards * SAMPLES_PER_SHARD, "fingerprint", count
        )
        points = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
        leaf_size = min(SAMPLES_PER_SHARD, self.shard_size)
        forest = [
            Tree.grow(points, get_tree_metrics(tree_id, max_distance), leaf_size)
            for tree_id in range(NUM_TREES)
        ]
        broadcast_forest = fingerprints.sparkSession.sparkContext.broadcast(forest)
        routed = map_batches(
            fingerprints.select("fingerprint"),
            lambda batches: _route_to_shards(broadcast_forest.value, batches),
            "tree long, shard long, members binary, visitors binary",
        )
        partitioned = routed.repartition(
            sum(tree.leaves for tree in forest), "tree", "shard"
        )
        return partitioned.groupBy("tree", "shard").applyInArrow(
            lambda shard: _link_near_duplicates(shard, max_distance),
            "fingerprint long, other long",
        )

    def _fingerprint(self) -> Column:
        return simhash("text", self.shingle_words).alias("fingerprint")

    def _least_in_group(self, df: DataFrame, value: Column) -> DataFrame:
        """Return each ``fingerprint`` with its component's minimum ``value`` as ``least``."""
        by_fingerprint = df.groupBy("fingerprint")
        distinct = materialize(
            by_fingerprint.agg(F.min(value).alias("least")), "distinct"
        )
        roots = connected_components(self.links(distinct.select("fingerprint")))
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        group_minimums = with_roots.groupBy("root").agg(F.min("least").alias("least"))
        # Materializing forces a new shuffle on both join sides, so Spark can split skewed groups.
        joined = with_roots.drop("least").join(
            materialize(group_minimums, "groups"), "root"
        )
        return joined.select("fingerprint", "least")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast("string")))
    words = Words.split(pc.binary_join(tokens, " "))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    start_indices = expand_ranges(words.bounds[:-1], shingle_counts)
    starts = words.starts[start_indices]
    ends = words.ends[start_indices + np.repeat(widths - 1, shingle_counts)]
    shingles = map(
        words.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(start_indices)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    fingerprint_bytes = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(
                2 * (histograms @ _BITS_OF_BYTE) > shingle_counts[:, None], axis=1
            )
        )
    return pa.array(np.hstack(fingerprint_bytes).view("<i8").ravel())


def _route_to_shards(forest: list[Tree], batches: Batches) -> Batches:
    def route_chunks(chunks: list[np.ndarray]) -> Batches:
        points = np.concatenate(chunks).view(np.uint64)
        for tree_id, tree in enumerate(forest):
            leaves = tree.route(points, points[:0])
            rows = [
                (tree_id, leaf, members.tobytes(), replicas.tobytes())
                for leaf, members, replicas in leaves
            ]
            yield pa.record_batch(
                list(zip(*rows)), ["tree", "shard", "members", "visitors"]
            )

    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= _ROUTING_BATCH_SIZE:
            yield from route_chunks(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield from route_chunks(buffer)


def _link_near_duplicates(shard: pa.Table, max_distance: int) -> pa.Table:
    members, replicas = (
        np.frombuffer(
            b"".join(flatten_bytes(chunk)[0] for chunk in shard[name].chunks), np.uint64
        )
        for name in ("members", "visitors")
    )
    pairs = find_close_pairs(members, replicas, shard["tree"][0].as_py(), max_distance)
    endpoints = build_spanning_forest(
        np.sort(np.concatenate([members, replicas])), pairs
    )
    return pa.table(
        [nodes.view(np.int64) for nodes in endpoints], ["fingerprint", "other"]
    )
