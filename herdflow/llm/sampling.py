"""Bounded sampling for model training and balanced range partitioning of a corpus.

Rows are selected by hash, so samples are deterministic regardless of partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.tasks import ROW_BYTES, select_texts

MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 48


def hash_sample(
    df: DataFrame, max_rows: int, key: Column | str, row_count: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``row_count`` input rows by the hash of ``key``."""
    key_hash = F.xxhash64(F.lit("sample"), key)
    # Prefilter so that each task doesn't send its own ``max_rows`` rows to the global limit.
    return (
        df.where(F.pmod(key_hash, max(row_count, 1)) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_per_class`` documents per label.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, conflicting labels and
    labels without a matching document are ignored. Documents are deduplicated by id.
    The result has ``doc_id``, ``text``, ``label`` and ``weight``, the number of labelled documents
    that each example represents.
    """
    valid_labels = labels.where(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    consistent_labels = materialize(
        mean_labels.where(F.col("label").isin(0, 1)), "labels"
    )
    counts = dict(consistent_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        count = counts.get(label, 0)
        class_sample = hash_sample(
            consistent_labels.where(F.col("label") == label),
            max_per_class,
            "doc_id",
            count,
        )
        weight = F.lit(max(1.0, count / max_per_class))
        return class_sample.select(
            "doc_id", F.lit(label).alias("label"), weight.alias("weight")
        )

    sample = select_texts(docs).join(
        F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    return sample.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))


def compute_range_boundaries(
    texts: DataFrame, range_bytes: int, key: Column | str = "doc_id"
) -> np.ndarray:
    """Return ascending 64-bit ``key`` values that partition ``texts`` into similar-sized ranges.

    Each boundary is a document's key and starts a range. Ranges hold about ``range_bytes`` of
    text, or more if the number of ranges would exceed ``MAX_RANGES``.
    """
    row_size = F.octet_length("text") + ROW_BYTES
    total_bytes = texts.select(F.zeroifnull(F.sum(row_size))).first()[0]
    num_ranges = min(-(-total_bytes // range_bytes), MAX_RANGES)
    if num_ranges <= 1:
        return np.empty(0, np.int64)
    sample_interval = max(total_bytes // (num_ranges * SAMPLES_PER_RANGE), 1)
    sample = texts.where(
        F.pmod(F.xxhash64("doc_id", "text"), sample_interval) < row_size
    )
    weighted = sample.select(key, F.greatest(row_size, F.lit(sample_interval))).toDF(
        "key", "size"
    )
    weights = weighted.groupBy("key").sum("size").toArrow().drop_null().sort_by("key")
    keys, sizes = (column.to_numpy() for column in weights.columns)
    range_ids = np.floor((np.cumsum(sizes) - sizes) / max(sizes.sum(), 1) * num_ranges)
    return keys[1:][np.diff(range_ids) > 0]
