import random
from collections import Counter

import pytest

from herdflow.llm.paragraph_sketch import (
    FINGERPRINT_WIDTH,
    SKETCH_ROWS,
    compare_fingerprints,
    compare_texts,
    fingerprint,
    hash_paragraphs,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng, versions = random.Random(0), []
    for num_shared, num_removed, num_added in [
        (0, 0, 0),
        (5000, 2, 1),
        (3, 0, 4),
        (0, 9, 9),
        (50, 700, 900),
    ] * 3:
        shared, old, new = (
            [f"paragraph {rng.randrange(3000)}" for _ in range(count)]
            for count in (num_shared, num_removed, num_added)
        )
        versions.append(("\n".join(shared + old), "\r\n\n".join(new + shared)))
    pairs = spark.createDataFrame(versions, "old string, new string")
    for (old, new), (diff,) in zip(
        versions, pairs.select(compare_texts("old", "new")).collect()
    ):
        old_hashes, new_hashes = (
            {f"{digest:016x}" for digest in hash_paragraphs(text)}
            for text in (old, new)
        )
        assert (diff.removed, diff.added) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        a, b = (Counter(filter(None, text.splitlines())) for text in (old, new))
        assert diff.likeness == pytest.approx(
            (a & b).total() / (a | b).total() if a | b else 1
        )
        assert (
            len(old_hashes ^ new_hashes)
            <= diff.cells
            <= max(8 * len(old_hashes ^ new_hashes), 96)
        )


def test_stored_fingerprints_decode_only_small_diffs(spark):
    text = "\n".join(map(str, range(1000)))
    texts = [(text, text + "\nmore"), (text, "other"), (None, "")]
    pairs = spark.createDataFrame(texts, "old string, new string")
    fingerprints = pairs.select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    (small_diff,), (large_diff,), (empty_diff,) = fingerprints.select(
        compare_fingerprints("old", "new")
    ).collect()
    assert (small_diff.removed, len(small_diff.added), small_diff.cells) == (
        [],
        1,
        SKETCH_ROWS * FINGERPRINT_WIDTH,
    )
    assert large_diff is None and empty_diff.likeness == 1


def test_edge_case_rows_and_empty_table(spark):
    fingerprints = [
        row[0]
        for row in documents(spark, EDGE_CASE_ROWS)
        .select(fingerprint("text"))
        .collect()
    ]
    texts = [(text or "").strip() for _, text in EDGE_CASE_ROWS]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        texts.index(text) for text in texts
    ]
    assert len(set(map(len, fingerprints))) == 1
    assert documents(spark, []).select(compare_texts("text", "text")).collect() == []
