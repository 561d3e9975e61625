import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from herdflow.llm.components import connected_components
from herdflow.llm.simhash import NearDuplicates
from herdflow.llm.vantage_trees import (
    NUM_TREES,
    Tree,
    find_close_pairs,
    get_tree_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ZipfTextGenerator,
    documents,
    sorted_tuples,
)


def reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, first in enumerate(fingerprints):
        for b, second in enumerate(fingerprints[:a]):
            if (first ^ second).bit_count() <= 4 and groups[a] != groups[b]:
                groups = [
                    groups[b] if group == groups[a] else group for group in groups
                ]
    min_doc_ids = {}
    for doc_id, group in sorted(
        (i, group) for (i, _), group in zip(rows, groups) if i is not None
    ):
        min_doc_ids.setdefault(group, doc_id)
    return [
        (row[0], fingerprint, min_doc_ids.get(group))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


def collect_groups(detector, docs_df):
    return [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in detector.groups(docs_df).collect()
    ]


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_sharded_search_finds_all_close_pairs(max_distance):
    rng = np.random.default_rng(0)
    centres = rng.integers(2**64, size=1000, dtype=np.uint64)
    neighbours = np.concatenate([np.tile(centres, 2), np.repeat(centres[0], 1000)])
    for _ in range(5):
        flips, bits = (
            rng.integers(high, size=3000, dtype=np.uint64) for high in (2, 64)
        )
        neighbours ^= flips << bits
    points = np.unique(np.concatenate([centres, neighbours]))
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    found_pairs = set()
    for tree_index in range(NUM_TREES):
        shard_tree = Tree.grow(
            points[::10], get_tree_metrics(tree_index, max_distance), leaf_size=60
        )
        for _, members, replicas in shard_tree.route(points, points[:0]):
            assert len(members) < len(points) / 4
            for a, b in find_close_pairs(members, replicas, tree_index, max_distance):
                found_pairs.update(
                    zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())
                )
    assert found_pairs == set(map(tuple, points[np.argwhere(is_close)].tolist()))


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    leaves = Tree.grow(points, get_tree_metrics(0, 4), leaf_size=100).route(
        points, points[:0]
    )
    num_comparisons = sum(
        len(members) * (len(members) + len(replicas)) for _, members, replicas in leaves
    )
    assert num_comparisons < 0.05 * len(points) ** 2 / 2


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2000, node) for node in range(1000, 1300)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 1300), 2000], 1000)
    assert roots == dict.fromkeys(range(1, 200), 0) | star_roots


def test_groups_match_brute_force(spark):
    generator, texts = ZipfTextGenerator(0), []
    for _ in range(25):
        words = generator.words(200)
        for _ in range(12):
            texts.append(generator.random.choice([" ", "\n\t"]).join(words).title())
            words[generator.random.randrange(200)] = generator.text(1)
    rows = list(enumerate(texts + texts[:1] * 100))
    expected = reference_groups(rows)
    _, fingerprints, groups = map(set, zip(*expected))
    assert 25 <= len(groups) < len(fingerprints) - 50
    detector = NearDuplicates(shard_size=60)
    docs_df = documents(spark, rows)
    assert sorted_tuples(collect_groups(detector, docs_df)) == sorted_tuples(expected)
    deduplicated_ids = [row.doc_id for row in detector.keep_one(docs_df).collect()]
    assert sorted(deduplicated_ids) == sorted(groups)


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert sorted_tuples(collect_groups(NearDuplicates(), docs_df)) == sorted_tuples(
        reference_groups(EDGE_CASE_ROWS)
    )
    deduplicated_df = NearDuplicates().keep_one(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 6, 7, 9, 10)]
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_empty_input(spark):
    assert NearDuplicates().groups(documents(spark, [])).collect() == []
