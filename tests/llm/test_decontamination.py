import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from herdflow.folders import materialize
from herdflow.llm.cgk import WindowIndex
from herdflow.llm.decontamination import Decontamination, find_closest_span
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ZipfTextGenerator,
    documents,
    sorted_tuples,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def collect_candidates(batches):
    return {candidate for batch in batches for candidate in zip(*batch)}


def edit_distance_row(item, words, free_start):
    row = [0 if free_start else i for i in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[i] + 1)
            )
    return row


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=8), st.lists(st.integers(0, 3)))
def test_find_closest_span_returns_exact_edit_distance(item, words):
    edits, start, end = find_closest_span(np.array(item), np.array(words))
    assert edits == min(edit_distance_row(item, words, free_start=True))
    assert edits == edit_distance_row(item, words[start:end], free_start=False)[-1]


def test_recall_and_precision_against_brute_force(spark):
    generator = ZipfTextGenerator(1)
    items = [generator.words(length) for length in (6, 10, 15, 20, 31, 45, 70, 150)]
    texts = []
    for i in range(320):
        words = list(items[i % len(items)])
        for _ in range(int(len(words) * (0, 0.1, 0.2, 0.2, 0.5)[i % 5])):
            pos = generator.random.randrange(len(words))
            words[pos : pos + 1] = generator.random.choice(
                [[], ["new"], ["new", words[pos]]]
            )
        texts.append(generator.words(i % 7) + words + generator.words(i % 11))
    distances = {
        (doc_id, item_id): min(edit_distance_row(item, words, free_start=True))
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if 5 * edits <= len(items[pair[1]])
    }

    decontaminator = Decontamination(benchmark(spark, enumerate(map(" ".join, items))))
    rows = decontaminator.overlaps(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    actual = {(row.doc_id, row.item_id): row.edits for row in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert all(pair in actual for pair, edits in expected.items() if edits == 0)
    fuzzy_hits = [pair in actual for pair, edits in expected.items() if edits]
    assert len(fuzzy_hits) > 150 and np.mean(fuzzy_hits) >= 0.95


def test_window_batching_preserves_candidates(monkeypatch):
    words = np.random.default_rng(0).integers(2**64, size=600, dtype=np.uint64)
    index = WindowIndex(
        [words[pos : pos + 40] for pos in range(0, 560, 13)], np.full(44, 8), 0.9
    )
    unbatched = collect_candidates(index.candidates(words))
    monkeypatch.setattr("herdflow.llm.cgk.WINDOWS_AT_ONCE", 50)
    assert collect_candidates(index.candidates(words)) == unbatched
    assert {(item, start) for item, _, start in unbatched} == {
        (i, 13 * i) for i in range(44)
    }


def test_shared_prefix_yields_bounded_batches_without_losing_candidates(monkeypatch):
    phrases = np.random.default_rng(0).integers(2**64, size=(51, 16), dtype=np.uint64)
    items = [np.append(phrases[-1], words) for words in phrases[:-1]]
    index = WindowIndex(items, np.full(50, 6), 0.9)
    text = np.concatenate(items[:10])
    (unbatched,) = index.candidates(text)
    monkeypatch.setattr("herdflow.llm.cgk.COLLISIONS_AT_ONCE", len(unbatched[0]) // 4)
    batches = list(index.candidates(text))
    assert (
        max(len(item_indices) for item_indices, _, _ in batches)
        <= len(unbatched[0]) // 4
    )
    assert collect_candidates(batches) == collect_candidates([unbatched])


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = "which river flows through the old town of nowhere today"
    halves = [(2, "which river flows through the"), (3, "old town of nowhere today")]
    docs = documents(
        spark, [(1, "Quiz 7: " + item.upper().replace(" ", ",\n")), *halves]
    )
    overlaps = Decontamination(benchmark(spark, [(9, item)])).overlaps(docs.coalesce(1))
    assert sorted_tuples(overlaps.collect()) == [(1, 9, 10, 0, 2, 12)]


def test_edge_case_rows_with_multi_block_benchmark(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "The same text, twice."),
        (3, "text without an id"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    decontaminator = Decontamination(benchmark(spark, items), block_bytes=70)
    overlaps = decontaminator.overlaps(docs).select("doc_id", "item_id").collect()
    assert sorted_tuples(overlaps) == sorted_tuples(
        [(4, None), (4, None), (5, None), (None, 3)]
    )
    clean_docs = decontaminator.clean(docs)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_clean_is_independent_of_block_size_and_materializes_only_digests(
    spark, monkeypatch
):
    def materialize_spy(df, purpose):
        materialized_columns.append(df.columns)
        return materialize(df, purpose)

    generator = ZipfTextGenerator(2)
    materialized_columns = []
    monkeypatch.setattr("herdflow.llm.decontamination.materialize", materialize_spy)
    items = [generator.text(20) for _ in range(3)]
    clean_rows = [(doc_id, generator.text(50)) for doc_id in (0, 1, 2, None)]
    contaminated_rows = [
        (doc_id, f"{generator.text(9)} {item}")
        for doc_id in (1, 1, None)
        for item in items
    ]
    for block_bytes in (1, 1 << 20):
        decontaminator = Decontamination(
            benchmark(spark, enumerate(items)), block_bytes=block_bytes
        )
        clean_docs = decontaminator.clean(
            documents(spark, clean_rows * 2 + contaminated_rows)
        )
        assert sorted_tuples(
            clean_docs.select("doc_id", "text").collect()
        ) == sorted_tuples(clean_rows * 2)
    assert materialized_columns == [["digest"], ["digest"]]


def test_empty_tables(spark):
    assert (
        Decontamination(benchmark(spark, []))
        .overlaps(documents(spark, EDGE_CASE_ROWS))
        .isEmpty()
    )
    assert (
        Decontamination(benchmark(spark, [(1, "word")]))
        .overlaps(documents(spark, []))
        .isEmpty()
    )
