from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, normalizers

from herdflow.llm.tasks import map_batches
from herdflow.llm.token_store import COMPRESSION_LEVEL, TokenStore
from herdflow.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ZipfTextGenerator,
    documents,
    sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ1é\u00a0\u0085\u2003\u3000\u0301Σ你😀\x1c",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("word_bpe_49k.json")


def encode_rows(tokenizer_path, rows):
    encode = Tokenizer.from_file(str(tokenizer_path)).encode
    return [
        (doc_id, encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]


def read_token_ids(store):
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    token_counts = [len(row.ids) // 4 for row in rows]
    assert [(row.start, row.n_tokens) for row in rows] == [
        *zip(accumulate([0, *token_counts]), token_counts)
    ]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    "name, prefix",
    [("byte_bpe_50k.json", ""), ("word_bpe_49k.json", ""), ("byte_bpe_50k.json", "_")],
)
def test_chunked_encoding_matches_full_text_encoding(monkeypatch, name, prefix):
    monkeypatch.setattr("herdflow.llm.tokenizing.CACHE_BYTES", 2000)
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    if prefix:
        reference.normalizer = normalizers.Prepend(prefix)
    encoder = Encoder(reference.to_str(), end_id=7)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_round_trip_across_multiple_shards(spark, folder, tokenizer):
    generator = ZipfTextGenerator(0, vocabulary=300)
    rows = [(3 * i, generator.text(20 + i % 30)) for i in range(1500)]
    docs_df = documents(spark, reversed(rows))
    expected = encode_rows(tokenizer, rows)
    TokenStore.write(docs_df, folder, tokenizer, end_id=2, shard_bytes=100_000)
    store = TokenStore(folder)
    assert read_token_ids(store) == expected
    assert all(
        store.document(doc_id).tolist() == ids
        for doc_id, ids in expected[::149] + expected[-1:]
    )
    for missing_id in (-1, 4, 10**9):
        with pytest.raises(KeyError):
            store.document(missing_id)

    shard_sizes = [path.stat().st_size for path in Path(folder.path).glob("*.frames")]
    baseline_frames = [
        zstandard.compress(np.array(ids, "<u2").tobytes(), COMPRESSION_LEVEL)
        for _, ids in expected
    ]
    assert len(shard_sizes) >= 4 and sum(shard_sizes) < 0.8 * sum(
        map(len, baseline_frames)
    )


def test_edge_case_rows(spark, folder, tokenizer):
    stored = read_token_ids(
        TokenStore.write(documents(spark, EDGE_CASE_ROWS), folder, tokenizer, 2, 200)
    )
    assert sorted_tuples(stored) == sorted_tuples(
        encode_rows(tokenizer, EDGE_CASE_ROWS)
    )
    doc_ids = [doc_id for doc_id, _ in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_write_is_idempotent_on_task_retry(spark, folder, tokenizer, monkeypatch):
    def flaky_map_batches(df, func, schema):
        def fail_on_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task is lost on purpose")

        return map_batches(df, fail_on_first_attempt, schema)

    monkeypatch.setattr("herdflow.llm.token_store.map_batches", flaky_map_batches)
    rows = [(i, f"text number {i}") for i in range(100)]
    TokenStore.write(
        documents(spark, rows), folder, tokenizer, end_id=2, shard_bytes=3000
    )
    assert read_token_ids(TokenStore(folder)) == encode_rows(tokenizer, rows)


def test_empty_input_creates_empty_store(spark, folder, tokenizer):
    assert (
        read_token_ids(
            TokenStore.write(documents(spark, []), folder, tokenizer, end_id=2)
        )
        == []
    )


def test_rejects_existing_store_and_mismatched_dictionary(spark, folder, tokenizer):
    docs_df = documents(spark, [(1, "some text")])
    store = TokenStore.write(docs_df, folder, tokenizer, end_id=2)
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, folder, tokenizer, end_id=2)
    # Deliberately corrupt the index header to simulate a dictionary mismatch.
    index_path = Path(folder.path, "000000.index")
    index_path.write_bytes(bytes(32) + index_path.read_bytes()[32:])
    with pytest.raises(ValueError, match="another dictionary"):
        store.document(1)
