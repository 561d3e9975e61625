import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from herdflow.llm.bm25 import K1, B, CorpusStatistics, ShardIndex
from herdflow.llm.packing import pack, assemble_sequences
from herdflow.llm.tasks import select_texts
from herdflow.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ZipfTextGenerator,
    documents,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")


def assert_packed(chunks, rows, tokenizer, window):
    """Assert each token is in exactly one chunk and sequences have no gaps; return their lengths."""
    encode = Tokenizer.from_file(str(tokenizer)).encode
    expected = [
        (doc_id, encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    rebuilt, lengths = [], defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        rebuilt += [(chunk.doc_id, [])] if chunk.start == 0 else []
        assert (chunk.doc_id, chunk.start) == (rebuilt[-1][0], len(rebuilt[-1][1]))
        assert (
            chunk.offset == lengths[chunk.sequence_id]
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        rebuilt[-1][1].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        lengths[chunk.sequence_id] += chunk.length
    assert sorted_tuples(rebuilt) == sorted_tuples(expected)
    assert {(c.doc_id, c.doc_tokens) for c in chunks} == {
        (doc_id, len(ids)) for doc_id, ids in expected
    }
    assert max(lengths.values()) <= window
    return list(lengths.values())


def test_index_scores_match_bm25_formula(spark):
    generator = ZipfTextGenerator(0, vocabulary=60)
    term_freqs = [Counter(generator.words(5 + i)) for i in range(30)]
    texts = select_texts(
        documents(spark, enumerate(" ".join(tf.elements()) for tf in term_freqs))
    )
    shard = texts.toArrow().combine_chunks().to_batches()[0]
    index = ShardIndex(shard, CorpusStatistics.of(texts), query_terms=100)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def score_term(term, tf):
        doc_freq = sum(term in doc_terms for doc_terms in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * (K1 + 1)
            / (tf[term] + K1 * (1 - B + B * tf.total() / mean_length))
        )

    expected = [
        sum(score_term(term, tf) for term in term_freqs[-1]) for tf in term_freqs[:-1]
    ]
    assert list(index.scores(len(term_freqs) - 1)[:-1]) == pytest.approx(
        expected, rel=1e-5
    )


def test_related_documents_share_windows(spark, tokenizer):
    topics = [ZipfTextGenerator(seed, vocabulary=30) for seed in range(8)]
    rows = [(doc_id, topics[doc_id % 8].text(15)) for doc_id in range(400)]
    chunks = pack(documents(spark, rows), tokenizer, end_id=0, window=128)
    lengths = assert_packed(chunks.collect(), rows, tokenizer, 128)
    assert sum(length < 128 for length in lengths) <= 1
    sequences = assemble_sequences(chunks).collect()
    assert sorted(len(row.ids) // 4 for row in sequences) == sorted(lengths)
    assert all(row.offsets == list(accumulate(row.offsets, max)) for row in sequences)
    assert (
        np.mean([len({doc_id % 8 for doc_id in row.doc_ids}) == 1 for row in sequences])
        > 0.85
    )


def test_duplicates_span_shards_and_output_is_independent_of_partitioning(
    spark, tokenizer
):
    generator = ZipfTextGenerator(1)
    duplicate_text = generator.text(40)
    rows = [
        (doc_id, duplicate_text if doc_id % 2 else generator.text(40))
        for doc_id in range(600)
    ]
    docs = documents(spark, rows)
    chunks, repartitioned_chunks = (
        pack(df, tokenizer, end_id=0, window=64, shard_bytes=30_000).collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted_tuples(chunks) == sorted_tuples(repartitioned_chunks)
    assert np.mean(assert_packed(chunks, rows, tokenizer, 64)) > 63
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id % 2}) >= 3


def test_edge_case_rows_and_empty_table(spark, tokenizer):
    for rows in (EDGE_CASE_ROWS, [(1, None)]):
        assert_packed(
            pack(documents(spark, rows), tokenizer, 0).collect(), rows, tokenizer, 1024
        )
    assert pack(documents(spark, []), tokenizer, end_id=0).collect() == []
