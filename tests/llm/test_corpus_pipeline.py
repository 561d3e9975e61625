"""Corpus pipeline tests. The documents and credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from herdflow.folders import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, ZipfTextGenerator


def write_tables(folder, rows, quality_labels, benchmark_items):
    def build_table(**columns):
        types = {"text": pa.string(), "quality": pa.int32()}
        return pa.table(
            {k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()}
        )

    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    docs = build_table(
        doc_id=ids, text=texts, n_chars=[len(text or "") for text in texts]
    )
    for name in ("lang", "source", *CONFLICTING_COLUMNS):
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    pq.write_table(docs, folder / "documents.parquet")
    labels = build_table(doc_id=quality_labels.keys(), quality=quality_labels.values())
    pq.write_table(labels, folder / "labels.parquet")
    pq.write_table(
        build_table(item_id=range(len(benchmark_items)), text=benchmark_items),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    generator = ZipfTextGenerator(0)
    benchmark_item = generator.text(30)
    good = {i: generator.text(80 + 5 * i) for i in range(60)}
    junk = {100 + i: "$$$ ".join(generator.words(80 + 10 * i)) for i in range(30)}
    duplicates = {200: good[59], 201: good[59].replace(" ", "  ", 3)}
    contaminated = {300: f"{generator.text(100)} {benchmark_item} {generator.text(20)}"}
    secret = {
        400: f"{generator.text(300)} password=made-up-for-a-test {generator.text(20)}"
    }
    quality_labels = dict.fromkeys(list(good)[::2], 1) | dict.fromkeys(
        list(junk)[::2], 0
    )
    tables_dir = write_tables(
        tmp_path,
        (good | junk | duplicates | contaminated | secret).items(),
        quality_labels,
        [benchmark_item],
    )

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    expected_by_stage = [
        good | duplicates | contaminated | secret,
        good | contaminated | secret,
        good | secret,
        good | secret,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, tables_dir), name)
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(expected), name
    masked = good | {
        400: secret[400].replace("password=made-up-for-a-test", "[ASSIGN]")
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in masked.items()
    }
    chunks = corpus_pipeline.pack_sequences(spark, docs, tables_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(masked)


def test_edge_case_rows_without_labels(spark, tmp_path):
    chunks = corpus_pipeline.run(
        spark, write_tables(tmp_path, EDGE_CASE_ROWS, {}, [None])
    ).collect()
    assert {chunk.doc_id for chunk in chunks} == {1, 4, 5, None, -(2**63), 2**63 - 1}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], {}, [])).collect() == []
    )
