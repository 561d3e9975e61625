"""CLI tests. The documents, toxic term, email address and credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from herdflow.folders import Folder
from herdflow.llm.cli import main
from herdflow.llm.token_store import TokenStore
from herdflow.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import ZipfTextGenerator


@pytest.fixture
def write(tmp_path):
    return lambda name, **columns: pq.write_table(pa.table(columns), tmp_path / name)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, target, options=""):
        options = options.format(
            here=tmp_path, tokenizer=get_tokenizer_path("byte_bpe_50k.json")
        )
        main(
            [command, str(tmp_path / source), str(tmp_path / target), *options.split()]
        )
        return tmp_path / target

    return run_command


def read_column_by_doc_id(folder, column):
    return {row["doc_id"]: row[column] for row in pq.read_table(folder).to_pylist()}


def test_filter_commands_can_be_chained(write, run):
    generator = ZipfTextGenerator(0)
    benchmark_item = generator.text(30)
    good = {i: generator.text(60 + i) for i in range(60)}
    junk = {100 + i: "$$$ ".join(generator.words(60 + i)) for i in range(30)}
    toxic = {
        200 + i: " zorblat ".join(generator.text(20) for _ in range(4))
        for i in range(30)
    }
    duplicate = {300: good[59]}
    contaminated = {301: f"{generator.text(40)} {benchmark_item}"}
    texts = good | junk | toxic | duplicate | contaminated
    write("0", doc_id=list(texts), text=list(texts.values()))
    is_good = [int(doc_id not in junk) for doc_id in texts]
    is_toxic = [int(doc_id in toxic) for doc_id in texts]
    write("labels", doc_id=list(texts), good=is_good, label=is_toxic)
    write("items", item_id=[0], text=[benchmark_item])
    steps = [
        (
            "drop-junk",
            "--labels {here}/labels --label good",
            good | toxic | duplicate | contaminated,
        ),
        ("drop-toxic", "--labels {here}/labels", good | duplicate | contaminated),
        ("drop-copies", "", good | contaminated),
        ("decontaminate", "--benchmark {here}/items", good),
    ]
    for i, (command, options, expected) in enumerate(steps):
        assert (
            read_column_by_doc_id(run(command, str(i), str(i + 1), options), "text")
            == expected
        ), command


def test_masking_preserves_rows_and_columns(write, run):
    texts = ["ann [at] example [dot] com, password=made-up-for-a-test", None]
    write("docs", doc_id=[1, 2], text=texts, source=["a", "b"])
    run("mask-personal-data", "docs", "anonymous")
    masked = run("mask-secrets", "anonymous", "masked")
    assert read_column_by_doc_id(masked, "text") == {1: "[EMAIL], [ASSIGN]", 2: None}
    assert read_column_by_doc_id(masked, "source") == {1: "a", 2: "b"}


def test_score_and_fingerprint_commands(write, run):
    write(
        "docs",
        doc_id=[1, 2, 3],
        text=["to and fro " * 20, "to and fro " * 20, "odd words"],
    )
    perplexity = read_column_by_doc_id(run("score", "docs", "scores"), "perplexity")
    assert 1 < perplexity[1] < perplexity[3]
    fingerprints = read_column_by_doc_id(
        run("fingerprint", "docs", "fingerprints"), "fingerprint"
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_pack_and_tokenize_produce_same_token_ids(spark, write, run):
    write("docs", doc_id=[7], text=[ZipfTextGenerator(0).text(50)])
    tokenizer_options = "--tokenizer {tokenizer} --end-id 0"
    packed = pq.read_table(
        run("pack", "docs", "packed", f"{tokenizer_options} --window 16")
    )
    store = TokenStore(
        Folder(spark, str(run("tokenize", "docs", "store", tokenizer_options)))
    )
    sequences = packed.sort_by("sequence_id")["ids"].to_pylist()
    assert len(sequences) > 1 and b"".join(sequences) == store.document(7).tobytes()


def test_rejects_existing_output_path(write, run):
    write("docs", doc_id=[1], text=["kept"])
    with pytest.raises(SystemExit, match="2"):
        run("drop-copies", "docs", "docs")
