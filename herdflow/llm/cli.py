"""Prepare a text corpus from the command line, one step at a time.

Each command reads documents from Parquet and writes to a new folder. Filtering and masking commands
preserve all columns, so they can be chained.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.llm import packing, paragraph_sketch
from herdflow.llm.decontamination import Decontamination
from herdflow.llm.language_model import LanguageModel
from herdflow.llm.personal_data import redact_personal_data
from herdflow.llm.plans import TOXICITY_THRESHOLD
from herdflow.llm.quality import QUALITY_THRESHOLD, QualityModel
from herdflow.llm.secret_scan import SecretScanner
from herdflow.llm.simhash import NearDuplicates
from herdflow.llm.token_store import TokenStore
from herdflow.llm.toxicity import ToxicityModel
from herdflow.session import build_session

OPTIONS = {
    "docs": {"help": "the documents, with doc_id and text"},
    "output": {"help": "new folder for the result"},
    "--labels": {
        "required": True,
        "help": "examples to learn from, with doc_id and a label",
    },
    "--label": {
        "default": "label",
        "help": "the column of the labels that holds 0 or 1",
    },
    "--good-from": {
        "type": float,
        "default": QUALITY_THRESHOLD,
        "help": "least score that is kept",
    },
    "--toxic-from": {
        "type": float,
        "default": TOXICITY_THRESHOLD,
        "help": "least score that is dropped",
    },
    "--shingle-words": {"type": int, "default": NearDuplicates.shingle_words},
    "--max-distance": {
        "type": int,
        "default": NearDuplicates.max_distance,
        "help": "in bits",
    },
    "--benchmark": {"required": True, "help": "the items, with item_id and text"},
    "--edit-share": {
        "type": float,
        "default": Decontamination.edit_share,
        "help": "share of an item's words that may be edited",
    },
    "--credentials": {
        "help": "examples with kind and value; else those in the documents"
    },
    "--train": {"help": "documents to learn from; else those that are scored"},
    "--tokenizer": {"required": True, "help": "a tokenizer's JSON file"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--window": {"type": int, "default": 1024, "help": "tokens per sequence"},
}


def drop_junk(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels (1 = high quality)."""
    return QualityModel.fit(docs, _read_labels(docs, args)).keep_good(
        docs, args.good_from
    )


def drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels (1 = toxic)."""
    return docs.where(
        ToxicityModel.fit(docs, _read_labels(docs, args)).score("text")
        < args.toxic_from
    )


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return NearDuplicates(args.shingle_words, args.max_distance).keep_one(docs)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item."""
    benchmark_items = docs.sparkSession.read.parquet(args.benchmark)
    return Decontamination(benchmark_items, args.edit_share).clean(docs)


def mask_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with placeholders naming their type."""
    return docs.withColumn("text", redact_personal_data("text"))


def mask_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials with placeholders naming their type."""
    examples = (
        docs.sparkSession.read.parquet(args.credentials) if args.credentials else None
    )
    return docs.withColumn(
        "text", SecretScanner.fit(docs, examples).without_secrets("text")
    )


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute a sketch of each document's paragraphs for comparison with later versions."""
    return docs.select(
        "doc_id", paragraph_sketch.fingerprint("text").alias("fingerprint")
    )


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's log probability and perplexity under a language model."""
    model = LanguageModel.fit(
        docs.sparkSession.read.parquet(args.train) if args.train else docs
    )
    return model.score(docs).withColumn(
        "perplexity", F.expr("pow(10, -score / n_tokens)")
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Write packed training sequences in which related documents share a context window."""
    return packing.assemble_sequences(
        packing.pack(docs, args.tokenizer, args.end_id, args.window)
    )


def tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token IDs to a compressed store."""
    TokenStore.write(
        docs, Folder(docs.sparkSession, args.output), args.tokenizer, args.end_id
    )


COMMANDS = {
    drop_junk: "--labels --label --good-from",
    drop_toxic: "--labels --label --toxic-from",
    drop_copies: "--shingle-words --max-distance",
    decontaminate: "--benchmark --edit-share",
    mask_personal_data: "",
    mask_secrets: "--credentials",
    fingerprint: "",
    score: "--train",
    pack: "--tokenizer --end-id --window",
    tokenize: "--tokenizer --end-id",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    result = args.command(spark.read.parquet(args.docs), args)
    if result is not None:
        result.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="herdflow.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in ["docs", "output", *options.split()]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _read_labels(docs: DataFrame, args: Namespace) -> DataFrame:
    labels = docs.sparkSession.read.parquet(args.labels)
    return labels.select("doc_id", F.col(args.label).alias("label"))
