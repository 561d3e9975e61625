"""Prebuilt pipelines that run the corpus operators on a directory of tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``labels.parquet`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Pipelines that train a
model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.llm import packing, personal_data, secret_scan
from herdflow.llm.decontamination import Decontamination
from herdflow.llm.language_model import LanguageModel
from herdflow.llm.quality import QUALITY_THRESHOLD, QualityModel
from herdflow.llm.simhash import NearDuplicates
from herdflow.llm.spans import build_span_report
from herdflow.llm.token_store import TokenStore
from herdflow.llm.tokenizing import get_tokenizer_path
from herdflow.llm.toxicity import ToxicityModel
from herdflow.session import estimate_input_bytes

TOXICITY_THRESHOLD = 0.5
# Spark's minimum file split size. Small tables leave cores idle unless repartitioned.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if estimate_input_bytes(docs) < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, input_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the given label column, aliased to ``label``."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/benchmark.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace the token ``ids`` with their CRC-32 checksum."""
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    return Decontamination(read_benchmark(spark, input_dir)).overlaps(
        read_documents(spark, input_dir)
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the positions of plain and obfuscated PII in each document."""
    detections = personal_data.find_personal_data(read_documents(spark, input_dir))
    return build_span_report(detections, personal_data.KINDS)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with rules trained on 75% of the labels."""
    docs = read_documents(spark, input_dir)
    held_out = in_fold(2, 4)
    model = QualityModel.fit(
        docs, read_labels(spark, input_dir, "quality").where(~held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def secrets_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report credential positions, using fixed patterns and formats learned from their matches."""
    docs = read_documents(spark, input_dir)
    return build_span_report(
        secret_scan.SecretScanner.fit(docs).find(docs), secret_scan.KINDS
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    docs = read_documents(spark, input_dir)
    chunks = with_ids_checksum(
        packing.pack(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back a summary of each."""
    docs = read_documents(spark, input_dir)
    folder = Folder.fresh(spark, "tokens")
    store = TokenStore.write(
        docs, folder, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return with_ids_checksum(store.read())


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    docs = read_documents(spark, input_dir)
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained on 80% of the labels."""
    docs = read_documents(spark, input_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_labels(spark, input_dir, "toxic").where(~held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = NearDuplicates(shingle_words=4, max_distance=4).groups(
        read_documents(spark, input_dir)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
