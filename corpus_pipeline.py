"""Five-stage pipeline that turns raw documents into training sequences.

Every stage takes the session, the previous stage's output, and the table directory containing
the labels and the benchmark. All stages except the last preserve the input columns. Each stage's
output is materialized in the shared folder before the next one starts, so losing an executor
recomputes at most part of one stage. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.llm.decontamination import Decontamination
from herdflow.llm.packing import pack
from herdflow.llm.plans import read_benchmark, read_documents, read_labels
from herdflow.llm.quality import QualityModel
from herdflow.llm.secret_scan import SecretScanner
from herdflow.llm.simhash import NearDuplicates
from herdflow.llm.tokenizing import get_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules learned from the labels. Without negative examples, keep all rows."""
    return QualityModel.fit(docs, read_labels(spark, sf_dir, "quality")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return NearDuplicates(shingle_words=4, max_distance=4).keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return Decontamination(read_benchmark(spark, sf_dir)).clean(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept; null text stays null."""
    masked_df = docs.withColumn("text", SecretScanner.fit(docs).without_secrets("text"))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments of packed 1024-token sequences with token ids. Empty text yields one EOS."""
    segments_df = pack(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
