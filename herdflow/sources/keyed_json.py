"""Read and write JSON objects keyed by id, such as saved profiles and counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from herdflow.folders import Folder
from herdflow.functions.text_formats import LOSSLESS_JSON_OPTIONS
from herdflow.schemas import TABLE_SCHEMAS
from herdflow.sources.logs import BatchLog

ENTRIES_PER_FILE = 20_000

# Maps field names in the message limits file to tenant profile columns.
_MESSAGE_LIMITS = {
    "max_data_size": "max_data_size",
    "max_memory_size": "max_stream_size",
    "uploaded_data_size": "streamed_data_size",
    "max_ingest_speed_bs": "max_ingest_speed_bs",
    "average_ingestion_time": "average_ingestion_time",
}


def read_keyed_json(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Read one row per JSON entry, with its id in the ``key`` column. Fail on malformed files."""
    documents_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    entry_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name != key]
    )
    entries = F.from_json(
        "value", MapType(StringType(), entry_schema), {"mode": "FAILFAST"}
    )
    return documents_df.select(F.explode(entries).alias(key, "entry")).select(
        key, "entry.*"
    )


def write_keyed_json(df: DataFrame, key: str, folder: Folder, batch: str) -> None:
    """Write ``df`` as a JSON object, sharded into files of about ``ENTRIES_PER_FILE`` entries."""
    num_files = df.count() // ENTRIES_PER_FILE + 1
    entry = F.struct(key, F.struct(*[name for name in df.columns if name != key]))
    document = F.to_json(
        F.map_from_entries(F.collect_list(entry)), LOSSLESS_JSON_OPTIONS
    )
    documents_df = df.groupBy(F.pmod(F.xxhash64(key), num_files)).agg(
        document.alias("value")
    )
    BatchLog(folder, "value string", "text").append(documents_df, batch)


def read_profiles(
    spark: SparkSession, upload_limits_path: str, message_limits_path: str
) -> DataFrame:
    """Read tenant profiles by joining the upload and message limits files on ``tenant_id``.

    The upload limits file also holds endpoint-independent settings, such as ``dataset``.
    """
    schema = TABLE_SCHEMAS["tenant_profiles"]
    upload_limits_df = read_keyed_json(spark, upload_limits_path, "tenant_id", schema)
    message_limits_df = read_keyed_json(
        spark, message_limits_path, "tenant_id", schema
    ).select(
        "tenant_id",
        *[F.col(source).alias(target) for source, target in _MESSAGE_LIMITS.items()],
    )
    joined_df = upload_limits_df.drop(*_MESSAGE_LIMITS.values()).join(
        message_limits_df, "tenant_id", "full"
    )
    return joined_df.select(upload_limits_df.columns)
