"""Readers for the input tables, each a ``<name>.parquet`` file or folder under one base path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from herdflow.schemas import TABLE_SCHEMAS
from herdflow.session import get_parallelism, leaves_cores_idle

BYTES_PER_CORE_AND_BATCH = 512 << 20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def stream_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table as a file stream, for jobs that don't depend on row order."""
    # A glob lets the path match either a single file or a folder. It can also match nothing, so
    # rely on the batch read to fail if the table is missing.
    batch_df = read_table(spark, base_path, name)
    stream_df = (
        file_stream_reader(spark)
        .schema(batch_df.schema)
        .parquet(f"{base_path}/{{{name}.parquet}}")
    )
    if "payload" in batch_df.columns and leaves_cores_idle(batch_df):
        return stream_df.repartition(get_parallelism(spark), stream_df.columns[0])
    return stream_df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that processes a file backlog in micro-batches sized to the cluster."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark))


def batch_bytes(spark: SparkSession) -> int:
    return get_parallelism(spark) * BYTES_PER_CORE_AND_BATCH
