"""Helpers for starting and awaiting streaming queries.

Each job's ``start`` takes a trigger interval ``every``, such as ``"60 seconds"``, and returns its
running queries. Without an interval, the queries process the available data and stop. A job
restarted on the same folder resumes from its checkpoint.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdflow.folders import Folder
from herdflow.session import (
    get_parallelism,
    is_local,
    parallel_listing_config,
    unless_chosen,
)

Queries = list[StreamingQuery]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_RENAME_BASED_CHECKPOINT_MANAGER = (
    f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
)
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: Folder,
    handler: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> Queries:
    """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

    ``batch_id`` is a string that sorts in batch order, is stable across replays, and is unique
    across queries, so multiple queries can write to the same table.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{batch_no:010d}-{query_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with unless_chosen(stream.sparkSession, _stream_defaults(checkpoint)):
        return [writer.option("checkpointLocation", checkpoint.path).start()]


def start_periodic_job(
    checkpoint: Folder, handler: Callable[[str], object], every: str | None = None
) -> Queries:
    """Like ``start_foreach_batch``, but run one batch per trigger for a job that reads its own input."""
    ticks = checkpoint.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    return start_foreach_batch(
        ticks, checkpoint, lambda _, batch_id: handler(batch_id), every
    )


def batch_number(batch_id: Column) -> Column:
    """Extract the micro-batch number from a batch ID."""
    return F.substring_index(batch_id, "-", 1).cast("bigint")


def get_query_for_batch(spark: SparkSession, batch_id: str) -> StreamingQuery:
    """Return the query processing ``batch_id``. Its progress covers only batches it has committed."""
    return spark.streams.get(batch_id.partition("-")[2])


def add_arrival_metadata(messages: DataFrame, batch_id: str) -> DataFrame:
    """Set ``arrived_at`` and ``msg_id`` so that messages sort after those of earlier batches."""
    batch_no = batch_number(F.lit(batch_id))
    return messages.withColumns(
        {"arrived_at": F.current_timestamp(), "msg_id": batch_no}
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def start_stages(every: str | None, *stages: Callable[[], Queries]) -> Queries:
    """Start pipeline stages in order. Without an interval, each waits for upstream stages to finish."""
    queries: Queries = []
    for stage in stages:
        if not every:
            await_queries(queries)
        queries += stage()
    return queries


def _stream_defaults(checkpoint: Folder) -> dict[str, str]:
    """Return Spark config defaults tuned for these streaming jobs.

    On a cluster, state can outgrow the heap, so it is stored in RocksDB. In local mode, fixed
    overhead dominates, so queries share compiled code and Python workers and write checkpoints
    without spawning subprocesses.
    """
    spark = checkpoint.spark
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        **parallel_listing_config(spark),
    }
    if not is_local(spark):
        return defaults | ROCKSDB_STATE_CONFIG
    defaults["spark.sql.artifact.isolation.enabled"] = "false"
    if checkpoint.uri.startswith("file:"):
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _RENAME_BASED_CHECKPOINT_MANAGER
        )
    return defaults
