"""Tenant message ingestion plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.names import DATA_TOPIC_SUFFIX, topic_name
from herdflow.jobs.producer import publish_readings
from herdflow.operators.admission import admit_posts, is_accepted
from herdflow.operators.messages import (
    parse_message_records,
    parse_post_records,
    route,
    topic_positions,
)
from herdflow.operators.wrangling import strict_wrangling
from herdflow.plans._shared import (
    READINGS_SQL,
    await_stream_table,
    profiles,
    readings,
    replay,
    tenant_datasets,
)
from herdflow.schemas import DATASETS, SENSOR, TRACE, Dataset
from herdflow.sources.logs import TenantPartitionedLog
from herdflow.sources.tables import read_table, stream_table
from herdflow.sources.tenant_store import TenantStore
from herdflow.sources.topics import FolderTopics
from herdflow.streaming.deliveries import ReadingDeduplicator
from herdflow.streaming.live_tables import LiveTable
from herdflow.streaming.message_endpoint import MessageEndpoint
from herdflow.streaming.message_ingest import TopicConsumer
from herdflow.streaming.runner import await_queries
from herdflow.streaming.services import MessageIngest


def admit_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Accept or reject each stored post based on its tenant's limits, in a single batch."""
    posts = read_table(spark, tables, "stream_posts")
    return _format_responses(admit_posts(posts, profiles(spark, tables)))


def stream_admission(spark: SparkSession, tables: str) -> DataFrame:
    """Accept or reject streaming posts and publish the accepted ones to their data topics."""
    folder = Folder.fresh(spark, "admit-posts")
    tenant_profiles = profiles(spark, tables)
    endpoint = MessageEndpoint(folder, FolderTopics(folder / "data-topics"))
    posts = read_table(spark, tables, "stream_posts")
    replay(posts, "received_at", lambda stream: endpoint.start(stream, tenant_profiles))
    return _format_responses(endpoint.verdicts.read())


def publish_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Publish stored readings with no missing values to tenant data topics and read them back."""
    topics = FolderTopics(Folder.fresh(spark, "data-topics"))
    publish_readings(readings(spark, tables), topics)
    return topics.read().select("msg_id", "topic", F.col("payload").cast("string"))


def read_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Consume all topics and track the message volume and consumed offset range per topic."""
    positions = topic_positions(stream_table(spark, tables, "topic_messages"))
    return await_stream_table(
        LiveTable(Folder.fresh(spark, "topic-positions"), positions, ["topic"])
    )


READ_TOPICS_SQL = """
    SELECT topic, count(*) AS messages,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        min(msg_id) AS first_offset, max(msg_id) AS last_offset,
        make_timestamp(epoch_us(max(arrived_at))) AS last_arrived_at
    FROM topic_messages GROUP BY topic"""


def route_by_tenant(spark: SparkSession, tables: str) -> DataFrame:
    """Route each raw message to a tenant partition based on its data topic."""
    messages = read_table(spark, tables, "topic_messages")
    routed = route(messages, profiles(spark, tables), *DATASETS)
    tenant_log = TenantPartitionedLog(Folder.fresh(spark, "inboxes"), routed.schema)
    tenant_log.append(routed, "0")
    return tenant_log.read().select("msg_id", "topic", "tenant_id", "dataset")


ROUTE_BY_TENANT_SQL = """
    SELECT msg_id, topic, tenant_id, dataset
    FROM topic_messages JOIN tenant_profiles ON topic = tenant_id || '_data'
    WHERE dataset IN ('sensor', 'trace')"""


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Parse sensor messages into typed columns, with a reject reason for each invalid message."""
    messages = read_table(spark, tables, "topic_messages")
    records = parse_message_records(messages, profiles(spark, tables), SENSOR)
    return records.select("msg_id", "tenant_id", "reject_reason", *SENSOR.columns)


def conform_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse sensor tenants' posts into typed readings, reporting the invalid field on failure."""
    return _conform_posts(spark, tables, SENSOR)


def conform_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Parse trace tenants' posts into four string columns, or report the missing field."""
    return _conform_posts(spark, tables, TRACE)


def topic_to_sensor_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert streaming sensor messages into tenant tables and return the stored rows."""
    return _consume_topics(spark, tables, SENSOR)


def topic_to_trace_table(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert streaming trace messages into tenant tables and return the stored rows."""
    return _consume_topics(spark, tables, TRACE)


def stream_ingest_manager(spark: SparkSession, tables: str) -> DataFrame:
    """Route messages from all topics to tenant tables and return totals covering every message."""
    folder = Folder.fresh(spark, "stream-manager")
    consumer = TopicConsumer(folder, TenantStore(folder / "store"))
    await_queries(
        consumer.start(
            stream_table(spark, tables, "topic_messages"), profiles(spark, tables)
        )
    )
    return consumer.totals().drop("last_received_at")


def tenant_stream_wrangling(spark: SparkSession, tables: str) -> DataFrame:
    """Load each message with its tenant-supplied loader and return totals per loader."""
    datasets = tenant_datasets(spark, tables)
    await_queries(datasets.follow(stream_table(spark, tables, "topic_messages")))
    return datasets.totals().drop("files", "stored_from_messages")


def strict_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load all messages through their tenant's wrangler and return the stored row counts."""
    folder = Folder.fresh(spark, "wrangled-messages")
    tenant_profiles = profiles(spark, tables)
    store = TenantStore(folder / "store", strict_wrangling(tenant_profiles))
    await_queries(
        TopicConsumer(folder, store).start(
            stream_table(spark, tables, "topic_messages"), tenant_profiles
        )
    )
    return store.sizes()


def stream_ingest_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Admit, publish, consume and upsert all posts, and return per-tenant reconciliation totals."""
    ingest = MessageIngest(Folder.fresh(spark, "message-ingest"))
    tenant_profiles = profiles(spark, tables)
    posts = read_table(spark, tables, "stream_posts")
    replay(posts, "received_at", lambda stream: ingest.start(stream, tenant_profiles))
    return ingest.write_status(tenant_profiles)


def dedupe_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate streaming readings, keeping the first delivery however late duplicates arrive."""
    job = ReadingDeduplicator(Folder.fresh(spark, "first-deliveries"))
    replay(readings(spark, tables), "arrived_at", job.start)
    return job.passed.read()


DEDUPE_DELIVERIES_SQL = f"""{READINGS_SQL}
    SELECT reading_id, tenant_id, dev_id, readable_time, time_ns, acceleration, acceleration_x,
        acceleration_y, acceleration_z, battery, humidity, pressure, temperature, arrived_at
    FROM identified
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, dev_id, date_trunc('millisecond', readable_time)
        ORDER BY arrived_at, reading_id) = 1"""


def _format_responses(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(
        F.col("request_id").alias("post_id"),
        "tenant_id",
        "size_bytes",
        "verdict",
        "status",
        F.when(is_accepted(), topic_name(DATA_TOPIC_SUFFIX)).alias("topic"),
    )


def _conform_posts(spark: SparkSession, tables: str, dataset: Dataset) -> DataFrame:
    posts = read_table(spark, tables, "stream_posts")
    records = parse_post_records(posts, profiles(spark, tables), dataset)
    return records.select(
        "post_id", "tenant_id", "reject_reason", "reject_field", *dataset.columns
    )


def _consume_topics(spark: SparkSession, tables: str, dataset: Dataset) -> DataFrame:
    folder = Folder.fresh(spark, f"consume-{dataset.name}")
    store = TenantStore(folder / "store")
    messages = stream_table(spark, tables, "topic_messages")
    await_queries(
        TopicConsumer(folder, store, dataset).start(messages, profiles(spark, tables))
    )
    msg_id = F.col("source_id").alias("msg_id")
    return store.read(dataset).select("tenant_id", *dataset.columns, msg_id)
