"""End-to-end message pipelines: posts to tenant tables, and posts to window reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.names import DATA_TOPIC_SUFFIX, extract_topic_tenant
from herdflow.operators.accounts import join_totals_to_profiles, aggregate_requests
from herdflow.operators.reports import get_latest_reports
from herdflow.operators.wrangling import Wrangling
from herdflow.sources.logs import SnapshotTable
from herdflow.sources.tenant_store import TenantStore
from herdflow.sources.topics import FolderTopics, Topics
from herdflow.streaming.message_endpoint import MessageEndpoint
from herdflow.streaming.message_ingest import TopicConsumer
from herdflow.streaming.runner import Queries, start_stages
from herdflow.streaming.window_reports import ReportPublisher

TENANT_STATUS_SCHEMA = """
    tenant_id string, requests bigint, accepted_messages bigint, accepted_bytes bigint,
    ingested bigint, rejected bigint, rows_stored bigint, last_received_at timestamp"""


class MessageIngest:
    """Publishes accepted posts to data topics and ingests those topics into tenant tables."""

    def __init__(
        self,
        folder: Folder,
        topics: Topics | None = None,
        wranglers: Wrangling = Wrangling(),
    ):
        self.topics = topics or FolderTopics(folder / "data-topics")
        self.store = TenantStore(folder / "store", wranglers)
        self.endpoint = MessageEndpoint(folder / "endpoint", self.topics)
        self.consumer = TopicConsumer(folder / "consumer", self.store)
        self.status = SnapshotTable(folder / "status", TENANT_STATUS_SCHEMA)

    def start(
        self, posts: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        return start_stages(
            every,
            lambda: self.endpoint.start(posts, profiles, every),
            lambda: self.consumer.start(self.topics.subscribe(), profiles, every),
        )

    def write_status(self, profiles: DataFrame) -> DataFrame:
        """Write and return cumulative request, ingestion and storage totals per tenant profile."""
        request_totals = aggregate_requests(self.endpoint.verdicts.read())
        # Tenants whose dataset has no loader are unrouted, so derive the tenant ID from the topic.
        consumer_totals = self.consumer.totals().withColumns(
            {
                "tenant_id": extract_topic_tenant(DATA_TOPIC_SUFFIX),
                "rejected": F.expr("rejected + unrouted"),
            }
        )
        totals = join_totals_to_profiles(profiles, request_totals, consumer_totals)
        self.status.write(totals.withColumnRenamed("accepted", "accepted_messages"))
        return self.status.read()


class AnalyticsService:
    """Publishes accepted posts to data topics and their window reports to report topics."""

    def __init__(
        self,
        folder: Folder,
        data_topics: Topics | None = None,
        report_topics: Topics | None = None,
    ):
        self.data_topics = data_topics or FolderTopics(folder / "data-topics")
        self.report_topics = report_topics or FolderTopics(folder / "report-topics")
        self.endpoint = MessageEndpoint(folder / "endpoint", self.data_topics)
        self.publisher = ReportPublisher(
            folder / "publisher", self.report_topics, limit_lateness=False
        )

    def start(
        self, posts: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        return start_stages(
            every,
            lambda: self.endpoint.start(posts, profiles, every),
            lambda: self.publisher.start(self.data_topics.subscribe(), profiles, every),
        )

    def reports(self, profiles: DataFrame, tenant_id: str | None = None) -> DataFrame:
        """Return the latest published report per window, optionally filtered to one tenant."""
        return get_latest_reports(self.report_topics.read(), profiles, tenant_id)
