"""Message validation that protects downstream jobs from schema drift."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.names import ERROR_TOPIC_SUFFIX, topic_name
from herdflow.functions.text_formats import to_json_payload
from herdflow.operators.messages import route
from herdflow.operators.record_quality import check_schema
from herdflow.schemas import SENSOR, Dataset
from herdflow.session import cached, run_concurrently
from herdflow.sources.logs import BatchLog
from herdflow.sources.topics import Topics
from herdflow.streaming.runner import Queries, start_foreach_batch

CHECK_RESULT_SCHEMA = """
    msg_id bigint, tenant_id string, status string, missing_fields array<string>,
    malformed_fields array<string>, extra_fields array<string>"""


class SchemaValidator:
    """Forwards compatible messages and publishes rejection details to each tenant's error topic."""

    def __init__(
        self,
        folder: Folder,
        output_topics: Topics,
        errors: Topics,
        dataset: Dataset = SENSOR,
    ):
        self.checks = BatchLog(folder / "checks", CHECK_RESULT_SCHEMA)
        self._checkpoint = folder / "checkpoint"
        self._passed = output_topics
        self._errors = errors
        self._dataset = dataset

    def start(
        self, messages: DataFrame, profiles: DataFrame, every: str | None = None
    ) -> Queries:
        checked_df = check_schema(
            route(messages, profiles, self._dataset), self._dataset
        )
        if "msg_key" not in checked_df.columns:
            checked_df = checked_df.withColumn("msg_key", F.lit(None).cast("string"))
        return start_foreach_batch(checked_df, self._checkpoint, self._sort_out, every)

    def _sort_out(self, messages: DataFrame, batch_id: str) -> None:
        is_compatible = F.col("status").isin("same", "extended")
        error_payload = to_json_payload(*self.checks.schema.names)
        with cached(messages) as checked_df:
            error_messages = checked_df.where(~is_compatible).withColumns(
                {"topic": topic_name(ERROR_TOPIC_SUFFIX), "payload": error_payload}
            )
            run_concurrently(
                messages.sparkSession,
                partial(self.checks.append, checked_df, batch_id),
                partial(
                    self._passed.publish, checked_df.where(is_compatible), batch_id
                ),
                partial(self._errors.publish, error_messages, batch_id),
            )
