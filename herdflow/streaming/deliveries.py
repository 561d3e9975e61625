"""Deduplication of at-least-once streams for exactly-once processing."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.functions.clock import MILLISECOND, period_index
from herdflow.operators.readings import ARRIVAL_ORDER, filter_identified_readings
from herdflow.schemas import DEVICE_KEY, TABLE_SCHEMAS
from herdflow.session import cached
from herdflow.sources.logs import BatchLog
from herdflow.streaming.runner import Queries, start_foreach_batch


class SeenKeyStore:
    """Deduplication state for a stream. Only the key columns are stored.

    Keys never expire, since a duplicate can arrive at any time. Each batch is compared only with
    stored keys within its min/max range of the first key column, so that column should be a
    timestamp or an increasing ID. Unlike ``dropDuplicates``, this keeps a batch's first row per
    key and combines duplicates before the shuffle.
    """

    def __init__(
        self, folder: Folder, key: Mapping[str, Column], order_by: Sequence[str] = ()
    ):
        self._folder = folder
        self._key = key
        self._order = order_by or list(key)

    @contextmanager
    def first_deliveries(self, df: DataFrame, batch_id: str) -> Iterator[DataFrame]:
        """Yield the first row by ``order_by`` for each key not seen in another batch. Replay-safe."""
        key_names = list(self._key)
        keyed_df = df.withColumns(dict(self._key))
        key_log = BatchLog(
            self._folder,
            keyed_df.select(key_names).schema,
            compacting=True,
            sort_by=key_names[:1],
        )
        in_range = F.col(key_names[0]).between(
            *keyed_df.select(F.min(key_names[0]), F.max(key_names[0])).first()
        )
        first_row = F.min_by(F.struct(*df.columns), F.struct(*self._order))
        with cached(
            keyed_df.groupBy(key_names).agg(first_row.alias("row"))
        ) as deduplicated_df:
            key_log.append(deduplicated_df, batch_id)
            seen_keys = key_log.labelled().where(
                (F.col("batch") != batch_id) & in_range
            )
            yield deduplicated_df.join(seen_keys, key_names, "left_anti").select(
                "row.*"
            )


class Deduplicator:
    """Deduplicates a stream, appending the first row for each key to the ``passed`` log."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Mapping[str, Column],
        order_by: Sequence[str] = (),
    ):
        self.passed = BatchLog(folder / "passed", schema)
        self._checkpoint = folder / "checkpoint"
        self._seen = SeenKeyStore(folder / "seen", key, order_by)

    def start(self, stream: DataFrame, every: str | None = None) -> Queries:
        return start_foreach_batch(stream, self._checkpoint, self._pass_on, every)

    def _pass_on(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._seen.first_deliveries(batch_df, batch_id) as deduplicated_df:
            self.passed.append(deduplicated_df, batch_id)


class ReadingDeduplicator(Deduplicator):
    """Deduplicates readings by device and event-time millisecond, keeping the first to arrive."""

    def __init__(self, folder: Folder):
        device_key = {name: F.col(name) for name in DEVICE_KEY}
        reading_key = {
            "millisecond": period_index("readable_time", MILLISECOND),
            **device_key,
        }
        super().__init__(
            folder, TABLE_SCHEMAS["sensor_readings"], reading_key, ARRIVAL_ORDER
        )

    def start(self, stream: DataFrame, every: str | None = None) -> Queries:
        return super().start(filter_identified_readings(stream), every)
