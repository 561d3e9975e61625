"""Replay a stored log as a stream in arrival order."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.folders import Folder
from herdflow.operators.skew import spread
from herdflow.session import UNKNOWN_BYTES, estimate_input_bytes
from herdflow.sources.tables import batch_bytes


class StreamReplayer:
    """Replays stored rows into an order-sensitive streaming job, for example in a backfill.

    Rows are split on ``arrival_column`` into ``deliveries`` chunks of similar size, or more if
    their files would exceed the micro-batch size. Each iteration of ``deliveries()`` atomically
    publishes the next chunk to ``stream``, preserving arrival order across micro-batches. Jobs
    must sort the rows within a batch themselves. ``breakpoints`` adds further chunk boundaries,
    given as inclusive end times in epoch microseconds.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_column: str,
        folder: Folder,
        deliveries: int = 2,
        breakpoints: Sequence[int] = (),
    ):
        self._waiting = folder.fresh_child("waiting")
        self._arrived = folder.fresh_child("arrived")
        if (input_bytes := estimate_input_bytes(df)) < UNKNOWN_BYTES:
            deliveries = max(deliveries, -(-input_bytes // batch_bytes(folder.spark)))
        arrival_us = F.unix_micros(arrival_column)
        probabilities = [i / deliveries for i in range(1, deliveries)]
        times_df = df.select(arrival_us.alias("at"))
        quantiles = (
            times_df.approxQuantile("at", probabilities, 0.1 / deliveries)
            if probabilities
            else []
        )
        self._cuts = sorted({*map(int, quantiles), *breakpoints})
        prior_bounds = F.filter(
            F.lit(self._cuts).cast("array<bigint>"), lambda bound: bound < arrival_us
        )
        chunked_df = spread(df).withColumn("delivery", F.size(prior_bounds))
        chunked_df.write.partitionBy("delivery").mode("append").parquet(
            self._waiting.path
        )
        reader = folder.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._arrived.path)

    def deliveries(self, until: float = float("inf")) -> Iterator[str]:
        """Publish pending chunks up to the optional breakpoint ``until``, yielding each name."""
        pending_chunks = set(self._waiting.names())
        for i in range(bisect_right([*self._cuts, float("inf")], until)):
            if (name := f"delivery={i}") in pending_chunks:
                (self._waiting / name).move_to(self._arrived / name)
                yield name
