"""Allocate a batch's measured duration across the files or messages it loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import SECOND

LOAD_TIME_COLUMNS = [
    "started_at",
    "ended_at",
    "ingest_time",
    "ingest_rate_bs",
    "ingest_rate_rs",
]


def with_load_times(
    items: DataFrame, size_bytes: Column, started_at: datetime, ended_at: datetime
) -> DataFrame:
    """Add ``LOAD_TIME_COLUMNS`` to the items of one batch, which must have ``rows_ingested``.

    ``ingest_time`` is an item's share of the batch duration in seconds, weighted by
    ``size_bytes + 1``. Items with a null size are excluded and get a null share and null rates.
    """
    (total_weight,) = items.select(F.sum(size_bytes + 1)).first()
    item_seconds = (size_bytes + 1) * (
        (ended_at - started_at).total_seconds() / (total_weight or 1)
    )
    rates = [
        F.try_divide(size_bytes, item_seconds),
        F.try_divide("rows_ingested", item_seconds),
    ]
    values = [F.lit(started_at), F.lit(ended_at), item_seconds, *rates]
    return items.withColumns(dict(zip(LOAD_TIME_COLUMNS, values)))


def standalone_end_time() -> Column:
    """Estimate when an item would have finished loading if it were the only one in its batch."""
    return F.timestamp_micros(
        F.unix_micros("started_at") + F.ceil(F.col("ingest_time") * SECOND)
    )
