"""Batch loads into keyed tenant tables, with change tracking."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.functions.text_formats import to_json_payload
from herdflow.operators.files import parse_upload_records
from herdflow.operators.messages import parse_message_records
from herdflow.operators.readings import filter_identified_readings
from herdflow.schemas import SENSOR, TRACE, Dataset, lineage_columns
from herdflow.session import run_concurrently
from herdflow.sources.tenant_store import TenantStore


def load_uploads(
    uploads: DataFrame,
    profiles: DataFrame,
    store: TenantStore,
    batch_id: str,
    *datasets: Dataset
) -> None:
    """Load uploads for the given datasets, ignoring tenant limits. Quarantine invalid lines."""
    store.bulk_load(
        parse_upload_records(uploads, profiles, *datasets), batch_id, *datasets
    )


def load_messages(
    messages: DataFrame,
    profiles: DataFrame,
    store: TenantStore,
    batch_id: str,
    *datasets: Dataset
) -> None:
    """Load a stored log of the data topics. Quarantine invalid messages."""
    store.bulk_load(
        parse_message_records(messages, profiles, *datasets), batch_id, *datasets
    )


def import_readings(readings: DataFrame, store: TenantStore, batch_id: str) -> None:
    """Upsert readings that are already typed. Quarantine rows with a null key column."""
    with_lineage = readings.withColumns(
        lineage_columns(
            "stored", received_at=F.col("arrived_at"), source_id=F.col("reading_id")
        )
    )
    rejected = with_lineage.where(
        "dev_id IS NULL OR readable_time IS NULL"
    ).withColumns(
        {
            "source": F.lit("readings"),
            "reject_reason": F.lit("missing"),
            "reject_field": F.when(
                F.isnull("readable_time"), "readable_time"
            ).otherwise("dev_id"),
            "payload": to_json_payload(*readings.columns),
        }
    )
    run_concurrently(
        readings.sparkSession,
        partial(
            store.upsert, SENSOR, filter_identified_readings(with_lineage), batch_id
        ),
        partial(store.quarantine.add, rejected, batch_id),
    )


def import_invocations(
    invocations: DataFrame, store: TenantStore, batch_id: str
) -> None:
    """Upsert an existing trace table into the store."""
    store.upsert(TRACE, invocations.withColumns(lineage_columns("stored")), batch_id)


def read_with_changes(store: TenantStore, dataset: Dataset) -> DataFrame:
    """Return current rows with their change type relative to the imported row for the same key.

    ``change`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if no new record arrived.
    """
    values = F.struct(*dataset.values)
    is_imported = F.col("origin") == "stored"
    imported_values = F.max_by(
        values, F.when(is_imported, F.struct("received_at", "source_id"))
    )
    change_type = (
        F.when(is_imported, "kept")
        .when(F.isnull("before"), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        store.read(dataset, imported_values.alias("before"))
        .withColumn("change", change_type)
        .drop("before")
    )
