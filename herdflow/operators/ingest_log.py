"""Ingestion metrics from loader logs: timings, backlog, bottlenecks and volumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdflow.functions.aggregates import total
from herdflow.functions.clock import (
    HOUR,
    SECOND,
    to_epoch_ns,
    floor_div,
    from_epoch_ns,
    micros_between,
    nanos_between,
    seconds_between,
    utc_date,
)
from herdflow.functions.names import staged_name_parts
from herdflow.operators.keyed import last_per_key
from herdflow.operators.quantiles import compute_medians
from herdflow.operators.receipts import RECEIPT_KEY
from herdflow.operators.skew import (
    assign_bucket_segments,
    skew_join,
    materialize_if_large,
    with_preceding_sum,
)

SLOW_FRACTION_OF_MEDIAN = 0.5
LONG_WAIT_SECONDS = 60

_ATTEMPT_ORDER = ["started_at", "report_id"]


def load_seconds() -> Column:
    return seconds_between("started_at", "ended_at")


def rate_per_second(amount_col: str) -> Column:
    """Divide ``amount_col`` by the load duration in seconds. Null unless the duration is positive."""
    return F.when(load_seconds() > 0, F.col(amount_col) / load_seconds())


def with_name_parts(reports: DataFrame) -> DataFrame:
    """Add the fields parsed from each staged file name, dropping reports whose names don't parse."""
    return reports.withColumns(staged_name_parts("file_name")).where(
        F.isnotnull("receive_ns")
    )


def get_latest_load_attempts(reports: DataFrame) -> DataFrame:
    """Return the latest load attempt for each staged file."""
    return with_name_parts(last_per_key(reports, ["file_name"], _ATTEMPT_ORDER))


def timed_files(reports: DataFrame) -> DataFrame:
    """Filter ``get_latest_load_attempts`` to files with a positive size and a positive ``load_s``."""
    files = get_latest_load_attempts(reports).withColumn("load_s", load_seconds())
    return files.where("file_size > 0 AND load_s > 0")


def compute_ingest_timings(receipts: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each receipt to its latest report to compute queue delay, total time, load time and rates."""
    latest_reports = last_per_key(
        with_name_parts(reports).drop("file_name"), RECEIPT_KEY, _ATTEMPT_ORDER
    )
    state = (
        F.when(F.isnull("report_id"), "waiting")
        .when(F.isnull("ended_at"), "unfinished")
        .otherwise("done")
    )
    return receipts.join(latest_reports, RECEIPT_KEY, "left").select(
        *RECEIPT_KEY,
        "file_received_size",
        state.alias("state"),
        "extension",
        _seconds_since_receipt("started_at").alias("manager_process_time"),
        _seconds_since_receipt("ended_at").alias("total_process_time"),
        load_seconds().alias("ingest_time"),
        (F.col("rows_total") - F.col("rows_ingested")).alias("rows_failed"),
        rate_per_second("file_size").alias("ingest_rate_bs"),
        rate_per_second("rows_ingested").alias("ingest_rate_rs"),
    )


def count_files_in_flight(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the tenant's in-flight files at each file's arrival, including the file itself.

    A file is in flight from its receipt until its load ends. The count is a running sum of +1 and
    -1 events, read for each arrival after all events with the same timestamp.
    """
    receive_ns = F.col("receive_ns")
    ended_at = F.col("ended_at")
    was_in_flight = ended_at.isNull() | (ended_at > from_epoch_ns(receive_ns))

    def build_event(time_ns: Column, delta: int) -> Column:
        return F.struct(time_ns.alias("at"), F.lit(delta).alias("change"))

    file_events = F.array(
        build_event(F.when(was_in_flight, receive_ns), 1),
        build_event(F.when(was_in_flight, to_epoch_ns(ended_at)), -1),
        build_event(receive_ns, 0),
    )
    events = get_latest_load_attempts(reports).select(
        "file_name", "tenant_id", F.inline(file_events)
    )
    is_arrival = F.col("change") == 0
    order_by = ["at", is_arrival]
    hour_bucket = floor_div(F.col("at"), HOUR * 1000)
    events = assign_bucket_segments(
        events.where(F.isnotnull("at")), ["tenant_id"], order_by, hour_bucket
    )
    running_counts = with_preceding_sum(
        events, "in_flight", F.col("change"), ["tenant_id"], order_by
    )
    limits = profiles.select("tenant_id", "max_files_number")
    return skew_join(
        running_counts.where(is_arrival), limits, ["tenant_id"], ["file_name"], "left"
    ).select(
        "file_name",
        "tenant_id",
        F.col("at").alias("receive_ns"),
        "in_flight",
        (F.col("in_flight") > F.col("max_files_number"))
        .eqNullSafe(True)
        .alias("over_cap"),
    )


def compute_platform_stats(reports: DataFrame) -> DataFrame:
    """Compute totals and byte throughput per tenant and extension, per tenant, and platform-wide."""
    is_timed = (load_seconds() > 0) & F.isnotnull("file_size")
    extension_stats = (
        get_latest_load_attempts(reports)
        .groupBy("tenant_id", "extension")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.isnull("ended_at")).alias("unfinished"),
            total("file_size").alias("total_bytes"),
            total("rows_total").alias("rows_total"),
            total("rows_ingested").alias("rows_ingested"),
            total(F.when(is_timed, F.col("file_size"))).alias("timed_bytes"),
            total(F.when(is_timed, micros_between("started_at", "ended_at"))).alias(
                "timed_micros"
            ),
        )
    )
    sums = [total(name).alias(name) for name in extension_stats.columns[2:]]
    rollups = (
        extension_stats.withColumn("scope", F.lit("extension"))
        .unionByName(
            extension_stats.groupBy("tenant_id").agg(
                F.lit("tenant").alias("scope"), *sums
            ),
            True,
        )
        .unionByName(extension_stats.agg(F.lit("platform").alias("scope"), *sums), True)
    )
    seconds = F.col("timed_micros") / SECOND
    return rollups.select(
        "scope",
        *extension_stats.drop("timed_bytes", "timed_micros").columns,
        (F.col("rows_total") - F.col("rows_ingested")).alias("rows_failed"),
        seconds.alias("ingest_seconds"),
        F.try_divide("timed_bytes", seconds).alias("ingest_rate_bs"),
    )


def find_bottlenecks(reports: DataFrame) -> DataFrame:
    """Find files with throughput far below the median for their extension, or a long queue wait."""
    files = timed_files(reports).select(
        "file_name",
        "tenant_id",
        "extension",
        _seconds_since_receipt("started_at").alias("wait_s"),
        "load_s",
        rate_per_second("file_size").alias("rate_bs"),
    )
    files = materialize_if_large(files, "load-rates")
    median_rates = compute_medians(files, ["extension"], "rate_bs").select(
        "extension", F.col("median").alias("median_rate_bs")
    )
    is_slow = F.col("rate_bs") < F.col("median_rate_bs") * SLOW_FRACTION_OF_MEDIAN
    has_long_wait = F.col("wait_s") > LONG_WAIT_SECONDS
    cause = (
        F.when(is_slow & has_long_wait, "both")
        .when(is_slow, "loader")
        .otherwise("queue")
    )
    with_medians = skew_join(files, median_rates, ["extension"], ["file_name"])
    return with_medians.where(is_slow | has_long_wait).select(
        *files.columns, "median_rate_bs", cause.alias("cause")
    )


def all_loads(reports: DataFrame, writes: DataFrame) -> DataFrame:
    """Return one row per loaded file or written message, deduplicating retries and repeated log rows."""
    files = get_latest_load_attempts(reports).select(
        "tenant_id",
        F.lit(True).alias("is_file"),
        F.col("extension").alias("source"),
        "ended_at",
        F.col("file_size").alias("size_bytes"),
        "rows_total",
        "rows_ingested",
    )
    distinct_writes = writes.select(
        "write_id", "tenant_id", "ended_at", "size_bytes"
    ).distinct()
    messages = distinct_writes.drop("write_id").withColumns(
        {
            "is_file": F.lit(False),
            "source": F.lit("stream"),
            "rows_total": F.lit(1),
            "rows_ingested": F.isnotnull("ended_at").cast("int"),
        }
    )
    return files.unionByName(messages)


def build_dataset_catalogue(loads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize ``all_loads`` per tenant and source: ingestion time range, volume and data quality."""
    is_finished = F.isnotnull("ended_at")
    summary = loads.groupBy("tenant_id", "source").agg(
        F.count("*").alias("loads"),
        F.count_if(~is_finished).alias("unfinished"),
        F.min("ended_at").alias("first_ingest_at"),
        F.max("ended_at").alias("last_ingest_at"),
        total(F.when(is_finished, F.col("size_bytes"))).alias("total_bytes"),
        total("rows_total").alias("rows_total"),
        total("rows_ingested").alias("rows_ingested"),
    )
    return summary.join(
        profiles.select("tenant_id", "dataset"), "tenant_id", "left"
    ).select(
        "tenant_id",
        "source",
        "dataset",
        *summary.columns[2:],
        F.try_divide("rows_ingested", "rows_total").alias("quality"),
    )


def compute_daily_usage(loads: DataFrame) -> DataFrame:
    """Aggregate finished loads per tenant and UTC day, with a month-to-date byte total."""
    is_file = F.col("is_file")
    size = F.col("size_bytes")
    finished_loads = loads.where(F.isnotnull("ended_at"))
    daily = finished_loads.groupBy(
        "tenant_id", utc_date("ended_at").alias("usage_date")
    ).agg(
        F.count_if(is_file).alias("files"),
        total(F.when(is_file, size)).alias("file_bytes"),
        total(F.when(is_file, F.col("rows_ingested"))).alias("file_rows"),
        F.count_if(~is_file).alias("messages"),
        total(F.when(~is_file, size)).alias("message_bytes"),
    )
    month_window = Window.partitionBy(
        "tenant_id", F.trunc("usage_date", "month")
    ).orderBy("usage_date")
    month_to_date_bytes = F.sum(F.col("file_bytes") + F.col("message_bytes")).over(
        month_window
    )
    return daily.withColumn("month_to_date_bytes", month_to_date_bytes)


def _seconds_since_receipt(time_col: str) -> Column:
    return nanos_between(F.col("receive_ns"), time_col) / 1e9
