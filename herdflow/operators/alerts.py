"""Alert rules for environment limits, inactivity, temperature spikes and high fault rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.clock import MINUTE, micros_between
from herdflow.functions.ranges import out_of_range
from herdflow.operators.keyed import last_per_key
from herdflow.operators.readings import ARRIVAL_ORDER, bucket_by_arrival, usable
from herdflow.operators.skew import skew_join, with_preceding_max
from herdflow.operators.windows import (
    DEVICE_WINDOW_KEY,
    acceleration_range,
    aggregate_device_windows,
)
from herdflow.schemas import DEVICE_KEY

ENVIRONMENT_MEASURES = ("temperature", "humidity", "pressure")

INACTIVITY_WINDOW_SECONDS = 300
INACTIVITY_MIN_READINGS = 12
INACTIVITY_RANGE_MG = 20

SPIKE_THRESHOLD_CELSIUS = 2
SPIKE_MAX_INTERVAL = MINUTE

# Half of the readings that a device sends in a minute.
CRITICAL_FAULT_THRESHOLD = 6


def check_environment_limits(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """List the tenant alert limits breached by each device's per-minute means.

    Minutes without ``breaches`` are kept so that a streaming update can retract an earlier alert.
    """

    def build_breach(measure: str, side: str) -> Column:
        mean = F.col(measure)
        limit = F.col(f"alert_limits.{measure}_{side}")
        breach = F.struct(
            F.lit(measure).alias("measure"),
            F.lit(side).alias("side"),
            mean.alias("mean_value"),
            limit.alias("limit_value"),
        )
        return F.when(mean < limit if side == "low" else mean > limit, breach)

    means = [F.avg(measure).alias(measure) for measure in ENVIRONMENT_MEASURES]
    minute_means = aggregate_device_windows(
        usable(readings), F.count("*").alias("readings"), *means
    )
    limits = profiles.where(F.isnotnull("alert_limits")).select(
        "tenant_id", "alert_limits"
    )
    breaches = F.array(
        *[
            build_breach(m, side)
            for m in ENVIRONMENT_MEASURES
            for side in ("low", "high")
        ]
    )
    return skew_join(minute_means, limits, ["tenant_id"], DEVICE_WINDOW_KEY).select(
        *DEVICE_WINDOW_KEY, F.array_compact(breaches).alias("breaches"), "readings"
    )


def surroundings_alerts(check_results: DataFrame) -> DataFrame:
    """Explode the output of ``check_environment_limits`` into one row per breach."""
    return check_results.select(*DEVICE_WINDOW_KEY, F.inline("breaches"), "readings")


def check_inactivity(readings: DataFrame) -> DataFrame:
    """Compute the acceleration range and ``still`` flag per device and five-minute window."""
    reading_count = F.count("*").alias("readings")
    windows = aggregate_device_windows(
        usable(readings),
        reading_count,
        acceleration_range(),
        seconds=INACTIVITY_WINDOW_SECONDS,
    )
    has_min_readings = F.col("readings") >= INACTIVITY_MIN_READINGS
    is_inactive = has_min_readings & (F.col("acceleration_range") < INACTIVITY_RANGE_MG)
    return windows.drop("window_end").withColumn("still", is_inactive)


def stillness_alerts(check_results: DataFrame) -> DataFrame:
    return check_results.where("still").drop("still")


def detect_temperature_spikes(readings: DataFrame) -> DataFrame:
    """Return fresh readings whose temperature differs sharply from the device's previous fresh one.

    A reading is fresh if its event time is later than that of every earlier arrival. The previous
    fresh reading is therefore a running maximum in arrival order, so no sequential scan is needed.
    """
    temperature = F.col("temperature").cast("double")
    reading = F.struct(*_freshness_order(), temperature.alias("temperature"))
    arrivals = bucket_by_arrival(readings)
    with_previous = with_preceding_max(
        arrivals, "previous", reading, DEVICE_KEY, ARRIVAL_ORDER
    )
    elapsed = micros_between("previous.readable_time", "readable_time")
    delta = temperature - F.col("previous.temperature")
    return with_previous.where(
        elapsed.between(1, SPIKE_MAX_INTERVAL)
        & (F.abs(delta) > SPIKE_THRESHOLD_CELSIUS)
    ).select(
        "reading_id",
        *DEVICE_KEY,
        "readable_time",
        temperature.alias("temperature"),
        F.col("previous.temperature").alias("previous_temperature"),
        delta.alias("jump"),
    )


def get_latest_fresh_readings(readings: DataFrame) -> DataFrame:
    """Return each device's latest fresh reading, the only state ``detect_temperature_spikes`` needs."""
    return last_per_key(readings, DEVICE_KEY, _freshness_order())


def find_critical_minutes(readings: DataFrame) -> DataFrame:
    """Return each device's minutes with at least ``CRITICAL_FAULT_THRESHOLD`` out-of-range readings."""
    fault_counts = aggregate_device_windows(
        readings.where(out_of_range()), F.count("*").alias("faults")
    )
    return fault_counts.where(F.col("faults") >= CRITICAL_FAULT_THRESHOLD)


def _freshness_order() -> list[Column]:
    """Return sort keys that put the latest event time last and, on ties, the earliest arrival last."""
    return [
        F.col("readable_time"),
        (-F.unix_micros("arrived_at")).alias("earliness"),
        F.bitwise_not("reading_id").alias("lower_id"),
    ]
