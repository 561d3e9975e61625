"""Hourly temperature forecasts using Fourier terms for daily and yearly seasonality."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.folders import materialize
from herdflow.functions.clock import HOUR, period_start, days_since_trend_origin
from herdflow.models.matrices import cell_name, cells, sweep
from herdflow.operators.readings import usable
from herdflow.schemas import DEVICE_KEY

FORECAST_START = datetime(2024, 6, 1, tzinfo=UTC)
MIN_TRAINING_HOURS = 6
PERIODS_IN_DAYS = (1, 365.25)

# Prior strengths, in hours of data. Platform coefficients shrink towards zero, and device
# coefficients towards the platform's.
PLATFORM_PRIOR_HOURS = 0.5
DEVICE_PRIOR_HOURS = 10.0

_NUM_FOURIER_TERMS = 2 * len(PERIODS_IN_DAYS)


def forecast_temperature(
    readings: DataFrame, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each device's hourly temperature from ``start`` on, training on earlier readings.

    ``start`` must be on the hour. A few months of one device's data can't determine yearly
    seasonality, so a pooled model with per-device intercepts is fitted first and then adjusted to
    each device by ridge regression. ``baseline`` is the device's training mean, and ``actual`` is
    the observed temperature.
    """
    hourly = (
        usable(readings)
        .groupBy(*DEVICE_KEY, period_start("readable_time", HOUR).alias("hour_start"))
        .agg(F.avg("temperature").alias("actual"), F.count("*").alias("readings"))
    )
    hourly = materialize(hourly, "hours")
    is_training = F.col("hour_start") < F.lit(start)
    moments = _compute_moments(hourly.where(is_training))
    pooled = moments.agg(
        *[
            F.sum(cell_name(i, j)).alias(cell_name(i, j))
            for i, j in cells(_NUM_FOURIER_TERMS + 1)
        ]
    )
    platform_model = _fit_ridge_regression(
        pooled, [0.0] * _NUM_FOURIER_TERMS, PLATFORM_PRIOR_HOURS
    ).first()
    device_models = _fit_ridge_regression(
        moments.where(F.col("hours") >= MIN_TRAINING_HOURS),
        [
            platform_model[cell_name(i, _NUM_FOURIER_TERMS)] or 0.0
            for i in range(_NUM_FOURIER_TERMS)
        ],
        DEVICE_PRIOR_HOURS,
    )
    predicted = sum(
        (
            F.col(cell_name(i, _NUM_FOURIER_TERMS)) * (term - F.col(f"mean_{i}"))
            for i, term in enumerate(_build_fourier_terms())
        ),
        F.col(f"mean_{_NUM_FOURIER_TERMS}"),
    )
    forecast_hours = hourly.where(~is_training).join(device_models, DEVICE_KEY)
    return forecast_hours.select(
        *DEVICE_KEY,
        "hour_start",
        "actual",
        "baseline",
        F.round(predicted, 6).alias("predicted"),
    )


def _build_fourier_terms() -> list[Column]:
    angles = [
        days_since_trend_origin("hour_start") * (math.tau / period)
        for period in PERIODS_IN_DAYS
    ]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]


def _compute_moments(hourly: DataFrame) -> DataFrame:
    """Compute per-device means and centred cross products of the Fourier terms and temperature."""
    terms = {
        f"term_{i}": term
        for i, term in enumerate([*_build_fourier_terms(), F.col("actual")])
    }
    cross_products = [
        F.expr(f"count(*) * covar_pop(term_{i}, term_{j})").alias(cell_name(i, j))
        for i, j in cells(_NUM_FOURIER_TERMS + 1)
    ]
    return (
        hourly.withColumns(terms)
        .groupBy(DEVICE_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.expr("sum(actual * readings) / sum(readings)").alias("baseline"),
            *[F.avg(term).alias(f"mean_{i}") for i, term in enumerate(terms)],
            *cross_products,
        )
    )


def _fit_ridge_regression(
    moments: DataFrame, prior: list[float], penalty: float
) -> DataFrame:
    """Regress temperature on the Fourier terms, shrinking the coefficients towards ``prior``."""
    regularized = {}
    for i, coefficient in enumerate(prior):
        regularized[cell_name(i, i)] = F.col(cell_name(i, i)) + penalty
        regularized[cell_name(i, _NUM_FOURIER_TERMS)] = (
            F.col(cell_name(i, _NUM_FOURIER_TERMS)) + penalty * coefficient
        )
    return sweep(
        moments.withColumns(regularized), _NUM_FOURIER_TERMS + 1, _NUM_FOURIER_TERMS
    )
