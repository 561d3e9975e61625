"""Plans for batch analysis of device histories."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.folders import Folder
from herdflow.jobs.trend_workflow import TrendWorkflow
from herdflow.operators import history, trends
from herdflow.operators.reports import get_latest_reports
from herdflow.plans._shared import READINGS_SQL, profiles, readings, report_messages


def history_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each device's readings into hourly, daily and monthly rollups."""
    return history.compute_rollups(readings(spark, tables))


HISTORY_ROLLUPS_SQL = f"""{READINGS_SQL},
    placed AS (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM identified)
    SELECT tenant_id, dev_id, grain, date_trunc(grain, readable_time) AS period_start,
        count(*) AS readings, count(*) FILTER (NOT ok) AS out_of_range_count,
        avg(temperature) FILTER (ok) AS mean_temperature,
        avg(acceleration) FILTER (ok) AS mean_acceleration,
        avg(humidity) FILTER (ok) AS mean_humidity, avg(pressure) FILTER (ok) AS mean_pressure,
        min(temperature::DOUBLE) FILTER (ok) AS min_temperature,
        max(temperature::DOUBLE) FILTER (ok) AS max_temperature,
        min(battery) FILTER (ok) AS min_battery
    FROM placed GROUP BY ALL"""


def normalize_history(spark: SparkSession, tables: str) -> DataFrame:
    """Drop incomplete and faulty readings, and standardize each device's measures to z-scores."""
    return history.standardize(readings(spark, tables))


NORMALIZE_HISTORY_SQL = rf"""{READINGS_SQL},
    complete AS (
        SELECT reading_id, tenant_id, dev_id, readable_time, temperature, humidity, acceleration,
            pressure
        FROM (FROM usable WHERE COLUMNS(*) IS NOT NULL) WHERE NOT isnan(COLUMNS('acceleration_')))
    SELECT reading_id, tenant_id, dev_id, readable_time,
        (COLUMNS('temperature|humidity|acceleration|pressure')
            - avg(COLUMNS('temperature|humidity|acceleration|pressure')) OVER device)
        / nullif(stddev_samp(COLUMNS('temperature|humidity|acceleration|pressure')) OVER device, 0)
        AS "\0_z"
    FROM complete WINDOW device AS (PARTITION BY tenant_id, dev_id)"""


def trend_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear trend per device for each of the four main measures."""
    return trends.fit_reading_trends(readings(spark, tables))


TREND_ANALYSIS_SQL = f"""{READINGS_SQL},
    lines AS (
        SELECT tenant_id, dev_id, measure, count(*) AS readings,
            max(readable_time) - min(readable_time) >= INTERVAL 24 HOUR AS fits,
            regr_slope(y, day_no) AS slope, regr_intercept(y, day_no) AS level,
            if(min(y) < max(y), regr_r2(y, day_no), NULL) AS explained
        FROM (UNPIVOT usable ON temperature, humidity, pressure, acceleration
              INTO NAME measure VALUE y)
        GROUP BY ALL)
    SELECT tenant_id, dev_id, measure, readings, if(fits, slope, NULL) AS slope_per_day,
        if(fits, level, NULL) AS intercept, if(fits, explained, NULL) AS r2
    FROM lines"""


def maintenance_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each device's remaining battery life in days from its battery history."""
    return trends.forecast_battery_life(readings(spark, tables))


MAINTENANCE_FORECAST_SQL = f"""{READINGS_SQL},
    lines AS (
        SELECT tenant_id, dev_id, count(*) AS readings, max(readable_time) AS last_seen,
            if(last_seen - min(readable_time) >= INTERVAL 24 HOUR,
               regr_slope(battery, day_no), NULL) AS slope_per_day,
            avg(battery) + slope_per_day * (max(day_no) - avg(day_no)) AS fitted_battery
        FROM usable WHERE battery IS NOT NULL GROUP BY tenant_id, dev_id)
    SELECT *, if(slope_per_day < 0, (2500 - fitted_battery) / slope_per_day, NULL) AS days_left
    FROM lines"""


def device_peer_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Flag devices whose hourly temperature is an outlier relative to their tenant's median."""
    return history.compare_with_peers(readings(spark, tables))


DEVICE_PEER_COMPARISON_SQL = f"""{READINGS_SQL},
    hourly AS (
        SELECT tenant_id, dev_id, date_trunc('hour', readable_time) AS hour_start,
            avg(temperature) AS temperature
        FROM usable GROUP BY ALL)
    SELECT *, count(*) OVER herd AS devices, median(temperature) OVER herd AS median_temperature,
        devices >= 3 AND abs(temperature - median_temperature) > 2 AS stands_out
    FROM hourly WINDOW herd AS (PARTITION BY tenant_id, hour_start)"""


def seasonal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each device's movement and climate by calendar month from the published reports."""
    reports = get_latest_reports(
        report_messages(spark, tables), profiles(spark, tables)
    )
    return history.compute_seasonal_profile(reports)


def history_trend_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest and clean the published reports, then fit and store standardized trends."""
    workflow = TrendWorkflow(Folder.fresh(spark, "trend-workflow"))
    return workflow.run(report_messages(spark, tables), profiles(spark, tables))
