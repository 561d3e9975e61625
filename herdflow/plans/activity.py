"""Plans for animal activity analysis."""

from pyspark.sql import DataFrame, SparkSession

from herdflow.models import environment
from herdflow.operators import activity
from herdflow.plans._shared import READINGS_SQL, readings

STEPS_SQL = f"""{READINGS_SQL},
    kept AS (
        FROM usable QUALIFY row_number() OVER (
            PARTITION BY tenant_id, dev_id, readable_time ORDER BY reading_id DESC) = 1),
    all_steps AS (
        SELECT *, abs(acceleration::DOUBLE - lag(acceleration) OVER timeline) > 20 AS active
        FROM kept WINDOW timeline AS (PARTITION BY tenant_id, dev_id ORDER BY readable_time)
        QUALIFY readable_time - lag(readable_time) OVER timeline <= INTERVAL 60 SECOND)"""


def activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each animal's daily activity percentage and most active hour."""
    return activity.compute_daily_profile(activity.steps(readings(spark, tables)))


ACTIVITY_PROFILE_SQL = f"""{STEPS_SQL},
    hourly AS (
        SELECT tenant_id, dev_id, readable_time::DATE AS activity_date,
            hour(readable_time)::INT AS hour_no, count(*) AS n, count(*) FILTER (active) AS moved
        FROM all_steps GROUP BY ALL)
    SELECT tenant_id, dev_id, activity_date, sum(n)::BIGINT AS steps,
        sum(moved)::BIGINT AS active_steps, 100 * sum(moved) / sum(n) AS active_pct,
        first(hour_no ORDER BY moved DESC, hour_no) FILTER (moved > 0) AS top_hour
    FROM hourly GROUP BY ALL"""


def activity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Split each tenant's animals into activity tertiles and flag the lowest for monitoring."""
    return activity.assign_activity_groups(activity.steps(readings(spark, tables)))


ACTIVITY_GROUPS_SQL = f"""{STEPS_SQL},
    shares AS (
        SELECT tenant_id, dev_id, count(*) AS steps,
            count(*) FILTER (active) / count(*) AS active_share
        FROM all_steps GROUP BY ALL)
    SELECT *, (row_number() OVER herd)::INT AS activity_rank,
        (ntile(3) OVER herd)::INT AS activity_group, activity_group = 1 AS watch
    FROM shares WINDOW herd AS (PARTITION BY tenant_id ORDER BY active_share, dev_id)"""


def activity_environment_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the effect of environmental conditions on animal activity for each tenant."""
    return environment.estimate_environment_effects(
        activity.steps(readings(spark, tables))
    )


def weekly_wellbeing(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize weekly activity and climate per animal; flag activity below half its baseline."""
    return activity.compute_weekly_wellbeing(activity.steps(readings(spark, tables)))


WEEKLY_WELLBEING_SQL = f"""{STEPS_SQL},
    weekly AS (
        SELECT tenant_id, dev_id, date_trunc('week', readable_time)::DATE AS week_start,
            count(*) AS steps, count(*) FILTER (active) AS moved, avg(temperature) AS temperature,
            avg(humidity) AS humidity
        FROM all_steps GROUP BY ALL)
    SELECT tenant_id, dev_id, week_start, steps, moved / steps AS active_share, temperature,
        humidity, sum(moved) OVER earlier / sum(steps) OVER earlier AS usual_share,
        coalesce(active_share < usual_share / 2, false) AS activity_drop
    FROM weekly WINDOW earlier AS (PARTITION BY tenant_id, dev_id ORDER BY week_start
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def behaviour_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the strongest change point in each animal's daily activity."""
    return activity.detect_change_points(activity.steps(readings(spark, tables)))


BEHAVIOUR_CHANGE_POINTS_SQL = f"""{STEPS_SQL},
    daily AS (
        SELECT tenant_id, dev_id, readable_time::DATE AS taken_on,
            count(*) FILTER (active) / count(*) AS moved
        FROM all_steps GROUP BY ALL),
    sides AS (
        SELECT tenant_id, dev_id, cut.taken_on AS change_date, d.moved,
            d.taken_on < cut.taken_on AS early
        FROM daily cut JOIN daily d USING (tenant_id, dev_id)),
    splits AS (
        SELECT tenant_id, dev_id, count(*) AS days, change_date,
            avg(moved) FILTER (early) AS share_before, avg(moved) FILTER (NOT early) AS share_after,
            var_pop(moved) FILTER (early) * count(*) FILTER (early)
            + var_pop(moved) FILTER (NOT early) * count(*) FILTER (NOT early) AS squares
        FROM sides GROUP BY tenant_id, dev_id, change_date
        HAVING least(count(*) FILTER (early), count(*) FILTER (NOT early)) >= 2),
    best AS (
        FROM splits QUALIFY squares <= min(squares) OVER (PARTITION BY tenant_id, dev_id) + 1e-12)
    SELECT * EXCLUDE (squares) FROM best
    QUALIFY row_number() OVER (PARTITION BY tenant_id, dev_id ORDER BY change_date) = 1"""
