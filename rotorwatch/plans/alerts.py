"""Alert reports: where alerts originate, how they cluster, and how well they predict failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.functions.grading import classify_severity
from rotorwatch.operators import fleet, incidents, sketches
from rotorwatch.operators.co_alarms import find_alarm_groups
from rotorwatch.operators.grading import classify_by_rules
from rotorwatch.plans import sql_parts as sql
from rotorwatch.sources.stores import write_version
from rotorwatch.sources.tables import read_table
from rotorwatch.sources.workspace import generate_scratch_path


def grade_with_dated_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading by its machine type's rule as of event time, and by fleet thresholds.

    Safe operating ranges differ by machine type, and thresholds are revised over time.
    """
    classified = classify_by_rules(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "machines"),
        read_table(spark, data_dir, "alert_thresholds"),
    )
    fleet_level = classify_severity().alias("fleet_level")
    return classified.select(
        "seq", "machine_id", "rule_id", "anomaly_level", fleet_level
    )


GRADE_WITH_DATED_THRESHOLDS_SQL = f"""
SELECT seq, machine_id, rule_id,
    CASE WHEN rpm >= coalesce(rpm_critical, 3500)
            OR bearing_temperature >= coalesce(temp_critical, 90) THEN 'CRITICAL'
        WHEN rpm >= coalesce(rpm_warning, 3000)
            OR bearing_temperature >= coalesce(temp_warning, 85) THEN 'WARNING'
        ELSE 'NORMAL' END AS anomaly_level,
    {sql.ANOMALY_LEVEL} AS fleet_level
FROM sensor_readings LEFT JOIN machines USING (machine_id)
LEFT JOIN alert_thresholds AS t
    ON t.machine_type = machines.machine_type AND valid_from <= event_time
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY valid_from DESC, rule_id DESC) = 1
"""


def fleet_alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings, machines and alert rates by site and type, with subtotals and a total.

    Shows which sites and machine types need the most attention.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return fleet.roll_up_alerts(log, read_table(spark, data_dir, "machines"))


FLEET_ALERT_ROLLUP_SQL = f"""
SELECT ['site_type', 'site', 'type', 'fleet'][grouping(site, machine_type) + 1] AS scope,
    site, machine_type, count(*) AS readings, count(DISTINCT machine_id) AS machines,
    {sql.ALERT_COUNTS},
    count(DISTINCT machine_id) FILTER ({sql.IS_STORED_ALERT}) AS alerting_machines,
    avg({sql.IS_STORED_ALERT}::INT) AS alert_share
FROM (
    SELECT machine_id, anomaly_level, coalesce(site, 'unknown') AS site,
        coalesce(machine_type, 'unknown') AS machine_type
    FROM maintenance_logs LEFT JOIN machines USING (machine_id)
) GROUP BY CUBE (site, machine_type) HAVING count(*) > 0
"""


def top_alerting_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines per day, ranked by critical and then warning alert count.

    Maintenance crews use this list to prioritise each day's work.
    """
    return fleet.rank_top_alerting_machines(
        read_table(spark, data_dir, "maintenance_logs")
    )


TOP_ALERTING_MACHINES_SQL = f"""
SELECT event_date, row_number() OVER (
        PARTITION BY event_date ORDER BY critical_rows DESC, warning_rows DESC, machine_id
    )::INT AS place, machine_id, critical_rows, warning_rows, max_temperature
FROM (
    SELECT event_time::DATE AS event_date, machine_id, {sql.ALERT_COUNTS},
        max(bearing_temperature) AS max_temperature
    FROM maintenance_logs WHERE {sql.IS_STORED_ALERT} GROUP BY ALL
) QUALIFY place <= 10
"""


def alerts_versus_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alert causes per machine type and compare fleet thresholds with machine specs.

    An alert within spec is a false positive; an out-of-spec reading with none is a false negative.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return fleet.summarise_alerts_by_spec(log, read_table(spark, data_dir, "machines"))


ALERTS_VERSUS_SPEC_SQL = f"""
SELECT coalesce(machine_type, 'unknown') AS machine_type, level AS anomaly_level,
    CASE WHEN fast AND hot THEN 'both' WHEN fast THEN 'rpm' WHEN hot THEN 'temperature'
        ELSE 'none' END AS cause,
    CASE WHEN rpm < rpm_min OR rpm > rpm_max
            OR bearing_temperature < temp_min OR bearing_temperature > temp_max THEN 'outside'
        WHEN list_count([rpm_min, rpm_max, temp_min, temp_max]) = 4 THEN 'inside'
        ELSE 'unknown' END AS spec_state,
    count(*) AS readings, count(DISTINCT machine_id) AS machines
FROM (
    SELECT *, {sql.ANOMALY_LEVEL} AS level, rpm >= if(level = 'CRITICAL', 3500, 3000) AS fast,
        bearing_temperature >= if(level = 'CRITICAL', 90, 85) AS hot
    FROM maintenance_logs LEFT JOIN machines USING (machine_id)
) GROUP BY 1, 2, 3, 4
"""


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    rpm_limits: Sequence[int] = range(2800, 3601, 100),
    temperature_limits: Sequence[int] = range(80, 96),
) -> DataFrame:
    """Count the alerts and alerting machines each candidate threshold pair would have produced.

    Use this to estimate the alert volume of new thresholds before applying them.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return fleet.sweep_limits(log, rpm_limits, temperature_limits)


THRESHOLD_SWEEP_SQL = """
SELECT rpm_limit::INT AS rpm_limit, temperature_limit::INT AS temperature_limit,
    count(id) AS alert_rows, count(DISTINCT machine_id) AS alerting_machines,
    alert_rows / nullif((SELECT count(*) FROM maintenance_logs), 0) AS alert_share
FROM (
    SELECT *, unnest(range(80, 96)) AS temperature_limit FROM range(2800, 3601, 100) AS r(rpm_limit)
) LEFT JOIN maintenance_logs ON rpm >= rpm_limit OR bearing_temperature >= temperature_limit
GROUP BY 1, 2
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into incidents with their length, peak values and escalation time.

    Crews handle incidents, and one incident can raise hundreds of alerts.
    """
    return incidents.find_alert_episodes(
        read_table(spark, data_dir, "maintenance_logs")
    )


ALERT_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(lag({sql.IS_STORED_ALERT}) OVER w
        AND event_time <= lag(event_time) OVER w + INTERVAL 10 MINUTES, false) AS continues
    FROM maintenance_logs WINDOW w AS ({sql.MACHINE_WINDOW})
)
SELECT first(id ORDER BY event_time, id) AS first_id, machine_id, min(event_time) AS started_at,
    max(event_time) AS ended_at, count(*) AS readings,
    count(*) FILTER (anomaly_level = 'CRITICAL') AS critical_rows,
    min(event_time) FILTER (anomaly_level = 'CRITICAL') AS first_critical_at,
    max(rpm) AS max_rpm, max(bearing_temperature) AS max_temperature
FROM (
    SELECT *, sum((NOT continues)::INT) OVER ({sql.MACHINE_WINDOW}) AS episode
    FROM marked WHERE {sql.IS_STORED_ALERT}
) GROUP BY machine_id, episode
"""


def time_in_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each machine spent at each anomaly level.

    Row counts would bias the comparison against machines that report more often.
    """
    return incidents.compute_time_per_level(
        read_table(spark, data_dir, "maintenance_logs")
    )


TIME_IN_LEVEL_SQL = f"""
SELECT machine_id, level AS anomaly_level, count(*) AS readings,
    sum(least({sql.seconds("event_time", "next_time")}, 120))::BIGINT AS total_seconds,
    total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY machine_id), 0) AS time_share
FROM (
    SELECT *, lead(event_time, 1, event_time) OVER ({sql.MACHINE_WINDOW}) AS next_time,
        if(anomaly_level IN ('NORMAL', 'WARNING', 'CRITICAL'), anomaly_level, 'OTHER') AS level
    FROM maintenance_logs
) GROUP BY 1, 2
"""


def alarm_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alarms that trigger at the critical thresholds and clear only below the warning ones.

    Hysteresis prevents an alarm from flapping when a value hovers around a threshold.
    """
    return incidents.find_hysteresis_alarms(
        read_table(spark, data_dir, "maintenance_logs")
    )


ALARM_HYSTERESIS_SQL = f"""
WITH placed AS (
    SELECT *, {sql.ANOMALY_LEVEL} AS level, row_number() OVER ({sql.MACHINE_WINDOW}) AS place,
        count(*) FILTER (level = 'NORMAL') OVER ({sql.MACHINE_WINDOW} {sql.PRECEDING_ROWS_FRAME}) AS spell
    FROM maintenance_logs
)
SELECT arg_min(id, place) FILTER (level = 'CRITICAL') AS raised_id, machine_id,
    min(event_time) FILTER (level = 'CRITICAL') AS raised_at,
    max(id) FILTER (level = 'NORMAL') AS cleared_id,
    max(event_time) FILTER (level = 'NORMAL') AS cleared_at,
    max(place) FILTER (level <> 'NORMAL') - min(place) FILTER (level = 'CRITICAL') + 1 AS readings
FROM placed GROUP BY machine_id, spell HAVING raised_id IS NOT NULL
"""


def failure_alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts and lead time over the 48 hours before each failure.

    An alert is only useful if it leaves time to act.
    """
    failures = read_table(spark, data_dir, "bearing_failures")
    return incidents.compute_lead_times(
        failures, read_table(spark, data_dir, "maintenance_logs")
    )


FAILURE_ALERT_LEAD_TIME_SQL = f"""
SELECT f.machine_id, failed_at, count(id) AS readings, {sql.ALERT_COUNTS},
    min(event_time) FILTER ({sql.IS_STORED_ALERT}) AS first_alert_at,
    {sql.seconds("first_alert_at", "failed_at")} AS lead_seconds
FROM (SELECT DISTINCT machine_id, failed_at FROM bearing_failures WHERE failed_at IS NOT NULL) AS f
LEFT JOIN maintenance_logs AS l ON l.machine_id = f.machine_id
    AND event_time >= failed_at - INTERVAL 48 HOURS AND event_time < failed_at
GROUP BY 1, 2
"""


def alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, precision and recall of alerts as predictors of next-day failures.

    Failures are rare, so accuracy alone overrates any rule that seldom alerts.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return incidents.evaluate_alert_accuracy(
        log, read_table(spark, data_dir, "bearing_failures")
    )


ALERT_ACCURACY_SQL = f"""
WITH days AS (
    SELECT machine_id, event_time::DATE AS day, {sql.ALERT_COUNTS}
    FROM maintenance_logs GROUP BY ALL
),
cases AS (
    SELECT alert_rule,
        critical_rows + if(alert_rule = 'critical', 0, warning_rows) > 0 AS predicted,
        EXISTS (FROM bearing_failures AS f
            WHERE f.machine_id = days.machine_id AND failed_at::DATE = day + 1) AS failed
    FROM (VALUES ('critical'), ('any_alert')) AS rules(alert_rule) LEFT JOIN days ON true
)
SELECT alert_rule, count(*) FILTER (predicted AND failed) AS true_positives,
    count(*) FILTER (predicted AND NOT failed) AS false_positives,
    count(*) FILTER (NOT predicted AND failed) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT failed) AS true_negatives,
    avg((predicted = failed)::INT) AS accuracy,
    avg(failed::INT) FILTER (predicted) AS precision_rate,
    avg(predicted::INT) FILTER (failed) AS recall_rate
FROM cases GROUP BY alert_rule
"""


def alerting_machines_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct reporting and alerting machines per day and week from stored sketches.

    Daily distinct counts cannot be summed into weekly counts, but sketches can be merged.
    """
    daily_sketches = sketches.daily_sketches(
        read_table(spark, data_dir, "maintenance_logs")
    )
    stored_sketches = write_version(
        daily_sketches, target or generate_scratch_path(spark, "daily-sketches")
    )
    return sketches.estimate_distinct_machines(stored_sketches)


def co_alarm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines at the same site that repeatedly raise critical alerts together.

    This suggests a shared root cause, such as cooling, so one repair may help the whole group.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return find_alarm_groups(log, read_table(spark, data_dir, "machines"))


CO_ALARM_GROUPS_SQL = """
WITH RECURSIVE minutes AS (
    SELECT DISTINCT site, machine_id, date_trunc('minute', event_time) AS minute
    FROM maintenance_logs JOIN machines USING (machine_id) WHERE anomaly_level = 'CRITICAL'
),
linked AS (
    SELECT site, a.machine_id, b.machine_id AS partner
    FROM minutes AS a JOIN minutes AS b USING (site, minute) WHERE a.machine_id <> b.machine_id
    GROUP BY ALL HAVING count(DISTINCT minute::DATE) >= 2
),
reached(machine_id, member) AS (
    SELECT machine_id, machine_id FROM linked
    UNION SELECT r.machine_id, partner FROM reached AS r JOIN linked AS l ON l.machine_id = member
)
SELECT machine_id, site, min(member) AS group_id, count(*) AS group_size, links
FROM reached JOIN (SELECT machine_id, site, count(*) AS links FROM linked GROUP BY ALL)
    USING (machine_id)
GROUP BY ALL
"""
