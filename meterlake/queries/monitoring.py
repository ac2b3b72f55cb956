"""Network monitoring queries: imbalances, temperatures, faulty meters, coverage and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.vocabulary import CUMULATIVE_METRICS
from meterlake.operators import alerts, balances, limits, reports, series
from meterlake.queries.balances import BALANCE_FIGURES_SQL, BOOKED_MEASUREMENTS_SQL
from meterlake.sources.datasets import read_core, read_table


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def imbalance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a building's hot water use and cold water intake differ by more than 10%."""
    return alerts.imbalance_alerts(balances.hourly_totals(read_core(spark, folder)))


def imbalance_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive hourly alerts into episodes, so dispatchers get one row per sustained imbalance."""
    return alerts.imbalance_episodes(imbalance_alerts(spark, folder))


def delta_t_band(spark: SparkSession, folder: str) -> DataFrame:
    """Check each ITP's hourly supply-to-return temperature drop against the 17-23 degree range."""
    return alerts.temperature_drops(
        *_read_tables(spark, folder, "itps", "meters", "measurements")
    )


def stuck_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of at least six hours in which a meter reported a constant value."""
    return series.stuck_runs(read_table(spark, folder, "measurements"))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each meter's time series that need backfilling."""
    return series.reading_gaps(read_table(spark, folder, "measurements"))


def counter_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative water and pump-hour counters to per-interval deltas that can be summed."""
    return series.counter_increments(
        *_read_tables(spark, folder, "meters", "measurements")
    )


def robust_meter_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's sigma-clipped mean and standard deviation, for metrics without fixed limits."""
    return limits.clipped_statistics(read_table(spark, folder, "measurements"))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentiles per metric, to tune plausibility limits and detect drift."""
    return limits.daily_percentiles(
        *_read_tables(spark, folder, "meters", "measurements")
    )


def approx_reporting_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting meters and buildings per district: daily, weekly and overall."""
    return reports.reporting_coverage(read_core(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report each building's ingestion lag in days, to show what a next-day backfill misses."""
    return reports.loading_delays(read_core(spark, folder))


IMBALANCE_ALERTS_SQL = f"""
SELECT building_code, hour, loss, consumption,
    if(abs(consumption) < 1e-9, NULL, abs(loss - consumption) / abs(consumption)) AS mismatch,
    if(loss > consumption, 'loss_higher', 'consumption_higher') AS direction
FROM (
    SELECT building_code, date_trunc('hour', ts) AS hour, {BALANCE_FIGURES_SQL}
    FROM {BOOKED_MEASUREMENTS_SQL}
    WHERE building_code IS NOT NULL AND metric IN ('SUPPLY', 'RETURN', 'CONSUMPTION')
    GROUP BY ALL HAVING count(DISTINCT metric) = 3)
WHERE isfinite(loss) AND isfinite(consumption) AND abs(loss - consumption) - 0.1 * abs(consumption) > 1e-9
"""

IMBALANCE_EPISODES_SQL = f"""
WITH flagged AS (
    SELECT *, (lag(hour) OVER w + INTERVAL 1 HOUR, lag(direction) OVER w) IS DISTINCT FROM (hour, direction)
        AS begins
    FROM ({IMBALANCE_ALERTS_SQL}) WINDOW w AS (PARTITION BY building_code ORDER BY hour)
)
SELECT building_code, min(hour) AS start_hour, max(hour) + INTERVAL 1 HOUR AS end_hour, direction,
    count(*) AS hours, sum(loss - consumption) AS excess_volume, max(mismatch) AS peak_mismatch
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY building_code ORDER BY hour) AS episode FROM flagged)
GROUP BY building_code, direction, episode
"""

DELTA_T_BAND_SQL = f"""
SELECT *, t1 - t2 AS delta_t,
    CASE WHEN 17 - delta_t > 1e-9 THEN 'low' WHEN delta_t - 23 > 1e-9 THEN 'high' ELSE 'ok' END AS status
FROM (
    SELECT itp_code, date_trunc('hour', ts) AS hour, avg(value) FILTER (metric = 'T1') AS t1,
        avg(value) FILTER (metric = 'T2') AS t2
    FROM {BOOKED_MEASUREMENTS_SQL} WHERE itp_code IS NOT NULL AND value BETWEEN -50 AND 200 GROUP BY ALL)
WHERE t1 IS NOT NULL AND t2 IS NOT NULL
"""

STUCK_METERS_SQL = """
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
        - row_number() OVER (PARTITION BY meter_id, value ORDER BY ts) AS run
    FROM measurements)
GROUP BY meter_id, value, run HAVING count(*) >= 3 AND max(ts) >= min(ts) + INTERVAL 6 HOUR
"""

READING_GAPS_SQL = """
SELECT meter_id, gap_start, gap_end, quantile_disc(micros, 0.5) OVER meter / 1e6 AS usual_seconds
FROM (
    SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM measurements)
WINDOW meter AS (PARTITION BY meter_id)
QUALIFY micros > 3600e6 AND micros > 1.5 * quantile_disc(micros, 0.5) OVER meter
"""

COUNTER_INCREMENTS_SQL = f"""
SELECT external_code AS meter_code, ts, metric, value, lag(ts) OVER w AS previous_ts,
    if(value >= lag(value) OVER w, value - lag(value) OVER w, NULL) AS increment,
    coalesce(value < lag(value) OVER w, false) AS is_reset
FROM measurements JOIN meters USING (meter_id) WHERE isfinite(value) AND metric IN {CUMULATIVE_METRICS}
WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
"""

_CLIPS = ", ".join(f"""kept_{iteration} AS MATERIALIZED (
        SELECT meter_id, value, total, clips + (bool_or(outlier) OVER (PARTITION BY meter_id))::INT AS clips
        FROM (
            SELECT *, abs(value - avg(value) OVER w) - 3 * stddev_pop(value) OVER w > 1e-9 AS outlier
            FROM kept_{iteration - 1} WINDOW w AS (PARTITION BY meter_id))
        QUALIFY NOT outlier)""" for iteration in range(1, 11))

ROBUST_METER_LIMITS_SQL = f"""
WITH kept_0 AS (
    SELECT meter_id, value, count(*) OVER (PARTITION BY meter_id) AS total, 0 AS clips
    FROM measurements WHERE isfinite(value)
), {_CLIPS}
SELECT meter_id, count(*) AS kept, max(total) - count(*) AS dropped, avg(value) AS mean,
    stddev_pop(value) AS stddev, max(clips) AS rounds
FROM kept_10 GROUP BY meter_id
"""

LATE_ARRIVALS_SQL = f"""
SELECT *, sum(readings) FILTER (lag_days IS NOT NULL)
        OVER (PARTITION BY building_code ORDER BY lag_days NULLS FIRST)
    / sum(readings) FILTER (lag_days IS NOT NULL) OVER (PARTITION BY building_code) AS share_loaded
FROM (
    SELECT building_code, (inserted_at::DATE - ts::DATE)::INT AS lag_days, count(*) AS readings
    FROM {BOOKED_MEASUREMENTS_SQL} GROUP BY ALL)
"""
