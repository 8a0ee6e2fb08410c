"""Reference SQL for the refreshed rollups after the refresh at midnight, 1 July 2024."""

_COUNTED = """
    SELECT source_id, {values}, date_trunc('day', time AT TIME ZONE 'UTC') AS day FROM {raw}
    WHERE source_id IN (SELECT source_id FROM meter_sources)
      AND epoch_us(time) % 3600000000 = 0
      AND time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-01-01' AND time AT TIME ZONE 'UTC' < TIMESTAMP '2024-07-01'
      AND received_at AT TIME ZONE 'UTC'
          <= least(date_trunc('day', time AT TIME ZONE 'UTC') + INTERVAL 3 DAY, TIMESTAMP '2024-07-01')
    QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY seq_no) = 1
"""

REFRESH_ROLLUP_SQL = f"""
SELECT day, source_id, sum(active_power_kwh) AS total_kwh, avg(active_power_kwh) AS mean_kw,
       max(active_power_kwh) AS peak_kw, min(active_power_kwh) AS min_kw, count(*) AS n_rows
FROM ({_COUNTED.format(values="active_power_kwh", raw="meter_readings")})
GROUP BY day, source_id
"""

NIGHTLY_REFRESH_SQL = f"""
SELECT 'consumption_monthly' AS rollup, date_trunc('month', day) AS bucket, source_id, sum(total_kwh) AS total_kwh,
       avg(mean_kw) AS mean_kw, max(peak_kw) AS peak_kw, NULL::DOUBLE AS capacity_factor, NULL::DOUBLE AS mean_wind_ms
FROM ({REFRESH_ROLLUP_SQL})
GROUP BY ALL
UNION ALL
SELECT 'generation_daily', day, source_id, sum(power_kw), avg(power_kw), max(power_kw), avg(power_kw) / 3600, avg(wind_speed_ms)
FROM ({_COUNTED.format(values="power_kw, wind_speed_ms", raw="turbine_scada")})
GROUP BY day, source_id
"""
