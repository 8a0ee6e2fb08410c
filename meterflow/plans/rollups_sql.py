"""Reference SQL (DuckDB dialect) for the rollup jobs, built on the feature SQL."""

from __future__ import annotations

from meterflow.plans.cleaning_sql import CLEAN_CONSUMPTION_SQL, CLEAN_GENERATION_SQL
from meterflow.plans.features_sql import HOURLY_FEATURES_BODY

DAILY_ROLLUP_BODY = f"""
{HOURLY_FEATURES_BODY},
agg AS (
  SELECT source_id, date_trunc('day', time) AS day, sum(active_power_kwh) AS total_kwh, avg(active_power_kwh) AS mean_kw,
    max(active_power_kwh) AS peak_kw, min(active_power_kwh) AS min_kw,
    arg_max(hour, (active_power_kwh, -hour)) AS peak_hour,
    avg(tavg_c) AS temp_c, sum(hdh) AS hdh, sum(sub_kitchen_kwh) AS k, sum(sub_laundry_kwh) AS l, sum(sub_climate_kwh) AS c
  FROM f GROUP BY ALL
),
spine AS (
  SELECT source_id, unnest(generate_series(min(date_trunc('day', time)), max(date_trunc('day', time)), INTERVAL 1 DAY)) AS day
  FROM f GROUP BY source_id
),
daily AS (
  SELECT s.source_id, s.day::TIMESTAMP AS day, coalesce(a.total_kwh, 0) AS total_kwh, a.mean_kw, a.peak_kw, a.min_kw,
    a.peak_hour::INT AS peak_hour,
    CASE WHEN a.mean_kw <> 0 THEN a.peak_kw / a.mean_kw END AS par,
    CASE WHEN a.peak_kw <> 0 THEN a.mean_kw / a.peak_kw END AS load_factor,
    a.temp_c, coalesce(a.hdh, 0) AS hdh, coalesce(a.k, 0) AS sub_kitchen_kwh, coalesce(a.l, 0) AS sub_laundry_kwh,
    coalesce(a.c, 0) AS sub_climate_kwh
  FROM spine s LEFT JOIN agg a ON a.source_id = s.source_id AND a.day = s.day
)"""

DAILY_ROLLUP_SQL = f"WITH {DAILY_ROLLUP_BODY} SELECT * FROM daily"

DAILY_PEAK_HOUR_SQL = f"WITH {DAILY_ROLLUP_BODY} SELECT source_id, day, peak_hour FROM daily"

DAILY_LOAD_RATIOS_SQL = f"WITH {DAILY_ROLLUP_BODY} SELECT source_id, day, mean_kw, peak_kw, par, load_factor FROM daily"

DAILY_WEATHER_ROLLUP_SQL = f"WITH {DAILY_ROLLUP_BODY} SELECT source_id, day, temp_c, hdh FROM daily"

MOVING_AVERAGE_30D_SQL = f"""WITH {DAILY_ROLLUP_BODY}
SELECT source_id, day, total_kwh,
  avg(total_kwh) OVER (PARTITION BY source_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d
FROM daily"""

DAILY_ROLLUP_BY_SOURCE_SQL = f"""
WITH clean AS ({CLEAN_CONSUMPTION_SQL})
SELECT date_trunc('day', time) AS day, source_id, sum(active_power_kwh) AS total_kwh, avg(active_power_kwh) AS mean_kw,
  max(active_power_kwh) AS peak_kw, min(active_power_kwh) AS min_kw, sum(sub_kitchen_kwh) AS kitchen_kwh,
  sum(sub_laundry_kwh) AS laundry_kwh, sum(sub_climate_kwh) AS climate_kwh, avg(completeness) AS mean_completeness
FROM clean GROUP BY ALL"""

MONTHLY_FROM_DAILY_SQL = f"""
WITH d AS ({DAILY_ROLLUP_BY_SOURCE_SQL})
SELECT date_trunc('month', day) AS month, source_id, sum(total_kwh) AS total_kwh, avg(mean_kw) AS mean_kw,
  max(peak_kw) AS peak_kw
FROM d GROUP BY ALL"""

MONTHLY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_CONSUMPTION_SQL}),
agg AS (
  SELECT source_id, date_trunc('month', time) AS month, sum(active_power_kwh) AS total_kwh,
    avg(active_power_kwh) AS mean_kw, max(active_power_kwh) AS peak_kw
  FROM clean GROUP BY ALL
),
spine AS (
  SELECT source_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM agg GROUP BY source_id
)
SELECT s.source_id, s.month::TIMESTAMP AS month, coalesce(a.total_kwh, 0) AS total_kwh, a.mean_kw, a.peak_kw
FROM spine s LEFT JOIN agg a USING (source_id, month)"""

GENERATION_DAILY_SQL = f"""
WITH g AS ({CLEAN_GENERATION_SQL}),
agg AS (
  SELECT source_id, date_trunc('day', time) AS day, sum(power_kw) AS gen_kwh, avg(power_kw) AS mean_kw,
    max(power_kw) AS peak_kw, avg(wind_speed_ms) AS mean_wind_ms
  FROM g GROUP BY ALL
),
spine AS (
  SELECT source_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM agg GROUP BY source_id
)
SELECT s.source_id, s.day::TIMESTAMP AS day, coalesce(a.gen_kwh, 0) AS gen_kwh, a.mean_kw, a.peak_kw,
  a.mean_kw / 3600 AS capacity_factor, a.mean_wind_ms
FROM spine s LEFT JOIN agg a USING (source_id, day)"""
