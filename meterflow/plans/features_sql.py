"""Reference SQL (DuckDB dialect) for the feature jobs, built on the cleaning SQL."""

from __future__ import annotations

from meterflow.plans.cleaning_sql import CLEAN_CONSUMPTION_SQL, CLEAN_WEATHER_SQL

_CLEAN = f"clean AS ({CLEAN_CONSUMPTION_SQL})"
_WX = f"wx AS (SELECT * FROM ({CLEAN_WEATHER_SQL}) WHERE station_id = 1)"
_W = "OVER (PARTITION BY source_id ORDER BY time"

CALENDAR_FEATURES_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, hour(time)::INT AS hour, (isodow(time) - 1)::INT AS dow, month(time)::INT AS month,
  CASE WHEN isodow(time) >= 6 THEN 1 ELSE 0 END::INT AS is_weekend
FROM clean"""

_SEASON = """CASE WHEN month({t}) IN (12, 1, 2) THEN 'winter' WHEN month({t}) IN (3, 4, 5) THEN 'spring'
  WHEN month({t}) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END"""

SEASON_LABEL_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, {_SEASON.format(t='time')} AS season FROM clean"""

_CYCLICAL = """sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos,
  sin(2 * pi() * dayofyear(time) / 365) AS doy_sin, cos(2 * pi() * dayofyear(time) / 365) AS doy_cos"""

CYCLICAL_ENCODING_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, {_CYCLICAL} FROM clean"""

_LAGS = f"""lag(active_power_kwh, 1) {_W}) AS lag_1h, lag(active_power_kwh, 24) {_W}) AS lag_24h,
  lag(active_power_kwh, 168) {_W}) AS lag_168h"""

LAG_FEATURES_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, {_LAGS} FROM clean"""

_FRAME = f"{_W} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
_ROLL_FULL = f"""CASE WHEN count(*) {_FRAME} = 24 THEN avg(active_power_kwh) {_FRAME} END AS roll_24h_mean,
  CASE WHEN count(*) {_FRAME} = 24 THEN stddev_samp(active_power_kwh) {_FRAME} END AS roll_24h_std"""
_ROLL_PARTIAL = f"""avg(active_power_kwh) {_FRAME} AS roll_24h_mean,
  stddev_samp(active_power_kwh) {_FRAME} AS roll_24h_std"""

ROLLING_STATS_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, {_ROLL_FULL} FROM clean"""

ROLLING_STATS_PARTIAL_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, {_ROLL_PARTIAL} FROM clean"""

DEGREE_HOURS_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL})
SELECT station_id, time, tavg_c, CASE WHEN tavg_c IS NOT NULL THEN greatest(18 - tavg_c, 0) END AS hdh,
  CASE WHEN tavg_c IS NOT NULL THEN greatest(tavg_c - 24, 0) END AS cdh
FROM w"""

WEATHER_LEFT_JOIN_SQL = f"""
WITH {_CLEAN}, {_WX}
SELECT c.source_id, c.time, c.active_power_kwh, wx.tavg_c, wx.tmax_c, wx.tmin_c, wx.wind_speed_ms, wx.precip_mm
FROM clean c LEFT JOIN wx ON wx.time = c.time"""

WEATHER_INNER_VIEW_SQL = f"""
WITH {_CLEAN}, {_WX}
SELECT c.time, c.source_id, c.active_power_kwh, wx.tavg_c, wx.tmax_c, wx.tmin_c, wx.wind_speed_ms, wx.precip_mm,
  coalesce(greatest(18 - wx.tavg_c, 0), 0) AS hdh, coalesce(greatest(wx.tavg_c - 24, 0), 0) AS cdh
FROM clean c JOIN wx ON wx.time = c.time"""

HOURLY_FEATURES_BODY = f"""
{_CLEAN}, {_WX},
f AS (
  SELECT c.*, hour(c.time)::INT AS hour, (isodow(c.time) - 1)::INT AS dow, month(c.time)::INT AS month,
    CASE WHEN isodow(c.time) >= 6 THEN 1 ELSE 0 END::INT AS is_weekend, {_SEASON.format(t='c.time')} AS season,
    {_CYCLICAL.replace('time', 'c.time')},
    {_LAGS.replace('ORDER BY time', 'ORDER BY c.time').replace('PARTITION BY source_id', 'PARTITION BY c.source_id')},
    {_ROLL_FULL.replace('ORDER BY time', 'ORDER BY c.time').replace('PARTITION BY source_id', 'PARTITION BY c.source_id')},
    wx.tavg_c, wx.tmax_c, wx.tmin_c, wx.wind_speed_ms, wx.precip_mm,
    CASE WHEN wx.tavg_c IS NOT NULL THEN greatest(18 - wx.tavg_c, 0) END AS hdh,
    CASE WHEN wx.tavg_c IS NOT NULL THEN greatest(wx.tavg_c - 24, 0) END AS cdh
  FROM clean c LEFT JOIN wx ON wx.time = c.time
)"""

HOURLY_FEATURES_SQL = f"WITH {HOURLY_FEATURES_BODY} SELECT * FROM f"

SORT_CHRONOLOGICAL_SQL = f"""
WITH {_CLEAN}
SELECT source_id, time, active_power_kwh, row_number() {_W}) AS pos FROM clean"""

THEORETICAL_POWER_SQL = """
WITH d AS (
  SELECT * FROM turbine_scada QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY seq_no) = 1
)
SELECT source_id, time AT TIME ZONE 'UTC' AS time, wind_speed_ms,
  CASE WHEN wind_speed_ms IS NULL THEN NULL
       WHEN wind_speed_ms >= 3 AND wind_speed_ms < 12 THEN 3600 * pow((wind_speed_ms - 3) / 9, 3)
       WHEN wind_speed_ms >= 12 AND wind_speed_ms < 25 THEN 3600.0 ELSE 0.0 END AS expected_kw
FROM d"""

RECONCILE_SUBMETERS_SQL = """
WITH d AS (
  SELECT * FROM meter_readings QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY seq_no) = 1
), f AS (
  SELECT *, 0.92 * active_power_kwh AS cap, sub_kitchen_kwh + sub_laundry_kwh + sub_climate_kwh AS tot FROM d
)
SELECT source_id, time AT TIME ZONE 'UTC' AS time, active_power_kwh,
  sub_kitchen_kwh * CASE WHEN cap IS NOT NULL AND tot IS NOT NULL AND tot > cap THEN cap / greatest(tot, 1e-9) ELSE 1 END AS sub_kitchen_kwh,
  sub_laundry_kwh * CASE WHEN cap IS NOT NULL AND tot IS NOT NULL AND tot > cap THEN cap / greatest(tot, 1e-9) ELSE 1 END AS sub_laundry_kwh,
  sub_climate_kwh * CASE WHEN cap IS NOT NULL AND tot IS NOT NULL AND tot > cap THEN cap / greatest(tot, 1e-9) ELSE 1 END AS sub_climate_kwh
FROM f"""

CALIBRATE_TO_MEAN_SQL = f"""
WITH {_CLEAN}, x AS (SELECT source_id, time, least(greatest(active_power_kwh, 0.076), 9.0) AS x FROM clean)
SELECT source_id, time, least(greatest(x * 1.092 / avg(x) OVER (PARTITION BY source_id), 0.076), 9.5) AS active_power_kwh
FROM x"""
