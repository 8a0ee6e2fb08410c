"""Reference SQL (DuckDB dialect) for the storage and table-check jobs."""

from __future__ import annotations

from meterflow.plans.cleaning_sql import WEATHER_TIME_SQL

TABLE_SCAN_SQL = "SELECT source_id, time AT TIME ZONE 'UTC' AS time, active_power_kwh FROM meter_readings"

TABLE_INVENTORY_SQL = """
SELECT 'meter_readings' AS table_name, count(*) AS rows FROM meter_readings
UNION ALL SELECT 'turbine_scada', count(*) FROM turbine_scada
UNION ALL SELECT 'weather_obs', count(*) FROM weather_obs
UNION ALL SELECT 'meter_sources', count(*) FROM meter_sources
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'ingest_marks', count(*) FROM ingest_marks"""

DIMENSION_TABLES_SQL = "SELECT source_id, name, domain, provider, license, native_resolution FROM meter_sources"

RAW_PARQUET_SINK_SQL = """SELECT obs_id, station_id, obs_time, tavg_c, tmax_c, tmin_c, wind_speed_ms, precip_mm,
  sky_cond, source_station FROM weather_obs"""

NORMALIZE_UTC_SQL = f"SELECT obs_id, station_id, {WEATHER_TIME_SQL} AS time FROM weather_obs"

DEDUP_TIMESTAMPS_SQL = """
SELECT source_id, seq_no, time AT TIME ZONE 'UTC' AS time, active_power_kwh, reactive_power_kvarh, voltage_v,
  intensity_a, sub_kitchen_kwh, sub_laundry_kwh, sub_climate_kwh, received_at AT TIME ZONE 'UTC' AS received_at
FROM meter_readings QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY seq_no) = 1"""


def _constraints(table: str, key: str, time: str, dim: str, dim_key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE k IS NULL OR t IS NULL) AS null_keys,
  (count(*) FILTER (WHERE k IS NOT NULL AND t IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT k, t FROM r WHERE k IS NOT NULL AND t IS NOT NULL))) AS duplicate_rows,
  count(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL)) AS orphan_rows
FROM (SELECT {key} AS k, {time} AS t FROM {table}) r"""


CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH r AS (SELECT {k} AS k, {t} AS t FROM {tb}) {_constraints(tb, k, t, d, dk)})"
    for tb, k, t, d, dk in [
        ("meter_readings", "source_id", "time", "meter_sources", "source_id"),
        ("turbine_scada", "source_id", "time", "meter_sources", "source_id"),
        ("weather_obs", "station_id", WEATHER_TIME_SQL, "stations", "station_id"),
    ])
