"""Reference SQL (DuckDB dialect) for the cleaning jobs, over the raw tables
registered as views under their own names.

The SQL materialises the full hourly grid and fills gaps with frames that scan
to either end of the series: slow, but a direct statement of the rules, which
the Spark jobs (sparse grid, running frames) are tested against.
"""

from __future__ import annotations

GRID_FROM = "TIMESTAMP '2023-01-01 00:00:00'"
GRID_TO = "TIMESTAMP '2025-01-01 00:00:00'"

# obs_time rewritten to one canonical form, then parsed strictly; invalid text gives NULL.
WEATHER_TIME_SQL = r"""
CASE WHEN regexp_full_match(obs_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})?')
THEN try_strptime(
  regexp_extract(obs_time, '^(\d{4}-\d{2}-\d{2})', 1) || 'T' ||
  regexp_extract(obs_time, '[T ](\d{2}:\d{2})', 1) ||
  coalesce(nullif(regexp_extract(obs_time, '[T ]\d{2}:\d{2}(:\d{2})', 1), ''), ':00') ||
  CASE WHEN regexp_extract(obs_time, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
       ELSE regexp_extract(obs_time, '([+-]\d{2}:\d{2})$', 1) END,
  '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
END"""


def _clean_sql(source: str, key: str, order: str, time_expr: str, measures: list[str],
               static: list[str] = (), carried: list[str] = (), keep_rows: bool = True) -> str:
    primary = measures[0]
    cols = [*measures, *carried, *static]
    fills = []
    for m in measures:
        prev_p = (f"last_value(CASE WHEN {m} IS NOT NULL THEN pos END IGNORE NULLS) OVER "
                  f"(PARTITION BY k ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
        prev_v = (f"last_value({m} IGNORE NULLS) OVER "
                  f"(PARTITION BY k ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
        next_p = (f"first_value(CASE WHEN {m} IS NOT NULL THEN pos END IGNORE NULLS) OVER "
                  f"(PARTITION BY k ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)")
        next_v = (f"first_value({m} IGNORE NULLS) OVER "
                  f"(PARTITION BY k ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)")
        fills.append(f"{prev_p} AS {m}__p0, {prev_v} AS {m}__a, {next_p} AS {m}__p1, {next_v} AS {m}__b")
    for s in static:
        fills.append(
            f"coalesce({s}, last_value({s} IGNORE NULLS) OVER (PARTITION BY k ORDER BY pos ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND 1 PRECEDING), first_value({s} IGNORE NULLS) OVER (PARTITION BY k "
            f"ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS {s}__f")
    outs = []
    for m in measures:
        outs.append(f"CASE WHEN {m} IS NULL AND {m}__p0 IS NOT NULL AND {m}__p1 IS NOT NULL "
                    f"AND pos - {m}__p0 <= 3 THEN {m}__a + ({m}__b - {m}__a) * (pos - {m}__p0) / "
                    f"({m}__p1 - {m}__p0) ELSE {m} END AS {m}")
    outs += list(carried) + [f"{s}__f AS {s}" for s in static]
    col_list = ", ".join(cols)
    return f"""
WITH src AS (
  SELECT {key} AS k, {order} AS ord, {time_expr} AS t, {col_list} FROM {source}
),
dedup AS (
  SELECT * FROM src WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, t ORDER BY ord) = 1
),
med AS (SELECT k, median({primary}) AS med FROM dedup GROUP BY k),
mad AS (SELECT d.k, median(abs(d.{primary} - m.med)) AS mad FROM dedup d JOIN med m USING (k) GROUP BY d.k),
desp AS (
  SELECT d.* REPLACE (CASE WHEN d.{primary} IS NOT NULL AND abs(d.{primary} - med.med) /
      (1.4826 * CASE WHEN mad.mad = 0 THEN 1e-9 ELSE mad.mad END) > 6 THEN NULL ELSE d.{primary} END AS {primary})
  FROM dedup d JOIN med USING (k) JOIN mad USING (k)
),
grid AS (
  SELECT s.k, g.t, (epoch(g.t) - epoch({GRID_FROM}))::BIGINT // 3600 AS pos
  FROM (SELECT DISTINCT k FROM desp) s, range({GRID_FROM}, {GRID_TO}, INTERVAL 1 HOUR) g(t)
),
aligned AS (
  SELECT g.k, g.t, g.pos, {", ".join("d." + c for c in cols)}
  FROM grid g LEFT JOIN desp d ON d.k = g.k AND d.t = g.t
),
bounds AS (SELECT *, {", ".join(fills)} FROM aligned),
filled AS (
  SELECT k, t, pos, {primary} IS NOT NULL AS present, {", ".join(outs)} FROM bounds
)
SELECT k AS {key}, t AS time, {col_list},
  CASE WHEN present THEN 1.0 WHEN {primary} IS NOT NULL THEN 0.5 ELSE 0.0 END AS completeness
FROM filled {"WHERE " + primary + " IS NOT NULL" if keep_rows else ""}
"""


CONSUMPTION_COLUMNS = ["active_power_kwh", "reactive_power_kvarh", "voltage_v", "intensity_a",
                       "sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh"]
GENERATION_COLUMNS = ["power_kw", "theoretical_power_kw", "wind_speed_ms", "wind_dir_deg"]
WEATHER_COLUMNS = ["tavg_c", "tmax_c", "tmin_c", "wind_speed_ms", "precip_mm"]

CLEAN_CONSUMPTION_SQL = _clean_sql(
    "meter_readings", "source_id", "seq_no", "time AT TIME ZONE 'UTC'", CONSUMPTION_COLUMNS)
CLEAN_GENERATION_SQL = _clean_sql(
    "turbine_scada", "source_id", "seq_no", "time AT TIME ZONE 'UTC'", GENERATION_COLUMNS)
CLEAN_WEATHER_SQL = _clean_sql(
    "weather_obs", "station_id", "obs_id", WEATHER_TIME_SQL, WEATHER_COLUMNS,
    static=["source_station"], carried=["sky_cond"])


def _report_sql(dataset: str, source: str, key: str, order: str, time_expr: str, primary: str,
                clean_sql: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, r.k AS series_id, r.raw_rows, 17544::BIGINT AS grid_rows,
  r.spikes_removed, coalesce(c.imputed, 0)::BIGINT AS gaps_imputed,
  (17544 - coalesce(c.clean_rows, 0))::BIGINT AS long_gaps_masked,
  coalesce(c.clean_rows, 0)::BIGINT AS clean_rows, round(c.mean_c, 4) AS mean_completeness
FROM (
  SELECT k, count(*) AS raw_rows,
    count({primary}) - count(CASE WHEN {primary} IS NULL OR abs({primary} - med) /
      (1.4826 * CASE WHEN mad = 0 THEN 1e-9 ELSE mad END) <= 6 THEN {primary} END) AS spikes_removed
  FROM (
    SELECT d.*, m.med, (SELECT median(abs(d2.{primary} - m.med)) FROM dedup d2 WHERE d2.k = d.k) AS mad
    FROM dedup d JOIN (SELECT k, median({primary}) AS med FROM dedup GROUP BY k) m USING (k)
  ) GROUP BY k
) r LEFT JOIN (
  SELECT {key} AS k, count(*) AS clean_rows, count(*) FILTER (WHERE completeness < 1) AS imputed,
    avg(completeness) AS mean_c
  FROM ({clean_sql}) GROUP BY {key}
) c USING (k)
"""


def _dedup_cte(source: str, key: str, order: str, time_expr: str, primary: str) -> str:
    return f"""(SELECT * FROM (SELECT {key} AS k, {order} AS ord, {time_expr} AS t, {primary} FROM {source})
  WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k, t ORDER BY ord) = 1)"""


def _report_with_dedup(dataset, source, key, order, time_expr, primary, clean_sql):
    body = _report_sql(dataset, source, key, order, time_expr, primary, clean_sql)
    return f"WITH dedup AS {_dedup_cte(source, key, order, time_expr, primary)} {body}"


CLEANING_REPORT_SQL = "\nUNION ALL\n".join([
    f"SELECT * FROM ({_report_with_dedup('consumption', 'meter_readings', 'source_id', 'seq_no', 'time', 'active_power_kwh', CLEAN_CONSUMPTION_SQL)})",
    f"SELECT * FROM ({_report_with_dedup('generation', 'turbine_scada', 'source_id', 'seq_no', 'time', 'power_kw', CLEAN_GENERATION_SQL)})",
    f"SELECT * FROM ({_report_with_dedup('weather', 'weather_obs', 'station_id', 'obs_id', WEATHER_TIME_SQL, 'tavg_c', CLEAN_WEATHER_SQL)})",
])
