"""Reference SQL for the report jobs, on top of that for the feature table and the rollups."""

from meterflow.plans.cleaning_sql import CLEAN_GENERATION_SQL
from meterflow.plans.features_sql import HOURLY_FEATURES_SQL
from meterflow.plans.rollups_sql import DAILY_ROLLUP_SQL, GENERATION_DAILY_SQL, MONTHLY_ROLLUP_SQL

_FEATURES = f"WITH f AS ({HOURLY_FEATURES_SQL})"

FILTER_DATE_RANGE_SQL = f"""{_FEATURES}
SELECT source_id, time, active_power_kwh, is_weekend FROM f
WHERE time::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""

FILTER_DAY_TYPE_SQL = f"""{_FEATURES}
SELECT source_id, time, active_power_kwh, is_weekend FROM f WHERE isodow(time) <= 5"""

LOAD_PROFILE_SQL = f"""{_FEATURES}
SELECT source_id, hour(time)::INT AS hour, avg(active_power_kwh) FILTER (isodow(time) <= 5) AS weekday_kw,
       avg(active_power_kwh) FILTER (isodow(time) > 5) AS weekend_kw
FROM f GROUP BY ALL"""

_HOURS = ", ".join(f"avg(active_power_kwh) FILTER (hour(time) = {h}) AS h{h:02d}" for h in range(24))
WEEKDAY_HOUR_HEATMAP_SQL = f"""{_FEATURES},
days AS (SELECT DISTINCT source_id, unnest(range(7))::INT AS dow FROM f)
SELECT days.source_id, days.dow, {_HOURS}
FROM days LEFT JOIN f ON f.source_id = days.source_id AND isodow(f.time) - 1 = days.dow
GROUP BY ALL"""

MONTHLY_BY_SEASON_SQL = f"""{_FEATURES}
SELECT source_id, date_trunc('month', time)::TIMESTAMP AS month, any_value(season) AS season,
       sum(active_power_kwh) AS total_kwh
FROM f GROUP BY source_id, date_trunc('month', time)"""

SUBMETER_BREAKDOWN_SQL = "WITH f AS MATERIALIZED (" + HOURLY_FEATURES_SQL + ")" + "\nUNION ALL\n".join(f"""
SELECT source_id, date_trunc('month', time)::TIMESTAMP AS month, '{circuit}' AS circuit, coalesce(sum({column}), 0) AS kwh
FROM f GROUP BY ALL""" for circuit, column in (
    ("Kitchen", "sub_kitchen_kwh"), ("Laundry", "sub_laundry_kwh"), ("Climate", "sub_climate_kwh")))

SELECTION_KPIS_SQL = f"""{_FEATURES},
marked AS (SELECT *, time >= '2024-01-01' AND time < '2024-07-01' AND isodow(time) > 5 AS chosen FROM f)
SELECT source_id, min(time)::DATE AS first_day, max(time)::DATE AS last_day, count(*) FILTER (chosen) AS hours,
       avg(active_power_kwh) FILTER (chosen) AS mean_load, max(active_power_kwh) FILTER (chosen) AS peak_load,
       avg(tavg_c) FILTER (chosen) AS mean_temp
FROM marked GROUP BY source_id"""

FEATURE_STATS_SQL = f"""
WITH h AS (SELECT source_id, count(*) AS hourly_rows FROM ({HOURLY_FEATURES_SQL}) GROUP BY source_id),
m AS (SELECT source_id, count(*) AS monthly_rows FROM ({MONTHLY_ROLLUP_SQL}) GROUP BY source_id),
d AS (SELECT source_id, count(*) AS daily_rows, round(avg(par), 2) AS par_mean, round(avg(load_factor), 3) AS load_factor_mean,
             trunc(median(peak_hour))::INT AS median_peak_hour,
             round(100.0 * count(*) FILTER (peak_hour BETWEEN 17 AND 21) / count(*), 1) AS evening_peak_share,
             round(avg(total_kwh), 1) AS daily_total_mean_kwh
      FROM ({DAILY_ROLLUP_SQL}) GROUP BY source_id)
SELECT source_id, hourly_rows, daily_rows, monthly_rows, par_mean, load_factor_mean, median_peak_hour,
       evening_peak_share, daily_total_mean_kwh
FROM d JOIN h USING (source_id) JOIN m USING (source_id)"""

CAPACITY_FACTOR_BY_MONTH_SQL = f"""
SELECT source_id, month(day)::INT AS month, 100 * avg(capacity_factor) AS cf_pct
FROM ({GENERATION_DAILY_SQL}) WHERE capacity_factor IS NOT NULL GROUP BY ALL"""

GENERATION_KPIS_SQL = f"""
WITH cf AS (SELECT source_id, round(100 * avg(capacity_factor), 1) AS cf_mean_pct FROM ({GENERATION_DAILY_SQL}) GROUP BY ALL)
SELECT source_id, any_value(cf_mean_pct) AS cf_mean_pct, 3.6::DOUBLE AS rated_mw, avg(power_kw) AS mean_output_kw,
       max(power_kw) AS peak_output_kw
FROM ({CLEAN_GENERATION_SQL}) JOIN cf USING (source_id) GROUP BY source_id"""

EMPIRICAL_POWER_CURVE_SQL = f"""
SELECT source_id, round_even(wind_speed_ms, 0)::INT AS ws_bin, avg(power_kw) AS mean_kw, count(*) AS n
FROM ({CLEAN_GENERATION_SQL}) WHERE wind_speed_ms IS NOT NULL AND power_kw IS NOT NULL GROUP BY ALL"""
