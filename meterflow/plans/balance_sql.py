"""Reference SQL (DuckDB dialect) for the energy balance jobs."""

from __future__ import annotations

from meterflow.plans.cleaning_sql import CLEAN_CONSUMPTION_SQL, CLEAN_GENERATION_SQL

SITE_TARIFF_COSTS_SQL = f"""
WITH clean AS ({CLEAN_CONSUMPTION_SQL}),
priced AS (
  SELECT c.source_id, c.time, c.active_power_kwh AS kwh, p.site_id, nullif(upper(trim(p.tariff)), '') AS code,
    (SELECT r.price_kwh FROM tariff_rates r WHERE upper(trim(r.tariff)) = nullif(upper(trim(p.tariff)), '')
       AND r.valid_from <= c.time ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) AS price
  FROM clean c JOIN supply_points p USING (source_id)
),
members AS (
  SELECT 'site' AS level, site_id::VARCHAR AS member, * FROM priced
  UNION ALL SELECT 'tariff', code, * FROM priced WHERE code IS NOT NULL
),
peaks AS (
  SELECT level, member, date_trunc('month', time) AS month, max(kwh) AS peak_kw
  FROM (SELECT level, member, time, sum(kwh) AS kwh FROM members GROUP BY ALL) GROUP BY ALL
)
SELECT date_trunc('month', time)::TIMESTAMP AS month, level, member, count(DISTINCT source_id) AS meters,
  sum(kwh) AS total_kwh, any_value(peak_kw) AS peak_kw, sum(kwh * price) AS cost,
  coalesce(sum(kwh) FILTER (price IS NULL), 0) AS unpriced_kwh
FROM members JOIN peaks USING (level, member) WHERE date_trunc('month', time) = peaks.month
GROUP BY date_trunc('month', time), level, member"""

RENEWABLE_COVERAGE_SQL = f"""
WITH l AS (SELECT time, sum(active_power_kwh) AS used FROM ({CLEAN_CONSUMPTION_SQL}) GROUP BY time),
g AS (SELECT time, sum(power_kw) AS made FROM ({CLEAN_GENERATION_SQL}) GROUP BY time),
h AS (SELECT time, coalesce(used, 0) AS used, coalesce(made, 0) AS made FROM l FULL JOIN g USING (time))
SELECT date_trunc('day', time)::TIMESTAMP AS day, sum(used) AS load_kwh, sum(made) AS generation_kwh,
  sum(CASE WHEN made < 0 THEN 0 ELSE least(used, made) END) AS covered_kwh,
  coalesce(sum(made - used) FILTER (made > used), 0) AS surplus_kwh,
  100 * sum(CASE WHEN made < 0 THEN 0 ELSE least(used, made) END) / nullif(sum(used), 0) AS coverage_pct
FROM h GROUP BY ALL"""

TURBINE_SHORTFALL_SQL = f"""
SELECT source_id, date_trunc('month', time)::TIMESTAMP AS month, count(*) AS hours,
  sum(theoretical_power_kw) AS expected_kwh, sum(power_kw) AS actual_kwh,
  coalesce(sum(theoretical_power_kw - power_kw) FILTER (theoretical_power_kw > power_kw), 0) AS shortfall_kwh,
  100 * sum(power_kw) / nullif(sum(theoretical_power_kw), 0) AS performance_pct,
  count(*) FILTER (theoretical_power_kw > 0 AND power_kw <= 0) AS stopped_hours
FROM ({CLEAN_GENERATION_SQL}) WHERE theoretical_power_kw IS NOT NULL GROUP BY ALL"""

DESPIKE_REPORT_BY_HOUR_SQL = """
WITH firsts AS (
  SELECT source_id, time, active_power_kwh AS v FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY seq_no) = 1
),
med AS (SELECT source_id, median(v) AS med FROM firsts GROUP BY ALL),
mad AS (SELECT source_id, any_value(med) AS med, median(abs(v - med)) AS mad FROM firsts JOIN med USING (source_id) GROUP BY ALL),
marked AS (
  SELECT source_id, hour(time) AS hour, v,
    coalesce(abs(v - med) / (1.4826 * CASE WHEN mad = 0 THEN 1e-9 ELSE mad END) > 6, false) AS spike
  FROM firsts JOIN mad USING (source_id)
),
hours AS (SELECT source_id, unnest(range(24)) AS hour FROM med)
SELECT source_id, hour::INT AS hour, count(v) AS readings, count(*) FILTER (spike) AS spikes_removed,
  count(*) FILTER (spike) / nullif(count(v), 0) AS spike_share, avg(v) FILTER (spike) AS mean_spike_kw
FROM hours LEFT JOIN marked USING (source_id, hour) GROUP BY ALL"""
