"""Reference SQL of the reliability jobs."""

from meterflow.plans.cleaning_sql import CLEAN_CONSUMPTION_SQL

POWER_CUTS_SQL = f"""
WITH load AS MATERIALIZED (SELECT source_id, time, active_power_kwh AS kw FROM ({CLEAN_CONSUMPTION_SQL})),
usual AS (SELECT source_id, hour(time) AS h, month(time) AS m, median(kw) AS usual FROM load GROUP BY ALL),
off AS (
  SELECT source_id, time, time - to_hours(row_number() OVER (PARTITION BY source_id ORDER BY time)) AS run FROM load WHERE kw = 0
),
cuts AS (
  SELECT source_id, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, sum(usual) AS lost_kwh
  FROM off JOIN usual USING (source_id) WHERE h = hour(time) AND m = month(time) GROUP BY source_id, run
),
live AS (
  SELECT c.source_id, c.start_time, count(DISTINCT n.source_id) AS live_neighbours
  FROM cuts c JOIN supply_points s USING (source_id) JOIN supply_points n ON n.site_id = s.site_id AND n.source_id <> s.source_id
  JOIN load l ON l.source_id = n.source_id AND l.kw > 0 AND l.time BETWEEN c.start_time AND c.end_time GROUP BY ALL
)
SELECT source_id, start_time, hours, lost_kwh, site_id,
  CASE WHEN site_id IS NOT NULL THEN coalesce(live_neighbours, 0) END AS live_neighbours
FROM cuts LEFT JOIN supply_points USING (source_id) LEFT JOIN live USING (source_id, start_time)"""

DELIVERY_REPORT_SQL = """
WITH rows AS (
  SELECT source_id, time, seq_no, received_at FROM meter_readings UNION ALL SELECT source_id, time, seq_no, received_at FROM turbine_scada
),
named AS (
  SELECT coalesce(nullif(upper(trim(provider)), ''), 'UNKNOWN') AS provider, date_trunc('month', time)::TIMESTAMP AS month, rows.*
  FROM rows LEFT JOIN meter_sources USING (source_id) WHERE time >= '2023-01-01' AND time < '2025-01-01'
),
readings AS (
  SELECT provider, month, source_id, time, floor(epoch(min(received_at)))::BIGINT - epoch(time)::BIGINT AS delay FROM named GROUP BY provider, month, source_id, time
),
counts AS (
  SELECT provider, month, count(DISTINCT source_id) AS sources, count(*) AS n, count(DISTINCT (source_id, seq_no)) AS versions FROM named GROUP BY ALL
)
SELECT provider, month, sources, count(*) AS readings, versions - count(*) AS corrections, n - versions AS repeats,
  count(*) FILTER (delay > 90000) AS late, quantile_disc(delay, 0.95) AS p95_delay_s
FROM readings JOIN counts USING (provider, month) GROUP BY provider, month, sources, versions, n"""
