"""Reference SQL (DuckDB dialect) for the machine-use jobs."""

from __future__ import annotations

from toolpath.plans.motion_sql import MOTION_CHAIN

MACHINE_USE_SQL = {
    "stop_causes": MOTION_CHAIN + """
, resets AS (
  SELECT DISTINCT machine, report_date, interval_id
  FROM grouped_runs JOIN steps USING (machine, report_date, run_id) WHERE jump_stop
),
near AS (
  SELECT *, lag(interval_id) OVER w AS i0, lead(interval_id) OVER w AS i1, lag(g_code) OVER w AS p0, lead(g_code) OVER w AS p1,
         lag(user_name) OVER w AS u0, lead(user_name) OVER w AS u1
  FROM intervals WINDOW w AS (PARTITION BY machine, report_date ORDER BY interval_id)
),
stops AS (
  SELECT machine, i0 IS NOT NULL AND i1 IS NOT NULL AND p0 IS DISTINCT FROM p1 AS program_changed,
         i0 IS NOT NULL AND i1 IS NOT NULL AND u0 IS DISTINCT FROM u1 AS user_changed,
         (machine, report_date, interval_id) IN (SELECT (machine, report_date, interval_id) FROM resets) AS was_reset,
         date_diff('microsecond', start_time, end_time) AS us
  FROM near WHERE end_time IS NOT NULL AND vel = 0
)
SELECT machine, program_changed, user_changed, was_reset, count(*) AS stops, sum(us) / 1e6 AS stop_s,
       median(us) / 1e6 AS median_s
FROM stops GROUP BY ALL
""",
    "slow_cycles": MOTION_CHAIN + """
, named AS (SELECT * FROM cycles WHERE g_code IS NOT NULL AND g_code <> (SELECT no_program FROM cfg)),
typical AS (
  SELECT g_code, count(*) AS cycles, median(d_mmin) AS d, median(m_mmin) AS m, median(s_mmin) AS s FROM named GROUP BY g_code
)
SELECT machine, report_date, cycle_id, g_code, cycles, d_mmin / 1000.0::DOUBLE AS duration_min, d / 1000 AS typical_min,
       m_mmin / 1000.0::DOUBLE AS motion_min, m / 1000 AS typical_motion_min, s_mmin / 1000.0::DOUBLE AS stop_min,
       s / 1000 AS typical_stop_min
FROM named JOIN typical USING (g_code) WHERE d_mmin > 2 * d
""",
    "expected_utilisation": MOTION_CHAIN.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, pieces AS (
  SELECT machine, report_date, CAST(h AS INTEGER) AS hour,
         date_diff('microsecond', greatest(start_time, report_date + to_hours(CAST(h AS INTEGER))),
                   least(end_time, report_date + to_hours(CAST(h + 1 AS INTEGER)))) AS us
  FROM intervals, range(24) t(h) WHERE end_time IS NOT NULL AND vel IS DISTINCT FROM 0
),
moved AS (SELECT machine, report_date, hour, sum(us) / 1e6 AS s FROM pieces WHERE us > 0 GROUP BY ALL),
grid AS (
  SELECT m.machine, CAST(d AS DATE) AS report_date, CAST(h AS INTEGER) AS hour, coalesce(s, 0) AS s
  FROM (SELECT DISTINCT machine FROM scoped) AS m
  CROSS JOIN (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS d FROM scoped)
  CROSS JOIN range(24) t(h)
  LEFT JOIN moved ON moved.machine = m.machine AND moved.report_date = d AND moved.hour = h
),
series AS (
  SELECT machine, report_date, hour, s, CAST(NULL AS DOUBLE) AS e
  FROM grid WHERE report_date < (SELECT min(report_date) + 7 FROM scoped)
  UNION ALL
  SELECT g.machine, g.report_date, g.hour, g.s, CASE WHEN p.e IS NULL THEN p.s ELSE 0.3 * p.s + 0.7 * p.e END
  FROM series p JOIN grid g ON g.machine = p.machine AND g.hour = p.hour AND g.report_date = p.report_date + 7
)
SELECT machine, report_date, hour, s AS moving_s, e AS expected_s FROM series WHERE e IS NOT NULL AND (s <> 0 OR e <> 0)
""",
    "work_area_density": MOTION_CHAIN + """
SELECT machine, CAST(size AS INTEGER) AS size_mm, CAST(floor(x_pos / size) AS BIGINT) AS cell_x,
       CAST(floor(y_pos / size) AS BIGINT) AS cell_y,
       sum(CAST(round(dt_s * 1e6) AS BIGINT)) / 1e6 AS moving_s, count(*) AS steps, count(DISTINCT report_date) AS days
FROM steps, (VALUES (1000), (500), (250), (125)) t(size)
WHERE NOT is_stopped AND dt_s IS NOT NULL AND x_pos IS NOT NULL AND y_pos IS NOT NULL
GROUP BY ALL
""",
}

CFG = "cfg AS (SELECT * FROM plant_settings LIMIT 1)"
LIMITS = "cfg AS (SELECT * REPLACE ({gap}::DOUBLE AS max_gap_s, {run}::DOUBLE AS min_run_s) FROM plant_settings LIMIT 1)"

# The whole chain once for each pair of limits.
MACHINE_USE_SQL["threshold_sensitivity"] = " UNION ALL ".join(
    "SELECT * FROM (" + MOTION_CHAIN.replace(CFG, LIMITS.format(gap=gap, run=run)) + f"""
SELECT machine, {gap}::DOUBLE AS max_gap_s, {run}::DOUBLE AS min_run_s,
       coalesce(sum(date_diff('microsecond', start_time, end_time)) FILTER (WHERE moving), 0) / 1e6 AS motion_s,
       coalesce(sum(date_diff('microsecond', start_time, end_time)) FILTER (WHERE NOT moving), 0) / 1e6 AS stop_s,
       count(DISTINCT (report_date, cycle_id)) AS n_cycles
FROM rep GROUP BY machine)"""
    for gap in (2, 3, 5, 10)
    for run in (5, 10, 20, 30)
)
