"""Reference SQL (DuckDB dialect) for the exact fleet analytics jobs.

Approximate jobs have no exact reference; their tests check the stated error bounds
against exact answers instead.
"""

from __future__ import annotations

from toolpath.plans.motion_sql import MOTION_CHAIN

RAW = """
WITH cfg AS (SELECT * FROM plant_settings LIMIT 1),
raw AS (SELECT *, CAST(event_time AS DATE) AS report_date FROM machine_events
        WHERE event_time IS NOT NULL AND machine IS NOT NULL)
"""

R2 = "round_even(CAST({x} AS DOUBLE) / 10, 0) / 100 + 0.0"


def r2(x: str) -> str:
    return R2.format(x=x)


def week(d: str) -> str:
    return f"CAST({d} - CAST(isodow({d}) - 1 AS INTEGER) AS DATE)"


DAY_SUMS = """
, day_sums AS (
  SELECT machine, report_date,
         coalesce(sum(dur_mmin), 0) AS o_mmin,
         coalesce(sum(dur_mmin) FILTER (WHERE moving), 0) AS m_mmin,
         coalesce(sum(dur_mmin) FILTER (WHERE NOT moving), 0) AS s_mmin,
         max(cycle_id) + 1 AS n_cycles
  FROM rep GROUP BY machine, report_date
)
"""

ANALYTICS_SQL = {
    "duplicate_events": """
SELECT event_time, g_code, x_pos, y_pos, fro, user_name, machine, count(*) AS copies, min(seq) AS first_seq,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM machine_events GROUP BY ALL HAVING count(*) >= 2
""",
    "late_events": RAW + """
SELECT machine, report_date, count(*) FILTER (WHERE batch_date - report_date > 1) AS late_rows, count(*) AS all_rows,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM raw GROUP BY ALL HAVING count(*) FILTER (WHERE batch_date - report_date > 1) > 0
""",
    "event_quality_profile": RAW + """
, t AS (SELECT *, count(*) OVER (PARTITION BY machine, report_date, event_time) AS same_n FROM raw)
SELECT machine, report_date, count(*) AS n_rows,
       count(*) FILTER (WHERE x_pos IS NULL OR y_pos IS NULL) AS null_position,
       count(*) FILTER (WHERE g_code IS NULL) AS null_program,
       count(*) FILTER (WHERE user_name IS NULL) AS null_user,
       count(*) FILTER (WHERE coalesce(list_contains((SELECT excluded_users FROM cfg), user_name), false)) AS excluded,
       count(*) FILTER (WHERE g_code = (SELECT no_program FROM cfg)) AS no_program,
       count(*) FILTER (WHERE same_n >= 2) AS same_time,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM t GROUP BY machine, report_date
""",
    "excluded_user_activity": RAW + """
SELECT machine, report_date, user_name, count(*) AS n_rows, min(event_time) AS first_event, max(event_time) AS last_event
FROM raw WHERE coalesce(list_contains((SELECT excluded_users FROM cfg), user_name), false)
GROUP BY ALL
""",
    "unlisted_machines": """
SELECT machine, count(*) AS n_rows, count(DISTINCT CAST(event_time AS DATE)) AS days,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM machine_events
WHERE machine IS NOT NULL AND machine NOT IN (SELECT machine FROM machine_roster)
GROUP BY machine
""",
    "user_name_variants": """
WITH n AS (
  SELECT user_name, lower(regexp_replace(user_name, '^\\s+|\\s+$', '', 'g')) AS normal_form, count(*) AS n_rows
  FROM machine_events WHERE user_name IS NOT NULL GROUP BY user_name
), v AS (SELECT *, count(*) OVER (PARTITION BY normal_form) AS variants FROM n)
SELECT user_name, normal_form, n_rows, variants FROM v WHERE variants >= 2
""",
    "feed_override_summary": MOTION_CHAIN + """
, f AS (SELECT *, lag(fro) OVER (PARTITION BY machine, report_date ORDER BY step_no) AS prev_fro FROM ordered)
SELECT machine, report_date, count(*) AS events, count(*) FILTER (WHERE fro IS NULL) AS fro_null,
       min(fro) AS fro_min, max(fro) AS fro_max, avg(fro) AS fro_avg,
       count(*) FILTER (WHERE fro IS NOT NULL AND fro <> 100) AS off_100,
       count(*) FILTER (WHERE fro IS NOT NULL AND prev_fro IS NOT NULL AND fro <> prev_fro) AS changes
FROM f GROUP BY machine, report_date
""",
    "machine_day_span": MOTION_CHAIN + """
SELECT machine, report_date, min(event_time) AS first_event, max(event_time) AS last_event,
       round_even(date_diff('microsecond', min(event_time), max(event_time)) / 60000.0, 0) / 1000 + 0.0 AS span_min,
       count(*) AS events, count(DISTINCT user_name) AS users
FROM ordered GROUP BY machine, report_date
""",
    "axis_travel": MOTION_CHAIN + """
SELECT machine, report_date,
       coalesce(sum(abs(dx)) FILTER (WHERE NOT is_stopped), 0.0) AS x_travel_mm,
       coalesce(sum(abs(dy)) FILTER (WHERE NOT is_stopped), 0.0) AS y_travel_mm,
       count(*) FILTER (WHERE NOT is_stopped AND end_time IS NOT NULL) AS moving_steps
FROM steps GROUP BY machine, report_date
""",
    "stop_duration_histogram": MOTION_CHAIN + f"""
, s AS (
  SELECT machine, {week('report_date')} AS week_start,
         date_diff('microsecond', start_time, end_time) AS us
  FROM intervals WHERE end_time IS NOT NULL AND vel = 0
)
SELECT machine, week_start,
       CASE WHEN us < 10e6 THEN '<10s' WHEN us < 60e6 THEN '10s-1m' WHEN us < 300e6 THEN '1-5m'
            WHEN us < 1800e6 THEN '5-30m' ELSE '>=30m' END AS bin,
       count(*) AS stops, round_even(CAST(sum(us) AS DOUBLE) / 60000.0, 0) / 1000 + 0.0 AS total_min
FROM s GROUP BY ALL
""",
    "longest_stops": MOTION_CHAIN + """
, s AS (
  SELECT *, row_number() OVER (PARTITION BY machine, report_date
                               ORDER BY date_diff('microsecond', start_time, end_time) DESC, start_time) AS stop_rank
  FROM rep WHERE end_time IS NOT NULL AND vel = 0
)
SELECT machine, report_date, CAST(stop_rank AS INTEGER) AS stop_rank, interval_id, start_time, end_time, dur_min,
       user_name, g_code
FROM s WHERE stop_rank <= 5
""",
    "hourly_utilisation": MOTION_CHAIN + """
, h AS (
  SELECT i.machine, i.report_date, i.vel, i.start_time, i.end_time, t.h
  FROM intervals i,
       LATERAL (SELECT unnest(range(date_trunc('hour', i.start_time), i.end_time, INTERVAL 1 HOUR)) AS h) t
  WHERE i.end_time IS NOT NULL
), p AS (
  SELECT *, date_diff('microsecond', greatest(start_time, h), least(end_time, h + INTERVAL 1 HOUR)) AS us FROM h
)
SELECT machine, report_date, CAST(hour(h) AS INTEGER) AS hour,
       coalesce(sum(us) FILTER (WHERE vel IS DISTINCT FROM 0.0), 0) / 1e6 AS moving_s,
       coalesce(sum(us) FILTER (WHERE vel = 0.0), 0) / 1e6 AS stopped_s
FROM p WHERE us > 0 GROUP BY ALL
""",
    "user_daily_activity": MOTION_CHAIN + f"""
SELECT user_name, report_date, count(*) AS intervals, count(DISTINCT machine) AS machines,
       {r2('coalesce(sum(dur_mmin) FILTER (WHERE moving), 0)')} AS motion_min,
       {r2('coalesce(sum(dur_mmin) FILTER (WHERE NOT moving), 0)')} AS stop_min
FROM rep GROUP BY user_name, report_date
""",
    "operator_program_matrix": MOTION_CHAIN + f"""
SELECT user_name, g_code, count(*) AS intervals, {r2('coalesce(sum(dur_mmin), 0)')} AS motion_min,
       count(DISTINCT report_date) AS days
FROM rep WHERE moving GROUP BY user_name, g_code
""",
    "program_fleet_summary": MOTION_CHAIN + """
SELECT c.g_code, l.summary_label AS program_label, count(*) AS n_cycles, count(DISTINCT c.machine) AS machines,
       count(DISTINCT c.report_date) AS days,
       round_even(CAST(sum(c.d_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_duration_min,
       round_even(CAST(sum(c.m_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_motion_min,
       round_even(CAST(sum(c.s_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_stop_min
FROM cycles c JOIN labels l USING (g_code) WHERE c.g_code IS NOT NULL GROUP BY c.g_code, l.summary_label
""",
    "program_cycle_trend": MOTION_CHAIN + f"""
SELECT g_code, {week('report_date')} AS week_start, count(*) AS n_cycles,
       round_even(CAST(sum(d_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_duration_min,
       CAST(max(d_mmin) AS DOUBLE) / 1000 AS max_duration_min
FROM cycles WHERE g_code IS NOT NULL GROUP BY ALL
""",
    "program_changeovers": MOTION_CHAIN + """
, c AS (SELECT *, lag(g_code) OVER (PARTITION BY machine, report_date ORDER BY cycle_id) AS from_g_code FROM cycles)
SELECT machine, report_date, cycle_id, from_g_code, g_code AS to_g_code, start_time
FROM c WHERE cycle_id > 0 AND g_code IS DISTINCT FROM from_g_code
""",
    "top_machines_by_motion": MOTION_CHAIN + """
, r AS (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY motion_min DESC, roster_pos) AS place
        FROM totals WHERE coverage = 'active')
SELECT report_date, CAST(place AS INTEGER) AS place, machine, motion_min, operation_min, n_cycles FROM r WHERE place <= 3
""",
    "machine_idle_streaks": MOTION_CHAIN + """
, t AS (
  SELECT machine, report_date, coverage <> 'active' AS idle FROM totals
  WHERE list_contains((SELECT report_days FROM cfg), CAST(isodow(report_date) - 1 AS INTEGER))
), g AS (
  SELECT *, row_number() OVER (PARTITION BY machine ORDER BY report_date)
            - row_number() OVER (PARTITION BY machine, idle ORDER BY report_date) AS grp
  FROM t
)
SELECT machine, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS days
FROM g WHERE idle GROUP BY machine, grp HAVING count(*) >= 2
""",
    "weekly_machine_utilisation": MOTION_CHAIN + DAY_SUMS + f"""
, w AS (
  SELECT machine, {week('report_date')} AS week_start, count(*) AS active_days,
         {r2('sum(o_mmin)')} AS operation_min, {r2('sum(m_mmin)')} AS motion_min, {r2('sum(s_mmin)')} AS stop_min,
         CAST(sum(n_cycles) AS BIGINT) AS n_cycles
  FROM day_sums GROUP BY ALL
)
SELECT *, CASE WHEN operation_min <> 0 THEN round_even(motion_min / operation_min * 10000, 0) / 10000 + 0.0 END
  AS motion_share
FROM w
""",
    "fleet_daily_utilisation": MOTION_CHAIN + DAY_SUMS + f"""
, c AS (
  SELECT report_date, count(*) AS machines, count(*) FILTER (WHERE coverage = 'active') AS active,
         count(*) FILTER (WHERE coverage = 'no_events') AS idle,
         count(*) FILTER (WHERE coverage = 'only_excluded') AS only_excluded
  FROM totals GROUP BY report_date
), s AS (
  SELECT report_date, sum(o_mmin) AS o, sum(m_mmin) AS m, sum(s_mmin) AS s, CAST(sum(n_cycles) AS BIGINT) AS n_cycles
  FROM day_sums GROUP BY report_date
)
SELECT c.report_date, c.machines, c.active, c.idle, c.only_excluded,
       {r2('s.o')} AS operation_min, {r2('s.m')} AS motion_min, {r2('s.s')} AS stop_min, s.n_cycles
FROM c LEFT JOIN s USING (report_date)
""",
    "machine_day_load": MOTION_CHAIN + """
, g AS (SELECT machine, report_date, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
        FROM scoped GROUP BY machine, report_date)
SELECT machine, report_date, events, events / (SELECT sum(events) FROM g) AS share_of_log,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY events DESC, machine) AS INTEGER) AS day_rank,
       first_event, last_event
FROM g
""",
    "shift_utilisation": MOTION_CHAIN + """
, c AS (
  SELECT s.shift_id, i.vel,
         date_diff('microsecond', greatest(s.shift_start, i.start_time), least(s.shift_end, i.end_time)) AS us
  FROM shift_calendar s JOIN intervals i ON i.machine = s.machine AND i.start_time < s.shift_end AND i.end_time > s.shift_start
)
SELECT s.shift_id, s.machine, s.shift_name, s.shift_start, s.shift_end,
       coalesce((SELECT sum(us) FROM c WHERE c.shift_id = s.shift_id AND c.vel IS DISTINCT FROM 0.0), 0) / 1e6 AS moving_s,
       coalesce((SELECT sum(us) FROM c WHERE c.shift_id = s.shift_id AND c.vel = 0.0), 0) / 1e6 AS stopped_s
FROM shift_calendar s WHERE s.shift_end > s.shift_start AND s.machine IN (SELECT machine FROM machine_roster)
""",
    "program_setup_time": MOTION_CHAIN + """
, loads AS (SELECT machine, report_date, g_code, min(event_time) AS first_load FROM scoped
            WHERE g_code <> (SELECT no_program FROM cfg) GROUP BY ALL),
motion AS (SELECT machine, report_date, g_code, min(start_time) AS first_motion FROM intervals
           WHERE vel IS DISTINCT FROM 0.0 AND end_time > start_time GROUP BY ALL)
SELECT machine, report_date, g_code, first_load, first_motion,
       CASE WHEN first_motion IS NOT NULL
            THEN greatest(date_diff('microsecond', first_load, first_motion), 0) / 1e6 END AS setup_s
FROM loads LEFT JOIN motion USING (machine, report_date, g_code)
""",
    "concurrent_motion": MOTION_CHAIN + """
, used AS (SELECT report_date, start_time, end_time FROM intervals WHERE vel IS DISTINCT FROM 0.0 AND end_time > start_time),
moments AS (SELECT report_date, start_time AS moment FROM used UNION SELECT report_date, end_time FROM used),
spans AS (SELECT report_date, moment, lead(moment) OVER (PARTITION BY report_date ORDER BY moment) AS until FROM moments),
counted AS (SELECT s.report_date, s.moment, s.until, count(*) AS n FROM spans s JOIN used u
            ON u.report_date = s.report_date AND u.start_time <= s.moment AND u.end_time >= s.until GROUP BY ALL)
SELECT report_date, n AS machines_moving, sum(date_diff('microsecond', moment, until)) / 1e6 AS seconds, min(moment) AS first_at
FROM counted GROUP BY report_date, n
""",
    "operator_overlaps": MOTION_CHAIN + """
, p AS (
  SELECT a.user_name, a.report_date, a.machine AS machine_a, b.machine AS machine_b,
         greatest(a.start_time, b.start_time) AS lo, least(a.end_time, b.end_time) AS hi,
         a.vel IS DISTINCT FROM 0.0 AND b.vel IS DISTINCT FROM 0.0 AS moving
  FROM intervals a JOIN intervals b
    ON a.user_name = b.user_name AND a.report_date = b.report_date AND a.machine < b.machine
   AND a.start_time < b.end_time AND b.start_time < a.end_time
)
SELECT user_name, report_date, machine_a, machine_b, sum(date_diff('microsecond', lo, hi)) / 1e6 AS overlap_s,
       coalesce(sum(date_diff('microsecond', lo, hi)) FILTER (WHERE moving), 0) / 1e6 AS both_moving_s,
       min(lo) AS first_overlap
FROM p WHERE hi > lo GROUP BY ALL
""",
    "production_batches": MOTION_CHAIN + """
, ends AS (SELECT machine, report_date, cycle_id, max(end_time) AS end_time FROM rep GROUP BY ALL),
o AS (
  SELECT *, row_number() OVER w AS n, g_code IS DISTINCT FROM lag(g_code) OVER w AS changed
  FROM cycles JOIN ends USING (machine, report_date, cycle_id)
  WINDOW w AS (PARTITION BY machine ORDER BY report_date, cycle_id)
),
b AS (SELECT *, sum(CASE WHEN changed OR n = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY machine ORDER BY n) AS batch_no FROM o)
SELECT machine, CAST(batch_no AS BIGINT) AS batch_no, min(g_code) AS g_code, min(start_time) AS start_time,
       max(end_time) AS end_time, count(DISTINCT report_date) AS work_days, count(*) AS n_cycles,
       sum(m_mmin) / 1000.0 AS motion_min, sum(s_mmin) / 1000.0 AS stop_min
FROM b GROUP BY machine, batch_no
""",
}
