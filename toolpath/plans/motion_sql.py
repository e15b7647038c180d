"""Reference SQL (DuckDB dialect) stating what the motion jobs return.

The tables are registered as views under their own names. ``MOTION_CHAIN`` is one
chain of common table expressions from events to report intervals; each query's
reference selects from its own stage. It is written independently of the Spark
code, as plain SQL over the same rules, and the tests compare the two.
"""

from __future__ import annotations

MOTION_CHAIN = """
WITH
cfg AS (SELECT * FROM plant_settings LIMIT 1),
scoped AS (
  SELECT seq, event_time, g_code, x_pos, y_pos, fro, user_name, machine,
         CAST(event_time AS DATE) AS report_date
  FROM machine_events
  WHERE event_time IS NOT NULL
    AND machine IN (SELECT machine FROM machine_roster)
    AND (user_name IS NULL
         OR NOT coalesce(list_contains((SELECT excluded_users FROM cfg), user_name), false))
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY machine, report_date ORDER BY event_time, seq) AS step_no
  FROM scoped
),
paired AS (
  SELECT machine, report_date, step_no, event_time AS start_time,
         lead(event_time) OVER w AS end_time,
         x_pos AS x_start, y_pos AS y_start,
         lead(x_pos) OVER w AS x_end, lead(y_pos) OVER w AS y_end,
         g_code, user_name, x_pos, y_pos, fro
  FROM ordered
  WINDOW w AS (PARTITION BY machine, report_date ORDER BY step_no)
),
deltas AS (
  SELECT *,
         date_diff('microsecond', start_time, end_time) / 1e6 AS dt_s,
         round_even((x_end - x_start) * 1000, 0) / 1000 + 0.0 AS dx,
         round_even((y_end - y_start) * 1000, 0) / 1000 + 0.0 AS dy
  FROM paired
),
velo AS (
  SELECT *,
         round_even(dx / nullif(dt_s, 0) * 1000, 0) / 1000 + 0.0 AS x_vel,
         round_even(dy / nullif(dt_s, 0) * 1000, 0) / 1000 + 0.0 AS y_vel
  FROM deltas
),
classed AS (
  SELECT *,
         coalesce(dt_s > (SELECT max_gap_s FROM cfg), false) AS gap_stop,
         (coalesce(abs(x_vel) > (SELECT max_speed FROM cfg), false)
          OR coalesce(abs(y_vel) > (SELECT max_speed FROM cfg), false)
          OR (coalesce(dt_s = 0, false) AND (coalesce(dx <> 0, false) OR coalesce(dy <> 0, false))))
           AS jump_stop
  FROM velo
),
masked AS (
  SELECT * EXCLUDE (x_start, y_start, x_end, y_end),
         gap_stop OR jump_stop AS is_stopped,
         CASE WHEN gap_stop OR jump_stop THEN 0.0 ELSE x_start END AS x_start,
         CASE WHEN gap_stop OR jump_stop THEN 0.0 ELSE y_start END AS y_start,
         CASE WHEN gap_stop OR jump_stop THEN 0.0 ELSE x_end END AS x_end,
         CASE WHEN gap_stop OR jump_stop THEN 0.0 ELSE y_end END AS y_end,
         x_start AS raw_x_start, y_start AS raw_y_start, x_end AS raw_x_end, y_end AS raw_y_end
  FROM classed
),
step_flags AS (
  SELECT *,
         CASE WHEN is_stopped IS NOT DISTINCT FROM
                   lag(is_stopped) OVER (PARTITION BY machine, report_date ORDER BY step_no)
              THEN 0 ELSE 1 END AS chg
  FROM masked
),
steps AS (
  SELECT * EXCLUDE (chg),
         sum(chg) OVER (PARTITION BY machine, report_date ORDER BY step_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM step_flags
),
step_votes AS (
  SELECT machine, report_date, run_id, g_code, count(*) AS n
  FROM steps WHERE g_code IS NOT NULL
  GROUP BY ALL
),
step_mode AS (
  SELECT machine, report_date, run_id, g_code AS mode_g FROM (
    SELECT *, row_number() OVER (PARTITION BY machine, report_date, run_id ORDER BY n DESC, g_code) AS rk
    FROM step_votes) WHERE rk = 1
),
collapsed0 AS (
  SELECT machine, report_date, run_id,
         min(start_time) AS start_time,
         max(end_time) AS end_time,
         arg_min(x_start, step_no) FILTER (WHERE x_start IS NOT NULL) AS x_start,
         arg_min(y_start, step_no) FILTER (WHERE y_start IS NOT NULL) AS y_start,
         arg_max(x_end, step_no) FILTER (WHERE x_end IS NOT NULL) AS x_end,
         arg_max(y_end, step_no) FILTER (WHERE y_end IS NOT NULL) AS y_end,
         bool_or(is_stopped) AS is_stopped,
         arg_min(user_name, step_no) FILTER (WHERE user_name IS NOT NULL) AS user_name,
         first(g_code ORDER BY step_no) AS first_g,
         count(*) AS steps
  FROM steps GROUP BY machine, report_date, run_id
),
collapsed AS (
  SELECT c.* EXCLUDE (first_g),
         CASE WHEN c.first_g = (SELECT no_program FROM cfg) THEN m.mode_g ELSE c.first_g END AS g_code
  FROM collapsed0 c LEFT JOIN step_mode m USING (machine, report_date, run_id)
),
short_masked AS (
  SELECT * EXCLUDE (x_start, y_start, x_end, y_end),
         date_diff('microsecond', start_time, end_time) / 1e6 AS run_s,
         CASE WHEN coalesce(date_diff('microsecond', start_time, end_time) / 1e6 < (SELECT min_run_s FROM cfg), false)
              THEN 0.0 ELSE x_start END AS x_start,
         CASE WHEN coalesce(date_diff('microsecond', start_time, end_time) / 1e6 < (SELECT min_run_s FROM cfg), false)
              THEN 0.0 ELSE y_start END AS y_start,
         CASE WHEN coalesce(date_diff('microsecond', start_time, end_time) / 1e6 < (SELECT min_run_s FROM cfg), false)
              THEN 0.0 ELSE x_end END AS x_end,
         CASE WHEN coalesce(date_diff('microsecond', start_time, end_time) / 1e6 < (SELECT min_run_s FROM cfg), false)
              THEN 0.0 ELSE y_end END AS y_end
  FROM collapsed
),
run_disp AS (
  SELECT *,
         round_even((x_end - x_start) * 1000, 0) / 1000 + 0.0 AS dx,
         round_even((y_end - y_start) * 1000, 0) / 1000 + 0.0 AS dy
  FROM short_masked
),
run_velo AS (
  SELECT *,
         round_even(dx / nullif(run_s, 0) * 1000, 0) / 1000 + 0.0 AS raw_x_vel,
         round_even(dy / nullif(run_s, 0) * 1000, 0) / 1000 + 0.0 AS raw_y_vel
  FROM run_disp
),
clamped AS (
  SELECT *,
         CASE WHEN abs(raw_x_vel) > (SELECT max_speed FROM cfg) THEN 0.0 ELSE raw_x_vel END AS x_vel,
         CASE WHEN abs(raw_y_vel) > (SELECT max_speed FROM cfg) THEN 0.0 ELSE raw_y_vel END AS y_vel
  FROM run_velo
),
speed AS (
  SELECT *,
         round_even(sqrt(x_vel * x_vel + y_vel * y_vel) * 1000, 0) / 1000
           * CAST(CASE WHEN x_vel <> 0 THEN sign(x_vel) ELSE sign(y_vel) END AS DOUBLE) + 0.0 AS vel
  FROM clamped
),
runs AS (
  SELECT * EXCLUDE (is_stopped, x_start, y_start, x_end, y_end),
         is_stopped OR coalesce(vel = 0, false) AS is_stopped,
         CASE WHEN is_stopped OR coalesce(vel = 0, false) THEN 0.0 ELSE x_start END AS x_start,
         CASE WHEN is_stopped OR coalesce(vel = 0, false) THEN 0.0 ELSE y_start END AS y_start,
         CASE WHEN is_stopped OR coalesce(vel = 0, false) THEN 0.0 ELSE x_end END AS x_end,
         CASE WHEN is_stopped OR coalesce(vel = 0, false) THEN 0.0 ELSE y_end END AS y_end
  FROM speed
),
run_flags AS (
  SELECT *,
         CASE WHEN is_stopped IS NOT DISTINCT FROM
                   lag(is_stopped) OVER (PARTITION BY machine, report_date ORDER BY run_id)
              THEN 0 ELSE 1 END AS chg
  FROM runs
),
grouped_runs AS (
  SELECT * EXCLUDE (chg),
         sum(chg) OVER (PARTITION BY machine, report_date ORDER BY run_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS interval_id
  FROM run_flags
),
run_votes AS (
  SELECT machine, report_date, interval_id, g_code, count(*) AS n
  FROM grouped_runs WHERE g_code IS NOT NULL GROUP BY ALL
),
run_mode AS (
  SELECT machine, report_date, interval_id, g_code AS mode_g FROM (
    SELECT *, row_number() OVER (PARTITION BY machine, report_date, interval_id ORDER BY n DESC, g_code) AS rk
    FROM run_votes) WHERE rk = 1
),
merged0 AS (
  SELECT machine, report_date, interval_id,
         min(start_time) AS start_time,
         max(end_time) AS end_time,
         arg_min(x_start, run_id) FILTER (WHERE x_start IS NOT NULL) AS x_start,
         arg_min(y_start, run_id) FILTER (WHERE y_start IS NOT NULL) AS y_start,
         arg_max(x_end, run_id) FILTER (WHERE x_end IS NOT NULL) AS x_end,
         arg_max(y_end, run_id) FILTER (WHERE y_end IS NOT NULL) AS y_end,
         avg(vel) AS vel,
         first(g_code ORDER BY run_id) AS first_g,
         arg_min(user_name, run_id) FILTER (WHERE user_name IS NOT NULL) AS user_name
  FROM grouped_runs GROUP BY machine, report_date, interval_id
),
intervals AS (
  SELECT i.machine, i.report_date, i.interval_id, i.start_time, i.end_time,
         i.x_start, i.y_start, i.x_end, i.y_end, i.vel,
         CASE WHEN i.first_g = (SELECT no_program FROM cfg) THEN m.mode_g ELSE i.first_g END AS g_code,
         i.user_name, i.end_time IS NULL AS is_open
  FROM merged0 i LEFT JOIN run_mode m USING (machine, report_date, interval_id)
),
dur AS (
  SELECT *,
         CAST(round_even(date_diff('microsecond', start_time, end_time) / 60000.0, 0) AS BIGINT) AS dur_mmin,
         CAST(sign(vel) AS INTEGER) AS dir
  FROM intervals
),
dirs AS (
  SELECT *,
         coalesce(abs(dir - lag(dir, 2) OVER (PARTITION BY machine, report_date ORDER BY interval_id)) = 2, false)
           AS dir_change
  FROM dur
),
rep AS (
  SELECT *,
         CAST(dur_mmin AS DOUBLE) / 1000 AS dur_min,
         CAST(sum(CAST(dir_change AS BIGINT)) OVER (PARTITION BY machine, report_date ORDER BY interval_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cycle_id,
         vel IS DISTINCT FROM 0.0 AS moving
  FROM dirs
),
figures AS (
  SELECT machine, report_date,
         round_even(CAST(coalesce(sum(dur_mmin), 0) AS DOUBLE) / 10, 0) / 100 + 0.0 AS operation_min,
         round_even(CAST(coalesce(sum(dur_mmin) FILTER (WHERE moving), 0) AS DOUBLE) / 10, 0) / 100 + 0.0
           AS motion_min,
         round_even(CAST(coalesce(sum(dur_mmin) FILTER (WHERE NOT moving), 0) AS DOUBLE) / 10, 0) / 100 + 0.0
           AS stop_min,
         CAST(max(cycle_id) + 1 AS BIGINT) AS n_cycles,
         CAST(sum(CAST(dir_change AS BIGINT)) AS BIGINT) AS reversals
  FROM rep GROUP BY machine, report_date
),
figures_hr AS (
  SELECT *,
         round_even(operation_min / 60 * 100, 0) / 100 + 0.0 AS operation_hr,
         round_even(motion_min / 60 * 100, 0) / 100 + 0.0 AS motion_hr,
         round_even(stop_min / 60 * 100, 0) / 100 + 0.0 AS stop_hr
  FROM figures
),
days AS (
  SELECT DISTINCT CAST(event_time AS DATE) AS report_date FROM machine_events WHERE event_time IS NOT NULL
),
listed_counts AS (
  SELECT CAST(event_time AS DATE) AS report_date, machine, count(*) AS n_rows,
         count(*) FILTER (WHERE user_name IS NULL
                          OR NOT coalesce(list_contains((SELECT excluded_users FROM cfg), user_name), false)) AS n_kept
  FROM machine_events
  WHERE event_time IS NOT NULL AND machine IN (SELECT machine FROM machine_roster)
  GROUP BY ALL
),
coverage AS (
  SELECT d.report_date, r.machine, r.roster_pos,
         CASE WHEN c.n_kept > 0 THEN 'active' WHEN c.n_rows > 0 THEN 'only_excluded' ELSE 'no_events' END
           AS coverage
  FROM days d CROSS JOIN machine_roster r
  LEFT JOIN listed_counts c ON c.report_date = d.report_date AND c.machine = r.machine
),
totals AS (
  SELECT c.report_date, c.machine, c.roster_pos, c.coverage,
         CASE WHEN c.coverage = 'active' THEN f.operation_min END AS operation_min,
         CASE WHEN c.coverage = 'active' THEN f.operation_hr END AS operation_hr,
         CASE WHEN c.coverage = 'active' THEN f.motion_min END AS motion_min,
         CASE WHEN c.coverage = 'active' THEN f.motion_hr END AS motion_hr,
         CASE WHEN c.coverage = 'active' THEN f.stop_min END AS stop_min,
         CASE WHEN c.coverage = 'active' THEN f.stop_hr END AS stop_hr,
         CASE WHEN c.coverage = 'active' THEN f.n_cycles END AS n_cycles
  FROM coverage c LEFT JOIN figures_hr f USING (machine, report_date)
),
cycles AS (
  SELECT machine, report_date, cycle_id,
         coalesce(sum(dur_mmin), 0) AS d_mmin,
         coalesce(sum(dur_mmin) FILTER (WHERE moving), 0) AS m_mmin,
         coalesce(sum(dur_mmin) FILTER (WHERE NOT moving), 0) AS s_mmin,
         arg_min(g_code, interval_id) FILTER (WHERE g_code IS NOT NULL) AS g_code,
         min(start_time) AS start_time
  FROM rep GROUP BY machine, report_date, cycle_id
),
labels AS (
  SELECT g_code,
         replace(replace(replace(g_code, (SELECT label_strip[1] FROM cfg), ''), (SELECT label_strip[2] FROM cfg), ''),
                 (SELECT no_program FROM cfg),
                 (SELECT no_program_summary_label FROM cfg)) AS summary_label,
         replace(replace(replace(g_code, (SELECT label_strip[1] FROM cfg), ''), (SELECT label_strip[2] FROM cfg), ''),
                 (SELECT no_program FROM cfg),
                 (SELECT no_program_detail_label FROM cfg)) AS detail_label
  FROM (SELECT DISTINCT g_code FROM machine_events WHERE g_code IS NOT NULL)
),
prog AS (
  SELECT c.machine, c.report_date, c.g_code, l.summary_label AS program_label,
         count(*) AS n_cycles,
         round_even(CAST(sum(c.d_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_duration_min,
         round_even(CAST(sum(c.m_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_motion_min,
         round_even(CAST(sum(c.s_mmin) AS DOUBLE) / count(*) / 10, 0) / 100 + 0.0 AS avg_stop_min
  FROM cycles c JOIN labels l USING (g_code)
  WHERE c.g_code IS NOT NULL
  GROUP BY c.machine, c.report_date, c.g_code, l.summary_label
)
"""


def motion_chain(events: str = "machine_events") -> str:
    """The chain over another event relation, such as an upload snapshot subquery."""
    return MOTION_CHAIN.replace("FROM machine_events", f"FROM {events}")


def _q(body: str) -> str:
    return MOTION_CHAIN + body


STEP_KEY = "machine, report_date, step_no"
RUN_KEY = "machine, report_date, run_id"
INTERVAL_KEY = "machine, report_date, interval_id"
INTERVAL_COLS = (
    "machine, report_date, interval_id, start_time, end_time, x_start, y_start, x_end, y_end, "
    "vel, g_code, user_name, is_open"
)
TOTAL_COLS = (
    "report_date, machine, roster_pos, coverage, operation_min, operation_hr, motion_min, motion_hr, "
    "stop_min, stop_hr, n_cycles"
)

MOTION_SQL = {
    "filter_report_date": """
SELECT seq, event_time, g_code, x_pos, y_pos, fro, user_name, machine, DATE '2024-09-10' AS report_date
FROM machine_events
WHERE event_time >= TIMESTAMP '2024-09-10 00:00:00' AND event_time < TIMESTAMP '2024-09-11 00:00:00'
""",
    "filter_machines": """
SELECT e.seq, e.event_time, e.g_code, e.x_pos, e.y_pos, e.fro, e.user_name, e.machine, r.roster_pos
FROM machine_events e JOIN machine_roster r ON e.machine = r.machine
""",
    "exclude_users": """
SELECT seq, event_time, g_code, x_pos, y_pos, fro, user_name, machine
FROM machine_events
WHERE user_name IS NULL
   OR NOT coalesce(list_contains((SELECT excluded_users FROM plant_settings), user_name), false)
""",
    "order_events": _q(
        "SELECT machine, report_date, step_no, seq, event_time, x_pos, y_pos, g_code, user_name FROM ordered"
    ),
    "pair_steps": _q(
        f"SELECT {STEP_KEY}, start_time, end_time, x_start, y_start, x_end, y_end, g_code, user_name FROM paired"
    ),
    "step_deltas": _q(f"SELECT {STEP_KEY}, dt_s, dx, dy FROM deltas"),
    "step_velocity": _q(f"SELECT {STEP_KEY}, x_vel, y_vel FROM velo"),
    "gap_stops": _q(f"SELECT {STEP_KEY}, dt_s, gap_stop FROM classed"),
    "jump_stops": _q(f"SELECT {STEP_KEY}, gap_stop, jump_stop, gap_stop OR jump_stop AS is_stopped FROM classed"),
    "mask_stopped_coords": _q(
        f"SELECT {STEP_KEY}, is_stopped, x_start, y_start, x_end, y_end, x_vel, y_vel FROM masked"
    ),
    "state_runs": _q(f"SELECT {STEP_KEY}, is_stopped, run_id FROM steps"),
    "motion_steps": _q(
        f"SELECT {STEP_KEY}, start_time, end_time, x_pos, y_pos, x_start, y_start, x_end, y_end, dt_s, dx, dy, "
        "x_vel, y_vel, gap_stop, jump_stop, is_stopped, run_id, g_code, user_name FROM steps"
    ),
    "coordinate_resets": _q(
        f"SELECT {STEP_KEY}, start_time, end_time, raw_x_start AS x_start, raw_y_start AS y_start, "
        "raw_x_end AS x_end, raw_y_end AS y_end, x_vel, y_vel FROM steps WHERE jump_stop"
    ),
    "resolve_program": _q(f"SELECT {RUN_KEY}, g_code FROM collapsed"),
    "collapse_runs": _q(
        f"SELECT {RUN_KEY}, start_time, end_time, x_start, y_start, x_end, y_end, is_stopped, user_name, g_code, "
        "steps FROM collapsed"
    ),
    "mask_short_runs": _q(f"SELECT {RUN_KEY}, run_s, x_start, y_start, x_end, y_end FROM short_masked"),
    "run_velocity": _q(f"SELECT {RUN_KEY}, dx, dy, raw_x_vel AS x_vel, raw_y_vel AS y_vel FROM run_velo"),
    "clamp_velocity": _q(f"SELECT {RUN_KEY}, x_vel, y_vel FROM clamped"),
    "signed_speed": _q(f"SELECT {RUN_KEY}, vel FROM speed"),
    "reclassify_stationary": _q(f"SELECT {RUN_KEY}, is_stopped, vel, x_start, y_start, x_end, y_end FROM runs"),
    "merge_runs": _q(f"SELECT {INTERVAL_COLS} FROM intervals"),
    "motion_intervals": _q(f"SELECT {INTERVAL_COLS} FROM intervals"),
    "interval_durations": _q(
        f"SELECT {INTERVAL_KEY}, start_time, end_time, vel, g_code, user_name, dur_min FROM rep"
    ),
    "direction_changes": _q(f"SELECT {INTERVAL_KEY}, dir, dir_change FROM rep"),
    "cycle_ids": _q(f"SELECT {INTERVAL_KEY}, dir_change, cycle_id FROM rep"),
    "operation_time": _q("SELECT machine, report_date, operation_min, operation_hr FROM figures_hr"),
    "motion_stop_time": _q(
        "SELECT machine, report_date, motion_min, motion_hr, stop_min, stop_hr FROM figures_hr"
    ),
    "cycle_count": _q("SELECT machine, report_date, n_cycles, reversals FROM figures_hr"),
    "machine_coverage": _q("SELECT report_date, machine, roster_pos, coverage FROM coverage"),
    "machine_day_totals": _q(f"SELECT {TOTAL_COLS} FROM totals"),
    "cycle_summary": _q(
        "SELECT machine, report_date, cycle_id, CAST(d_mmin AS DOUBLE) / 1000 AS duration_min, "
        "CAST(m_mmin AS DOUBLE) / 1000 AS motion_min, CAST(s_mmin AS DOUBLE) / 1000 AS stop_min, g_code FROM cycles"
    ),
    "program_summary": _q(
        "SELECT machine, report_date, g_code, program_label, n_cycles, avg_duration_min, avg_motion_min, "
        "avg_stop_min FROM prog"
    ),
    "order_report": _q(
        "SELECT p.report_date, p.machine, p.g_code, r.roster_pos, "
        "row_number() OVER (PARTITION BY p.report_date ORDER BY r.roster_pos, p.g_code) AS line_no "
        "FROM prog p JOIN machine_roster r USING (machine)"
    ),
    "cycle_detail": _q(
        f"SELECT {INTERVAL_KEY}, cycle_id + 1 AS cycle_no, strftime(start_time, '%H:%M') AS start_hm, "
        "strftime(end_time, '%H:%M') AS end_hm, "
        "round_even(CAST(dur_mmin AS DOUBLE) / 10, 0) / 100 + 0.0 AS duration_min, "
        "CASE WHEN moving THEN 'MOVIMIENTO' ELSE 'DETENIDO' END AS state, user_name, "
        "l.detail_label AS program_label FROM rep LEFT JOIN labels l USING (g_code)"
    ),
    "program_labels": _q("SELECT g_code, summary_label, detail_label FROM labels"),
    "position_series": _q("SELECT machine, report_date, step_no, event_time, x_pos, y_pos FROM ordered"),
    "position_series_downsampled": _q(
        "SELECT machine, report_date, date_trunc('minute', event_time) AS minute, "
        "arg_min_null(x_pos, step_no) AS x_pos, arg_min_null(y_pos, step_no) AS y_pos, count(*) AS events "
        "FROM ordered GROUP BY ALL"
    ),
    "velocity_series": _q(
        f"SELECT {INTERVAL_KEY}, start_time AS from_time, "
        "lead(start_time) OVER (PARTITION BY machine, report_date ORDER BY interval_id) AS to_time, vel "
        "FROM intervals"
    ),
    "turning_points": _q(
        f"SELECT {INTERVAL_KEY}, start_time AS turn_time, cycle_id FROM rep WHERE dir_change"
    ),
}
