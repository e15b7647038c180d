"""Reference SQL (DuckDB dialect) for reading raw upload lines.

Fields are extracted with a pattern that matches one field after each comma (a
double-quoted field may hold commas), independently of the split used in Spark.
"""

from __future__ import annotations

PARSED_LINES = r"""
WITH
l AS (SELECT *, regexp_replace(line, '\r$', '') AS text FROM event_log_lines),
h AS (SELECT file_name, text AS header_text, string_split(text, ',') AS hf FROM l WHERE line_no = 1),
b AS (
  SELECT l.line_id, l.file_name, l.line_no, l.text, h.hf,
         list_transform(regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                  THEN replace(f[2:-2], '""', '"') ELSE f END) AS fl
  FROM l JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.text <> '' AND l.text <> h.header_text
),
r AS (
  SELECT *, len(fl) AS nf,
         fl[list_position(hf, 'DATE_TIME')] AS r_time, fl[list_position(hf, 'G-CODE')] AS r_g,
         fl[list_position(hf, 'X_POS')] AS r_x, fl[list_position(hf, 'Y_POS')] AS r_y,
         fl[list_position(hf, 'FRO')] AS r_fro, fl[list_position(hf, 'USER')] AS r_user,
         fl[list_position(hf, 'MACHINE')] AS r_machine
  FROM b
),
m AS (
  SELECT line_id, file_name, line_no, text, hf, nf,
         CASE WHEN r_time IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_time END AS r_time,
         CASE WHEN r_g IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_g END AS g_code,
         CASE WHEN r_x IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_x END AS r_x,
         CASE WHEN r_y IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_y END AS r_y,
         CASE WHEN r_fro IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_fro END AS r_fro,
         CASE WHEN r_user IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_user END AS user_name,
         CASE WHEN r_machine IN ('', 'NA', 'NaN', 'null', 'N/A') THEN NULL ELSE r_machine END AS machine
  FROM r
),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(r_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN try_cast(r_time AS TIMESTAMP) END AS event_time,
         CASE WHEN regexp_full_match(r_x, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(r_x AS DOUBLE) END AS x_pos,
         CASE WHEN regexp_full_match(r_y, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(r_y AS DOUBLE) END AS y_pos,
         CASE WHEN regexp_full_match(r_fro, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(r_fro AS DOUBLE) END AS fro
  FROM m
),
v AS (
  SELECT *,
         CASE WHEN nf <> len(hf) THEN 'field_count'
              WHEN event_time IS NULL THEN 'bad_time'
              WHEN machine IS NULL THEN 'no_machine'
              WHEN (r_x IS NOT NULL AND x_pos IS NULL) OR (r_y IS NOT NULL AND y_pos IS NULL)
                   OR (r_fro IS NOT NULL AND fro IS NULL) THEN 'bad_number'
         END AS reason
  FROM t
)
"""

CSV_EVENT_SCAN_SQL = PARSED_LINES + """
SELECT line_id, file_name, event_time, g_code, x_pos, y_pos, fro, user_name, machine FROM v WHERE nf = len(hf)
"""

EVENT_LOG_VALIDATION_SQL = PARSED_LINES + """
SELECT line_id, file_name, line_no, reason, text AS line FROM v WHERE reason IS NOT NULL
"""

EVENT_LOG_INGEST_SQL = PARSED_LINES + """
SELECT line_id AS seq, event_time, g_code, x_pos, y_pos, fro, user_name, machine,
       CAST(event_time AS DATE) AS report_date, file_name
FROM v WHERE reason IS NULL
"""
