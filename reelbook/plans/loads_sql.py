"""Line validation of the daily loads as plain SQL over views ``spin_lines`` and
``login_lines``, using DuckDB's JSON functions."""

SPIN_LINE_REJECTS_SQL = """
WITH c AS (
  SELECT file_name, line_no,
         trim(ltrim(line, chr(65279)), ' \t\r\n') AS t FROM spin_lines),
v AS (
  SELECT file_name, line_no,
         COALESCE(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', FALSE) AS is_obj,
         t AS raw FROM c),
j AS (SELECT file_name, line_no, is_obj, CASE WHEN is_obj THEN raw END AS t FROM v),
r AS (
  SELECT file_name, line_no,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN COALESCE(json_type(json_extract(t, '$.play')), '') <> 'OBJECT'
           OR COALESCE(json_type(json_extract(t, '$.altId')), '') <> 'OBJECT'
           OR COALESCE(json_type(json_extract(t, '$.device')), '') <> 'OBJECT'
           OR COALESCE(json_type(json_extract(t, '$.device.type')), '') <> 'OBJECT'
           THEN 'missing_object'
         WHEN NOT COALESCE(regexp_full_match(json_extract_string(t, '$.EvtDatetime'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?'), FALSE)
           OR try_strptime(substr(json_extract_string(t, '$.EvtDatetime'), 1, 10) || ' '
                           || substr(json_extract_string(t, '$.EvtDatetime'), 12, 8),
                           '%Y-%m-%d %H:%M:%S') IS NULL
           THEN 'bad_time' END AS reason
  FROM j)
SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""

LOGIN_LINE_REJECTS_SQL = """
WITH c AS (
  SELECT file_name, line_no,
         trim(ltrim(line, chr(65279)), ' \t\r\n') AS t FROM login_lines),
v AS (
  SELECT file_name, line_no,
         COALESCE(CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT', FALSE) AS is_obj,
         t AS raw FROM c),
j AS (
  SELECT file_name, line_no, is_obj,
         json_extract_string(CASE WHEN is_obj THEN raw END, '$.LoginDate') AS ld,
         json_extract_string(CASE WHEN is_obj THEN raw END, '$.InstallDate') AS it
  FROM v),
r AS (
  SELECT file_name, line_no,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN NOT COALESCE(regexp_full_match(ld, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), FALSE)
           OR try_strptime(ld, '%Y-%m-%d') IS NULL
           OR NOT COALESCE(regexp_full_match(it, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}'), FALSE)
           OR try_strptime(substr(it, 1, 10) || ' ' || substr(it, 12, 8), '%Y-%m-%d %H:%M:%S') IS NULL
           THEN 'bad_date' END AS reason
  FROM j)
SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""
