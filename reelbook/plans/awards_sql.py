"""Plain single-window SQL statements of the award jobs, for checking them.

They state each result the obvious way (one window per player over the whole
history) in a dialect DuckDB and Spark SQL share, over a view named
``spin_history``. The Spark jobs compute the same results without putting a
player's history into one task; the tests compare the two.
"""

_RUNS = """
WITH o AS (
  SELECT *, LAG(play_bet) OVER (PARTITION BY id ORDER BY event_time, line_no) AS prev_bet,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY event_time, line_no) AS rn
  FROM spin_history),
f AS (
  SELECT *, CASE WHEN rn = 1 OR play_bet IS NULL OR prev_bet IS NULL OR play_bet <> prev_bet
                 THEN 1 ELSE 0 END AS s
  FROM o),
r AS (
  SELECT line_no, id, event_time, play_bet, play_win,
         CAST(SUM(s) OVER (PARTITION BY id ORDER BY event_time, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_no
  FROM f)
"""

SESSIONIZED_SPINS_SQL = _RUNS + "SELECT * FROM r"

FREE_SPIN_SESSIONS_SQL = _RUNS + """
SELECT id, run_no, MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       COUNT(*) AS spins, CAST(COALESCE(SUM(play_win), 0) AS DECIMAL(38,5)) AS total_win
FROM r WHERE play_bet = 0 GROUP BY id, run_no
"""

SCHEDULED_AWARDS_SQL = _RUNS + """,
t AS (SELECT id, run_no, COALESCE(SUM(play_win), 0) AS total FROM r WHERE play_bet = 0
      GROUP BY id, run_no),
b AS (SELECT id, MAX(total) AS best FROM t GROUP BY id)
SELECT p.id AS PlayerId, CAST(3 * COALESCE(b.best, 0) AS DECIMAL(38,5)) AS ChipsAwarded,
       CAST(3 * COALESCE(b.best, 0) AS DOUBLE) / 10000000 AS DollarsAwarded
FROM (SELECT DISTINCT id FROM spin_history) p LEFT JOIN b ON p.id = b.id
"""

PROCEDURE_AWARDS_SQL = """
WITH k AS (SELECT * FROM spin_history WHERE play_bet IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN play_bet <> 0 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY event_time, line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM k),
v AS (
  SELECT id, seg, COALESCE(SUM(CASE WHEN play_bet = 0 THEN COALESCE(play_win, 0) END), 0) AS value
  FROM s GROUP BY id, seg),
b AS (SELECT id, MAX(value) AS best FROM v GROUP BY id)
SELECT id AS PlayerId, CAST(3 * best AS DECIMAL(38,5)) AS ChipsAwarded,
       CAST(ROUND(CAST(3 * best AS DECIMAL(38,5)) * CAST(0.0000001 AS DECIMAL(18,7)), 2)
            AS DECIMAL(38,2)) AS DollarsAwarded
FROM b
"""

FILE_ORDER_AWARDS_SQL = """
WITH o AS (
  SELECT *, LAG(play_bet) OVER (ORDER BY line_no) AS prev_bet,
         LAG(id) OVER (ORDER BY line_no) AS prev_id,
         ROW_NUMBER() OVER (ORDER BY line_no) AS rn
  FROM spin_history),
f AS (
  SELECT *, CASE WHEN rn = 1 OR id <> prev_id OR play_bet IS NULL OR prev_bet IS NULL
                      OR play_bet <> prev_bet THEN 1 ELSE 0 END AS s
  FROM o),
r AS (SELECT *, SUM(s) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS run FROM f),
t AS (SELECT id, run, COALESCE(SUM(play_win), 0) AS total FROM r WHERE play_bet = 0
      GROUP BY id, run),
b AS (SELECT id, MAX(total) AS best FROM t GROUP BY id)
SELECT id AS PlayerId, CAST(3 * best AS DECIMAL(38,5)) AS ChipsAwarded,
       CAST(3 * best AS DOUBLE) / 10000000 AS DollarsAwarded
FROM b
"""

_CLOSED = """
WITH a AS (
  SELECT line_no, id, event_time FROM spin_history
  WHERE play_bet = 0 AND play_win IS NOT NULL AND play_win <> 0),
n AS (
  SELECT a.line_no, a.id, a.event_time,
         (SELECT MIN(s.event_time) FROM spin_history s
          WHERE s.id = a.id AND s.event_time > a.event_time AND s.play_bet > 0) AS next_paid_time
  FROM a),
w AS (
  SELECT n.*, CASE WHEN n.next_paid_time IS NULL THEN NULL ELSE
           (SELECT CAST(COALESCE(SUM(s.play_win), 0) AS DECIMAL(38,5)) FROM spin_history s
            WHERE s.id = n.id AND s.event_time >= n.event_time
              AND s.event_time < n.next_paid_time) END AS total_win
  FROM n)
"""

FREE_RUN_WIN_UNTIL_PAID_SQL = _CLOSED + "SELECT * FROM w"

BEST_CLOSED_SQL = _CLOSED + """
SELECT id, CAST(MAX(total_win) AS DECIMAL(38,5)) AS best FROM w GROUP BY id
"""

NEXT_PAID_SPIN_SQL = """
SELECT a.line_no, a.id, a.event_time,
       (SELECT MIN(s.event_time) FROM spin_history s
        WHERE s.id = a.id AND s.event_time > a.event_time AND s.play_bet > 0) AS next_paid_time
FROM spin_history a
"""

PLAYERS_WITHOUT_AWARD_SQL = """
SELECT DISTINCT id FROM spin_history
EXCEPT
SELECT DISTINCT id FROM spin_history WHERE play_bet = 0
"""

SPIN_KIND_COUNTS_SQL = """
SELECT id, COUNT(*) AS spins,
       CAST(SUM(CASE WHEN play_bet IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_bet,
       CAST(SUM(CASE WHEN play_bet = 0 THEN 1 ELSE 0 END) AS BIGINT) AS free,
       CAST(SUM(CASE WHEN play_bet <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS paid,
       CAST(SUM(CASE WHEN play_bet > 0 THEN 1 ELSE 0 END) AS BIGINT) AS positive_paid,
       CAST(SUM(CASE WHEN play_bet = 0 AND play_win IS NOT NULL AND play_win <> 0
                THEN 1 ELSE 0 END) AS BIGINT) AS winning_free
FROM spin_history GROUP BY id
"""

SPIN_LOG_SHAPE_SQL = """
SELECT COUNT(*) AS rows, CAST(4 AS BIGINT) AS columns, COUNT(DISTINCT id) AS players
FROM spin_history
"""
